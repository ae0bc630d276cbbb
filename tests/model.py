"""A plain-Python statement of the report rules, line by line.

It is deliberately simple and slow: tests run it over small tables and
compare every line with the Spark jobs.
"""

from __future__ import annotations

import decimal
import json
import re

from telemark import spec as S

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
INVALID = object()


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """The object a line holds, or None when it is not exactly one object."""
    if text is None or not text.lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant,
                         parse_float=decimal.Decimal)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def valid_int(x, lo=INT_MIN, hi=INT_MAX):
    """The integer value, None for absent or null, INVALID otherwise."""
    if x is None:
        return None
    if isinstance(x, bool):
        return INVALID
    if isinstance(x, int):
        v = x
    elif isinstance(x, decimal.Decimal):
        if not x.is_finite():
            return INVALID
        v = int(x)
    elif isinstance(x, str):
        if not re.fullmatch(r"[+-]?[0-9]+", x):
            return INVALID
        v = int(x)
    else:
        return INVALID
    return v if lo <= v <= hi else INVALID


def device(doc):
    sec = doc.get("device")
    if not isinstance(sec, dict):
        return None
    out = {}
    for f in S.DEVICE_FIELDS:
        x = sec.get(f)
        if f in S.DEVICE_INT_FIELDS:
            v = valid_int(x)
            if v is None or v is INVALID:
                return None
        else:
            if not isinstance(x, str):
                return None
            v = x
        out[f] = v
    return out


def device_metrics(doc):
    """(error, counters)."""
    sec = doc.get("DeviceAnalytics")
    if not isinstance(sec, dict):
        return S.INVALID_JSON, None
    vals = {c: valid_int(sec.get(c)) for c in S.DEVICE_COUNTERS}
    if any(v is INVALID for v in vals.values()):
        return S.INVALID_JSON, None
    if all(v is None for v in vals.values()):
        return S.NO_METRICS, None
    return S.NO_ERROR, vals


def app_metrics(doc):
    """(error, counters, nested_keys)."""
    sec = doc.get("AppAnalytics")
    if not isinstance(sec, dict):
        return S.INVALID_JSON, None, None
    vals = {c: valid_int(sec.get(c)) for c in S.APP_COUNTERS}
    if any(v is INVALID for v in vals.values()):
        return S.INVALID_JSON, None, None
    mode = sec.get("SpeakerMode")
    nested = 0
    if mode is not None:
        if not isinstance(mode, dict):
            return S.INVALID_JSON, None, None
        for key, flat in S.SPEAKER_MODES:
            v = valid_int(mode.get(key))
            if v is INVALID:
                return S.INVALID_JSON, None, None
            if v is not None:
                vals[flat] = v
                nested += 1
    if all(v is None for v in vals.values()):
        return S.NO_METRICS, None, None
    return S.NO_ERROR, vals, nested


def status(text):
    """Every per-line result for one line of text."""
    doc = parse(text)
    if doc is None:
        return {"parsed": False, "device_error": None, "device_metrics_error": None,
                "app_metrics_error": None, "error": S.INVALID_JSON, "status": 0,
                "device": None, "dm": None, "am": None, "nested_keys": None}
    dev = device(doc)
    dm_err, dm = device_metrics(doc)
    am_err, am, nested = app_metrics(doc)
    dev_err = S.NO_ERROR if dev is not None else S.INVALID_JSON
    error = next((e for e in (dev_err, dm_err, am_err) if e != S.NO_ERROR), S.NO_ERROR)
    return {"parsed": True, "device_error": dev_err, "device_metrics_error": dm_err,
            "app_metrics_error": am_err, "error": error, "status": int(error == S.NO_ERROR),
            "device": dev, "dm": dm, "am": am, "nested_keys": nested}
