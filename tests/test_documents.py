import json
import math
from collections import defaultdict

from telemark import jobs
from telemark.operators import patch as P
from telemark.operators import settings as St
from telemark.sources.tables import read_table

from . import model


def _docs(spark, root):
    return {r.profile_id: r.doc for r in read_table(spark, root, "device_profiles").collect()}


def _kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer"
    if isinstance(x, (float,)) or hasattr(x, "as_tuple"):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    return "array"


def _pointer(doc, pointer):
    """Resolve an RFC 6901 pointer; returns (found, value)."""
    import urllib.parse
    if pointer.startswith("#"):
        pointer = urllib.parse.unquote(pointer[1:])
    node = doc
    for token in pointer[1:].split("/"):
        token = token.replace("~1", "/").replace("~0", "~")
        if isinstance(node, dict) and token in node:
            node = node[token]
        elif isinstance(node, list) and token.isdigit() and int(token) < len(node):
            node = node[int(token)]
        else:
            return False, None
    return True, node


def _json_equal(a, b):
    return json.loads(a, parse_float=float) == json.loads(b, parse_float=float)


def test_select_paths_and_profile_keys(spark, sf001):
    docs = {k: model.parse(v) for k, v in _docs(spark, sf001).items()}
    got = {r.profile_id: r.asDict() for r in jobs.select_paths(spark, sf001).collect()}
    assert set(got) == {k for k, d in docs.items() if d is not None}
    for pid, row in got.items():
        for col, pointer in jobs.PROFILE_POINTERS.items():
            found, value = _pointer(docs[pid], pointer)
            if not found:
                assert row[col] is None, (pid, col)
            else:
                assert row[col] is not None and json.loads(row[col]) == json.loads(json.dumps(value, default=float)), (pid, col)
    want = defaultdict(lambda: [0, 0, set()])
    for d in docs.values():
        if d is None:
            continue
        for k, v in d.items():
            w = want[k]
            w[0] += 1
            if v is None:
                w[1] += 1
            else:
                w[2].add(_kind(v))
    got_keys = {r.key: (r.present, r.nulls, list(r.types)) for r in jobs.profile_keys(spark, sf001).collect()}
    assert got_keys == {k: (a, b, sorted(c)) for k, (a, b, c) in want.items()}


def test_explode_and_shred(spark, sf001):
    docs = {k: model.parse(v) for k, v in _docs(spark, sf001).items()}
    want = set()
    for pid, d in docs.items():
        if d is None:
            continue
        for f in jobs.PROFILE_ARRAYS:
            arr = d.get(f)
            if not isinstance(arr, list):
                continue
            if not arr:
                want.add((pid, f, None, 0))
            for i, x in enumerate(arr):
                want.add((pid, f, i, len(arr)))
    got = jobs.explode_arrays(spark, sf001).collect()
    assert {(r.profile_id, r.field, r.position, r.length) for r in got} == want
    for r in got:
        if r.position is not None:
            x = docs[r.profile_id][r.field][r.position]
            assert (r.value is None) == (x is None)
    shredded = {r.profile_id: r for r in jobs.shred_documents(spark, sf001).collect()}
    for pid, d in docs.items():
        ok = d is not None and model.valid_int(d.get("profileId"), -(2 ** 63), 2 ** 63 - 1) not in (None, model.INVALID) \
            and isinstance(d.get("macAddress"), str) and model.valid_int(d.get("productId")) not in (None, model.INVALID)
        assert (pid in shredded) == ok, pid
        if ok:
            r = shredded[pid]
            tags = d.get("tags")
            if isinstance(tags, list):
                assert r.tags == [None if t is None else (t if isinstance(t, str) else json.dumps(t)) for t in tags]
            else:
                assert r.tags == []
            if d.get("rating") is None:
                assert math.isnan(r.rating)
            if not isinstance(d.get("notes"), str):
                assert r.notes == ""
            w = d.get("warrantyMonths")
            if w is None:
                assert r.warrantyMonths == 0
            elif isinstance(w, int) and not isinstance(w, bool):
                assert r.warrantyMonths == w


def test_dedup_documents(spark, sf001):
    docs = {k: model.parse(v) for k, v in _docs(spark, sf001).items()}
    groups = defaultdict(list)
    for pid, d in docs.items():
        if d is not None:
            groups[json.dumps(d, sort_keys=True, default=str)].append(pid)
    want = {(min(ids), len(ids), tuple(sorted(ids))) for ids in groups.values()}
    got = {(r.first_id, r.copies, tuple(r.ids)) for r in jobs.dedup_documents(spark, sf001).collect()}
    assert got == want


def _changes(spark, root):
    seen = {}
    for r in read_table(spark, root, "setting_changes").collect():
        seen[r.seq] = r
    hist = defaultdict(list)
    for r in sorted(seen.values(), key=lambda r: r.seq):
        hist[(r.profile_id, r.setting)].append((r.seq, r.value))
    return hist


def test_collect_documents(spark, sf001):
    hist = _changes(spark, sf001)
    per_profile = defaultdict(dict)
    for (pid, setting), vals in hist.items():
        per_profile[pid][setting] = [v for _, v in vals]
    changes = read_table(spark, sf001, "setting_changes")
    got = {r.profile_id: json.loads(r.doc) for r in St.collect_documents(changes).collect()}
    assert got == {p: {s: (v[0] if len(v) == 1 else v) for s, v in d.items()} for p, d in per_profile.items()}
    got = {r.profile_id: json.loads(r.doc) for r in St.collect_documents_append(changes).collect()}
    assert got == dict(per_profile)
    got = {(r.profile_id, r.setting): r.history for r in St.collect_documents_join(changes).collect()}
    assert got == {k: ",".join("null" if v is None else str(v) for _, v in vals) for k, vals in hist.items()}
    got = {(r.profile_id, r.setting): (r.value, r.changed_seq) for r in St.latest_settings(changes).collect()}
    assert got == {k: (vals[-1][1], vals[-1][0]) for k, vals in hist.items()}


def _patch_model(doc_text, edits):
    """Plain statement of the edit rules; returns (doc or None, reason)."""
    doc = model.parse(doc_text)
    if doc is None:
        return None, "unparsed"
    keep = {e["name"] for e in edits if e["op"] == "keep_only"}
    for e in edits:
        if e["value"] is not None:
            try:
                v = json.loads(e["value"], object_pairs_hook=model._no_duplicates)
            except ValueError:
                return None, "bad value"
        else:
            v = None
        op, name, idx = e["op"], e["name"], e["idx"]
        if op == "keep_only":
            doc = {k: x for k, x in doc.items() if k in keep}
            continue
        cur = doc.get(name)
        exists = (name in doc) if idx is None else (isinstance(cur, list) and idx < len(cur))
        if op == "set_once" and exists:
            return None, "set once"
        removes = op == "remove" or (op == "set" and e["value"] is None)
        puts = op in ("set", "set_if_not_null", "set_once") and e["value"] is not None
        if idx is not None and ((puts and not isinstance(cur, list)) or (removes and name in doc and not isinstance(cur, list))):
            return None, "non-array"
        if puts:
            if idx is None:
                doc[name] = v
            else:
                arr = list(cur)
                if idx < len(arr):
                    arr[idx] = v
                else:
                    arr += [None] * (idx - len(arr)) + [v]
                doc[name] = arr
        elif removes:
            if idx is None:
                doc.pop(name, None)
            elif isinstance(cur, list) and idx < len(cur):
                doc[name] = cur[:idx] + cur[idx + 1:]
    return doc, None


def test_patch_matches_model(spark, sf001):
    docs = _docs(spark, sf001)
    edits = defaultdict(list)
    for r in read_table(spark, sf001, "profile_edits").orderBy("edit_id").collect():
        tokens = r.key[1:].split("/")
        name = tokens[0].replace("~1", "/").replace("~0", "~")
        idx = int(tokens[1]) if len(tokens) > 1 else None
        edits[r.profile_id].append({"op": r.op, "name": name, "idx": idx, "value": r.value})
    result = {r.profile_id: r for r in P.patch(read_table(spark, sf001, "device_profiles"), "profile_id", "doc",
                                                read_table(spark, sf001, "profile_edits")).collect()}
    assert set(result) == set(docs)
    for pid, text in docs.items():
        want, reason = _patch_model(text, edits.get(pid, []))
        got = result[pid]
        assert (got.reason is None) == (reason is None), (pid, got.reason, reason)
        if reason is None:
            assert json.loads(got.doc, parse_float=float) == json.loads(json.dumps(want, default=float)), pid
            assert got.edits == len(edits.get(pid, []))
