"""Parse and validate report lines, route sections, record a status per line.

Every operator here takes the raw line table ``(seq, arrival_ts, receiver,
value)`` (other columns are carried along when present) and returns one of the
per-line tables of the ingest job.  The JSON text is parsed once per line;
all checks are variant expressions evaluated in the JVM.  Rows that share
``seq`` are copies of one line and yield one output row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions import json as J
from telemark.functions.time import batch_of
from telemark.operators.frames import evaluate_once, one_per_seq

DEVICE_COLUMNS = list(S.DEVICE_FIELDS)
# Prefixes of the counter columns inside the validated frame.  Spark resolves
# names case-insensitively, so the ``Receiver`` counter would otherwise clash
# with the ``receiver`` column of the line table.
DM = "dm_"
AM = "am_"


def device_counter_outputs(spec: S.ReportSpec = S.DEFAULT_SPEC) -> list[Column]:
    return [F.col(DM + c).alias(c) for c in spec.device_counters]


def app_counter_outputs(spec: S.ReportSpec = S.DEFAULT_SPEC) -> list[Column]:
    return [F.col(AM + c).alias(c) for c in spec.app_counters]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols, F.lit(True))


# ---------------------------------------------------------------------------
# Access to the values of a parsed document
# ---------------------------------------------------------------------------

class DocValues:
    """Sub-values of a parsed document ``doc`` (VARIANT, NULL if unparsed).

    ``value(*keys)`` is the sub-variant at a key path and ``type(*keys)`` its
    Spark type name.  Used directly, each call builds its own expression.
    Used through :meth:`layered`, every path is extracted once and typed
    once in projections of their own, and the checks read those columns:
    inside conditional expressions code generation cannot share repeated
    sub-expressions, so this keeps the per-line cost flat.
    """

    def __init__(self, doc: Column):
        self.doc = doc
        self.paths: dict[tuple[str, ...], str] = {}
        self.objects: dict[tuple[str, ...], str] = {}
        self._layered = False

    def _name(self, keys: tuple[str, ...]) -> str:
        if keys not in self.paths:
            self.paths[keys] = f"_v{len(self.paths)}"
        return self.paths[keys]

    def value(self, *keys: str) -> Column:
        if self._layered:
            return F.col(self._name(keys))
        return J.get(self.doc, *keys)

    def type(self, *keys: str) -> Column:
        if self._layered:
            return F.col(self._name(keys) + "_t")
        return J.type_name(J.get(self.doc, *keys))

    def is_object(self, *keys: str) -> Column:
        """Whether the value at ``keys`` is an object, tested without typing
        the whole object."""
        test = F.try_variant_get(self.doc, J.key_path(*keys), "struct<>").isNotNull()
        if not self._layered:
            return test
        if keys not in self.objects:
            self.objects[keys] = f"_o{len(self.objects)}"
        return F.col(self.objects[keys])

    @classmethod
    def layered(cls) -> "DocValues":
        values = cls(F.col("doc"))
        values._layered = True
        return values

    def _with_objects(self, df: DataFrame) -> tuple[DataFrame, dict[tuple[str, ...], Column]]:
        """Add a struct column for each object on the way to a needed value.

        It holds the members needed, as VARIANT, and is NULL where the document
        has no object.  Objects within objects are read from their parent's struct.
        """
        members: dict[tuple[str, ...], set[str]] = {keys: set() for keys in self.objects}
        for keys in [*self.paths, *self.objects]:
            for depth in range(1, len(keys)):
                members.setdefault(keys[:depth], set()).add(keys[depth])
        structs: dict[tuple[str, ...], Column] = {}
        for depth in sorted({len(keys) for keys in members}):
            level = {keys: f"_s{len(structs) + i}" for i, keys in enumerate(k for k in members if len(k) == depth)}
            columns = []
            for keys, name in level.items():
                fields = ", ".join(f"`{member}`: variant" for member in sorted(members[keys]))
                source, path = (F.col("doc"), J.key_path(*keys)) if depth == 1 else (structs[keys[:-1]].getField(keys[-1]), "$")
                columns.append(F.try_variant_get(source, path, f"struct<{fields}>").alias(name))
            df = df.select("*", *columns)
            structs |= {keys: F.col(name) for keys, name in level.items()}
        return df, structs

    def project(self, df: DataFrame, keep: list[str], build) -> DataFrame:
        """Run ``build(self)`` over ``df`` (which holds ``doc``); returns
        ``keep`` plus the built columns.

        ``build`` returns ``(values, checks)``: ``values`` read the document,
        and ``checks`` may refer to values by name with ``F.col``.  Each
        layer is its own projection, so no expression is evaluated twice.
        """
        values, checks = build(self)
        df, structs = self._with_objects(df)
        internal = list(self.paths.values())
        subs = [(structs[k[:-1]].getField(k[-1]) if len(k) > 1 else J.get(F.col("doc"), *k)).alias(n) for k, n in self.paths.items()]
        objects = [structs[k].isNotNull().alias(n) for k, n in self.objects.items()]
        types = [J.type_name(F.col(n)).alias(n + "_t") for n in internal]
        step1 = df.select(*keep, *subs, *objects)
        internal += list(self.objects.values())
        step2 = step1.select(*keep, *internal, *types)
        carried = [*internal, *[n + "_t" for n in self.paths.values()]]
        step3 = step2.select(*keep, *carried, *[c.alias(n) for n, c in values.items()])
        step4 = step3.select(*keep, *values.keys(), *[c.alias(n) for n, c in checks.items()])
        return step4.select(*keep, *[n for n in [*values, *checks] if not n.startswith("_")])


def _int(d: DocValues, *keys: str) -> Column:
    return J.strict_int(d.value(*keys), t=d.type(*keys))


def _bad(d: DocValues, value_name: str, *keys: str) -> Column:
    """The value at ``keys`` is present and not null, but column
    ``value_name`` (its typed read) is NULL."""
    return J.is_present(d.value(*keys), t=d.type(*keys)) & F.col(value_name).isNull()


# ---------------------------------------------------------------------------
# Column builders
# ---------------------------------------------------------------------------

def _unparsed(d: DocValues) -> Column:
    return d.doc.isNull()


Built = tuple[dict[str, Column], dict[str, Column]]


def device_columns(d: DocValues, spec: S.ReportSpec = S.DEFAULT_SPEC) -> Built:
    """The seven device fields, and the check ``device_error``."""
    sec = spec.device_section
    values: dict[str, Column] = {}
    for f in S.DEVICE_FIELDS:
        if f in S.DEVICE_INT_FIELDS:
            values[f] = _int(d, sec, f)
        else:
            values[f] = J.strict_string(d.value(sec, f), t=d.type(sec, f))
    valid = d.is_object(sec) & _all([F.col(f).isNotNull() for f in values])
    checks = {"device_error": (
        F.when(_unparsed(d), F.lit(None).cast("string"))
        .when(valid, S.NO_ERROR)
        .otherwise(S.INVALID_JSON))}
    return values, checks


def device_metric_columns(d: DocValues, spec: S.ReportSpec = S.DEFAULT_SPEC) -> Built:
    """The device counters (prefixed ``dm_``), and ``device_metrics_error``."""
    sec = spec.device_metrics_section
    values: dict[str, Column] = {DM + c: _int(d, sec, c) for c in spec.device_counters}
    invalid = (~d.is_object(sec)
               | _any([_bad(d, DM + c, sec, c) for c in spec.device_counters]))
    empty = ~_any([F.col(n).isNotNull() for n in values])
    checks = {"device_metrics_error": (
        F.when(_unparsed(d), F.lit(None).cast("string"))
        .when(invalid, S.INVALID_JSON)
        .when(empty, S.NO_METRICS)
        .otherwise(S.NO_ERROR))}
    return values, checks


def app_metric_columns(d: DocValues, spec: S.ReportSpec = S.DEFAULT_SPEC) -> Built:
    """The app counters after the speaker-mode override (prefixed ``am_``),
    ``nested_keys``, and ``app_metrics_error``.

    A non-null value in the nested ``SpeakerMode`` object replaces the flat
    ``SpeakerMode_*`` counter of the same mode; a bad flat value still
    rejects the section.
    """
    sec = spec.app_metrics_section
    mode = S.SPEAKER_MODE_KEY
    values: dict[str, Column] = {"_flat_" + c: _int(d, sec, c) for c in spec.app_counters}
    nested = {flat_name: "_nested_" + key for key, flat_name in S.SPEAKER_MODES}
    for key, _ in S.SPEAKER_MODES:
        values["_nested_" + key] = _int(d, sec, mode, key)
    checks: dict[str, Column] = {}
    for c in spec.app_counters:
        flat = F.col("_flat_" + c)
        checks[AM + c] = F.coalesce(F.col(nested[c]), flat) if c in nested else flat
    checks["nested_keys"] = reduce(
        lambda a, b: a + b, [F.when(F.col(n).isNotNull(), 1).otherwise(0) for n in nested.values()]
    ).cast("int")
    invalid = (
        ~d.is_object(sec)
        | _any([_bad(d, "_flat_" + c, sec, c) for c in spec.app_counters])
        | (d.value(sec, mode).isNotNull() & ~F.is_variant_null(d.value(sec, mode)) & ~d.is_object(sec, mode))
        | _any([_bad(d, "_nested_" + key, sec, mode, key) for key, _ in S.SPEAKER_MODES])
    )
    final_empty = ~_any([F.coalesce(*[F.col(n) for n in (["_flat_" + c] + ([nested[c]] if c in nested else []))]).isNotNull()
                         for c in spec.app_counters])
    checks["app_metrics_error"] = (
        F.when(_unparsed(d), F.lit(None).cast("string"))
        .when(invalid, S.INVALID_JSON)
        .when(final_empty, S.NO_METRICS)
        .otherwise(S.NO_ERROR))
    return values, checks


def status_columns(parsed: Column, device_error: Column, metrics_error: Column,
                   app_error: Column) -> dict[str, Column]:
    """``status``, ``error`` and ``ack`` from the per-section codes."""
    first_error = (
        F.when(device_error != S.NO_ERROR, device_error)
        .when(metrics_error != S.NO_ERROR, metrics_error)
        .when(app_error != S.NO_ERROR, app_error)
        .otherwise(S.NO_ERROR)
    )
    error = F.when(~parsed, F.lit(S.INVALID_JSON)).otherwise(first_error)
    status = F.when(error == S.NO_ERROR, 1).otherwise(0).cast("int")
    ack = F.to_json(F.struct(status.alias("Status"), F.lit(S.ACK_COMMAND).alias("cmd")))
    return {"status": status, "error": error, "ack": ack}


def nested_leaf_columns(d: DocValues, section: str, leaves) -> Built:
    """Nested-layout leaves as integers, and ``_leaves_ok``: all are valid."""
    values = {S.leaf_column(p): _int(d, section, *p) for p in leaves}
    return values, {"_leaves_ok": _all([F.col(n).isNotNull() for n in values])}


# ---------------------------------------------------------------------------
# Frames
# ---------------------------------------------------------------------------

def parse_lines(lines: DataFrame) -> DataFrame:
    """Append ``doc``: the line's JSON object as VARIANT, NULL when the line
    is not exactly one well-formed object."""
    return lines.withColumn("doc", J.parse_document(F.col("value")))


def validated(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """All per-line ingest columns, one row per input row (copies included).

    Columns: the input columns, ``batch``, ``parsed``, the seven device
    fields, the device (``dm_``) and app (``am_``) counters, ``nested_keys``,
    the three section codes, ``status``, ``error`` and ``ack``.  Catalyst
    prunes whatever a caller does not select, so narrow callers pay only for
    their columns.
    """
    keep = list(lines.columns)

    def build(d: DocValues) -> Built:
        values: dict[str, Column] = {"batch": batch_of(F.col("arrival_ts"), S.BATCH_SECONDS),
                                     "parsed": F.col("doc").isNotNull()}
        checks: dict[str, Column] = {}
        for part in (device_columns(d, spec), device_metric_columns(d, spec), app_metric_columns(d, spec)):
            values.update(part[0])
            checks.update(part[1])
        return values, checks

    base = DocValues.layered().project(parse_lines(lines), keep + ["doc"], build).drop("doc")
    status = status_columns(F.col("parsed"), F.col("device_error"),
                            F.col("device_metrics_error"), F.col("app_metrics_error"))
    return base.select(*base.columns, *[c.alias(n) for n, c in status.items()])


def per_line(lines: DataFrame, columns: list, keep: Column | None = None,
             spec: S.ReportSpec = S.DEFAULT_SPEC, reads: tuple[str, ...] = ()) -> DataFrame:
    """Project ``columns`` (names or aliased columns) of :func:`validated`,
    keep rows matching ``keep`` (which reads the columns ``reads``), one row
    per ``seq``.  The parse runs once per row."""
    v = validated(lines, spec)
    picked = v.select(*columns)
    names = picked.columns
    extra = [c for c in reads if c not in names]
    df = evaluate_once(v.select(*columns, *extra))
    if keep is not None:
        df = df.where(keep)
    return one_per_seq(df.select(*names))


# ---------------------------------------------------------------------------
# Per-line tables
# ---------------------------------------------------------------------------

def parse_reports(lines: DataFrame) -> DataFrame:
    """``seq, parsed``: whether each line is exactly one well-formed JSON object."""
    df = evaluate_once(parse_lines(lines.select("seq", "value"))
                       .select("seq", F.col("doc").isNotNull().alias("parsed")))
    return one_per_seq(df)


def extract_devices(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines with a valid device section: ``seq, arrival_ts`` and the seven fields."""
    cols = ["seq", "arrival_ts", *extra, *DEVICE_COLUMNS]
    return per_line(lines, cols, F.col("device_error") == S.NO_ERROR, spec,
                    reads=("device_error",))


def extract_device_metrics(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                           extra: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per line with a valid device and a valid device-counter section."""
    cols = ["seq", "arrival_ts", *extra, "macAddress", *device_counter_outputs(spec)]
    keep = (F.col("device_error") == S.NO_ERROR) & (F.col("device_metrics_error") == S.NO_ERROR)
    return per_line(lines, cols, keep, spec,
                    reads=("device_error", "device_metrics_error",))


def extract_app_metrics(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per line with a valid device and a valid app-counter section."""
    cols = ["seq", "arrival_ts", *extra, "macAddress", *app_counter_outputs(spec)]
    keep = (F.col("device_error") == S.NO_ERROR) & (F.col("app_metrics_error") == S.NO_ERROR)
    return per_line(lines, cols, keep, spec,
                    reads=("device_error", "app_metrics_error",))


def flatten_speaker_mode(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Final speaker-mode counters and how many came from the nested object."""
    keep = (F.col("device_error") == S.NO_ERROR) & (F.col("app_metrics_error") == S.NO_ERROR)
    df = per_line(lines, ["seq", *app_counter_outputs(spec)[:3], "nested_keys"], keep, spec,
                    reads=("device_error", "app_metrics_error",))
    return df.select("seq", F.col("SpeakerMode_Stereo").alias("stereo"),
                     F.col("SpeakerMode_Party").alias("party"),
                     F.col("SpeakerMode_Single").alias("single"), "nested_keys")


def route_sections(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Per line, the code of each section and the tables the line goes to."""
    df = per_line(lines, ["seq", "parsed", "device_error", "device_metrics_error",
                          "app_metrics_error"], None, spec)
    to_devices = F.coalesce(F.col("device_error") == S.NO_ERROR, F.lit(False))
    return df.select(
        "seq", "device_error", "device_metrics_error", "app_metrics_error",
        to_devices.alias("to_devices"),
        (to_devices & F.coalesce(F.col("device_metrics_error") == S.NO_ERROR, F.lit(False))).alias("to_device_metrics"),
        (to_devices & F.coalesce(F.col("app_metrics_error") == S.NO_ERROR, F.lit(False))).alias("to_app_metrics"),
        (~F.col("parsed")).alias("to_rejects"),
    )


STATUS_COLUMNS = ["seq", "status", "error", "device_error", "device_metrics_error",
                  "app_metrics_error", "ack"]


def record_status(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """One status row per line: status, first error code, section codes, ack."""
    return per_line(lines, [*extra, *STATUS_COLUMNS], None, spec)


def reject_lines(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Original text and error code of every line with status 0."""
    return per_line(lines, [*extra, "seq", "arrival_ts", "value", "error"],
                    F.col("status") == 0, spec,
                    reads=("status",))


def _nested(lines: DataFrame, section: str, leaves, spec: S.ReportSpec,
            extra: tuple[str, ...]) -> DataFrame:
    shown = ("macAddress", *extra)

    def build(d: DocValues) -> Built:
        dev_values, _ = device_columns(d, spec)
        leaf_values, leaf_checks = nested_leaf_columns(d, section, leaves)
        names = {c: (c if c in shown else "_" + c) for c in dev_values}
        values = {names[c]: v for c, v in dev_values.items()}
        values.update(leaf_values)
        valid = d.is_object(spec.device_section) & _all([F.col(n).isNotNull() for n in names.values()])
        return values, {"keep_row": valid & leaf_checks["_leaves_ok"]}

    df = DocValues.layered().project(parse_lines(lines.select("seq", "value")), ["seq", "doc"], build)
    return one_per_seq(evaluate_once(df.drop("doc")).where("keep_row").drop("keep_row"))


def flatten_nested_device_metrics(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Device counters of the nested layout, where ``EQSettings`` splits into
    ``Indoor`` and ``Outdoor``; every leaf is a required integer.  ``extra``
    device fields of the same line may be carried along."""
    return _nested(lines, spec.device_metrics_section, S.NESTED_DEVICE_LEAVES, spec, extra)


def flatten_nested_app_metrics(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                               extra: tuple[str, ...] = ()) -> DataFrame:
    """App counters of the nested layout: speaker modes, OTA status and five
    two-leaf setting groups; all sixteen leaves are required integers."""
    return _nested(lines, spec.app_metrics_section, S.NESTED_APP_LEAVES, spec, extra)
