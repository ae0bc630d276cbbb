"""Checks on the delivered lines and the keys and values reports carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions import json as J
from telemark.functions.time import batch_of
from telemark.operators import reports as R
from telemark.operators.frames import evaluate_once, one_per_seq
from telemark.operators.ordered import with_prefix_max


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Delivery numbers that occur in more than one row, with their copy count.

    Rows sharing ``seq`` are whole copies, so grouping on the three columns
    equals grouping on ``seq``.
    """
    return (lines.groupBy("seq", "receiver", "arrival_ts").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1).select("seq", "copies", "receiver", "arrival_ts"))


def late_lines(lines: DataFrame, bucket_rows: int = 1 << 20) -> DataFrame:
    """Lines that arrived before a line with a smaller delivery number."""
    one = one_per_seq(lines.select("seq", "arrival_ts", "receiver"))
    ahead = with_prefix_max(one, "seq", "arrival_ts", "ahead", bucket_rows=bucket_rows)
    return (ahead.where(F.col("arrival_ts") < F.col("ahead"))
            .select("seq", "arrival_ts", "receiver",
                    (F.unix_micros("ahead") - F.unix_micros("arrival_ts")).alias("late_by_us")))


def canonical_json(doc: Column) -> Column:
    """JSON text that is equal for structurally equal documents.

    A variant stores object keys sorted and strings decoded, so writing it
    back ignores key order, white space and escapes, and keeps array order.
    """
    return F.to_json(doc)


def group_equal_documents(docs: DataFrame, id_col: str, doc_col: Column) -> DataFrame:
    """Group rows whose documents are structurally equal.

    Rows are grouped on the SHA-256 digest of the canonical text, so the
    shuffle moves 32 bytes per document instead of the document.  Rows whose
    document did not parse are left out.  Returns ``digest, first_id,
    copies, ids``.
    """
    digests = evaluate_once(docs.select(F.col(id_col).alias("id"),
                                        F.sha2(canonical_json(doc_col), 256).alias("digest")))
    keyed = digests.where(F.col("digest").isNotNull()).distinct()
    return keyed.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"))


def dedup_reports(lines: DataFrame) -> DataFrame:
    """Groups of equal reports received under two or more delivery numbers."""
    parsed = R.parse_lines(lines.select("seq", "value"))
    groups = group_equal_documents(parsed, "seq", F.col("doc"))
    return (groups.where(F.col("copies") >= 2)
            .select(F.col("first_id").alias("first_seq"), "copies", F.col("ids").alias("seqs")))


def _escape_token(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def key_paths(lines: DataFrame) -> DataFrame:
    """``seq, path, kind, parent, key`` for every key at depth one and two of
    each parsed line; depth two only under object values.  ``parent`` is the
    top-level key for depth two and NULL for depth one.

    One pass: each top-level member yields its own row plus one row per
    member of its value when that value is an object.  A line that does not
    parse has no members and yields nothing.
    """
    parsed = R.parse_lines(lines.select("seq", "value"))
    top = parsed.select("seq", F.explode(_members(F.col("doc"))).alias("k", "v"))
    k, v = F.col("k"), F.col("v")
    own = F.struct(F.concat(F.lit("/"), _escape_token(k)).alias("path"), J.kind(v).alias("kind"),
                   F.lit(None).cast("string").alias("parent"), k.alias("key"))
    children = F.transform(F.map_entries(_members(v)), lambda e: F.struct(
        F.concat(F.lit("/"), _escape_token(k), F.lit("/"), _escape_token(e["key"])).alias("path"),
        J.kind(e["value"]).alias("kind"), k.alias("parent"), e["key"].alias("key")))
    rows = F.concat(F.array(own), F.coalesce(children, F.array().cast(
        "array<struct<path:string,kind:string,parent:string,key:string>>")))
    return top.select("seq", F.inline(rows))


def report_key_profile(lines: DataFrame) -> DataFrame:
    """Presence, JSON nulls and value kinds of every key path of depth one and two."""
    rows = key_paths(lines).select("seq", "path", "kind").distinct()
    return rows.groupBy("path").agg(
        F.count("*").alias("present"),
        F.count(F.when(F.col("kind") == "null", 1)).alias("nulls"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"))


def unknown_report_keys(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Keys reports carry that the report spec does not know, with line counts."""
    known = spec.known_keys()
    top_known = F.col("key").isin(*known[""])
    section_known = F.lit(False)
    for section, keys in known.items():
        if section:
            section_known = section_known | ((F.col("parent") == section) & F.col("key").isin(*keys))
    is_section = F.col("parent").isin(*spec.sections)
    unknown = (F.col("parent").isNull() & ~top_known) | (is_section & ~section_known)
    rows = key_paths(lines).where(unknown).select("seq", "path").distinct()
    return rows.groupBy("path").agg(F.count("*").alias("lines"))


def mistyped_counter_values(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Per counter: present values, values rejected, values accepted after conversion.

    Each counter value is extracted and typed once (see
    :class:`~telemark.operators.reports.DocValues`); a line whose section is
    not an object, or which does not parse, has no present values.
    """
    entries = []
    for section, counters in ((spec.device_metrics_section, spec.device_counters),
                              (spec.app_metrics_section, spec.app_counters)):
        entries += [(section, c, (section, c)) for c in counters]
    entries += [(spec.app_metrics_section, f"{S.SPEAKER_MODE_KEY}/{key}",
                 (spec.app_metrics_section, S.SPEAKER_MODE_KEY, key)) for key, _ in S.SPEAKER_MODES]

    def build(d: R.DocValues):
        values = {f"_int{i}": J.strict_int(d.value(*keys), t=d.type(*keys))
                  for i, (_, _, keys) in enumerate(entries)}
        checks = {}
        for i, (section, counter, keys) in enumerate(entries):
            present = J.is_present(d.value(*keys), t=d.type(*keys))
            value = F.col(f"_int{i}")
            checks[f"entry{i}"] = F.struct(
                F.lit(section).alias("section"), F.lit(counter).alias("counter"), present.alias("present"),
                (present & value.isNull()).alias("invalid"),
                J.int_is_converted(d.value(*keys), t=d.type(*keys), value=value).alias("converted"))
        return values, checks

    parsed = R.parse_lines(lines.select("seq", "value"))
    per_line = R.DocValues.layered().project(parsed, ["seq", "doc"], build)
    rows = (per_line.select("seq", F.inline(F.array(*[F.col(f"entry{i}") for i in range(len(entries))])))
            .where("present").select("seq", "section", "counter", "invalid", "converted").distinct())
    return rows.groupBy("section", "counter").agg(
        F.count("*").alias("present"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid"),
        F.count(F.when(F.col("converted"), 1)).alias("converted"))


def delivery_gaps(lines: DataFrame, threshold: int = S.BATCH_SECONDS) -> DataFrame:
    """Stretches of more than ``threshold`` seconds in which a receiver delivered nothing.

    Arrivals within one interval of ``threshold`` seconds have no gap between
    them, so each interval is first reduced to its earliest and latest arrival.
    What is left to order grows with time, not with the number of lines.
    """
    spans = (lines.groupBy("receiver", batch_of(F.col("arrival_ts"), threshold).alias("interval"))
             .agg(F.min("arrival_ts").alias("gap_end"), F.max("arrival_ts").alias("latest")))
    before = F.lag("latest").over(Window.partitionBy("receiver").orderBy("interval"))
    gaps = (spans.withColumn("gap_start", before)
            .withColumn("gap_us", F.unix_micros("gap_end") - F.unix_micros("gap_start")))
    return (gaps.where(F.col("gap_us") > threshold * 1_000_000)
            .select("receiver", "gap_start", "gap_end", "gap_us"))
