"""Apply a table of edits to a table of JSON documents.

Edits are grouped per document, ordered by edit id, and folded over the
document's top-level members with Spark's ``aggregate``: the fold state is
a ``map<string, variant>``, so every step is a built-in map or array
function evaluated in the JVM.  Only one document and its own edits meet in
a task; a document's edits must be applied in order anyway.

Operations (``key`` is a JSON Pointer: a top-level name, optionally followed
by an array index):

* ``set`` stores the value's JSON; a NULL value removes the target;
* ``set_if_not_null`` does nothing for a NULL value;
* ``set_once`` rejects the document when the target exists (even as JSON null);
* ``remove`` deletes the target if present; removing an index shifts later elements;
* ``keep_only`` drops every top-level key not named by the document's
  ``keep_only`` edits.

Setting an index at or past an array's end pads with JSON nulls.  A
document is rejected when it does not parse, an edit value is not valid
JSON, or an index targets something that is not an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions import json as J

MEMBERS = "map<string,variant>"


def _unescape(token: Column) -> Column:
    return F.replace(F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~"))


def prepared_edits(edits: DataFrame) -> DataFrame:
    """Edits with the pointer split into ``name`` and optional ``idx``;
    ``bad`` marks a value that is text but not JSON."""
    parts = F.split(F.substring(F.col("key"), 2, 1 << 30), "/")
    idx_token = F.try_element_at(parts, F.lit(2))
    parsed = J.parse_value(F.col("value"))
    return edits.select(
        "profile_id", "edit_id", "op",
        _unescape(F.element_at(parts, 1)).alias("name"),
        idx_token.isNotNull().alias("has_idx"),
        F.when(idx_token.rlike("^[0-9]+$"), idx_token.try_cast("int")).alias("idx"),
        F.col("value"),
        (F.col("value").isNotNull() & parsed.isNull()).alias("bad"),
    )


def _put(m: Column, name: Column, v: Column) -> Column:
    return F.map_concat(F.map_filter(m, lambda k, _: k != name), F.create_map(name, v))


def _drop(m: Column, name: Column) -> Column:
    return F.map_filter(m, lambda k, _: k != name)


def _step(keep: Column):
    json_null = F.parse_json(F.lit("null"))

    def step(acc: Column, e: Column) -> Column:
        m, op, name, idx = acc["m"], e["op"], e["name"], e["idx"]
        v = F.try_parse_json(e["value"])
        has_idx = e["has_idx"]
        cur = F.try_element_at(m, name)
        is_array = F.coalesce(J.kind(cur) == "array", F.lit(False))
        arr = F.try_variant_get(cur, "$", "array<variant>")
        size = F.coalesce(F.size(arr), F.lit(0))
        exists = F.when(has_idx, is_array & (idx < size)).otherwise(F.map_contains_key(m, name))
        removes = (op == "remove") | ((op == "set") & v.isNull())
        puts = op.isin("set", "set_if_not_null", "set_once") & v.isNotNull()

        set_at = F.when(idx < size, F.transform(arr, lambda x, i: F.when(i == idx, v).otherwise(x))).otherwise(
            F.concat(arr, F.array_repeat(json_null, idx - size), F.array(v)))
        remove_at = F.filter(arr, lambda x, i: i != idx)

        error = (
            F.when(acc["err"].isNotNull(), acc["err"])
            .when(e["bad"], F.lit("edit value is not valid JSON"))
            .when(has_idx & idx.isNull(), F.lit("array index is not a number"))
            .when((op == "set_once") & exists, F.lit("set_once target already exists"))
            .when(has_idx & puts & ~is_array, F.lit("array index targets a non-array"))
            .when(has_idx & removes & cur.isNotNull() & ~is_array, F.lit("array index targets a non-array"))
        )
        new_m = (
            F.when(op == "keep_only", F.map_filter(m, lambda k, _: F.array_contains(keep, k)))
            .when(puts & ~has_idx, _put(m, name, v))
            .when(puts & has_idx, _put(m, name, F.to_variant_object(set_at)))
            .when(removes & ~has_idx, _drop(m, name))
            .when(removes & has_idx & is_array & (idx < size), _put(m, name, F.to_variant_object(remove_at)))
            .otherwise(m)
        )
        return F.struct(F.when(error.isNull(), new_m).otherwise(m).alias("m"), error.alias("err"),
                        (acc["n"] + 1).alias("n"))

    return step


def patch(docs: DataFrame, id_col: str, text_col: str, edits: DataFrame) -> DataFrame:
    """``id, doc, edits, reason``: the patched document (JSON text), how many
    edits were applied, and why it was rejected (NULL when accepted)."""
    prepared = prepared_edits(edits)
    per_doc = prepared.groupBy(F.col("profile_id").alias(id_col)).agg(
        F.array_sort(F.collect_list(F.struct("edit_id", "op", "name", "has_idx", "idx", "value", "bad"))).alias("steps"),
        F.collect_set(F.when(F.col("op") == "keep_only", F.col("name"))).alias("keep"))
    parsed = docs.select(id_col, F.col(text_col).alias("_text"), J.parse_document(F.col(text_col)).alias("_doc"))
    joined = parsed.join(per_doc, id_col, "left")
    start = F.struct(F.try_variant_get(F.col("_doc"), "$", MEMBERS).alias("m"),
                     F.lit(None).cast("string").alias("err"), F.lit(0).alias("n"))
    folded = F.aggregate(F.coalesce(F.col("steps"), F.array()), start, _step(F.col("keep")))
    out = joined.select(id_col, "_text", F.col("_doc").isNull().alias("unparsed"),
                        F.col("steps").isNull().alias("unedited"), folded.alias("f"))
    return out.select(
        id_col,
        F.when(F.col("unedited"), F.col("_text")).otherwise(F.to_json(F.col("f.m"))).alias("doc"),
        F.col("f.n").cast("bigint").alias("edits"),
        F.when(F.col("unparsed"), F.lit("document is not one JSON object")).otherwise(F.col("f.err")).alias("reason"),
    )


def patch_documents(docs: DataFrame, id_col: str, text_col: str, edits: DataFrame) -> DataFrame:
    """Accepted documents after their edits: ``id, doc, edits``."""
    return patch(docs, id_col, text_col, edits).where(F.col("reason").isNull()).drop("reason")
