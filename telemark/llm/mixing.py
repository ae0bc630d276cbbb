"""Mix sources to target weights by words, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.frames import stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
_GROUP = 4000


def word_count(column: str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    squeezed = F.trim(F.regexp_replace(F.col(column), r"[\x20\x09-\x0D]+", " "))
    spaces = F.length(squeezed) - F.length(F.translate(squeezed, " ", ""))
    return F.coalesce(F.when(squeezed == "", 0).otherwise(spaces + 1), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from a table of ``source, source_size``.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    the total of all sizes.  No target exceeds ``epochs`` times its source;
    what is cut off goes to the others by weight.  That settles at one level
    per unit of weight: sources are met in the order in which a rising level
    would fill them, and the level is what the unfilled ones share.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")).cast("double")
    most = F.col("source_size") * float(epochs)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    shared = (sizes.withColumn("weight", weight).withColumn("most", most)
              .withColumn("filled", F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("filled")) / F.col("open"))
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)))
    return shared.select("source", "source_size",
                         F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, source, size,
    source_size, target, taken``.

    Documents of a source stand in the order of a seeded hash.  The mix takes
    whole epochs while the target lasts, then the start of that order up to
    the exact rest, the last document in part.  A source's running total is
    the sum of whole hash ranges before a document's own range plus a running
    sum inside it, so no source is ever one task.  Reruns agree.  NULL and
    empty texts have size 0 and take nothing; repeated rows each count.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), key.alias("key")), "sizes")
    ranges = max(1, sized.count() // _GROUP)
    ranged = sized.withColumn("range", F.pmod(F.shiftright("key", 20), F.lit(ranges)))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("range").alias("in_range"), "range_start", "source_size", "target"))
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.withColumn("upto", F.sum("size").over(within) - F.col("size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size"))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("range_start") - F.col("upto")))
    return (running.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
            .withColumn("whole", whole).withColumn("rest", rest)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + extra).cast("long").alias("taken")))


def take_words(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each text as often as :func:`mix` takes it.

    Whole epochs repeat the row.  The one document of a source that is taken in
    part gives its first words, with single spaces between them.  Rows that share
    doc_id, source and size can't be told apart and take equal parts.
    """
    shares = (mix(docs, **options).groupBy("doc_id", "source", "size")
              .agg(F.expr("sum(taken) DIV count(*)").alias("taken")))
    sized = docs.withColumn("_size", word_count("text")).alias("docs")
    same = (F.col("docs.doc_id").eqNullSafe(F.col("shares.doc_id")) & F.col("docs.source").eqNullSafe(F.col("shares.source"))
            & (F.col("docs._size") == F.col("shares.size")))
    taken, size = F.col("shares.taken"), F.col("docs._size")
    copies = F.when(taken > 0, F.ceil(taken / size)).otherwise(0).cast("int")
    begun = F.split(F.trim(F.regexp_replace("docs.text", r"[\x20\x09-\x0D]+", " ")), " ")
    left = (taken - F.col("_copy") * size).cast("int")
    text = F.when(left >= size, F.col("docs.text")).otherwise(F.array_join(F.slice(begun, 1, F.greatest(left, F.lit(0))), " "))
    return (sized.join(shares.alias("shares"), same).where(taken > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
            .select(*[text.alias("text") if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns]))
