"""Turn raw documents into packed training sequences.

Abusive texts and near-duplicates go, passages that earlier documents hold are
cut out, the sources are mixed to their weights, and the result is tokenized
and packed.  Each stage takes ``(spark, docs, folder)``, where ``docs`` has the
columns of the documents table, and returns the documents it keeps; the last
one returns token pieces with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import mixing, packing, repeats, simhash, toxicity
from telemark.llm.frames import stored
from telemark.llm.queries import toxicity_model
from telemark.llm.tokens import vocabulary_path
from telemark.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _batch_rows(spark: SparkSession, rows: int) -> None:
    """How many rows Python gets at a time: few where they are whole texts, so that long ones don't fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely to be abuse, by a model of the folder's labels."""
    _batch_rows(spark, 1000)
    abuse = toxicity.scorer(toxicity_model(docs, folder))
    return docs.where(abuse("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every SimHash group."""
    _batch_rows(spark, 1000)
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that a document before them holds."""
    _batch_rows(spark, 10_000)
    # Other columns travel in one struct, so that none clashes with those of the result.
    others = F.struct(F.lit(0).alias("_none"), *[name for name in docs.columns if name not in ("doc_id", "text")])
    left = repeats.remove_repeats(docs.select("doc_id", "text", others.alias("_others")), ("doc_id", "_others"))
    return _counted(left.select("doc_id", repeats.whole_characters("kept").alias("text"), "_others.*").select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return _counted(mixing.take_words(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids, sequence and offset."""
    _batch_rows(spark, 1000)
    return packing.pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; every stage reads what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
