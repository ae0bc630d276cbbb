"""One query per corpus operator, over the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import (divergence, html_text, merkle, mixing, packing, repeats, simhash, token_files,
                          toxicity, vectors, windows)
from telemark.llm.tokens import vocabulary_path
from telemark.sources.tables import read_table
from telemark.workspace import run_folder


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every token piece of the corpus in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words a weighted mix of all sources takes from every document."""
    return (mixing.mix(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, of an edit of it, and how alike they are."""
    return merkle.compare_with_next(read_table(spark, folder, "documents"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files, and return what reading them back gives."""
    path = run_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, vocabulary_path())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages"))


def held_out() -> Column:
    """Documents whose labels are kept for evaluation: one in five, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.Model | None:
    """A toxicity model from the labels of ``docs`` that are not held out."""
    return toxicity.train(docs, read_table(docs.sparkSession, folder, "labels").where(~held_out()))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the labels of one in five held out."""
    docs = read_table(spark, folder, "documents")
    abuse = toxicity.scorer(toxicity_model(docs, folder))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), abuse("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of earlier ones, and a digest of the rest."""
    result = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return result.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in the words they use, and by which words."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def pack_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of the corpus in windows of 1024 tokens, packed in one pass."""
    return windows.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
