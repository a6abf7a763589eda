"""Prepare a corpus for training: filter, deduplicate, mix and encode documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes the
result of each as Parquet and hands the table to the next. All but the last return
the columns of ``documents``. ``sf_dir`` is the folder of input tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.exact_dedup import exact_duplicates, text_digest
from panelkit.llm.jobs import documents, labelled_documents, piece_model
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_dedup import near_duplicates
from panelkit.llm.pieces import encode
from panelkit.llm.scratch import Scratch
from panelkit.llm.toxicity import drop_toxic_documents, fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; those without text stay."""
    return drop_toxic_documents(docs, fit_toxicity(labelled_documents(spark, docs, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest doc_id; of rows that repeat it, one.

    Which rows stay is settled on ids and digests alone, and texts move once. Only where
    an id repeats with its text do rows have to be compared again.
    """
    found = Scratch(spark, "copies").keep(exact_duplicates(docs).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"), "kept"))
    marked = docs.withColumn("_row_digest", text_digest())
    stay = marked.join(found.where("kept"), marked["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_row_digest") == F.col("_digest")), "left_semi")
    if not found.groupBy("_id", "_digest").count().where("count > 1").isEmpty():
        stay = stay.dropDuplicates(["doc_id", "_row_digest"])
    return stay.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    gone = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled towards flatter shares of source, language and topic."""
    return mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return encode(docs.select("doc_id", "text"), piece_model()).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each starts from the stored result of the one before."""
    scratch, docs = Scratch(spark, "corpus"), documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
