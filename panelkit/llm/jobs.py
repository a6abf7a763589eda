"""The operators applied to a folder of input tables: each job takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.exact_dedup import exact_duplicates
from panelkit.llm.language import fit_language, identify_language
from panelkit.llm.lines import repeated_lines
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_dedup import near_duplicates
from panelkit.llm.passages import remove_repeated_passages
from panelkit.llm.periodic import collapse_repeats
from panelkit.llm.pieces import encode
from panelkit.llm.scratch import Scratch
from panelkit.llm.secret_scan import scan_secrets
from panelkit.llm.toxicity import fit_toxicity, score_toxicity
from panelkit.llm.whitening import whiten
from panelkit.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def held_out() -> Column:
    """A quarter of the documents, by their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(documents(spark, tables_dir))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, white space aside."""
    return exact_duplicates(documents(spark, tables_dir))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled towards flatter shares of source, language and topic."""
    return mix_sources(documents(spark, tables_dir))


def labelled_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, most: int = 100_000) -> DataFrame:
    """Texts with the toxicity label of their doc_id, without the held-out documents.

    Of the labels about ``most`` at most are used, chosen by a hash of doc_id. So few are
    broadcast, and the texts that have them are stored once for all passes over them.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic").where("toxic is not null").where(~held_out())
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["doc_id"])
    return Scratch(spark, "labelled").keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be toxic, learnt from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir)
    rated = score_toxicity(docs, fit_toxicity(labelled_documents(spark, docs, tables_dir)))
    return rated.select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from those that are not held out."""
    docs = documents(spark, tables_dir)
    found = identify_language(docs, fit_language(docs.where(~held_out()).select("text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in the documents."""
    return scan_secrets(documents(spark, tables_dir))


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat or nearly repeat a line of another document."""
    return repeated_lines(documents(spark, tables_dir))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For each document its longest phrase repeated over and over (the first, if several are), and digests of all of them and of the text without them."""
    found = collapse_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurred word for word in passages before, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading principal components of each embedding, whitened."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizer files, TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the document's text."""
    return encode(documents(spark, tables_dir).select("doc_id", "text"), piece_model(), proof="lossless").select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")
