"""Exact duplicates, with very frequent texts settled before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch


def text_digest(text: str = "text"):
    """SHA-256, in hex, of a text whose runs of white space count as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame, tracked: int = 4096) -> DataFrame:
    """Groups of equal texts, white space aside.

    Returns for every row of ``docs`` (which needs ``doc_id`` and ``text``): doc_id,
    keep_id (the smallest doc_id with this text), group_size, kept and text_sha256.

    A Misra-Gries summary (Spark's frequent-items sketch) with ``tracked`` counters
    names every digest that may make up more than a small, fixed share of the rows.
    Those few are counted exactly and broadcast, so their rows are settled where
    they are read. What is left has only small groups and is shuffled by digest.

    Null and empty texts are equal. Of rows that repeat a doc_id and its text one is
    kept. A null doc_id comes after all others. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    digests = scratch.keep(docs.select(F.col("doc_id").cast("long"), text_digest().alias("text_sha256"))
                           .withColumn("row", F.monotonically_increasing_id()))
    found = digests.agg(F.expr(f"approx_top_k(text_sha256, {tracked}, {tracked})").alias("top")).first().top or []
    frequent = digests.sparkSession.createDataFrame([(x.item,) for x in found if x["count"] > 1], "text_sha256 string")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    winners = digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
    winners = F.broadcast(scratch.keep(winners))  # a row for each counter at most
    settled = digests.join(winners, "text_sha256")
    rest = digests.join(winners, "text_sha256", "left_anti")
    groups = rest.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
    return settled.unionByName(rest.join(groups, "text_sha256")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
