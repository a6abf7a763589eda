"""SimHash fingerprints of documents and a search for all within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two counters of 32 bits share a number, so 32 sums count the votes for all 64 bits.
_HALF = 32


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """A 64-bit SimHash for each value of ``keys``, as ``bits`` (a long).

    The terms of a text are its pairs of neighbouring words, lower-cased, each as
    heavy as it is frequent. The hash of a term votes for or against every bit, and
    a bit is set when more than half of the weight votes for it. Votes of one text are summed
    before the shuffle. A text without words has no votes and gets 0.
    """
    words = F.split(F.lower(F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")))), r"[\x20\x09-\x0D]+")
    terms = F.explode(F.arrays_zip(F.slice(words, 1, F.size(words) - 1).alias("a"), F.slice(words, 2, F.size(words) - 1).alias("b")))
    hashed = docs.select(*keys, terms.alias("t")).select(*keys, F.when(F.col("t.b") != "", F.xxhash64("t.a", "t.b")).alias("h"))
    votes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(1 | 1 << _HALF))).alias(f"v{k}") for k in range(_HALF)]
    counted = hashed.groupBy(*keys).agg(F.count("h").alias("n"), *votes)
    bits = F.lit(0).cast("long")
    for b in range(BITS):
        count = F.shiftrightunsigned(f"v{b % _HALF}", _HALF * (b // _HALF)).bitwiseAND(F.lit((1 << _HALF) - 1))
        bits = bits.bitwiseOR(F.when(2 * count > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, bits.alias("bits"))


def likeness(a: str, b: str) -> Column:
    """1 for equal fingerprints, 0 for opposite ones."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / float(BITS)


def as_hex(bits: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs (query, match) of fingerprints that differ in ``radius`` bits at most.

    Both inputs have a column ``bits``, each value of which is looked up once,
    however many documents share it. The 64 bits are cut into ``blocks``; in two
    numbers that differ in ``radius`` bits, at least blocks - radius blocks are equal. One
    table for each choice of so many blocks has these as its key, so nothing within
    the radius is missed. A pair is given by the first table in which it meets.
    """
    cuts = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = [sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.explode(F.array(*[F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)]))
    side = lambda df, name: df.select("bits").where("bits is not null").distinct().select(F.col("bits").alias(name), tables.alias("t")).select(name, "t.*")
    differ = F.col("query").bitwiseXOR(F.col("match"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, k) for k, m in enumerate(masks)])
    a, b = side(queries, "query").alias("a"), side(index, "match").alias("b")
    return a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key"))
                  & (F.bit_count(differ) <= radius) & (first == F.col("a.table"))).select("query", "match")


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each row of ``queries`` (doc_id, bits) how many others in ``prints`` (bits, one for each document) are near, and their fingerprints.

    ``queries`` are documents of ``prints``. Fingerprints are listed once each, so a large
    group of copies doesn't grow with its square.
    """
    counts = prints.groupBy(F.col("bits").alias("match")).agg(F.count("*").alias("n"))
    # A document finds itself; its own fingerprint is listed only if others have it too.
    near = within_radius(queries, prints, radius).join(counts, "match").groupBy("query").agg(
        (F.sum("n") - 1).alias("n_near"),
        F.sort_array(F.collect_list(F.when((F.col("query") != F.col("match")) | (F.col("n") > 1), as_hex("match")))).alias("near_fingerprints"))
    return queries.join(near, F.col("bits") == F.col("query")).select("doc_id", "n_near", "near_fingerprints")
