"""Near duplicates: MinHash sketches find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.scratch import Scratch
from panelkit.llm.words import blocks, mix, shingles

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>"
#: Parity bits kept of a set, in words of 64.
PARITY_WORDS = 8
SETS = "doc_id long, set_a long, set_b long, shingles array<long>"


def _borrowing(bins: int) -> np.ndarray:
    """For each bin an own random order of all bins, in which it looks for a value when it is empty."""
    rng = np.random.default_rng(20170815)
    return np.array([rng.permutation(bins) for _ in range(bins)])


def sketch(own: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a sorted set of hashes.

    The range of hashes is cut into equal bins and each bin keeps its smallest
    hash. An empty bin takes the value of the first filled bin in its own random
    order (optimal densification), so two sets agree in any bin with a chance equal
    to their similarity, also when they have fewer hashes than there are bins.
    """
    bins = len(order)
    at = ((own >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.concatenate(([True], at[1:] != at[:-1]))
    filled, values = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    filled[at[first]] = True
    values[at[first]] = own[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        looked = order[empty]
        values[empty] = values[looked[np.arange(len(empty)), filled[looked].argmax(axis=1)]]
    return values


def _digest(own: np.ndarray) -> tuple[np.int64, np.int64]:
    """128 bits that equal sets share."""
    return own.sum(dtype=np.uint64).astype(np.int64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)


def _parities(own: np.ndarray) -> np.ndarray:
    """Whether each of equal ranges of hashes holds an odd number of ``own``.

    A hash changes one bit, so two sets differ in at least as many hashes as bits.
    """
    counts = np.bincount((own >> np.uint64(32)).astype(np.int64) * (64 * PARITY_WORDS) >> 32, minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketches(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _borrowing(bands * rows)
        weights = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for batch in batches:
            counts, digests, keys, odd = [], [], [], []
            for block in blocks(batch["text"]):
                for own in shingles(block, size):
                    counts.append(len(own))
                    digests.append(_digest(own))
                    odd.append(_parities(own))
                    keys.append(mix((sketch(own, order).reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts, pa.int64()), pa.array([a for a, _ in digests], pa.int64()),
                pa.array([b for _, b in digests], pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                pa.array(odd, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                own = list(shingles(block, size))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first, len(own)), *(pa.array(x, pa.int64()) for x in zip(*map(_digest, own), strict=True)),
                    pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))], ["doc_id", "set_a", "set_b", "shingles"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """Groups of documents whose word shingles largely agree.

    Two documents are linked when their sets of distinct ``size``-word shingles have
    100 * intersection >= ``percent`` * union. Returns for every row of ``docs``
    (which needs ``doc_id`` and ``text``): doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, itself included) and kept (it is that one).

    1. Each text is reduced to one-permutation MinHash values in ``bands`` bands of
       ``rows``; a pair at 85 % misses all 20 bands about once in 100,000 pairs,
       one at 80 % about four times in 10,000.
    2. Documents with equal sets are one from here on, however many they are.
    3. Documents that agree in a band share a bucket. A bucket doesn't give all its
       pairs but a star: its centre, the member that shares most buckets with
       others and so the likely original, is paired with the rest. Pairs are
       confirmed on the full sets. Only in buckets that still hold members of
       different components are these compared across the components; parity bits
       of the sets rule out most pairs that don't reach ``percent``, and no others.

    Documents without words, or with null text, have no shingles and are kept. Rows
    with the same doc_id and text count as one document; a null doc_id is linked
    with nothing. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = scratch.keep(texts.mapInArrow(_sketches(size, bands, rows), SKETCH))
    same = ["set_a", "set_b", "n_shingles"]
    sets = scratch.keep(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(
        F.min(F.struct("doc_id", "bands", "odd")).alias("m")).select(*same, "m.*"))
    buckets = sets.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = scratch.keep(buckets.join(shared, ["band", "key"]))
    peers = shared.groupBy("doc_id").agg(F.sum("members").alias("peers"))
    shared = scratch.keep(shared.join(peers, "doc_id").select("band", "key", F.struct("peers", "doc_id", "n_shingles").alias("member")))
    wanted = sets.join(peers, "doc_id").select("doc_id", "set_a", "set_b")
    full = scratch.keep(texts.join(wanted.select("doc_id"), "doc_id", "left_semi").mapInArrow(_sets(size), SETS)
                        .join(wanted, ["doc_id", "set_a", "set_b"], "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "shingles"))
    roots = _link(shared, full, sets.select("doc_id", "bands", "odd"), percent, scratch)
    groups = sets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("root", "doc_id").alias("component_id"))
    return sketches.drop("bands", "odd").join(groups, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _link(shared: DataFrame, full: DataFrame, bits: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Components (node, root) of the confirmed links within buckets (band, key, member)."""

    def alike(a: str, b: str) -> str:
        return f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)"

    def confirmed(pairs: DataFrame) -> DataFrame:
        return scratch.keep(pairs.join(full.toDF("b", "s_b"), "b").join(full.toDF("a", "s_a"), "a")
                            .withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
                            .where(f"100 * common >= {percent} * (size(s_a) + size(s_b) - common)").select("a", "b"))

    centres = shared.groupBy("band", "key").agg(F.max("member").alias("centre"))
    stars = shared.join(centres, ["band", "key"]).where("member < centre and " + alike("member", "centre"))
    links = confirmed(stars.select(F.col("centre.doc_id").alias("a"), F.col("member.doc_id").alias("b")).distinct())
    roots = components(links, scratch)
    placed = shared.withColumn("node", F.col("member.doc_id")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("member").alias("centre")).where("low < high")
    rest = scratch.keep(placed.join(mixed, ["band", "key"]).where("member != centre").select(
        "band", "key", "root", "member.doc_id", "member.n_shingles").join(bits, "doc_id"))
    differ = " + ".join(f"bit_count(x.odd[{k}] ^ y.odd[{k}])" for k in range(PARITY_WORDS))
    # A pair counts in the first band in which it agrees.
    pairs = rest.alias("x").join(rest.alias("y"), F.expr(
        f"""x.band = y.band and x.key = y.key and x.root < y.root and {alike("x", "y")}
        and {100 + percent} * ({differ}) <= {100 - percent} * (x.n_shingles + y.n_shingles)
        and array_position(zip_with(x.bands, y.bands, (p, q) -> p = q), true) = x.band + 1""")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    more = confirmed(scratch.keep(pairs))
    return roots if more.isEmpty() else components(roots.toDF("a", "b").unionByName(more), scratch)
