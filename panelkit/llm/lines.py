"""Lines that repeat across documents, word for word or nearly so."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.scratch import Scratch
from panelkit.llm.words import Block, blocks, mix

LINES = "doc_id long, line int, digest long, n_words int, n_chars int, bits long, more_bits long, runs array<long>"
#: Runs of words kept of a line, and the most words a line has whose runs of two count too.
RUNS, SHORT = 16, 6


def _simhash(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The majority of each bit over the words of each line; lines start at ``first``.

    A 64-bit sum holds several counters, each wide enough for the longest line.
    """
    size = np.diff(np.append(first, len(words))).astype(np.uint64)
    width = next(w for w in (8, 16, 32) if size.max() < 1 << w)
    ones = np.uint64(sum(1 << k for k in range(0, 64, width)))
    bits = np.zeros(len(first), np.uint64)
    for low in range(width):
        votes = np.add.reduceat((words >> np.uint64(low)) & ones, first)
        for k in range(0, 64, width):
            count = (votes >> np.uint64(k)) & np.uint64((1 << width) - 1)
            bits |= (2 * count > size).astype(np.uint64) << np.uint64(k + low)
    return bits.view(np.int64)


def _runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of three neighbouring words of each line, as values and list offsets.

    The start and the end of a line count as words. Lines of ``SHORT`` words at most
    also have their runs of two. The ``RUNS`` smallest hashes are kept, so two lines
    keep a common run unless most of their runs differ.
    """
    size = np.diff(np.append(first, len(words)))
    line = np.repeat(np.arange(len(first)), size)
    padded = np.full(len(words) + 2 * len(first), 1, np.uint64)
    padded[np.arange(len(words)) + 2 * line + 1] = words
    padded[first + size + 2 * np.arange(len(first)) + 1] = 2
    at = np.arange(len(words)) + 2 * line
    pairs = padded[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    short = np.repeat(size <= SHORT, size + 2)[:-1] & (padded[:-1] != 2)
    owner = np.concatenate((line, np.repeat(np.arange(len(first)), size + 2)[:-1][short])).astype(np.uint64)
    hashes = mix(np.concatenate((pairs[at] + padded[at + 2] * np.uint64(0x165667B19E3779F9), pairs[short])))
    found = np.sort(owner << np.uint64(40) | hashes >> np.uint64(24))
    found = found[np.concatenate(([True], found[1:] != found[:-1]))]
    owner = (found >> np.uint64(40)).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(len(first)))
    kept = np.arange(len(found)) - starts[owner] < RUNS
    return (found[kept] & np.uint64((1 << 40) - 1)).view(np.int64), np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(first))))


def _line_rows(block: Block) -> tuple[np.ndarray, list[pa.Array]]:
    """The row of every line that has a word, and its columns of ``LINES`` after doc_id."""
    starts, ends, _ = block.words()
    words = block.hashes(starts, ends)
    breaks = np.flatnonzero(block.data == 10)
    edges = np.unique(np.concatenate((block.bounds[:-1], breaks + 1)))
    line = np.searchsorted(edges, starts, "right") - 1
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else line
    if not len(first):
        return np.zeros(0, np.int64), [pa.array([], f.type) for f in _COLUMNS]
    row = np.searchsorted(block.bounds, starts[first], "right") - 1
    number = np.searchsorted(breaks, starts[first]) - np.searchsorted(breaks, block.bounds[row])
    size = np.diff(np.append(first, len(words)))
    place = (np.arange(len(words)) - np.repeat(first, size)).astype(np.uint64)
    digest = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), first))
    letters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))  # bytes that start a character
    chars = np.add.reduceat(letters[ends] - letters[starts], first) + size - 1
    runs, offsets = _runs(words, first)
    columns = number, digest.view(np.int64), size, chars, _simhash(words, first), _simhash(mix(words), first)
    return row, [*(pa.array(c, f.type) for c, f in zip(columns, _COLUMNS, strict=False)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(runs))]


_COLUMNS = [pa.field("line", pa.int32()), pa.field("digest", pa.int64()), pa.field("n_words", pa.int32()), pa.field("n_chars", pa.int32()),
            pa.field("bits", pa.int64()), pa.field("more_bits", pa.int64()), pa.field("runs", pa.list_(pa.int64()))]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            row, columns = _line_rows(block)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row + block.first)), *columns], ["doc_id", *(f.name for f in _COLUMNS)])


def _shared_start(x: str, y: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle - 1)
    return low


def edit_distance(x: str, y: str, most: int | None = None) -> int:
    """Levenshtein distance; a column of the table is held in the bits of two integers (Myers, 1999).

    With ``most``, the result may be any larger number than it once the distance must exceed it.
    """
    start = _shared_start(x, y)
    x, y = x[start:], y[start:]
    end = _shared_start(x[::-1], y[::-1])
    x, y = x[:len(x) - end], y[:len(y) - end]
    if not x or not y:
        return len(x) + len(y)
    places: dict[str, int] = {}
    for k, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << k
    every, last, left = (1 << len(x)) - 1, len(x) - 1, len(y)
    most = len(x) + len(y) if most is None else most
    up, down, distance = every, 0, len(x)  # bits where the column rises, where it falls, and its last value
    for c in y:
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(level | up)), up & level
        distance += (rise >> last & 1) - (fall >> last & 1)
        left -= 1
        if distance - left > most:  # each letter that is left lowers it by one at most
            return distance - left
        rise, fall = (rise << 1 | 1) & every, fall << 1 & every
        up, down = fall | (every & ~(level | rise)), rise & level
    return distance


def _near(x: str, y: str, most: int) -> bool:
    """Whether half of the words are common (short lines always pass) and the edit distance is ``most`` or less.

    Where words were only replaced, their lengths often tell without the edit distance.
    """
    a, b = x.split(" "), y.split(" ")
    if min(len(a), len(b)) > SHORT and 2 * (Counter(a) & Counter(b)).total() < max(len(a), len(b)):
        return False
    if len(a) == len(b) and sum(max(len(v), len(w)) for v, w in zip(a, b, strict=True) if v != w) <= most:
        return True
    return edit_distance(x, y, most) <= most


def _alike(percent: int):
    """Keeps the pairs (a, x, b, y) whose texts x and y differ in 100 - percent percent of the longer one at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_near(x, y, (100 - percent) * max(len(x), len(y)) // 100)
                    for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _may_be_alike(x: str, y: str, radius: int, percent: int) -> str:
    """Whether the lengths of two lines and, unless one is short, their SimHashes allow a link."""
    return f"""100 * least({x}.n_chars, {y}.n_chars) >= {percent} * greatest({x}.n_chars, {y}.n_chars)
        and (least({x}.n_words, {y}.n_words) <= {SHORT} or bit_count({x}.bits ^ {y}.bits) + bit_count({x}.more_bits ^ {y}.more_bits) <= {radius})"""


def repeated_lines(docs: DataFrame, radius: int = 40, percent: int = 80) -> DataFrame:
    """Which lines of each document repeat an earlier one: doc_id, n_lines, n_dropped, dropped.

    Lines are compared by their words, A-Z as a-z. Equal lines are one from the
    start. The others meet where they share a run of neighbouring words. They are
    compared if the 128-bit SimHashes of their words differ in ``radius`` bits at most
    and half of their words are common (lines of few words always are), and linked if their edit distance is no more than 100 - ``percent`` percent of the
    longer one. With a fifth of the words changed, SimHashes differ in 26 bits on
    average, and in over 40 about once in 1,000 pairs; those of unrelated lines differ in 64.
    Of each group of linked lines the first stays: the one in the smallest doc_id,
    and there the first. ``dropped`` holds the numbers, from 0, of the others.

    Lines without words are neither counted nor dropped, so null and empty texts
    have a row with none. Rows that repeat a doc_id count as one document.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parsed = scratch.keep(texts.mapInArrow(_lines, LINES))
    facts = ["n_words", "n_chars", "bits", "more_bits"]
    with_runs = scratch.keep(parsed.groupBy("digest", *facts).agg(F.min(F.struct("doc_id", "line", "runs")).alias("m")).select(
        "digest", *facts, F.struct("m.doc_id", "m.line").alias("first"), "m.runs"))
    lines = scratch.keep(parsed.select("doc_id", "line", "digest"))
    scratch.drop(parsed)  # runs take most of the room
    run = Window.partitionBy("run")
    met = with_runs.select(F.explode("runs").alias("run"), "digest")
    shared = scratch.keep(met.withColumns({"head": F.min("digest").over(run), "n": F.count("*").over(run)}).where("n > 1").drop("n"))
    distinct = scratch.keep(with_runs.drop("runs"))
    scratch.drop(with_runs)
    known = distinct.select("digest", F.struct("digest", *facts).alias("line"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of digests whose lines are alike."""
        pairs = scratch.keep(pairs.distinct())
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(distinct, "digest")
        where = wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "digest")).alias("lines"))
        found = texts.join(where, "doc_id").dropDuplicates(["doc_id"]).select(F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
        line = F.lower(F.get("all", F.col("l.line")))
        spaced = F.when(line.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(line)
        words = scratch.keep(found.select("l.digest", F.trim(spaced).alias("words")))
        close = pairs.join(words.toDF("a", "x"), "a").join(words.toDF("b", "y"), "b")
        linked = scratch.keep(close.select("a", "x", "b", "y").mapInArrow(_alike(percent), "a long, b long"))
        scratch.drop(pairs, words)
        return linked

    # Each line is compared with the first one of those that share a run.
    stars = shared.where("head != digest").select(F.col("head").alias("a"), F.col("digest").alias("b")).distinct()
    links = confirmed(stars.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").where(_may_be_alike("x", "y", radius, percent)).select("a", "b"))
    roots = components(links, scratch)
    # Those still in different groups are compared with each other.
    placed = shared.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    several = placed.withColumns({"low": F.min("root").over(run), "high": F.max("root").over(run)}).where("low < high and digest != head")
    rest = scratch.keep(several.select("run", "root", "digest").join(known, "digest").select("run", "root", "line.*"))
    scratch.drop(shared)
    more = confirmed(rest.alias("x").join(rest.alias("y"), F.expr("x.run = y.run and x.root < y.root and " + _may_be_alike("x", "y", radius, percent))).select(
        F.col("x.digest").alias("a"), F.col("y.digest").alias("b")))
    scratch.drop(rest)
    roots = roots if more.isEmpty() else components(roots.toDF("a", "b").unionByName(more), scratch)
    groups = distinct.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "first", F.coalesce("root", "digest").alias("root"))
    stays = groups.groupBy("root").agg(F.min("first").alias("stays"))
    settled = scratch.keep(groups.join(stays, "root").select("digest", "stays"))
    drop = F.struct("doc_id", "line") != F.col("stays")
    every = lines.join(settled, "digest").select("doc_id", "line", "stays").unionByName(texts.select("doc_id"), allowMissingColumns=True)
    return every.groupBy("doc_id").agg(
        F.count_distinct("line").alias("n_lines"), F.sort_array(F.collect_set(F.when(drop, F.col("line")))).alias("dropped")).select(
        "doc_id", "n_lines", F.size("dropped").alias("n_dropped"), "dropped")
