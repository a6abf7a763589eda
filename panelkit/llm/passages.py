"""Passages that repeat within or across documents, found word for word and cut down to their first occurrence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch
from panelkit.llm.words import Block, blocks, mix

PACKED = "block long, doc_ids array<long>, has_text array<boolean>, size long, texts binary, phrases array<long>"
WINDOWS = "window long, doc_id long, block long, at int"
LAST = np.iinfo(np.int64).max


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(runs) else 0):
        runs += words[k:k + len(runs)] * weights[k]
    return mix(runs)


class Texts:
    """Texts of a block, one a line, their words joined by one space.

    ``windows[i]`` is a hash of the ``width`` words from word i on; ``places`` are the
    words at which a window starts that lies within one text. Each window is stood for
    by its phrase with the smallest hash (the first, if several are equal), which
    starts at word ``sample[i]``. Equal windows have equal phrases at equal distance,
    and neighbouring windows mostly share theirs, so a text has far fewer of them.
    """

    def __init__(self, data: bytes, width: int):
        self.data, size = data, max(1, 2 * width // 5)
        array = np.frombuffer(data, np.uint8)
        lines = np.concatenate(([0], np.flatnonzero(array == 10) + 1))
        block = Block(0, array, lines)
        self.starts, self.ends, self.rows = block.words()
        words = block.hashes(self.starts, self.ends, fold_case=False)
        self.windows, phrases = _runs(words, width), _runs(words, size)
        n = len(self.windows)
        row = np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))
        self.places = np.flatnonzero(row[:n] == row[len(row) - n:])
        least, self.sample = phrases[:n].copy(), np.arange(n)
        for k in range(1, width - size + 1 if n else 0):
            less = phrases[k:k + n] < least
            least[less] = phrases[k:k + n][less]
            self.sample[less] = np.flatnonzero(less) + k
        # Every place at which some window has its phrase, and the distinct phrases there.
        self.sampled, self.sample_of = np.unique(self.sample[self.places], return_inverse=True)
        self.phrases, self.phrase_of, self.times = np.unique(phrases[self.sampled], return_inverse=True, return_counts=True)


def _pack(width: int, block_bytes: int):
    """Documents in blocks, by ascending doc_id: their texts, compressed, and the phrases that stand for their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch["text"], block_bytes):
                rows = batch.slice(block.first, len(block.bounds) - 1)
                order = np.argsort(rows["doc_id"].fill_null(LAST).to_numpy(), kind="stable")
                raw = block.data.tobytes()
                data = b"".join(b" ".join(raw[block.bounds[i]:block.bounds[i + 1]].split()) + b"\n" for i in order.tolist())
                rows = rows.take(pa.array(order))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "doc_ids": rows["doc_id"].to_pylist(), "has_text": rows["text"].is_valid().to_pylist(), "size": len(data),
                    "texts": pa.compress(data, codec="zstd", asbytes=True), "phrases": Texts(data, width).phrases.view(np.int64)}],
                    pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("has_text", pa.list_(pa.bool_())), ("size", pa.int64()),
                               ("texts", pa.binary()), ("phrases", pa.list_(pa.int64()))]))
                number += 1

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the packed table, one at a time, as each is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _candidates(row: dict, width: int) -> tuple[Texts, np.ndarray]:
    """The texts of a block, and the first place of each distinct window whose phrase occurs twice, here or in other blocks."""
    texts = Texts(pa.decompress(row["texts"], row["size"], "zstd", asbytes=True), width)
    repeated = np.ones(len(texts.phrases), bool)
    repeated[row["alone"] or []] = False
    places = texts.places[(repeated | (texts.times > 1))[texts.phrase_of][texts.sample_of]]
    return texts, np.sort(places[np.unique(texts.windows[places], return_index=True)[1]])


def _windows(width: int):
    """The distinct candidate windows of each block, with the document of their first place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            texts, firsts = _candidates(row, width)
            ids = np.array([LAST if i is None else i for i in row["doc_ids"]], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(texts.windows[firsts].view(np.int64)), pa.array(ids[np.searchsorted(texts.rows, firsts, "right") - 1]),
                pa.array(np.full(len(firsts), row["block"], np.int64)), pa.array(np.arange(len(firsts), dtype=np.int32))],
                ["window", "doc_id", "block", "at"])

    return run


def _located(texts: Texts, firsts: np.ndarray, width: int) -> np.ndarray:
    """All places in the block where a window may start that equals one of those at ``firsts``.

    Consecutive windows make a passage. Phrases of half a window, spaced so that every
    window of the passage holds one, go into an Aho-Corasick automaton, which finds all
    their occurrences in one pass over the texts.
    """
    half = max(1, width // 2)
    step = width - half + 1
    text, automaton = texts.data.decode("latin-1"), ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in np.split(firsts, np.flatnonzero(np.diff(firsts) > 1) + 1) if len(firsts) else []:
        seeds = np.arange(passage[0], passage[-1] + step, step)
        for a, b in zip(texts.starts[seeds].tolist(), texts.ends[seeds + half - 1].tolist(), strict=True):
            automaton.add_word(text[a:b], b - a)
    if not len(automaton):
        return firsts
    automaton.make_automaton()
    hits = np.fromiter((end + 1 - size for end, size in automaton.iter(text)), np.int64)
    hits = np.searchsorted(texts.starts, hits)
    change = np.zeros(len(texts.starts) + 2, np.int64)
    np.add.at(change, np.maximum(hits - step + 1, 0), 1)
    np.add.at(change, np.minimum(hits, len(texts.starts)) + 1, -1)
    return texts.places[np.cumsum(change)[texts.places] > 0]


def _first_only(width: int):
    """Each document without the words of windows that occurred before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            texts, firsts = _candidates(row, width)
            earliest = np.zeros(len(firsts), bool)
            earliest[row["earliest"] or []] = True
            places = _located(texts, firsts, width)
            order = np.argsort(texts.windows[firsts])
            known = texts.windows[firsts[order]]
            at = np.searchsorted(known, texts.windows[places])
            same = at < len(known)
            same[same] = known[at[same]] == texts.windows[places[same]]
            places, first = places[same], order[at[same]]
            later = places[(places != firsts[first]) | ~earliest[first]]
            change = np.zeros(len(texts.starts) + 1, np.int64)
            change[later] += 1
            np.add.at(change, later + width, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[texts.rows])
            kept = texts.data.split(b"\n")[:-1]
            for i in np.flatnonzero(removed).tolist():
                kept[i] = b" ".join(compress(kept[i].split(b" "), (~gone[texts.rows[i]:texts.rows[i + 1]]).tolist()))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(texts.rows)), pa.array(removed),
                pa.array([k if has else None for k, has in zip(kept, row["has_text"], strict=True)], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 20, block_bytes: int = 2 << 20) -> DataFrame:
    """Documents without passages of ``width`` or more words that occurred before.

    A window is ``width`` consecutive words of one document. Every word covered by a
    window that also starts earlier (in a document with a smaller doc_id, or earlier
    in the same one) is removed; windows are those of the full texts. Returns for each
    row of ``docs`` (which needs ``doc_id`` and ``text``): doc_id, n_words, n_removed
    and text, the words left, joined by one space.

    1. Texts are packed into compressed blocks. Each window is stood for by one of its
       phrases, and phrases that only one block has are sent back to it: windows there
       can't repeat elsewhere.
    2. Each block gives its distinct remaining windows. Those with the first place of
       all are sent back to the block that has it, so no block, and no task, receives
       more than its own number of windows, however often one occurs.
    3. Each block compiles the passages that its repeating windows form into an
       automaton and streams its documents through it to find every occurrence; all but
       the very first are cut out.

    Null texts stay null and have no words. Documents of fewer than ``width`` words stay
    whole. Null ids come last; rows that share an id come in the order of their blocks.
    Windows are compared by 64-bit hashes. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    packed = scratch.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(width, block_bytes), PACKED))
    alone = packed.select("block", F.posexplode("phrases").alias("at", "phrase")).groupBy("phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("block", "at")).alias("only")).where("n = 1").groupBy(F.col("only.block").alias("block")).agg(
        F.collect_list("only.at").alias("alone"))
    marked = packed.drop("phrases").join(scratch.keep(alone), "block", "left")
    earliest = marked.mapInArrow(_windows(width), WINDOWS).groupBy("window").agg(F.min(F.struct("doc_id", "block", "at")).alias("first")).groupBy(
        F.col("first.block").alias("block")).agg(F.collect_list("first.at").alias("earliest"))
    return marked.join(earliest, "block", "left").mapInArrow(_first_only(width), "doc_id long, n_words long, n_removed long, text string")
