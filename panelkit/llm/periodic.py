"""Stretches of text that repeat one phrase over and over, found with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import blocks, mix

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The states of all distinct stretches of ``words``: their longest length, their suffix link, and the state of each prefix."""
    length, link, steps, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        new, state = len(length), last
        length.append(length[last] + 1)
        steps.append({})
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state < 0:
            link.append(0)
        else:
            known = steps[state][word]
            if length[known] == length[state] + 1:
                link.append(known)
            else:
                copy = len(length)
                link.append(copy)
                length.append(length[state] + 1)
                steps.append(dict(steps[known]))
                link.append(link[known])
                link[known] = copy
                while state >= 0 and steps[state].get(word) == known:
                    steps[state][word] = copy
                    state = link[state]
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """Where each stretch of words ended last, as more and more words are read.

    Suffix links form a tree, in which the stretches that end at a word are a path to
    the root. A link-cut tree keeps the nodes that were last reached together as one
    path, a splay tree by depth, whose root holds the word that ended them.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.shallow, self.deep, self.end = ([-1] * len(link) for _ in range(3))

    def _rotate(self, x: int) -> None:
        """Swap ``x`` with its parent in their splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        y = up[x]
        z = up[y]
        if shallow[y] == x:
            moved = shallow[y] = deep[x]
            deep[x] = y
        else:
            moved = deep[y] = shallow[x]
            shallow[x] = y
        if moved >= 0:
            up[moved] = y
        up[x], up[y] = z, x
        if z >= 0 and shallow[z] == y:
            shallow[z] = x
        elif z >= 0 and deep[z] == y:
            deep[z] = x
        else:
            self.end[x] = self.end[y]

    def _to_root(self, x: int) -> None:
        """Rotate ``x`` to the root of its path's splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        while (y := up[x]) >= 0 and (shallow[y] == x or deep[y] == x):
            z = up[y]
            if z >= 0 and (shallow[z] == y or deep[z] == y):
                self._rotate(y if (shallow[z] == y) == (shallow[y] == x) else x)
            self._rotate(x)

    def read(self, node: int, word: int) -> Iterator[tuple[int, int]]:
        """Let all stretches up from ``node`` end at ``word``; yields (deepest node, last end) of each path this takes over."""
        below, x = -1, node
        while x >= 0:
            self._to_root(x)
            yield x, self.end[x]
            if self.deep[x] >= 0:
                self.end[self.deep[x]] = self.end[x]
            self.deep[x] = below
            below, x = x, self.up[x]
        self.end[below] = word


def periodic_runs(words: Sequence[int], repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period): stretches that no neighbour extends, at least ``repeats`` periods long.

    If the longest stretch that ends both at word i and at word i - p has p words or
    more, two equal stretches of p words lie side by side, and all of it repeats with
    period p. As the last earlier end is taken, p is the smallest period. The run is
    complete if the next word breaks it.
    """
    length, link, prefixes = suffix_automaton(words)
    ends, runs = LastEnds(link), []
    for i, node in enumerate(prefixes):
        for x, end in ends.read(node, i):
            period, size = i - end, length[x] + i - end
            if end >= 0 and size >= repeats * period and size >= shortest and (i + 1 == len(words) or words[i + 1] != words[i + 1 - period]):
                runs.append((i + 1 - size, size, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _suspects(words: np.ndarray, rows: np.ndarray, repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches of a block's words (``rows`` bounds its texts) outside of which no run can lie.

    After its first period q, each three words of a run have occurred at most q words
    earlier, and there are at least (repeats - 1) * q - 2 such places in a row. Places
    that lie too far from their last occurrence for the row they are in drop out,
    until none does.
    """
    n = len(words) - 2
    if n <= 0:
        return
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    keys = mix(words[:n] + mix(words[1:n + 1] + mix(words[2:] + mix(row[:n].astype(np.uint64)))))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    places, back = order[again + 1], order[again + 1] - order[again]
    within = row[places] == row[places + 2]
    places, back = places[within], back[within]
    by_place = np.argsort(places)
    places, back = places[by_place], back[by_place]
    while len(places):
        cuts = np.concatenate(([0], np.flatnonzero((np.diff(places) > 1) | (np.diff(row[places]) > 0)) + 1, [len(places)]))
        largest = (np.diff(cuts) + 2) // (repeats - 1)
        near = back <= np.repeat(largest, np.diff(cuts))
        if near.all():
            starts = np.maximum(places[cuts[:-1]] - largest, rows[row[places[cuts[:-1]]]])
            order = np.argsort(starts)
            starts, ends = starts[order], np.maximum.accumulate((places[cuts[1:] - 1] + 3)[order])
            apart = np.flatnonzero(starts[1:] >= ends[:-1])  # those that overlap are one
            yield from zip(starts[np.concatenate(([0], apart + 1))].tolist(), ends[np.concatenate((apart, [-1]))].tolist(), strict=True)
            return
        places, back = places[near], back[near]


def _find(repeats: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                ids = batch.slice(block.first, len(block.bounds) - 1)
                starts, ends, rows = block.words()
                words = block.hashes(starts, ends, fold_case=False)
                runs, dropped = [[] for _ in range(len(ids))], np.zeros(len(words) + 1, np.int64)
                for a, b in _suspects(words, rows, repeats):
                    text = int(np.searchsorted(rows, a, "right")) - 1
                    for start, length, period in periodic_runs(words[a:b].tolist(), repeats, shortest):
                        runs[text].append((a + start - int(rows[text]), length, period))
                        dropped[a + start + period] += 1
                        dropped[a + start + length] -= 1
                kept, raw = (np.cumsum(dropped) == 0).tolist(), block.data.tobytes()
                texts = []
                for i, found in enumerate(runs):
                    own = raw[block.bounds[i]:block.bounds[i + 1]].split()
                    texts.append(b" ".join(compress(own, kept[rows[i]:rows[i + 1]]) if found else own))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(found, key=lambda r: (r[0], r[2]))] for found in runs]
                yield pa.RecordBatch.from_arrays([
                    ids["doc_id"], pa.array(np.diff(rows)), pa.array(runs, RUNS),
                    pa.array([t if known else None for t, known in zip(texts, ids["text"].is_valid().to_pylist(), strict=True)], pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    return run


def collapse_repeats(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Documents with each phrase that is repeated over and over cut down to one copy.

    A run is a stretch of consecutive words in which words one period apart are equal,
    for the smallest such period, and which no neighbouring word extends. It counts from
    ``repeats`` periods and ``shortest`` words on. Returns for each row of ``docs`` (which
    needs ``doc_id`` and ``text``): doc_id, n_words, runs (start, as a word number from 0,
    length and period, by start, then period) and text, the words that no run contains
    after its first period, joined by one space.

    Null texts stay null and have no words and no runs. Repeated rows each have their
    own. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find(repeats, shortest), SCHEMA)
