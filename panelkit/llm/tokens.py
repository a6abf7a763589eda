"""Token counts that follow edits without counting a document anew."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level BPE vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf of the tree.
LEAF = 64
#: A pre-token ends where it does because of this many following characters at most.
AHEAD = 3
#: Counts of pre-tokens remembered by a worker.
REMEMBERED = 500_000


class Counter:
    """Counts the tokens of pre-tokens; built once in each worker from the rank file's bytes."""

    _made: dict[int, Counter] = {}

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    @classmethod
    def of(cls, ranks: bytes) -> Counter:
        key = hash(ranks)
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def count(self, parts: list[str]) -> int:
        known, total = self.known, 0
        for part in parts:
            n = known.get(part)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = len(self.encoding.encode_ordinary(part))
                if len(part) < 64:
                    known[part] = n
            total += n
        return total


def build(text: str, counter: Counter) -> tuple[list[int], list[int]]:
    """Segment trees of a text: tokens and characters under each node.

    Node 1 is the root, node k has the children 2k and 2k + 1, and the second half
    of the list are the leaves, ``LEAF`` pre-tokens each.
    """
    parts = counter.split(text)
    leaves = [parts[a:a + LEAF] for a in range(0, len(parts), LEAF)] or [[]]
    width = 1 << (len(leaves) - 1).bit_length()
    tokens, chars = [0] * (2 * width), [0] * (2 * width)
    for k, leaf in enumerate(leaves):
        tokens[width + k], chars[width + k] = counter.count(leaf), sum(map(len, leaf))
    for k in range(width - 1, 0, -1):
        tokens[k], chars[k] = tokens[2 * k] + tokens[2 * k + 1], chars[2 * k] + chars[2 * k + 1]
    return tokens, chars


def _leaf_at(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at`` (or the last one before it) and where the leaf starts."""
    node, start = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if at >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node, start


def edit(text: str, tokens: list[int], chars: list[int], start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and update both trees in place.

    Only the leaves around the edit are encoded again: from the last leaf whose
    start the edit can't have moved, to the first old leaf start after the edit at
    which a pre-token of the new text starts as well. From there on the text splits
    as before. The new count goes to the first of these leaves, and the sums above
    the changed leaves are renewed. Returns the new text and the characters encoded.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    node, begin = _leaf_at(chars, max(start - AHEAD, 0))
    edited = text[:start] + new + text[end:]
    moved = len(edited) - len(text)
    last, stop = node, begin + chars[node]
    parts: list[str] = []
    at = begin
    while True:
        while stop < end and last + 1 < len(chars):
            last += 1
            stop += chars[last]
        until = stop + moved
        if until >= len(edited):
            last = len(chars) - 1
            parts += counter.split(edited, at)
            at = len(edited)
            break
        # Read on until a pre-token ends at the old leaf's end or goes beyond it.
        for found in regex.finditer(PATTERN, edited, pos=at):
            if found.end() > until:
                break
            parts.append(found.group())
            at = found.end()
        if at == until and stop >= end:
            break
        if last + 1 < len(chars):
            last += 1
            stop += chars[last]
    tokens[node], chars[node] = counter.count(parts), at - begin
    for k in range(node + 1, last + 1):
        tokens[k] = chars[k] = 0
    low, high = node // 2, last // 2
    while low:
        for k in range(low, high + 1):
            tokens[k], chars[k] = tokens[2 * k] + tokens[2 * k + 1], chars[2 * k] + chars[2 * k + 1]
        low, high = low // 2, high // 2
    return edited, at - begin


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def token_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with token_tree and char_tree of the whole text; node 1 of each holds the total.

    ``ranks`` are the bytes of a byte-level BPE rank file. Null text counts as empty
    and has 0 tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter.of(shared.value)
        for frame in frames:
            trees = [build(text or "", counter) for text in frame["text"]]
            yield frame.assign(token_tree=[t for t, _ in trees], char_tree=[c for _, c in trees])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("token_tree", "char_tree").schema)
    return docs.drop("token_tree", "char_tree").mapInPandas(run, names + ", token_tree array<int>, char_tree array<int>")


def apply_edits(trees: DataFrame, ranks: bytes) -> DataFrame:
    """Apply the edits in each row of ``trees`` and bring its trees up to date.

    ``edits`` is an array of (start, end, new), each in characters of the text that
    the earlier ones have left; bounds beyond the text are cut to it, and null edits
    change nothing. Adds encoded_chars, how many characters were encoded again.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter.of(shared.value)
        for frame in frames:
            texts, tokens, chars, encoded = [], [], [], []
            for text, token_tree, char_tree, edits in zip(frame["text"], frame["token_tree"], frame["char_tree"], frame["edits"], strict=True):
                t, c, total = list(map(int, token_tree)), list(map(int, char_tree)), 0
                for e in edits if edits is not None else ():
                    text, n = edit(text or "", t, c, e["start"], e["end"], e["new"] or "", counter)
                    total += n
                texts.append(text)
                tokens.append(t)
                chars.append(c)
                encoded.append(total)
            yield frame.assign(text=texts, token_tree=tokens, char_tree=chars, encoded_chars=encoded)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in trees.drop("encoded_chars").schema)
    return trees.drop("encoded_chars").mapInPandas(run, names + ", encoded_chars long")


