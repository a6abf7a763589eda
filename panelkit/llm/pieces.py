"""Sampled SentencePiece segmentations that can be drawn again and decode to the same text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from panelkit.llm.words import Block, blocks, mix

#: Bits of an address in the table of pieces.
TABLE_BITS = 20
#: Text whose lattices are held at a time; they take some hundred times as much memory.
BLOCK_BYTES = 3 << 19
_STARTS = np.zeros(256, bool)
_STARTS[[0x20, *range(0x09, 0x0E)]] = True


class Vocabulary:
    """The pieces of a model with their log-probabilities.

    A unigram model states log-probabilities. A merge-based model only ranks its
    pieces; there the piece of rank r gets a probability in proportion to 1 / (r + 10).
    """

    _made: dict[int, Vocabulary] = {}

    def __init__(self, model: bytes, sharpness: float):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = spm.get_piece_size()
        scores = np.array([spm.get_score(k) for k in range(size)])
        if (scores == np.round(scores)).all():
            scores = -np.log(10.0 - scores)
        self.scores = scores * sharpness
        self.spelling: list[bytes] = [b""] * size
        self.single = np.full(256, -1)
        own = []
        for k in range(size):
            if spm.is_byte(k):
                code = int(spm.id_to_piece(k)[3:5], 16)
                self.spelling[k], self.single[code] = bytes([code]), k
            elif not (spm.is_control(k) or spm.is_unknown(k) or spm.is_unused(k)):
                self.spelling[k] = spm.id_to_piece(k).replace("▁", " ").encode()
                own.append(k)
        if -1 in self.single:
            raise ValueError("the vocabulary has no pieces for single bytes, so it can't encode every text")
        self.scores[self.single] = self.scores[own].min() - 5.0
        self.lengths = np.array([len(x) for x in self.spelling])
        self.longest = int(self.lengths.max())
        block = _joined([self.spelling[k] for k in own])
        hashes = block.hashes(block.bounds[:-1], block.bounds[1:], fold_case=False)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(own)[order]
        self.table = np.searchsorted(self.hashes, np.arange(1 << TABLE_BITS, dtype=np.uint64) << np.uint64(64 - TABLE_BITS))

    @classmethod
    def of(cls, model: bytes, sharpness: float) -> Vocabulary:
        key = hash((model, sharpness))
        if key not in cls._made:
            cls._made[key] = cls(model, sharpness)
        return cls._made[key]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        at = self.table[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        while len(left):  # pieces that share an address follow each other
            inside = at[left] < len(self.hashes)
            left = left[inside]
            seen = self.hashes[at[left]]
            found[left[seen == hashes[left]]] = self.ids[at[left[seen == hashes[left]]]]
            left = left[seen < hashes[left]]
            at[left] += 1
        return found


def _joined(words: list[bytes]) -> Block:
    return Block(0, np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], np.cumsum([len(w) for w in words]))))


def lattice(words: Block, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward filtering of all ``words`` at once.

    A node is an end position: the one after byte k of the data has number k.
    Returns the pieces that can end at each node, node by node; the number of the last of
    them for each node; and, for each piece, its node plus the cumulative chance
    that the word, cut at this node, has it or an earlier one there. A byte at which no piece ends
    stands alone.
    """
    sizes = np.diff(words.bounds)
    place = np.arange(len(words.data)) - np.repeat(words.bounds[:-1], sizes)
    room = np.repeat(sizes, sizes) - place
    nodes, starts, pieces = [], [], []
    open_ = np.arange(len(words.data))
    for length in range(1, vocabulary.longest + 1):
        open_ = open_[room[open_] >= length]
        found = vocabulary.find(words.hashes(open_, open_ + length, fold_case=False))
        hit = found >= 0
        starts.append(open_[hit])
        nodes.append(open_[hit] + length - 1)
        pieces.append(found[hit])
    alone = np.ones(len(words.data), bool)
    alone[np.concatenate(nodes)] = False
    alone = np.flatnonzero(alone)
    node, start = np.concatenate([*nodes, alone]), np.concatenate([*starts, alone])
    piece = np.concatenate([*pieces, vocabulary.single[words.data[alone]]])
    order = np.argsort((place[node] * len(words.data) + node) * (vocabulary.longest + 1) + node - start)  # by place, node and length
    node, start, piece = node[order], start[order], piece[order]
    logs = vocabulary.scores[piece]
    total = np.zeros(len(words.data) + 1)  # of the node before each byte; 0 before a word
    inner = place[start] > 0
    cuts = np.searchsorted(place[node], np.arange(place.max(initial=-1) + 2))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own = node[a:b]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        logs[a:b] += np.where(inner[a:b], total[start[a:b]], 0.0)
        total[own[first] + 1] = np.logaddexp.reduceat(logs[a:b], first)
    order = np.argsort(node, kind="stable")
    node, piece = node[order], piece[order]
    chances = np.cumsum(np.exp(logs[order] - total[node + 1]))
    last = np.searchsorted(node, np.arange(len(words.data)), "right") - 1
    return piece, last, np.maximum.accumulate(node + np.clip(chances - np.concatenate(([0.0], chances[last]))[node], 0.0, 1.0))


def _units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start bytes of the units of a block, a word with the white space before it, and the first unit of each row."""
    cut = _STARTS[block.data]
    filled = block.bounds[:-1][np.diff(block.bounds) > 0]
    cut[filled] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, block.bounds)


def _drawn(edges: np.ndarray, last: np.ndarray, spot: np.ndarray) -> np.ndarray:
    """The first edge beyond each spot, sought backwards from the ``last`` of its node, where the long and likely pieces are."""
    at = last.copy()
    left = np.flatnonzero((at > 0) & (edges[at - 1] > spot))
    while len(left):
        at[left] -= 1
        now = at[left]
        left = left[(now > 0) & (edges[now - 1] > spot[left])]
    return at


def sample(block: Block, seeds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows of a block and where each row's ids start.

    Backward sampling for all words at once: each draws the piece that ends at its
    end, then the one before it. Draws depend on the row's seed, the place of the
    word in the row and the position within the word.
    """
    starts, rows = _units(block)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    ends = np.append(starts[1:], len(block.data))
    _, first, kind = np.unique(block.hashes(starts, ends, fold_case=False), return_index=True, return_inverse=True)
    data = block.data.tobytes()
    words = _joined([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
    pieces, last, edges = lattice(words, vocabulary)
    base = words.bounds[:-1][kind] - 1
    per_row = np.diff(rows)
    seed = np.repeat(seeds, per_row) + (np.arange(len(starts)) - np.repeat(rows[:-1], per_row)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at, alive = ends - starts, np.arange(len(starts))
    owners, drawn = [], []
    while len(alive):
        node = base[alive] + at[alive]
        draw = (mix(seed[alive] + mix(at[alive].astype(np.uint64))) >> np.uint64(12)).astype(np.float64) / 2.0 ** 52
        piece = pieces[_drawn(edges, last[node], node + draw)]
        owners.append(alive)
        drawn.append(piece)
        at[alive] -= vocabulary.lengths[piece]
        alive = alive[at[alive] > 0]
    owners, drawn = np.concatenate(owners)[::-1], np.concatenate(drawn)[::-1]
    order = np.argsort(owners, kind="stable")
    return drawn[order], np.searchsorted(owners[order], rows)


def encode(docs: DataFrame, model: bytes, sharpness: float = 1.0, proof: str | None = None) -> DataFrame:
    """``docs`` with ``pieces``, one sampled segmentation of each text.

    ``model`` holds the bytes of a SentencePiece model with byte pieces. Each text is
    drawn from all its segmentations by their probability (raised to ``sharpness``):
    the lattice of a word is filtered forwards, then sampled backwards. Pieces don't
    cross the start of a word. The draw is seeded by doc_id, so it is the same in
    every run. No character is normalised: spaces are the vocabulary's word marks,
    and what it lacks goes to byte pieces. Null and empty texts have no pieces.
    ``proof`` names a further column: whether the pieces spell the text again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(shared.value, sharpness)
        for batch in batches:
            seeds = batch["_seed"].to_numpy(zero_copy_only=False).view(np.uint64)
            for block in blocks(batch["text"], BLOCK_BYTES):
                n = len(block.bounds) - 1
                ids, rows = sample(block, seeds[block.first:block.first + n], vocabulary)
                part = batch.slice(block.first, n).drop_columns(["_seed"])
                made = {"pieces": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))}
                if proof:
                    made[proof] = pa.array(_spells(block, ids, rows, vocabulary))
                yield pa.RecordBatch.from_arrays([*part.columns, *made.values()], [*part.schema.names, *made])

    own = docs.drop("pieces", *([proof] if proof else []))
    schema = StructType([*own.schema, *StructType.fromDDL("pieces array<int>"), *([StructField(proof, BooleanType())] if proof else [])])
    return own.withColumn("_seed", F.xxhash64("doc_id")).mapInArrow(run, schema)


def _spells(block: Block, ids: np.ndarray, rows: np.ndarray, vocabulary: Vocabulary) -> list[bool]:
    """Whether the pieces of each row of a block spell its bytes."""
    spell, data = vocabulary.spelling.__getitem__, block.data.tobytes()
    return [b"".join(map(spell, ids[a:b].tolist())) == data[c:d] for a, b, c, d in zip(rows[:-1], rows[1:], block.bounds[:-1], block.bounds[1:], strict=True)]


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column one by one; null counts as empty."""
    for k in range(len(column)):
        ids = column[k].values
        yield [] if ids is None else ids.to_numpy().tolist()


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its pieces spell; no pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = Vocabulary.of(shared.value, 1.0).spelling.__getitem__
        for batch in batches:
            texts = [b"".join(map(spell, x)).decode() for x in _lists(batch["pieces"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    own = encoded.drop("decoded")
    return own.mapInArrow(run, StructType([*own.schema, StructField("decoded", StringType())]))
