"""Toxic documents, found by their toxic passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.llm.words import Block, blocks
from panelkit.spec import quote

#: A word is known by its first bytes, then by more of them, last as a whole.
PREFIXES = (4, 6, 8, 10, 64)
SLOTS = 1 << 17
#: Taken off every word's log-odds, so that ordinary text scores below zero.
DRIFT = 1.0
#: Evidence of a text without any suspicious word; lower evidence counts as this.
NONE = -10.0
COUNTS = "slot long, toxic long, all long"
SEARCHED = "words long, best double, evidence double, passages array<struct<first_word:int, last_word:int, score:double>>"


@dataclass
class ToxicityModel:
    """Labelled texts and toxic ones by word slot, and the calibration of passage scores."""

    toxic: np.ndarray
    total: np.ndarray
    base: float
    drift: float = DRIFT
    strength: float = 10.0
    decay: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, slots: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each word against the base rate, less the drift.

        The rate of a short prefix is the Dirichlet prior of the next longer one,
        so an unknown word scores as the words do that begin like it.
        """
        rate = self.base
        for toxic, total, slot in zip(self.toxic, self.total, slots, strict=True):
            rate = (toxic[slot] + self.strength * rate) / (total[slot] + self.strength)
        return np.log(rate / (1 - rate)) - np.log(self.base / (1 - self.base)) - self.drift


def _slots(block: Block, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [(block.hashes(starts, np.minimum(ends, starts + n)) >> np.uint64(20)).astype(np.int64) % SLOTS for n in PREFIXES]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many labelled texts each slot occurs."""
    toxic, total = np.zeros(SLOTS * len(PREFIXES), np.int64), np.zeros(SLOTS * len(PREFIXES), np.int64)
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            starts, ends, rows = block.words()
            slots = _slots(block, starts, ends)
            for k, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                own = np.concatenate([np.unique(s[a:b]) + SLOTS * i for i, s in enumerate(slots)])
                total[own] += 1
                if labels[block.first + k]:
                    toxic[own] += 1
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(toxic[some]), pa.array(total[some])], ["slot", "toxic", "all"])


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), in one pass (Ruzzo and Tompa, 1999)."""
    up = scores > 0
    if not up.any():
        return []
    edges = np.flatnonzero(np.concatenate(([True], up[1:] != up[:-1])))
    sums = np.add.reduceat(scores, edges).tolist()
    lasts = np.append(edges[1:], len(scores)) - 1
    total, found = 0.0, []  # found: first run, last run, sum before, sum after, the nearest earlier one with a lower sum before
    for run, x in enumerate(sums):
        before, total = total, total + x
        if x <= 0:
            continue
        first = run
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, run, before, total, k))
    return [(int(edges[a]), int(lasts[b]), after - low) for a, b, low, after, _ in found]


def _search(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, best, evidence, found = [], [], [], []
            for block in blocks(batch["text"]):
                starts, ends, rows = block.words()
                scores = model.word_scores(_slots(block, starts, ends))
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    own = passages(scores[a:b])
                    # A passage counts by how far it exceeds the best one expected in clean text of this length.
                    limit = model.log_k + float(np.log(b - a + 1.0))
                    top = max((s for *_, s in own), default=0.0)
                    strong = [(i, j, model.decay * s - limit) for i, j, s in own if model.decay * s > limit]
                    words.append(b - a)
                    best.append(top)
                    evidence.append(sum(s for *_, s in strong) if strong else model.decay * top - limit if top else NONE)
                    found.append([{"first_word": i, "last_word": j, "score": s} for i, j, s in strong])
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([
                *(batch[n] for n in names), pa.array(words, pa.int64()), pa.array(best, pa.float64()), pa.array(evidence, pa.float64()),
                pa.array(found, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])))],
                [*names, "words", "best", "evidence", "passages"])

    return run


def fit_toxicity(labelled: DataFrame, most: int = 20_000) -> ToxicityModel:
    """A model from rows of text and ``toxic`` (0 or 1; rows with null are left out).

    Three quarters of the rows, chosen by a hash of their text, are counted for the
    log-odds of words. About ``most`` of the others at most calibrate: the best passages of
    clean texts follow an extreme-value distribution, whose decay and size factor
    are fitted by moments; a logistic curve then turns evidence into a probability.
    The counts have a fixed number of slots, so the model doesn't grow. Without
    labels of both kinds, every text gets about the base rate.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"), F.xxhash64("text").alias("h"))
    counts = rows.where("pmod(h, 4) != 0").select("text", "toxic").mapInArrow(_counts, COUNTS)
    counts = counts.groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).toPandas()
    n = rows.count()
    toxic, total = np.zeros((2, SLOTS * len(PREFIXES)), np.float32)
    toxic[counts["slot"]], total[counts["slot"]] = counts["toxic"], counts["all"]
    shape = (len(PREFIXES), SLOTS)
    model = ToxicityModel(toxic.reshape(shape), total.reshape(shape), min(max(toxic.sum() / max(total.sum(), 1), 1e-3), 1 - 1e-3))
    held = rows.where("pmod(h, 4) = 0").where(F.pmod(F.shiftright("h", 8), F.lit(1 << 20)) < min(1.0, 4 * most / max(n, 1)) * (1 << 20)).select("text", "toxic")
    search = lambda: held.mapInArrow(_search(model), "toxic int, " + SEARCHED).drop("passages").toPandas()
    seen = search()
    if seen["toxic"].nunique() < 2:
        model.slope, model.offset = 0.0, float(np.log(model.base / (1 - model.base)))
        return model
    clean = seen.query("toxic == 0 and best > 0")
    if len(clean) >= 10:
        best, size = clean["best"].to_numpy(), np.log(clean["words"].to_numpy() + 1.0)
        for _ in range(50):  # a standard extreme-value variable has deviation pi / sqrt(6) and mean 0.5772
            model.decay = float(np.pi / np.sqrt(6) / max(np.std(best - size / model.decay), 1e-6) + model.decay) / 2
        model.log_k = float(np.mean(model.decay * best - size) - 0.5772)
        seen = search()
    model.slope, model.offset = _logistic(np.clip(seen["evidence"].to_numpy(), NONE, 30), seen["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic curve, by Newton's method."""
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * w)
    return float(max(w[0], 0.0)), float(w[1])


def _chance(model: ToxicityModel):
    return 1 / (1 + F.exp(-(model.offset + model.slope * F.greatest(F.lit(NONE), F.least(F.lit(30.0), "evidence")))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (the chance of being toxic), predicted (1 from ``threshold`` on) and the toxic passages of each row.

    A passage is a maximal scoring segment of the words' log-odds that goes beyond
    what clean text of the same length would show; it is given by its first and last
    word, counted from 0. Null and empty texts have no passages and a low score.
    Every row is scored by itself, so repeated rows get equal scores.
    """
    seen = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search(model), "doc_id long, " + SEARCHED)
    return seen.select("doc_id", _chance(model).alias("score"), (_chance(model) >= threshold).cast("int").alias("predicted"), "passages")


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose chance of being toxic is below ``threshold``."""
    row = docs.select(F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row"), "text")
    seen = row.mapInArrow(_search(model), StructType([row.schema["row"], *StructType.fromDDL(SEARCHED)]))
    return seen.where(_chance(model) < threshold).select("row.*")
