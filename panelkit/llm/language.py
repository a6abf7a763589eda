"""Language of texts, read byte by byte by a small bidirectional recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import blocks

WINDOW = 64
UNITS = 12
#: Bytes scored at once, so that the states of all windows stay in the processor's cache.
STRIP = 1 << 18


@dataclass
class LanguageModel:
    """A gated recurrent network in each direction and a softmax over ``languages`` at every byte.

    ``params``: for direction d, ``x{d}`` (256 byte values by gates), ``u{d}``
    (previous state by gates); ``v`` and ``c`` turn both states into class scores.
    The gates stand side by side: update, reset, candidate.
    """

    languages: list[str]
    params: dict[str, np.ndarray]

    def states(self, data: np.ndarray, d: int, keep: list | None = None) -> np.ndarray:
        """The state after each byte of the windows in ``data`` (windows by bytes), as (bytes, windows, units)."""
        x, u = self.params[f"x{d}"], self.params[f"u{d}"]
        # A sigmoid is a tanh of half its input.
        x_gates, u_gates = 0.5 * x[:, :2 * UNITS], 0.5 * u[:, :2 * UNITS]
        x_new, u_new = x[:, 2 * UNITS:].copy(), u[:, 2 * UNITS:].copy()
        columns = data.T.astype(np.intp)
        h = np.zeros((len(data), UNITS), np.float32)
        out = np.empty((data.shape[1], *h.shape), np.float32)
        for t in range(data.shape[1])[::1 - 2 * d]:
            gates = h @ u_gates
            gates += x_gates.take(columns[t], axis=0)
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:, :UNITS], gates[:, UNITS:]
            past = h @ u_new
            n = r * past
            n += x_new.take(columns[t], axis=0)
            np.tanh(n, out=n)
            if keep is not None:
                keep.append((t, h, z, r, n, past))
            h = h - n
            h *= z
            h += n
            out[t] = h
        return out

    def byte_chances(self, data: np.ndarray) -> np.ndarray:
        """The chance of each language at each byte, as (bytes, windows, languages)."""
        states = [self.states(data, d).reshape(-1, UNITS).T for d in range(2)]
        v = self.params["v"].T
        scores = v[:, :UNITS] @ states[0] + v[:, UNITS:] @ states[1] + self.params["c"][:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, data.shape[1], len(data)).transpose(1, 2, 0)


def train(data: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300, batch: int = 128, rate: float = 0.01) -> LanguageModel:
    """Fit by backpropagation through time (Adam) on windows of bytes with one label each."""
    rng = np.random.default_rng(7)
    n = len(languages)
    params = {"v": rng.normal(0, 0.2, (2 * UNITS, n)), "c": np.zeros(n)}
    for d in range(2):
        params |= {f"x{d}": rng.normal(0, 0.3, (256, 3 * UNITS)), f"u{d}": rng.normal(0, 0.25, (UNITS, 3 * UNITS))}
    model = LanguageModel(languages, {k: x.astype(np.float32) for k, x in params.items()})
    first, second = ({k: np.zeros_like(x) for k, x in model.params.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(data), batch)
        slopes = gradients(model, data[rows], labels[rows])
        for k, g in slopes.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model.params[k] -= (rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step))
                                / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def gradients(model: LanguageModel, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean cross-entropy over all bytes."""
    kept: list[list] = [[], []]
    states = [model.states(data, d, kept[d]) for d in range(2)]
    both = np.concatenate(states, axis=2)
    scores = both @ model.params["v"] + model.params["c"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    errors = scores / scores.sum(axis=2, keepdims=True)
    errors[:, np.arange(len(data)), labels] -= 1
    errors /= data.size
    out = {"v": both.reshape(-1, 2 * UNITS).T @ errors.reshape(-1, errors.shape[2]), "c": errors.sum(axis=(0, 1))}
    down = errors @ model.params["v"].T
    for d in range(2):
        u = model.params[f"u{d}"]
        g_x, g_u, carry = np.zeros_like(model.params[f"x{d}"]), np.zeros_like(u), np.zeros((len(data), UNITS), np.float32)
        for t, h, z, r, n, past in reversed(kept[d]):
            g = down[t][:, d * UNITS:(d + 1) * UNITS] + carry
            g_n = g * (1 - z) * (1 - n * n)
            g_gates = np.concatenate([g * (h - n) * z * (1 - z), g_n * past * r * (1 - r)], axis=1)
            g_past = np.concatenate([g_gates, g_n * r], axis=1)
            np.add.at(g_x, data[:, t], np.concatenate([g_gates, g_n], axis=1))
            g_u += h.T @ g_past
            carry = g * z + g_past @ u.T
        out |= {f"x{d}": g_x, f"u{d}": g_u}
    return out


def fit_language(labelled: DataFrame, most: int = 8_000) -> LanguageModel | None:
    """A model from rows of text and ``lang``, or None if there are none.

    About ``most`` rows, chosen by a hash, give one passage of 256 characters each
    to the driver, where the small network is trained.
    """
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    share = min(1.0, most / max(rows.count(), 1))
    spot = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 255, F.lit(1))).cast("int") + 1
    rows = rows.where(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20)).select("lang", F.substr("text", spot, F.lit(256)).alias("part"))
    sample = rows.toPandas().sort_values(["lang", "part"])
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"]))
    windows, labels = [], []
    for lang, part in zip(sample["lang"], sample["part"], strict=True):
        data = np.frombuffer(part.encode(), np.uint8)
        for a in range(0, max(1, len(data) - WINDOW + 1), WINDOW):
            own = data[a:a + WINDOW]
            windows.append(np.pad(own, (0, WINDOW - len(own)), constant_values=32))
            labels.append(languages.index(lang))
    return train(np.stack(windows), np.array(labels), languages)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for block in blocks(batch["text"], STRIP):
                # Each text fills whole windows of its own; the last is padded and its padding not counted.
                sizes = np.diff(block.bounds)
                windows = -(-sizes // WINDOW)
                first = np.concatenate(([0], np.cumsum(windows)))
                data = np.full(first[-1] * WINDOW, 32, np.uint8)
                real = np.zeros(len(data), bool)
                to = np.arange(len(block.data)) + np.repeat(first[:-1] * WINDOW - block.bounds[:-1], sizes)
                data[to], real[to] = block.data, True
                data, real = data.reshape(-1, WINDOW), real.reshape(-1, WINDOW)
                sums = np.zeros((len(data) + 1, len(model.languages)))
                for a in range(0, len(data), STRIP // WINDOW):
                    part = slice(a, min(len(data), a + STRIP // WINDOW))
                    sums[part.start + 1:part.stop + 1] = np.einsum("twc,wt->wc", model.byte_chances(data[part]), real[part].astype(np.float32))
                sums = np.cumsum(sums, axis=0)
                pooled = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes, 1)[:, None]
                found += [model.languages[k] for k in pooled.argmax(axis=1)]
                scores += np.clip(pooled.max(axis=1), 0, 1).tolist()
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (its mean chance over all bytes) of each row of ``docs``.

    The network labels every byte of the whole text; the labels are pooled by their
    mean. Texts that are null or have no letter, and all texts where there is no
    model, are ``und`` with score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    seen = rows.mapInArrow(_predict(model), "doc_id long, letters boolean, lang_pred string, score double")
    return seen.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
