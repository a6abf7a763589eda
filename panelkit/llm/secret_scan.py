"""Secrets in texts: known forms, and strings too random to be written language."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name, '=' and its value are candidates of their own; '=' at the end pads the one before.
CANDIDATE = re.compile(r"([A-Za-z0-9+/_-]{16,})(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Encodings from the narrowest alphabet to the widest, each with its characters.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
#: Letter shares of written language, largest first: what the tests hold against a candidate's alphabet.
WRITTEN = np.array([12.7, 9.1, 8.2, 7.5, 7.0, 6.7, 6.3, 6.1, 6.0, 4.3, 4.0, 2.8, 2.8, 2.4, 2.4, 2.2, 2.0, 2.0, 1.9, 1.5, 1.0, 0.8, 0.2, 0.2, 0.1, 0.1]) / 100.3
#: How often written words go from a letter to a digit, or to the other case.
SWITCH = 0.04
#: Length classes, and steps of the histogram of log10 chances.
LENGTHS = (16, 20, 24, 32, 48, 64)
STEPS, STEP = 400, 0.1


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def chance_of_writing(word: str) -> float:
    """How likely written language would look as random as ``word``: three tests in one.

    - Uniformity: repeated characters give the chi-squared statistic against a
      uniform alphabet. Written language repeats letters; its expected number of
      equal pairs and their deviation tell how unusually few there are.
    - Runs: random strings keep changing between digits, capitals and small letters.
      Marks such as '_' join words, so they count as no change.
    - Serial correlation: neighbours in written words alternate between vowels and
      consonants; random strings show no such order.

    The encoding is the narrowest whose alphabet holds the whole string. The three
    chances are combined by Fisher's method.
    """
    n = len(word)
    alphabet = next((a for a in ENCODINGS.values() if set(word) <= set(a)), None)
    if alphabet is None or n < 8:
        return 1.0
    pairs = sum(c * (c - 1) for c in map(word.count, set(word)))
    s2, s3 = float((WRITTEN ** 2).sum()), float((WRITTEN ** 3).sum())
    mean = n * (n - 1) * s2
    spread = math.sqrt(4 * n * (n - 1) * (n - 2) * (s3 - s2 * s2) + 2 * n * (n - 1) * (s2 - s2 * s2))
    if len(alphabet) == 16:  # sixteen characters repeat more often than 26 letters do
        mean, spread = mean * 26 / 16, spread * 26 / 16
    uniform = _below((pairs - mean) / spread)
    kinds = [c.isdigit() + 2 * c.isupper() for c in word if c.isalnum()]
    switches = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    runs = sum(math.comb(n - 1, k) * SWITCH ** k * (1 - SWITCH) ** (n - 1 - k) for k in range(switches, min(n, switches + 40))) if switches else 1.0
    vowels = [c in "aeiouyAEIOUY" for c in word]
    turns = sum(a != b for a, b in zip(vowels, vowels[1:], strict=False)) / (n - 1)
    serial = _below((turns - 0.62) / math.sqrt(0.62 * 0.38 / (n - 1)))
    x = -sum(math.log(max(p, 1e-30)) for p in (uniform, runs, serial))
    return min(1.0, math.exp(-x) * (1 + x + x * x / 2))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Known forms as (start, kind, end), in order; kinds are numbered as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            text = text or ""
            base = base_spans(text)
            more = [{"start": m.start(), "stop": m.end(), "length": max(k for k, x in enumerate(LENGTHS) if x <= len(m[1])),
                     "step": min(STEPS - 1, int(-math.log10(max(chance_of_writing(m[1]), 1e-39)) / STEP))}
                    for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in base)]
            spans = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base)
            rows.append((*(sum(k == x for _, k, _ in base) for x in range(3)), spans, hashlib.sha256(spans.encode()).hexdigest(), more))
        yield pd.concat([frame[["doc_id"]].reset_index(drop=True), pd.DataFrame(
            rows, columns=["n_assign", "n_access", "n_hex", "base", "base_sha256", "more"])], axis=1)


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of each row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end of every finding by its start, in characters, the
    end exclusive. Kinds ``assign``, ``access`` and ``hex`` are known forms. Kind
    ``random`` are other strings of 16 and more characters that pass a battery of
    randomness tests. Their chances under written language are gathered in a histogram for
    each class of length over all documents; the Benjamini-Hochberg rule then sets
    each class's limit, so that about a share ``rate`` of its findings is false.

    Null text counts as empty: no findings. Each row is read by itself.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    seen = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base string, base_sha256 string, "
               "more array<struct<start:int,stop:int,length:int,step:int>>"))
    histogram = np.zeros((len(LENGTHS), STEPS))
    for length, step, n in seen.select(F.explode("more").alias("m")).groupBy("m.length", "m.step").count().collect():
        histogram[length, step] = n
    limits = []
    for counts in histogram:
        above, chances = np.cumsum(counts[::-1])[::-1], 10.0 ** (-STEP * np.arange(STEPS))
        passed = np.flatnonzero((above > 0) & (chances * counts.sum() <= rate * above))
        limits.append(int(passed[0]) if len(passed) else STEPS)
    random = F.expr(f"filter(more, m -> m.step >= element_at(array({', '.join(map(str, limits))}), m.length + 1))")
    known = F.expr("transform(filter(split(base, ','), s -> s != ''), s -> struct(cast(split(s, ':')[1] as int) as start, s as span))")
    added = F.transform(random, lambda m: F.struct(m["start"].alias("start"), F.concat_ws(":", F.lit("random"), m["start"], m["stop"]).alias("span")))
    spans = F.array_join(F.transform(F.array_sort(F.concat(known, added), lambda a, b: F.signum(a["start"] - b["start"]).cast("int")), lambda s: s["span"]), ",")
    return seen.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", spans.alias("spans"))
