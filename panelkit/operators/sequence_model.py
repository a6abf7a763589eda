"""Batch inference of a recurrent sequence model over window samples.

The model: an entity embedding joined to every step of the window, two
stacked LSTM layers (the first returning sequences), batch normalisation in
inference form, a ReLU dense layer and a linear output. Weights are a dict of
NumPy arrays, shipped to executors once as a broadcast variable; each Arrow
batch of samples is scored with vectorised NumPy inside ``mapInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to Python workers by value, so executors score
# windows without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GATES = 4  # input, forget, cell and output gates, in that order


REQUIRED_WEIGHTS = ("lstm1_w", "lstm1_u", "lstm1_b", "lstm2_w", "lstm2_u", "lstm2_b", "bn_gamma",
                    "bn_beta", "bn_mean", "bn_var", "dense_w", "dense_b", "out_w", "out_b")


def table_weights(numbers: DataFrame) -> dict[str, np.ndarray]:
    """Weights from a table with one number per row (layer, role, unit, source, position, value).

    The model has a fixed size, so the table does too.
    """
    rows = numbers.toPandas()
    out: dict[str, np.ndarray] = {}

    def fill(name: str, part: pd.DataFrame, column: np.ndarray, width: int, flat: bool) -> None:
        array = np.zeros((1 if flat else int(part["position"].max()) + 1, width), np.float32)
        array[part["position"], column] = part["value"]
        out[name] = array[0] if flat else array

    for layer, part in rows.groupby("layer"):
        units = int(part["unit"].max()) + 1
        if layer.startswith("lstm"):
            gate = part["role"].map({"input": 0, "forget": 1, "cell": 2, "output": 3})
            for source, short in (("input", "w"), ("state", "u"), ("bias", "b")):
                own = part["source"] == source
                fill(f"{layer.replace('_', '')}_{short}", part[own], (gate[own] * units + part["unit"][own]).to_numpy(), GATES * units, source == "bias")
        elif layer == "norm":
            for role, short in (("mean", "mean"), ("variance", "var"), ("scale", "gamma"), ("shift", "beta")):
                own = part[part["role"] == role]
                fill(f"bn_{short}", own.assign(position=0), own["unit"].to_numpy(), units, True)
        else:
            for source, short in (("input", "w"), ("bias", "b")):
                own = part[part["source"] == source]
                fill(f"{'out' if layer == 'output' else 'dense'}_{short}", own, own["unit"].to_numpy(), units, source == "bias")
    missing = [k for k in REQUIRED_WEIGHTS if k not in out]
    if missing:
        raise ValueError(f"the weight table lacks {missing}")
    return out


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All hidden states of an LSTM layer over x of shape (batch, steps, inputs)."""
    n, steps, _ = x.shape
    units = u.shape[0]
    h = np.zeros((n, units), np.float32)
    c = np.zeros((n, units), np.float32)
    out = np.empty((n, steps, units), np.float32)
    for t in range(steps):
        z = x[:, t, :] @ w + h @ u + b
        i, f = _sigmoid(z[:, :units]), _sigmoid(z[:, units:2 * units])
        g, o = np.tanh(z[:, 2 * units:3 * units]), _sigmoid(z[:, 3 * units:])
        c = f * c + i * g
        h = o * np.tanh(c)
        out[:, t, :] = h
    return out


def forward(weights: dict[str, np.ndarray], inp: np.ndarray, eps: float = 1e-3) -> np.ndarray:
    """Model outputs for windows (batch, steps, inputs)."""
    inp = inp.astype(np.float32)
    h1 = _lstm(inp, weights["lstm1_w"], weights["lstm1_u"], weights["lstm1_b"])
    h2 = _lstm(h1, weights["lstm2_w"], weights["lstm2_u"], weights["lstm2_b"])[:, -1, :]
    bn = (h2 - weights["bn_mean"]) / np.sqrt(weights["bn_var"] + eps) * weights["bn_gamma"] + weights["bn_beta"]
    d = np.maximum(bn @ weights["dense_w"] + weights["dense_b"], 0.0)
    return (d @ weights["out_w"] + weights["out_b"])[:, 0]


def score_windows(samples: DataFrame, weights: dict[str, np.ndarray], keys: list[str], steps: int,
                  out: str = "prediction") -> DataFrame:
    """Score every sample (``x``, the inputs of all steps in one array without NULLs) in Arrow batches."""
    spark = samples.sparkSession
    shipped = spark.sparkContext.broadcast(weights)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in samples.schema.fields if f.name in keys]
                       + [f"`{out}` double"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                x = np.stack(pdf["x"].to_list()).reshape(len(pdf), steps, -1)
                yield pdf[keys].assign(**{out: forward(shipped.value, x).astype(np.float64)})

    return samples.select(*keys, "x").mapInPandas(run, schema)
