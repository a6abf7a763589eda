"""Feature selection and reduction: variance and correlation filters,
boosted-tree importances, recursive elimination, correlation clusters and
principal components.

Statistics are computed by Spark aggregates; what reaches the driver is
column-sized (one number per column or per pair of columns), and scores of
rows are projected back on Spark as linear expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.moments import pair_moments
from panelkit.operators.profile import correlation_matrix
from panelkit.session import checkpoint
from panelkit.spec import quote


def variances(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.var_pop(quote(c)).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(cols)}


def variance_report(spark: SparkSession, df: DataFrame, cols: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Per column in order: position (1-based), population variance, kept = variance > threshold."""
    v = variances(df, cols)
    rows = [(c, i + 1, v[c], bool(v[c] is not None and v[c] > threshold)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "feature string, position int, variance double, kept boolean")


def max_abs_prior_corr(corr: dict, cols: Sequence[str]) -> list[float | None]:
    """For each column, the largest |corr| with any earlier column (NULL pairs ignored)."""
    out = []
    for j, b in enumerate(cols):
        vals = [abs(corr[(a, b)]) for a in cols[:j] if corr.get((a, b)) is not None]
        out.append(max(vals) if vals else None)
    return out


def correlation_report(spark: SparkSession, df: DataFrame, cols: Sequence[str], threshold: float = 0.9,
                       target: str | None = None) -> DataFrame:
    """Per column in order: position, max |corr| with any earlier column (dropped ones included),
    dropped = that exceeds the threshold; the target is never dropped."""
    corr = correlation_matrix(df, cols)
    best = max_abs_prior_corr(corr, cols)
    rows = [(c, i + 1, best[i], bool(best[i] is not None and best[i] > threshold and c != target))
            for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "feature string, position int, max_abs_corr double, dropped boolean")


def correlation_clusters(corr: dict, cols: Sequence[str], threshold: float = 0.9) -> list[list[str]]:
    """Connected components (two or more members) of the graph linking |corr| > threshold.

    Components are numbered by their first member in ``cols`` order; members
    keep ``cols`` order. The graph is column-sized.
    """
    parent = {c: c for c in cols}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            r = corr.get((a, b))
            if r is not None and abs(r) > threshold:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[rb] = ra
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(find(c), []).append(c)
    clusters = [g for g in groups.values() if len(g) >= 2]
    return sorted(clusters, key=lambda g: cols.index(g[0]))


class PCAModel:
    """Centred principal components of complete rows: means and unit loadings per component.

    Each component is signed so its largest-magnitude loading is positive.
    """

    def __init__(self, cols: Sequence[str], means: np.ndarray, components: np.ndarray, variances: np.ndarray):
        self.cols, self.means, self.components, self.explained = list(cols), means, components, variances

    def score(self, k: int) -> Column:
        v = self.components[k]
        expr = None
        for c, m, w in zip(self.cols, self.means, v):
            term = (F.col(quote(c)) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        return expr


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols))


def fit_pca(df: DataFrame, cols: Sequence[str], k: int | None = None) -> PCAModel:
    """Fit on rows complete in ``cols``: one pass for means and the sample covariance matrix
    (column-sized), then an eigen-decomposition on the driver."""
    cols = list(cols)
    found, n = pair_moments(complete_rows(df, cols), cols), len(cols)
    cov, means = found.products / max(1, found.n[0, 0] - 1), np.diag(found.means)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for v in vecs:
        if v[np.argmax(np.abs(v))] < 0:
            v *= -1
    k = k or n
    return PCAModel(cols, means, vecs[:k], vals[:k])


def boosted_importances(df: DataFrame, features: Sequence[str], target: str, max_iter: int = 200,
                        step_size: float = 0.05, max_depth: int = 5, seed: int = 42) -> dict[str, float]:
    """Feature importances of gradient-boosted regression trees (normalised to sum to 1, or all 0)."""
    feats = list(features)
    data = df.select(*[F.col(quote(c)).cast("double").alias(f"_f{i}") for i, c in enumerate(feats)],
                     F.col(quote(target)).cast("double").alias("_y"))
    data = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(feats))], outputCol="_x").transform(data)
    gbt = GBTRegressor(featuresCol="_x", labelCol="_y", maxIter=max_iter, stepSize=step_size, maxDepth=max_depth,
                       seed=seed, checkpointInterval=25)
    imp = gbt.fit(data).featureImportances.toArray()
    return {c: float(imp[i]) if i < len(imp) else 0.0 for i, c in enumerate(feats)}


def rank_importances(imp: dict[str, float]) -> list[tuple[str, float, int]]:
    """(feature, importance, rank) with rank 1 for the largest, ties by feature name."""
    ordered = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(ordered)]


def recursive_elimination(df: DataFrame, candidates: Sequence[str], target: str, keep: int = 10,
                          max_iter: int = 100, seed: int = 42, max_depth: int = 5,
                          step_size: float = 0.1) -> dict[str, int]:
    """Refit boosted trees and drop the least important candidate until ``keep`` remain.

    Returns elimination ranks: 1 for survivors, else 2 + the number of
    candidates removed after it. Ties in importance drop the later candidate.
    The training frame is checkpointed once so every refit reads the same data.
    """
    data = checkpoint(df.select(*[quote(c) for c in candidates], quote(target)))
    remaining = list(candidates)
    removed: list[str] = []
    while len(remaining) > keep:
        imp = boosted_importances(data, remaining, target, max_iter=max_iter, step_size=step_size,
                                  max_depth=max_depth, seed=seed)
        low = min(imp[c] for c in remaining)
        weakest = [c for c in remaining if imp[c] == low][-1]
        remaining.remove(weakest)
        removed.append(weakest)
    ranks = {c: 1 for c in remaining}
    for i, c in enumerate(removed):
        ranks[c] = 2 + (len(removed) - 1 - i)
    return ranks
