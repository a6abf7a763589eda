"""Fitted operators: planted signals are found, fits use train rows only, and
driver-side linear algebra agrees with NumPy."""

import math

import numpy as np
from pyspark.sql import functions as F

from panelkit.operators import select, sequence_model
from panelkit.plans import learning, modeling
from panelkit.spec import PanelSpec
from tests.oracle import data_dir

SPEC = PanelSpec("country", "year")


def planted(spark, n=400, seed=1):
    """Synthetic panel made up for the tests: y depends on a only."""
    rng = np.random.default_rng(seed)
    a, b, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = 3 * a + 0.1 * noise
    rows = [(f"c{i % 20}", 1990 + i // 20, float(a[i]), float(b[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "country string, year int, a double, b double, y double")


def test_importance_finds_planted_feature(spark):
    imp = select.boosted_importances(planted(spark), ["a", "b"], "y", max_iter=10)
    assert imp["a"] > imp["b"]
    assert math.isclose(sum(imp.values()), 1.0, rel_tol=1e-6)


def test_recursive_elimination_keeps_signal(spark):
    ranks = select.recursive_elimination(planted(spark), ["b", "a", "year"], "y", keep=1, max_iter=5)
    assert ranks["a"] == 1 and sorted(ranks.values()) == [1, 2, 3]


def test_pca_matches_numpy(spark):
    df = planted(spark)
    model = select.fit_pca(df, ["a", "b", "y"])
    x = np.array([[r.a, r.b, r.y] for r in df.collect()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argmax(vals)]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    assert np.allclose(model.components[0], top, atol=1e-8)
    scores = [r.s for r in df.select(model.score(0).alias("s")).collect()]
    assert np.allclose(scores, (x - x.mean(axis=0)) @ top, atol=1e-8)


def test_correlation_clusters_connected_components():
    corr = {("a", "b"): 0.95, ("b", "c"): 0.2, ("a", "c"): 0.1, ("c", "d"): -0.99, ("a", "d"): 0.0, ("b", "d"): 0.0}
    corr.update({(b, a): v for (a, b), v in list(corr.items())})
    assert select.correlation_clusters(corr, ["a", "b", "c", "d", "e"], 0.9) == [["a", "b"], ["c", "d"]]


def test_batches_are_full_deterministic_and_shuffled(spark):
    a = modeling.assign_batches(spark, data_dir("sf0.1")).collect()
    b = modeling.assign_batches(spark, data_dir("sf0.1")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {}
    for r in a:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert max(sizes.values()) <= 32 and sum(1 for s in sizes.values() if s < 32) <= 1
    assert sorted(sizes) == list(range(len(sizes)))
    first = sorted((r.country, r.year) for r in a if r.batch == 0)
    assert len({c for c, _ in first}) > 1


def test_forecaster_beats_train_mean(spark):
    bt = learning.forecast_backtest(spark, data_dir("sf0.01")).collect()
    train_mean = learning._panel_samples(spark, data_dir("sf0.01"))[1].where(
        "split = 'train' AND y IS NOT NULL").agg(F.avg("y")).first()[0]
    model_mse = np.mean([r.residual ** 2 for r in bt])
    mean_mse = np.mean([(r.actual - train_mean) ** 2 for r in bt])
    assert model_mse < mean_mse and all(math.isfinite(r.predicted) for r in bt)


def test_recurrent_cell_matches_a_cell_computed_by_hand():
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    w, u, b = [0.5, -0.3, 0.8, 0.2], [0.1, 0.4, -0.6, 0.7], [0.0, 1.0, 0.1, -0.2]
    h = c = 0.0
    for x in (1.0, -2.0):
        i, f, g, o = (w[k] * x + u[k] * h + b[k] for k in range(4))
        c = sigmoid(f) * c + sigmoid(i) * math.tanh(g)
        h = sigmoid(o) * math.tanh(c)
    got = sequence_model._lstm(np.array([[[1.0], [-2.0]]]), np.array([w]), np.array([u]), np.array(b))
    assert abs(got[0, -1, 0] - h) < 1e-6


def test_feature_stage_forecaster_beats_train_mean(spark):
    from panelkit.plans import daily

    d = data_dir("sf0.01")
    bt = daily.train_and_evaluate_forecaster(spark, d).collect()
    samples = daily.window_samples(daily._features(spark, d), [daily.TARGET, *daily.ENGINEERED])
    mean = samples.where("split = 'train'").agg(F.avg("y")).first()[0]
    model_mse = np.mean([r.residual ** 2 for r in bt])
    mean_mse = np.mean([(r.actual - mean) ** 2 for r in bt])
    assert bt and model_mse < mean_mse and all(math.isfinite(r.predicted) for r in bt)
