"""Correlations, ranks, dummies and histogram edges on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from panelkit.operators import profile, select
from panelkit.operators.encode import EntityDummies
from panelkit.operators.timeseries import period_average_ranks
from panelkit.plans import features, modeling, profiling, relational
from panelkit.sources.stage import StageStore
from tests.oracle import data_dir


def gappy(spark, n=400):
    """Four columns with gaps: far from zero, related, constant, and mostly unknown."""
    rng = np.random.default_rng(7)
    a = rng.normal(size=n) + 1e6
    table = np.column_stack([a, 2 * a + rng.normal(size=n), np.full(n, 3.5), rng.normal(size=n)])
    table[rng.random(table.shape) < [0.2, 0.1, 0.0, 0.95]] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in table]
    return table, spark.createDataFrame(rows, "a double, b double, c double, `d e` double").repartition(5)


def test_principal_components_equal_numpy(spark):
    table, df = gappy(spark)
    full = table[~np.isnan(table[:, :2]).any(axis=1)][:, :2]
    model = select.fit_pca(df, ["a", "b"])
    assert np.allclose(model.explained, np.linalg.eigvalsh(np.cov(full.T))[::-1], rtol=1e-8)
    assert np.allclose(model.means, full.mean(axis=0))


def test_period_means_leave_the_rows_where_they_are(spark):
    found = features.period_means(spark, data_dir("sf0.001"))
    assert found.count() and "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_ranks_where_nearly_all_values_are_equal(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{i}", year, None if i % 50 == 0 else 1.0 if rng.random() < 0.9 else float(rng.integers(-20, 20))) for i in range(3000) for year in (2000, 2001)]
    df = spark.createDataFrame(rows, "country string, year int, x double")
    found = {(r.country, r.year): r.r for r in period_average_ranks(df, {"x": "r"}, ["country", "year"], buckets=4).collect()}
    assert len(found) == len(rows)
    for year in (2000, 2001):
        own = [(c, x) for c, y, x in rows if y == year and x is not None]
        values = np.array([x for _, x in own])
        assert all(found[c, year] == (values < x).sum() + ((values == x).sum() + 1) / 2 for c, x in own)
        assert all(found[c, y] is None for c, y, x in rows if y == year and x is None)


def test_values_on_an_inner_edge_belong_to_the_bin_above(spark):
    values = [3.9, 5.5, 5.9]
    rows = profile.histogram(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [sum(r.lo <= v < r.hi or (r.bin == 19 and v == 5.9) for v in values) for r in rows]
    assert sum(r["count"] for r in rows) == 3


def test_a_regression_reads_the_dummies(spark, tmp_path):
    rows = [(a, float(k), effect) for a, effect in (("A", 0.0), ("B", 5.0), ("C d", -2.0)) for k in range(5)]
    train = spark.createDataFrame(rows, "area string, k double, y double")
    store = StageStore(spark, str(tmp_path))
    dummies = EntityDummies.load(spark, store.save_model("d", EntityDummies.fit(train, "area")))
    model = LinearRegression(featuresCol="v", labelCol="y").fit(dummies.transform(train, "v"))
    asked = dummies.transform(spark.createDataFrame([("A",), ("C d",), ("new",)], "area string"), "v")
    assert {r.area: (r.v.toArray().tolist(), round(r.prediction, 6)) for r in model.transform(asked).collect()} == {
        "A": ([0, 0], 0), "C d": ([0, 1], -2), "new": ([0, 0], 0)}
    one = EntityDummies.fit(train.where("area = 'A'"), "area").transform(train, "v")
    assert one.count() == 15


def test_each_panel_row_has_the_dummy_of_its_area(spark):
    found = relational.one_hot_entities(spark, data_dir("sf0.01")).collect()
    known = sorted({r.country for r in found if r.year <= 2018})
    assert all(r.area_dummies.toArray().tolist() == [float(r.country == c) for c in known[1:]] for r in found)


def test_compressed_clusters_are_centred_and_follow_their_members(spark):
    d = data_dir("sf0.01")
    scores = modeling.compress_clusters(spark, d)
    clusters = modeling.correlation_clusters(spark, d).collect()
    assert {r.name for r in scores.select("name").distinct().collect()} == {f"PCA_Cluster_{r.cluster}" for r in clusters}
    panel = relational.stage_panel(spark, d)
    first = [r.feature for r in clusters if r.cluster == 0]
    joined = scores.where("name = 'PCA_Cluster_0'").join(panel, ["country", "year"]).where(F.col("year") <= 2015)
    assert max(abs(joined.agg(F.corr("score", m)).first()[0]) for m in first) > 0.95
    spread = joined.agg(F.avg("score"), F.stddev("score")).first()
    assert abs(spread[0]) < 1e-6 * spread[1]


def test_approximate_summaries_are_near_the_exact_ones(spark):
    d = data_dir("sf0.1")
    exact = {r[0]: r for r in profiling.describe_panel(spark, d).collect()}
    panel = relational.stage_panel(spark, d)
    for r in profiling.describe_panel_approx(spark, d).collect():
        assert r["count"] == exact[r[0]]["count"] and r["mean"] == pytest.approx(exact[r[0]]["mean"])
        for name, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            if name in r and r[name] is not None:
                below = panel.where(F.col(r[0]) <= r[name]).count() / r["count"]
                assert abs(below - share) < 0.02
