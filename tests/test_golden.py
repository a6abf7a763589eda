"""Small hand-computed cases for the window, cleaning, scaling, sequence and metric operators.

The series are made up for the tests; expected values are computed by hand.
"""

import math

import pytest
from pyspark.sql import functions as F

from panelkit.operators import  outliers, scalar, sequences, timeseries as ts
from panelkit.spec import PanelSpec

SPEC = PanelSpec("country", "year")
_ = None


def series(spark, values, years=None, country="A"):
    years = years or list(range(2000, 2000 + len(values)))
    rows = [(country, y, None if v is None else float(v)) for y, v in zip(years, values)]
    return spark.createDataFrame(rows, "country string, year int, x double")


def col(df, name="x"):
    return [r[name] for r in df.orderBy("country", "year").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, rel_tol=tol, abs_tol=tol), (values, expected)


def test_hampel(spark):
    out = outliers.hampel(series(spark, [10, 11, 12, 11, 100, 12, 13]), "x", "c", spec=SPEC)
    approx(col(out, "c"), [10, 11, 12, 11, 11, 12, 13])


def test_hampel_zero_mad(spark):
    out = outliers.hampel(series(spark, [5, 5, 5, 5, 6]), "x", "c", spec=SPEC)
    approx(col(out, "c"), [5, 5, 5, 5, 5])


def test_pct_change(spark):
    out = series(spark, [100, 110, 0, 5]).withColumn("p", ts.pct_change(SPEC, "x"))
    approx(col(out, "p"), [_, 0.1, -1, _])


def test_volatility_full_and_partial(spark):
    df = series(spark, [1, 2, 3, 4, 5, 50])
    full = df.withColumn("v", ts.rolling_std(SPEC, "x", 5, include_current=False))
    part = df.withColumn("v", ts.rolling_std(SPEC, "x", 5, include_current=False, min_periods=2))
    approx(col(full, "v"), [_, _, _, _, _, 1.581139])
    approx(col(part, "v"), [_, _, 0.707107, 1, 1.290994, 1.581139])


def test_shock_flags(spark):
    df = series(spark, [1, 2, 1, 2, 1, 1e9])
    out = df.withColumns({"s": ts.shock_flag(SPEC, "x"), "si": ts.shock_flag(SPEC, "x", include_current=True)})
    assert col(out, "s") == [0, 0, 0, 0, 0, 1]
    assert col(out, "si") == [0] * 6


def test_period_rank_ties_and_nulls(spark):
    rows = [(c, 2000, v) for c, v in zip("ABCDE", [10.0, 20.0, 20.0, 30.0, None])]
    df = spark.createDataFrame(rows, "country string, year int, x double")
    out = ts.period_average_ranks(df, {"x": "r"}, ["country", "year"], buckets=2)
    approx(col(out, "r"), [1, 2.5, 2.5, 4, _])


def test_period_rank_many_buckets_matches_plain_rank(spark):
    rows = [(f"c{i:03d}", 2000 + i % 3, float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "country string, year int, x double")
    got = {(r.country, r.year): r.r for r in ts.period_average_ranks(df, {"x": "r"}, ["country", "year"], buckets=16).collect()}
    for (c, y), r in got.items():
        v = next(x for cc, yy, x in rows if cc == c and yy == y)
        same = [x for cc, yy, x in rows if yy == y]
        less = sum(1 for x in same if x < v)
        ties = sum(1 for x in same if x == v)
        assert r == less + (ties + 1) / 2


def test_inflation_bins_are_right_closed(spark):
    df = series(spark, [2, 2.01, 5, 10, 10.01, _])
    label, code = scalar.bin_levels("x", [2, 5, 10], ["Low", "Normal", "High", "Extreme"])
    out = df.withColumns({"l": label, "c": code})
    assert col(out, "l") == ["Low", "Normal", "Normal", "High", "Extreme", None]
    assert col(out, "c") == [0, 1, 1, 2, 3, None]


def test_signed_log(spark):
    out = series(spark, [-9, 0, 9]).withColumn("s", scalar.signed_log1p("x"))
    approx(col(out, "s"), [-2.302585, 0, 2.302585])


def test_sequences_next_and_same_step(spark):
    df = series(spark, [1, 2, 3, 4, 5, 6, 7])
    nxt = sequences.make_sequences(df, ["x"], "x", SPEC, 5, 1).orderBy("year").collect()
    assert [[v[0] for v in r.x] for r in nxt] == [[1, 2, 3, 4, 5], [2, 3, 4, 5, 6]]
    assert [r.y for r in nxt] == [6, 7]
    same = sequences.make_sequences(df.withColumn("t", F.col("x")), ["x"], ["t"], SPEC, 5, 0).orderBy("year").collect()
    assert [r.x[-1][0] for r in same] == [5, 6, 7]


def test_one_row_entity_gives_no_window(spark):
    df = series(spark, [1.0], country="solo")
    assert sequences.make_sequences(df, ["x"], "x", SPEC, 5, 1).count() == 0
    assert sequences.latest_window(df, ["x"], SPEC, 5).count() == 0


def test_windows_never_cross_entities(spark):
    a = series(spark, [1, 2, 3], country="A")
    b = series(spark, [100, 200, 300], country="B")
    out = a.unionByName(b).withColumn("l", ts.lag(SPEC, "x"))
    assert [r.l for r in out.where("country = 'B'").orderBy("year").collect()] == [None, 100, 200]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_features_ignore_partitioning(spark, parts):
    rows = [(f"c{i % 5}", 2000 + i // 5, float(i * i % 17)) for i in range(60)]
    df = spark.createDataFrame(rows, "country string, year int, x double").repartition(parts)
    got = sorted((r.country, r.year, r.v) for r in df.withColumn(
        "v", ts.rolling_std(SPEC, "x", 3)).collect())
    ref = sorted((r.country, r.year, r.v) for r in spark.createDataFrame(rows, "country string, year int, x double")
                 .coalesce(1).withColumn("v", ts.rolling_std(SPEC, "x", 3)).collect())
    assert got == ref


def test_sorted_quantiles_match_brute_force(spark):
    import numpy as np

    from panelkit.operators.quantiles import column_quantiles

    # Values made up for the test: ties, a constant column and an all-NULL column.
    rng = np.random.default_rng(3)
    a = rng.integers(0, 20, 501).astype(float)
    rows = [(float(a[i]), 7.0, None) for i in range(501)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    fast = column_quantiles(df, ["a", "b", "c"], probs)
    for p in probs:
        assert fast[("a", p)] == float(np.quantile(a, p))
        assert fast[("b", p)] == 7.0
        assert fast[("c", p)] is None


def test_quantiles_of_a_column_with_one_frequent_value(spark):
    import numpy as np

    from panelkit.operators.quantiles import column_quantiles

    # Made up for the test: nine tenths of the values are equal.
    values = [5.0] * 900 + [float(k) for k in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(7)
    found = column_quantiles(df, ["a"], [0.01, 0.04, 0.5, 0.97])
    for p in (0.01, 0.04, 0.5, 0.97):
        assert abs(found[("a", p)] - np.quantile(values, p)) < 1e-9
