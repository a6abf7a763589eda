"""Profiling: summaries, missing counts, column profiles, correlations,
box-plot statistics and histograms.

Measures are unpivoted into ``(column, value)`` rows so one grouped aggregate
covers every column at once and the groups run in parallel. Correlations use
the ``regr_*`` aggregates, which skip rows where either side is NULL and give
pairwise-complete statistics in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.moments import pair_moments
from panelkit.operators.quantiles import exact_quantiles
from panelkit.spec import quote

_QS = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value",
                keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows (doubles)."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(quote(c)).cast("double").alias(value)) for c in cols
    ])).alias("_kv")).select(f"_kv.{name}", f"_kv.{value}")
    return stacked if keep_nulls else stacked.where(F.col(value).isNotNull())


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column's non-null values.

    Exact quartiles interpolate linearly at p * (count - 1) and
    come from the sort-based ``exact_quantiles``, whose memory per task is
    bounded. With ``approx`` quartiles come from ``percentile_approx`` and are
    values of the column whose rank is within 1/accuracy of the exact rank.
    """
    lv = long_values(df, cols, keep_nulls=True)
    if not approx:
        return _describe_sorted(df.sparkSession, lv, cols)
    q = F.percentile_approx("value", list(_QS), accuracy)
    stats = lv.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"))
    return stats.select(
        "column", "count", "mean", "std", "min",
        *[F.get("_q", i).cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))], "max")


def _describe_sorted(spark, lv: DataFrame, cols: Sequence[str]) -> DataFrame:
    stats = lv.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(lv, "column", "value", _QS)
    rows = [(c, q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75))) for c in cols]
    qdf = spark.createDataFrame(rows, "column string, q25 double, q50 double, q75 double")
    return stats.join(F.broadcast(qdf), "column", "right").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max")


def missing_report(df: DataFrame, cols: Sequence[str] | None = None, total_label: str = "__total__") -> DataFrame:
    """NULL count and share per column, plus a grand-total row."""
    cols = list(cols or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[(F.count(F.lit(1)) - F.count(F.col(quote(c)))).alias(f"_m{i}") for i, c in enumerate(cols)])
    per_col = row.select(F.col("_rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)
    ])).alias("_kv")).select("_rows", "_kv.column", "_kv.missing")
    cells = per_col.select("column", "missing", F.try_divide(F.col("missing"), F.col("_rows").cast("double")).alias("share"))
    total = row.select(F.lit(total_label).alias("column"),
                       sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0)).cast("long").alias("missing"),
                       F.try_divide(sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0)).cast("double"),
                                    (F.col("_rows") * len(cols)).cast("double")).alias("share"))
    return cells.select("column", F.col("missing").cast("long").alias("missing"), "share").unionByName(total)


def profile_columns(df: DataFrame, approx_distinct: bool = False) -> DataFrame:
    """Per column: Spark type, missing count and percent, distinct values, mean, std, min, max and a rank
    by missing percent (descending, ties by name)."""
    fields = df.schema.fields
    numeric = {f.name for f in fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"),
                 (F.col(quote(f.name)).cast("double") if f.name in numeric else F.lit(None).cast("double")).alias("num"),
                 (F.lit(None).cast("string") if f.name in numeric else F.col(quote(f.name)).cast("string")).alias("str"),
                 F.col(quote(f.name)).isNull().alias("null"))
        for f in fields])).alias("_kv")).select("_kv.*")
    distinct = (lambda c: F.approx_count_distinct(c, 0.01)) if approx_distinct else F.count_distinct
    agg = stacked.groupBy("column").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("null").cast("long")).alias("missing"),
        (distinct("num") + distinct("str")).cast("long").alias("distinct"),
        F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"), F.min("num").alias("min"),
        F.max("num").alias("max"))
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    out = agg.select(
        "column", types[F.col("column")].alias("dtype"), F.col("missing").cast("long").alias("missing"),
        (F.col("missing") * 100.0 / F.col("_rows")).alias("missing_pct"), "distinct", "mean", "std", "min", "max")
    # The result has one row per column, so an unpartitioned window is column-sized.
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("missing_pct").desc(), F.col("column"))).cast("int")
    return out.withColumn("rank", rank)


def distinct_estimates(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count, exact NULL count and a distinct-value estimate per column, from one pass of HyperLogLog sketches."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        x for i, c in enumerate(cols) for x in (
            (F.count(F.lit(1)) - F.count(F.col(quote(c)))).alias(f"_m{i}"),
            F.approx_count_distinct(F.col(quote(c)), rsd).alias(f"_d{i}"))]).first()
    rows = [(c, row["_rows"], row[f"_m{i}"], row[f"_d{i}"]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, rows bigint, missing bigint, distinct_estimate bigint")


def _corr(a: str, b: str):
    x, y = F.col(quote(b)), F.col(quote(a))
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.regr_count(y, x), F.try_divide(sxy, F.sqrt(sxx * syy))


def pair_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """n and Pearson correlation over rows where both columns are known; NULL for n < 2 or a constant side."""
    n, r = _corr(a, b)
    return df.agg(n.cast("long").alias("n"), r.alias("corr"))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete correlation of every ordered pair (a before b), with the number of rows that know both."""
    found = pair_moments(df, cols)
    r = found.correlations()
    rows = [(a, b, int(found.n[i, j]), None if np.isnan(r[i, j]) else float(r[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    return df.sparkSession.createDataFrame(rows, "a string, b string, n long, corr double")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Correlations as a small dict keyed by (a, b) in both orders."""
    r = pair_moments(df, cols).correlations()
    return {(a, b): None if np.isnan(r[i, j]) else float(r[i, j]) for i, a in enumerate(cols) for j, b in enumerate(cols) if i != j}


def box_stats(df: DataFrame, cols: Sequence[str], standardise: bool = True, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each column, after standard scaling.

    Values are standardised by mean and population std (1 when it is 0).
    Whiskers are the most extreme values inside q1 - 1.5 IQR and q3 + 1.5 IQR;
    outliers are the values outside.
    """
    lv = long_values(df, cols)
    stats = lv.groupBy("column").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    scale = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    z = (F.col("value") - F.col("_mean")) / scale if standardise else F.col("value")
    scaled = lv.join(F.broadcast(stats), "column").select("column", z.alias("z"))
    found = exact_quantiles(scaled, "column", "z", _QS)
    qs = df.sparkSession.createDataFrame(
        [(c, found[(c, 0.25)], found[(c, 0.5)], found[(c, 0.75)]) for c in cols if (c, 0.5) in found],
        "column string, q1 double, median double, q3 double")
    lo = F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    return scaled.join(F.broadcast(qs), "column").groupBy("column", "q1", "median", "q3").agg(
        F.min(F.when(F.col("z") >= lo, F.col("z"))).alias("whisker_low"),
        F.max(F.when(F.col("z") <= hi, F.col("z"))).alias("whisker_high"),
        F.count(F.when((F.col("z") < lo) | (F.col("z") > hi), 1)).cast("long").alias("outliers"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts and a Gaussian kernel density at each bin centre.

    Bins run from min to max; bin i covers [lo, hi) and the last also holds max.
    The bandwidth is Scott's rule, sample std * n^(-1/5). Each value adds to all
    bin counts and densities of its column in one aggregate, so rows are not
    multiplied by the bin count. Columns with fewer than two distinct values
    give no rows.
    """
    lv = long_values(df, cols)
    stats = lv.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                     F.count("value").alias("_n"), F.stddev_samp("value").alias("_sd"))
    stats = stats.where(F.col("_max") > F.col("_min")).withColumns({
        "_w": (F.col("_max") - F.col("_min")) / bins,
        "_h": F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))})
    j = lv.join(F.broadcast(stats), "column")  # a row per column
    edge = lambda i: F.col("_min") + i * F.col("_w")
    near = F.floor((F.col("value") - F.col("_min")) / F.col("_w"))  # rounding may put a value on an edge one bin off
    b = F.least(near - (F.col("value") < edge(near)).cast("int") + (F.col("value") >= edge(near + 1)).cast("int"), F.lit(bins - 1))
    norm = F.lit(1.0 / (2.0 * 3.141592653589793) ** 0.5)
    aggs = []
    for i in range(bins):
        lo = F.col("_min") + F.lit(i) * F.col("_w")
        hi = F.col("_min") + F.lit(i + 1) * F.col("_w")
        centre = (lo + hi) / 2
        u = (centre - F.col("value")) / F.col("_h")
        aggs.append(F.count(F.when(b == i, 1)).alias(f"_c{i}"))
        aggs.append(F.avg(F.exp(-(u * u) / 2) * norm / F.col("_h")).alias(f"_k{i}"))
    per = j.groupBy("column", "_min", "_w").agg(*aggs)
    return per.select("column", F.explode(F.array(*[
        F.struct(F.lit(i).alias("bin"), (F.col("_min") + F.lit(i) * F.col("_w")).alias("lo"),
                 (F.col("_min") + F.lit(i + 1) * F.col("_w")).alias("hi"),
                 F.col(f"_c{i}").cast("long").alias("count"), F.col(f"_k{i}").alias("density"))
        for i in range(bins)])).alias("_kv")).select("column", "_kv.*")
