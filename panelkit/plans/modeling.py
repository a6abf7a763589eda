"""Jobs that prepare and score models: scaling, variance and correlation
filters, correlation clusters, principal components, training windows,
batches and the metrics of a last-value forecast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import metrics, profile, scale, select, sequences
from panelkit.plans.common import CLEAN_PANEL_SQL, EARLY_TRAIN_END, SPEC, TRAIN_END, panel
from panelkit.session import dataset_root
from panelkit.sources.stage import StageStore
from panelkit.spec import MEASURES

SCALED_COLUMNS = ("gdp", "inflation_rate", "unemployment_rate", "exports", "imports")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures standardised with train-year means and population deviations; the scaler is saved."""
    p = panel(spark, tables_dir, cluster=False)
    model = scale.fit_standard(p.where(F.col("year") <= TRAIN_END), SCALED_COLUMNS)
    store = StageStore(spark, dataset_root(spark, tables_dir, "standard_scale"))
    model.save(spark, store.path("scaler"))
    return model.transform(p).select("country", "year", *SCALED_COLUMNS)


STANDARD_SCALE_SQL = CLEAN_PANEL_SQL + ", s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
    for c in SCALED_COLUMNS) + " FROM p WHERE year <= 2018)\nSELECT country, year, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS {c}" for c in SCALED_COLUMNS) + " FROM p, s\n"


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures centred by train medians and scaled by train interquartile ranges."""
    p = panel(spark, tables_dir, cluster=False)
    model = scale.fit_robust(p.where(F.col("year") <= EARLY_TRAIN_END), SCALED_COLUMNS)
    return model.transform(p).select("country", "year", *SCALED_COLUMNS)


ROBUST_SCALE_SQL = CLEAN_PANEL_SQL + ", s AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN coalesce(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25), 0) = 0"
    f" THEN 1 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS s_{c}"
    for c in SCALED_COLUMNS) + " FROM p WHERE year <= 2015)\nSELECT country, year, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS {c}" for c in SCALED_COLUMNS) + " FROM p, s\n"


def variance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures whose population variance on train years exceeds 0.01."""
    p = panel(spark, tables_dir, cluster=False).where(F.col("year") <= TRAIN_END)
    return select.variance_report(spark, p, MEASURES, 0.01)


VARIANCE_FILTER_SQL = CLEAN_PANEL_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, var_pop({c}) AS variance, "
    f"coalesce(var_pop({c}) > 0.01, false) AS kept FROM p WHERE year <= 2018"
    for i, c in enumerate(MEASURES)) + "\n"

TARGET = "gdp"
FILTER_ORDER = tuple(m for m in MEASURES if m != TARGET) + (TARGET,)


def correlation_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures dropped for |corr| > 0.9 with any earlier measure; GDP last and never dropped."""
    p = panel(spark, tables_dir, cluster=False).where(F.col("year") <= TRAIN_END)
    return select.correlation_report(spark, p, FILTER_ORDER, 0.9, TARGET)


CORRELATION_FILTER_SQL = CLEAN_PANEL_SQL.replace("FROM panel)", "FROM panel WHERE year <= 2018)") + ", c AS (" + \
    " UNION ALL ".join(
        f"SELECT {j + 1} AS pos, abs(regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0)) AS r "
        f"FROM p" for j, b in enumerate(FILTER_ORDER) for a in FILTER_ORDER[:j]) + "), f AS (" + \
    " UNION ALL ".join(f"SELECT '{b}' AS feature, {j + 1} AS position" for j, b in enumerate(FILTER_ORDER)) + """)
SELECT feature, position::INTEGER AS position, (SELECT max(r) FROM c WHERE c.pos = f.position) AS max_abs_corr,
  coalesce((SELECT max(r) FROM c WHERE c.pos = f.position) > 0.9, false) AND feature <> 'gdp' AS dropped FROM f
"""


def _train_corr(spark: SparkSession, tables_dir: str):
    p = panel(spark, tables_dir, cluster=False)
    return p, profile.correlation_matrix(p.where(F.col("year") <= EARLY_TRAIN_END), MEASURES)


def correlation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures grouped into connected clusters of |corr| > 0.90 on train years."""
    _, corr = _train_corr(spark, tables_dir)
    clusters = select.correlation_clusters(corr, MEASURES, 0.9)
    rows = [(f, i) for i, members in enumerate(clusters) for f in members]
    return spark.createDataFrame(rows, "feature string, cluster int")


def compress_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each correlated cluster replaced by its centred first principal component score (long form)."""
    p, corr = _train_corr(spark, tables_dir)
    clusters = select.correlation_clusters(corr, MEASURES, 0.9)
    train = p.where(F.col("year") <= EARLY_TRAIN_END)
    parts = []
    for i, members in enumerate(clusters):
        model = select.fit_pca(train, members, k=1)
        parts.append(select.complete_rows(p, members).select(
            "country", "year", F.lit(f"PCA_Cluster_{i}").alias("name"), model.score(0).alias("score")))
    if not parts:
        return spark.createDataFrame([], "country string, year int, name string, score double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five centred principal component scores of all measures over complete rows."""
    p = panel(spark, tables_dir, cluster=False)
    model = select.fit_pca(p, MEASURES, k=5)
    full = select.complete_rows(p, MEASURES)
    return full.select("country", "year", *[model.score(k).alias(f"pc{k + 1}") for k in range(5)])


NEXT_STEP_FEATURES = ("gdp", "inflation_rate", "unemployment_rate", "exports", "imports")
SAME_STEP_FEATURES = ("exports", "imports", "investment", "government_spending", "population")
SAME_STEP_TARGETS = ("gdp", "inflation_rate", "unemployment_rate")


def make_sequences_next_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-row feature windows per area labelled with the next row's GDP."""
    p = panel(spark, tables_dir)
    return sequences.make_sequences(p, NEXT_STEP_FEATURES, "gdp", SPEC, 5, horizon=1)


def _seq_sql(features, lo: int, hi: str, y: str, n: int) -> str:
    return CLEAN_PANEL_SQL + f""", s AS (SELECT country, year,
  list([{', '.join(features)}]) OVER (PARTITION BY country ORDER BY year ROWS BETWEEN {lo} PRECEDING AND {hi}) AS x,
  {y} AS y FROM p)
SELECT country, year, x, y FROM s WHERE len(x) = {n}
"""


MAKE_SEQUENCES_NEXT_STEP_SQL = _seq_sql(NEXT_STEP_FEATURES, 5, "1 PRECEDING", "gdp", 5)


def make_sequences_same_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-row windows per area labelled with the last row's GDP, inflation and unemployment."""
    p = panel(spark, tables_dir)
    return sequences.make_sequences(p, SAME_STEP_FEATURES, list(SAME_STEP_TARGETS), SPEC, 5, horizon=0)


MAKE_SEQUENCES_SAME_STEP_SQL = _seq_sql(SAME_STEP_FEATURES, 4, "CURRENT ROW",
                                        "[gdp, inflation_rate, unemployment_rate]", 5)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded shuffle of next-step training samples (label year <= 2018) into batches of 32."""
    samples = make_sequences_next_step(spark, tables_dir).where(F.col("year") <= TRAIN_END).select("country", "year")
    # Shards depend only on the input size, so the same seed and input give the same batches on any cluster.
    shards = max(64, math.ceil(samples.count() / 1_000_000))
    return sequences.assign_batches(samples, ["country", "year"], 32, 42, shards)


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's last five feature rows and last year."""
    p = panel(spark, tables_dir)
    return sequences.latest_window(p, NEXT_STEP_FEATURES, SPEC, 5)


LATEST_WINDOW_SQL = CLEAN_PANEL_SQL + f""", s AS (SELECT country, year AS last_year,
  list([{', '.join(NEXT_STEP_FEATURES)}]) OVER (PARTITION BY country ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS x,
  row_number() OVER (PARTITION BY country ORDER BY year DESC) AS rk FROM p)
SELECT country, last_year, x FROM s WHERE rk = 1 AND len(x) = 5
"""


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.last_value_pairs(panel(spark, tables_dir), "gdp", SPEC)


_PAIRS_SQL = CLEAN_PANEL_SQL + """, pr AS (SELECT * FROM (SELECT country, year, gdp AS actual,
  lag(gdp) OVER (PARTITION BY country ORDER BY year) AS predicted FROM p) t
  WHERE actual IS NOT NULL AND predicted IS NOT NULL)
"""


def r2_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled R-squared (with the stabilising constant) of the last-value GDP forecast."""
    return metrics.pooled_r2(_pairs(spark, tables_dir))


R2_POOLED_SQL = _PAIRS_SQL + """SELECT count(*)::BIGINT AS n, sum((actual - predicted) ^ 2) AS ss_res,
  CASE WHEN count(*) > 0 THEN 1 - sum((actual - predicted) ^ 2)
    / (sum(actual * actual) - count(*) * avg(actual) * avg(actual) + 1e-7) END AS r2 FROM pr
"""


def r2_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean R-squared over consecutive batches of 32 last-value GDP pairs."""
    return metrics.batch_r2(_pairs(spark, tables_dir), ["year"], 32, "country")


R2_PER_BATCH_SQL = _PAIRS_SQL + """, b AS (SELECT *, (row_number() OVER (ORDER BY country, year) - 1) // 32 AS batch FROM pr),
r AS (SELECT batch, 1 - sum((actual - predicted) ^ 2) / NULLIF(sum((actual - m) ^ 2), 0) AS r2
      FROM (SELECT *, avg(actual) OVER (PARTITION BY batch) AS m FROM b) t GROUP BY batch)
SELECT count(*)::BIGINT AS batches, avg(r2) AS mean_r2 FROM r
"""


def evaluate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE, RMSE and R-squared of the last-value GDP forecast per split."""
    pairs = _pairs(spark, tables_dir).withColumn(
        "split", F.when(F.col("year") <= TRAIN_END, "train").otherwise("test"))
    return metrics.regression_metrics(pairs, ["split"])


EVALUATE_FORECAST_SQL = _PAIRS_SQL + """, s AS (SELECT *, CASE WHEN year <= 2018 THEN 'train' ELSE 'test' END AS split,
  avg(actual) OVER (PARTITION BY CASE WHEN year <= 2018 THEN 'train' ELSE 'test' END) AS m FROM pr)
SELECT split, count(*)::BIGINT AS n, avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  1 - sum((actual - predicted) ^ 2) / NULLIF(sum((actual - m) ^ 2), 0) AS r2 FROM s GROUP BY split
"""
