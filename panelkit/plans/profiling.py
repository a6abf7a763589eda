"""Profiling jobs: summaries, missing values, column profiles, correlations,
box plots and histograms of the panel, and distinct estimates of the long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import profile
from panelkit.plans.common import CLEAN_PANEL_SQL, panel
from panelkit.sources.tables import read_table
from panelkit.spec import MEASURES


def describe_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of every measure."""
    return profile.describe(panel(spark, tables_dir, cluster=False), MEASURES)


def _long_sql(cols, nulls: bool) -> str:
    cond = "" if nulls else " WHERE {c} IS NOT NULL"
    return " UNION ALL ".join(f"SELECT '{c}' AS col, {c}::DOUBLE AS value FROM p" + cond.format(c=c) for c in cols)


DESCRIBE_PANEL_SQL = CLEAN_PANEL_SQL + ", l AS (" + _long_sql(MEASURES, True) + """)
SELECT col AS "column", count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY col
"""


def describe_panel_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_panel with approximate quartiles (rank error within 1% of the count)."""
    return profile.describe(panel(spark, tables_dir, cluster=False), MEASURES, approx=True, accuracy=1000)


_PANEL_COLUMNS = ("country", "year") + MEASURES


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and share of every panel column, with a grand total."""
    return profile.missing_report(panel(spark, tables_dir, cluster=False), _PANEL_COLUMNS)


MISSING_REPORT_SQL = CLEAN_PANEL_SQL + ", m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, (count(*) - count({c}))::BIGINT AS missing, count(*) AS n FROM p" for c in _PANEL_COLUMNS
) + """)
SELECT col AS "column", missing, missing / n AS share FROM m
UNION ALL SELECT '__total__', sum(missing)::BIGINT, sum(missing) / (max(n) * 16) FROM m
"""


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel column: type, missing, distinct, mean, std, range; ranked by missing percent."""
    return profile.profile_columns(panel(spark, tables_dir, cluster=False))


PROFILE_COLUMNS_SQL = CLEAN_PANEL_SQL + ", s AS (SELECT 'country' AS col, 'string' AS dtype, "\
    "(count(*) - count(country))::BIGINT AS missing, (count(*) - count(country)) * 100.0 / count(*) AS missing_pct, "\
    "count(DISTINCT country)::BIGINT AS \"distinct\", NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, "\
    "NULL::DOUBLE AS max FROM p UNION ALL " + " UNION ALL ".join(
        f"SELECT '{c}', '{'int' if c == 'year' else 'double'}', (count(*) - count({c}))::BIGINT, "
        f"(count(*) - count({c})) * 100.0 / count(*), count(DISTINCT {c})::BIGINT, avg({c}), stddev_samp({c}), "
        f"min({c})::DOUBLE, max({c})::DOUBLE FROM p" for c in ("year",) + MEASURES) + """)
SELECT col AS "column", dtype, missing, missing_pct, "distinct", mean, std, min, max,
  (row_number() OVER (ORDER BY missing_pct DESC, col))::INTEGER AS rank FROM s
"""


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and NULL counts and HyperLogLog distinct estimates of every observations column."""
    return profile.distinct_estimates(read_table(spark, tables_dir, "observations"))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of inflation and interest rate over rows where both are known."""
    return profile.pair_correlation(panel(spark, tables_dir, cluster=False), "inflation_rate", "interest_rate")


PAIR_CORRELATION_SQL = CLEAN_PANEL_SQL + """
SELECT regr_count(interest_rate, inflation_rate)::BIGINT AS n,
  regr_sxy(interest_rate, inflation_rate)
    / NULLIF(sqrt(regr_sxx(interest_rate, inflation_rate) * regr_syy(interest_rate, inflation_rate)), 0) AS corr
FROM p
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of measures (a before b)."""
    return profile.correlation_pairs(panel(spark, tables_dir, cluster=False), MEASURES)


CORRELATION_MATRIX_SQL = CLEAN_PANEL_SQL + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, regr_count({b}, {a})::BIGINT AS n, "
    f"regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) AS corr FROM p"
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]) + "\n"


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each standardised measure."""
    return profile.box_stats(panel(spark, tables_dir, cluster=False), MEASURES)


BOX_STATS_SQL = CLEAN_PANEL_SQL + ", l AS (" + _long_sql(MEASURES, False) + """),
s AS (SELECT col, avg(value) AS m, stddev_pop(value) AS sd FROM l GROUP BY col),
z AS (SELECT l.col, (value - m) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS z FROM l JOIN s ON l.col = s.col),
q AS (SELECT col, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS med, quantile_cont(z, 0.75) AS q3
      FROM z GROUP BY col)
SELECT z.col AS "column", q1, med AS median, q3,
  min(z) FILTER (WHERE z >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(z) FILTER (WHERE z <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE z < q1 - 1.5 * (q3 - q1) OR z > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM z JOIN q ON z.col = q.col GROUP BY z.col, q1, med, q3
"""


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bin histogram and Gaussian density of each measure."""
    return profile.histogram(panel(spark, tables_dir, cluster=False), MEASURES, bins=20)


HISTOGRAM_SQL = CLEAN_PANEL_SQL + ", l AS (" + _long_sql(MEASURES, False) + """),
s AS (SELECT col, min(value) AS mn, (max(value) - min(value)) / 20 AS w,
        stddev_samp(value) * pow(count(value), -0.2) AS h FROM l GROUP BY col HAVING max(value) > min(value)),
b AS (SELECT s.col, g.i AS bin, mn + g.i * w AS lo, mn + (g.i + 1) * w AS hi, h
      FROM s, (SELECT generate_series AS i FROM generate_series(0, 19)) g)
SELECT b.col AS "column", bin::INTEGER AS bin, lo, hi,
  count(*) FILTER (WHERE l.value >= lo AND (l.value < hi OR bin = 19))::BIGINT AS count,
  avg(exp(-pow(((lo + hi) / 2 - l.value) / b.h, 2) / 2) / (b.h * sqrt(2 * pi()))) AS density
FROM b JOIN s ON b.col = s.col JOIN l ON l.col = b.col GROUP BY b.col, bin, lo, hi
"""
