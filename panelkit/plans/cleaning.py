"""Cleaning jobs: gap filling by interpolation, carrying, medians and models,
and Hampel outlier cleaning of inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import checkpoint
from panelkit.operators import impute, outliers
from panelkit.plans.common import CLEAN_PANEL_SQL, EARLY_TRAIN_END, SPEC, panel
from panelkit.spec import MEASURES

LEVEL_COLUMNS = ("gdp", "exports", "imports", "investment", "government_spending",
                 "foreign_direct_investment", "gdp_per_capita", "life_expectancy")
RATE_COLUMNS = ("inflation_rate", "interest_rate", "unemployment_rate")


def interpolate_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level series filled by linear interpolation over row position; edges take the nearest value."""
    p = panel(spark, tables_dir)
    return impute.interpolate(p, LEVEL_COLUMNS, SPEC, "both").select("country", "year", *LEVEL_COLUMNS)


def _interp_sql(cols, partition: str, both: bool) -> str:
    run = f"PARTITION BY {partition} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    fol = f"PARTITION BY {partition} ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    parts = []
    for c in cols:
        pv = f"last_value({c} IGNORE NULLS) OVER ({run})"
        pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({run})"
        nv = f"first_value({c} IGNORE NULLS) OVER ({fol})"
        np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({fol})"
        tail = f", {nv}" if both else ""
        parts.append(f"coalesce({c}, {pv} + ({nv} - {pv}) * (pos - {pp}) / NULLIF({np_} - {pp}, 0), {pv}{tail}) AS {c}")
    return ",\n  ".join(parts)


INTERPOLATE_LEVELS_SQL = CLEAN_PANEL_SQL + (
    ", q AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year) AS pos FROM p)\n"
    "SELECT country, year,\n  " + _interp_sql(LEVEL_COLUMNS, "country", True) + "\nFROM q\n"
)


def interpolate_forward_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-only interpolation of all measures within each area and split (train to 2015)."""
    p = panel(spark, tables_dir).withColumn(
        "split", F.when(F.col("year") <= EARLY_TRAIN_END, "train").otherwise("test"))
    out = impute.interpolate(p, MEASURES, SPEC.with_partition("split"), "forward")
    return out.select("country", "year", "split", *MEASURES)


INTERPOLATE_FORWARD_BY_SPLIT_SQL = CLEAN_PANEL_SQL + (
    ", s AS (SELECT *, CASE WHEN year <= 2015 THEN 'train' ELSE 'test' END AS split FROM p)"
    ", q AS (SELECT *, row_number() OVER (PARTITION BY country, split ORDER BY year) AS pos FROM s)\n"
    "SELECT country, year, split,\n  " + _interp_sql(MEASURES, "country, split", False) + "\nFROM q\n"
)


def fill_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate series carried forward within each area, then the first value backward."""
    p = panel(spark, tables_dir)
    return impute.fill_carry(p, RATE_COLUMNS, SPEC).select("country", "year", *RATE_COLUMNS)


def _carry_sql(cols) -> str:
    run = "PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    fol = "PARTITION BY country ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return ",\n  ".join(
        f"coalesce({c}, last_value({c} IGNORE NULLS) OVER ({run}), first_value({c} IGNORE NULLS) OVER ({fol})) AS {c}"
        for c in cols)


FILL_CARRY_SQL = CLEAN_PANEL_SQL + "SELECT country, year,\n  " + _carry_sql(RATE_COLUMNS) + "\nFROM p\n"


def fill_carry_then_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carried rate series, then remaining gaps filled with each column's median."""
    p = panel(spark, tables_dir)
    out = impute.fill_carry_then_median(p, RATE_COLUMNS, SPEC)
    return out.select("country", "year", *RATE_COLUMNS)


FILL_CARRY_THEN_MEDIAN_SQL = CLEAN_PANEL_SQL + (
    ", c AS (SELECT country, year,\n  " + _carry_sql(RATE_COLUMNS) + "\nFROM p)\n"
    "SELECT country, year, " + ", ".join(
        f"coalesce({c}, (SELECT median({c}) FROM c)) AS {c}" for c in RATE_COLUMNS) + " FROM c\n"
)


def impute_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole panel with levels interpolated and rates carried then median-filled."""
    p = panel(spark, tables_dir)
    return impute.impute_by_rule(p, SPEC, LEVEL_COLUMNS, RATE_COLUMNS).select("country", "year", *MEASURES)


_UNTOUCHED = [m for m in MEASURES if m not in LEVEL_COLUMNS and m not in RATE_COLUMNS]
IMPUTE_BY_RULE_SQL = CLEAN_PANEL_SQL + (
    ", q AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year) AS pos FROM p)"
    ", c AS (SELECT country, year, " + ", ".join(_UNTOUCHED) + ",\n  "
    + _interp_sql(LEVEL_COLUMNS, "country", True) + ",\n  " + _carry_sql(RATE_COLUMNS) + "\nFROM q)\n"
    "SELECT country, year, " + ", ".join(
        f"coalesce({m}, (SELECT median({m}) FROM c)) AS {m}" if m in RATE_COLUMNS else m for m in MEASURES)
    + " FROM c\n"
)


def impute_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining investment gaps filled by a 150-tree forest fitted where investment is known."""
    ruled = checkpoint(impute.impute_by_rule(panel(spark, tables_dir), SPEC, LEVEL_COLUMNS, RATE_COLUMNS))
    target = "investment"
    predictors = [m for m in MEASURES if m != target] + ["year"]
    imp = impute.ModelImputer(target, predictors, num_trees=150, seed=42).fit(ruled)
    return imp.transform(ruled, flag="was_missing").select("country", "year", target, "was_missing")


def rolling_median_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing five-row median and MAD of inflation per area."""
    p = panel(spark, tables_dir).select("country", "year", "inflation_rate")
    return outliers.rolling_median_mad(p, "inflation_rate", 5, SPEC).select(
        "country", "year", "inflation_rate", "rolling_median", "rolling_mad")


_MED_MAD = """, m AS (SELECT country, year, inflation_rate,
    list_aggregate(list(inflation_rate) OVER w, 'median') AS rolling_median, list(inflation_rate) OVER w AS vals
  FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
, mm AS (SELECT country, year, inflation_rate, rolling_median::DOUBLE AS rolling_median,
    list_aggregate(list_transform(vals, lambda v: abs(v - rolling_median)), 'median')::DOUBLE AS rolling_mad,
    len(list_filter(vals, lambda v: v IS NULL)) = 0 AS complete FROM m)
"""

ROLLING_MEDIAN_MAD_SQL = CLEAN_PANEL_SQL + _MED_MAD + "SELECT country, year, inflation_rate, rolling_median, rolling_mad FROM mm\n"


def hampel_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflation with outliers beyond 3 scaled MADs replaced by the trailing median."""
    p = panel(spark, tables_dir).select("country", "year", "inflation_rate")
    return outliers.hampel(p, "inflation_rate", "cleaned", 5, 3.0, SPEC).select(
        "country", "year", "inflation_rate", "cleaned")


HAMPEL_FILTER_SQL = CLEAN_PANEL_SQL + _MED_MAD + """SELECT country, year, inflation_rate,
  CASE WHEN inflation_rate IS NOT NULL AND abs(inflation_rate - rolling_median) > 3.0 * 1.4826 * rolling_mad
       THEN rolling_median ELSE inflation_rate END AS cleaned FROM mm
"""


def hampel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned inflation with an anomaly flag; frames holding a gap flag nothing."""
    p = panel(spark, tables_dir).select("country", "year", "inflation_rate")
    out = outliers.hampel(p, "inflation_rate", "cleaned", 5, 3.0, SPEC, flag_col="is_anomaly",
                          require_complete=True)
    return out.select("country", "year", F.col("inflation_rate").alias("raw"), "cleaned", "is_anomaly")


HAMPEL_REPORT_SQL = CLEAN_PANEL_SQL + _MED_MAD + """, h AS (SELECT *, coalesce(complete AND inflation_rate IS NOT NULL
    AND abs(inflation_rate - rolling_median) > 3.0 * 1.4826 * rolling_mad, false) AS hit FROM mm)
SELECT country, year, inflation_rate AS raw,
  CASE WHEN hit THEN rolling_median ELSE inflation_rate END AS cleaned, hit AS is_anomaly FROM h
"""
