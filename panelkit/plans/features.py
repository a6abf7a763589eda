"""Feature jobs over the wide panel: lags, changes, rolling statistics, shocks,
ranks, ratios, flags and bins. Each returns one row per panel row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import scalar, timeseries as ts
from panelkit.plans.common import CLEAN_PANEL_SQL, EARLY_TRAIN_END, SPEC, TRAIN_END, panel, rates


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous row's GDP and government debt per area."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.lag(SPEC, "gdp").alias("GDP_lag1"),
                    ts.lag(SPEC, "government_debt").alias("Debt_lag1"))


LAG_FEATURES_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  lag(gdp) OVER w AS GDP_lag1, lag(government_debt) OVER w AS Debt_lag1
FROM p WINDOW w AS (PARTITION BY country ORDER BY year)
"""


def diff_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute change from the previous row of GDP, inflation and unemployment."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.diff(SPEC, "gdp").alias("GDP_diff"),
                    ts.diff(SPEC, "inflation_rate").alias("Inflation_diff"),
                    ts.diff(SPEC, "unemployment_rate").alias("Unemployment_diff"))


DIFF_FEATURES_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  gdp - lag(gdp) OVER w AS GDP_diff,
  inflation_rate - lag(inflation_rate) OVER w AS Inflation_diff,
  unemployment_rate - lag(unemployment_rate) OVER w AS Unemployment_diff
FROM p WINDOW w AS (PARTITION BY country ORDER BY year)
"""

_PCT = {"Inflation_pct": "inflation_rate", "Unemployment_pct": "unemployment_rate", "GDP_pct": "gdp",
        "Population_pct": "population", "Investment_pct": "investment", "Debt_pct": "government_debt"}


def pct_change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change from the previous row, with no forward fill of gaps."""
    p = panel(spark, tables_dir)
    return p.select("country", "year", *[ts.pct_change(SPEC, c).alias(o) for o, c in _PCT.items()])


PCT_CHANGE_FEATURES_SQL = CLEAN_PANEL_SQL + "SELECT country, year, " + ", ".join(
    f"{c} / NULLIF(lag({c}) OVER w, 0) - 1 AS {o}" for o, c in _PCT.items()
) + "\nFROM p WINDOW w AS (PARTITION BY country ORDER BY year)\n"


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-row moving averages of GDP and inflation, full windows only."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.rolling_mean(SPEC, "gdp", 3).alias("GDP_MA3"),
                    ts.rolling_mean(SPEC, "inflation_rate", 3).alias("Inflation_MA3"))


ROLLING_MEANS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN count(gdp) OVER w = 3 THEN avg(gdp) OVER w END AS GDP_MA3,
  CASE WHEN count(inflation_rate) OVER w = 3 THEN avg(inflation_rate) OVER w END AS Inflation_MA3
FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def rolling_stds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving sample deviations including the current row: GDP over 3, inflation over 5."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.rolling_std(SPEC, "gdp", 3).alias("GDP_std3"),
                    ts.rolling_std(SPEC, "inflation_rate", 5).alias("Inflation_std5"))


ROLLING_STDS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN count(gdp) OVER w3 = 3 THEN stddev_samp(gdp) OVER w3 END AS GDP_std3,
  CASE WHEN count(inflation_rate) OVER w5 = 5 THEN stddev_samp(inflation_rate) OVER w5 END AS Inflation_std5
FROM p WINDOW w3 AS (PARTITION BY country ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
              w5 AS (PARTITION BY country ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def exchange_rate_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-year moving sample deviation of each area's exchange rate, current year included."""
    spec = SPEC.__class__("country_code", "year")
    r = rates(spark, tables_dir)
    return r.select("country_code", "year", "exchange_rate",
                    ts.rolling_std(spec, "exchange_rate", 5).alias("fx_std5"))


EXCHANGE_RATE_VOLATILITY_SQL = """
SELECT country_code, year, exchange_rate,
  CASE WHEN count(exchange_rate) OVER w = 5 THEN stddev_samp(exchange_rate) OVER w END AS fx_std5
FROM rates WINDOW w AS (PARTITION BY country_code ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def lagged_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GDP of the three previous rows, all required."""
    p = panel(spark, tables_dir)
    return p.select("country", "year", ts.rolling_mean(SPEC, "gdp", 3, include_current=False).alias("GDP_prev3_mean"))


LAGGED_MEAN_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, CASE WHEN count(gdp) OVER w = 3 THEN avg(gdp) OVER w END AS GDP_prev3_mean
FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


def inflation_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of inflation over the five previous rows, full windows only."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.rolling_std(SPEC, "inflation_rate", 5, include_current=False).alias("Inflation_volatility"))


INFLATION_VOLATILITY_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN count(inflation_rate) OVER w = 5 THEN stddev_samp(inflation_rate) OVER w END AS Inflation_volatility
FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def inflation_volatility_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of inflation over up to five previous rows (at least two values)."""
    p = panel(spark, tables_dir)
    return p.select("country", "year", ts.rolling_std(SPEC, "inflation_rate", 5, include_current=False,
                                                      min_periods=2).alias("Inflation_volatility"))


INFLATION_VOLATILITY_PARTIAL_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN count(inflation_rate) OVER w >= 2 THEN stddev_samp(inflation_rate) OVER w END AS Inflation_volatility
FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def zero_fill_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-window inflation volatility with undefined warm-up values set to 0."""
    v = inflation_volatility_partial(spark, tables_dir)
    return v.na.fill(0.0, subset=["Inflation_volatility"])


ZERO_FILL_VOLATILITY_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  coalesce(CASE WHEN count(inflation_rate) OVER w >= 2 THEN stddev_samp(inflation_rate) OVER w END, 0.0)
    AS Inflation_volatility
FROM p WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def shock_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflation shocks above mean + 2 std of the previous five rows, and the literal
    current-row form (which cannot fire)."""
    p = panel(spark, tables_dir)
    return p.select("country", "year",
                    ts.shock_flag(SPEC, "inflation_rate", 5, 2.0).alias("shock"),
                    ts.shock_flag(SPEC, "inflation_rate", 5, 2.0, include_current=True).alias("shock_incl"))


SHOCK_FLAGS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  coalesce(CASE WHEN count(inflation_rate) OVER wp = 5 THEN
    (inflation_rate > avg(inflation_rate) OVER wp + 2 * stddev_samp(inflation_rate) OVER wp)::INTEGER END, 0) AS shock,
  coalesce(CASE WHEN count(inflation_rate) OVER wc = 5 THEN
    (inflation_rate > avg(inflation_rate) OVER wc + 2 * stddev_samp(inflation_rate) OVER wc)::INTEGER END, 0) AS shock_incl
FROM p WINDOW wp AS (PARTITION BY country ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
              wc AS (PARTITION BY country ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def period_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of GDP growth and inflation among all areas of the same year; ties share the mean rank."""
    p = panel(spark, tables_dir, cluster=False)
    r = ts.period_average_ranks(p, {"gdp_growth": "growth_rank", "inflation_rate": "inflation_rank"},
                                ["country", "year"])
    return r.select("country", "year", "growth_rank", "inflation_rank")


PERIOD_RANK_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN gdp_growth IS NOT NULL THEN (rank() OVER (PARTITION BY year ORDER BY gdp_growth NULLS LAST)
    + (count(gdp_growth) OVER (PARTITION BY year, gdp_growth) - 1) / 2.0)::DOUBLE END AS growth_rank,
  CASE WHEN inflation_rate IS NOT NULL THEN (rank() OVER (PARTITION BY year ORDER BY inflation_rate NULLS LAST)
    + (count(inflation_rate) OVER (PARTITION BY year, inflation_rate) - 1) / 2.0)::DOUBLE END AS inflation_rank
FROM p
"""


def period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with its year's cross-area mean GDP growth and inflation."""
    p = panel(spark, tables_dir, cluster=False).select("country", "year", "gdp_growth", "inflation_rate")
    out = ts.period_means(p, {"gdp_growth": "mean_growth", "inflation_rate": "mean_inflation"})
    return out.select("country", "year", "gdp_growth", "inflation_rate", "mean_growth", "mean_inflation")


PERIOD_MEANS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, gdp_growth, inflation_rate,
  avg(gdp_growth) OVER (PARTITION BY year) AS mean_growth,
  avg(inflation_rate) OVER (PARTITION BY year) AS mean_inflation
FROM p
"""


def macro_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade balance, openness and ratios to GDP."""
    p = panel(spark, tables_dir, cluster=False)
    tb = scalar.balance("exports", "imports")
    return p.select("country", "year",
                    tb.alias("Trade_Balance"),
                    scalar.ratio("investment", "gdp").alias("Investment_to_GDP"),
                    scalar.ratio(tb, "gdp").alias("Trade_to_GDP"),
                    scalar.openness("exports", "imports", "gdp").alias("Openness"),
                    scalar.ratio("foreign_direct_investment", "gdp").alias("FDI_to_GDP"),
                    scalar.ratio("government_spending", "gdp").alias("Spending_to_GDP"))


MACRO_RATIOS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, exports - imports AS Trade_Balance,
  investment / NULLIF(gdp, 0) AS Investment_to_GDP,
  (exports - imports) / NULLIF(gdp, 0) AS Trade_to_GDP,
  (exports + imports) / NULLIF(gdp, 0) AS Openness,
  foreign_direct_investment / NULLIF(gdp, 0) AS FDI_to_GDP,
  government_spending / NULLIF(gdp, 0) AS Spending_to_GDP
FROM p
"""


def per_capita_and_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person trade and spending, and products of macro rates and levels."""
    p = panel(spark, tables_dir, cluster=False)
    return p.select("country", "year",
                    scalar.ratio("exports", "population").alias("Exports_pc"),
                    scalar.ratio("imports", "population").alias("Imports_pc"),
                    scalar.ratio("government_spending", "population").alias("Spending_pc"),
                    scalar.product("inflation_rate", "unemployment_rate").alias("Inflation_x_Unemployment"),
                    scalar.product("gdp", "investment").alias("GDP_x_Investment"),
                    scalar.product("interest_rate", "inflation_rate").alias("Interest_x_Inflation"),
                    scalar.product("government_debt", "interest_rate").alias("Debt_x_Interest"))


PER_CAPITA_AND_INTERACTIONS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  exports / NULLIF(population, 0) AS Exports_pc,
  imports / NULLIF(population, 0) AS Imports_pc,
  government_spending / NULLIF(population, 0) AS Spending_pc,
  inflation_rate * unemployment_rate AS Inflation_x_Unemployment,
  gdp * investment AS GDP_x_Investment,
  interest_rate * inflation_rate AS Interest_x_Inflation,
  government_debt * interest_rate AS Debt_x_Interest
FROM p
"""


def power_and_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared GDP per capita, square root of inflation, squared year, years since 2000."""
    p = panel(spark, tables_dir, cluster=False)
    return p.select("country", "year",
                    scalar.square("gdp_per_capita").alias("GDPpc_sq"),
                    scalar.sqrt_nonneg("inflation_rate").alias("Inflation_sqrt"),
                    scalar.time_squared("year").alias("Year_sq"),
                    scalar.years_since("year", 2000).alias("Years_since_2000"))


POWER_AND_TREND_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, gdp_per_capita * gdp_per_capita AS GDPpc_sq,
  CASE WHEN inflation_rate >= 0 THEN sqrt(inflation_rate) END AS Inflation_sqrt,
  year::BIGINT * year::BIGINT AS Year_sq, (year - 2000)::INTEGER AS Years_since_2000
FROM p
"""

# Inclusive year ranges of the crisis flags.
CRISIS_YEARS = {"financial_crisis": (2008, 2009), "covid_crisis": (2020, 2021), "energy_crisis": (2022, 2023)}
# Years of the global shock periods: early-1980s recession, early-1990s
# recession, Asian crisis, dot-com bust, financial crisis, pandemic.
SHOCK_PERIOD_YEARS = (1980, 1981, 1982, 1990, 1991, 1997, 1998, 2001, 2008, 2009, 2020)


def crisis_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crisis-year flags, their total, and total times GDP growth."""
    p = panel(spark, tables_dir, cluster=False)
    flags = scalar.interval_flags("year", CRISIS_YEARS)
    out = p.select("country", "year", "gdp_growth", *[c.alias(n) for n, c in flags.items()])
    out = out.withColumn("crisis_total", scalar.flag_total(list(flags)))
    out = out.withColumn("crisis_impact", F.col("crisis_total") * F.col("gdp_growth"))
    return out.select("country", "year", *flags, "crisis_total", "crisis_impact")


CRISIS_FLAGS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, f AS financial_crisis, c AS covid_crisis, e AS energy_crisis, (f + c + e)::INTEGER AS crisis_total, (f + c + e) * gdp_growth AS crisis_impact
FROM (SELECT country, year, gdp_growth,
  (year BETWEEN 2008 AND 2009)::INTEGER AS f, (year BETWEEN 2020 AND 2021)::INTEGER AS c,
  (year BETWEEN 2022 AND 2023)::INTEGER AS e FROM p) t
"""


def shock_period_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 in the years of the listed global shock periods."""
    p = panel(spark, tables_dir, cluster=False)
    return p.select("country", "year", scalar.membership_flag("year", SHOCK_PERIOD_YEARS).alias("shock_period"))


SHOCK_PERIOD_FLAG_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  (year IN (1980, 1981, 1982, 1990, 1991, 1997, 1998, 2001, 2008, 2009, 2020))::INTEGER AS shock_period FROM p
"""

# Right-closed inflation bins: up to 2 Low, up to 5 Normal, up to 10 High, above Extreme.
INFLATION_EDGES = (2.0, 5.0, 10.0)
INFLATION_LABELS = ("Low", "Normal", "High", "Extreme")


def inflation_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflation binned into Low, Normal, High, Extreme with right-closed edges."""
    p = panel(spark, tables_dir, cluster=False)
    label, code = scalar.bin_levels("inflation_rate", INFLATION_EDGES, INFLATION_LABELS)
    return p.select("country", "year", label.alias("level"), code.alias("level_code"))


INFLATION_LEVELS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN inflation_rate <= 2 THEN 'Low' WHEN inflation_rate <= 5 THEN 'Normal'
       WHEN inflation_rate <= 10 THEN 'High' WHEN inflation_rate > 10 THEN 'Extreme' END AS level,
  (CASE WHEN inflation_rate <= 2 THEN 0 WHEN inflation_rate <= 5 THEN 1
       WHEN inflation_rate <= 10 THEN 2 WHEN inflation_rate > 10 THEN 3 END)::INTEGER AS level_code
FROM p
"""


def log_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(GDP), ln(1 + exports) and sign-preserving log of FDI."""
    p = panel(spark, tables_dir, cluster=False)
    return p.select("country", "year",
                    scalar.log_positive("gdp").alias("log_gdp"),
                    scalar.log1p_safe("exports").alias("log1p_exports"),
                    scalar.signed_log1p("foreign_direct_investment").alias("slog_fdi"))


LOG_TRANSFORMS_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN gdp > 0 THEN ln(gdp) END AS log_gdp,
  CASE WHEN exports > -1 THEN ln(1 + exports) END AS log1p_exports,
  sign(foreign_direct_investment) * ln(1 + abs(foreign_direct_investment)) AS slog_fdi
FROM p
"""


def time_split_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """train up to 2015, validation up to 2018, test after."""
    p = panel(spark, tables_dir, cluster=False)
    y = F.col("year")
    split = (F.when(y <= EARLY_TRAIN_END, "train").when(y <= TRAIN_END, "validation").otherwise("test"))
    return p.select("country", "year", split.alias("split"))


TIME_SPLIT_THREE_WAY_SQL = CLEAN_PANEL_SQL + """
SELECT country, year,
  CASE WHEN year <= 2015 THEN 'train' WHEN year <= 2018 THEN 'validation' ELSE 'test' END AS split FROM p
"""
