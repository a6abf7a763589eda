"""Tables for people and for the next run: what to fetch again, the panel as it was
known at each month's end, and yearly figures by region and income group."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import finite_or_null
from panelkit.operators.reshape import latest_per_key
from panelkit.plans.common import CLEAN_PANEL_SQL, panel
from panelkit.plans.ingest import MAIN_YEARS
from panelkit.session import dataset_root
from panelkit.sources import payloads
from panelkit.sources.observations import KEY
from panelkit.sources.stage import StageStore
from panelkit.sources.tables import read_table
from panelkit.spec import metric_column_name


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area and main indicator that no response has given a usable value for yet, and what became of the last attempt."""
    codes = [r[0] for r in read_table(spark, tables_dir, "indicators").where("source = 'main' and fetched").select("indicator_code").collect()]
    areas = read_table(spark, tables_dir, "areas").where(~F.col("is_aggregate"))
    pairs = areas.select("area_code", F.explode(F.array(*map(F.lit, codes)) if codes else F.array().cast("array<string>")).alias("indicator_code"))
    asked = read_table(spark, tables_dir, "responses").where(F.col("indicator_code").isin(codes) & (F.col("request_area") != payloads.BULK_AREA))
    tested = asked.select("request_area", "indicator_code", "fetched_at", "response_id", "status", payloads.is_blank(F.col("body")).alias("blank"),
                          payloads.record_list_json(F.col("body")).alias("listed"))
    usable = lambda rec: payloads.number(rec["value"]).isNotNull() & payloads.integer_year(rec["date"]).between(*MAIN_YEARS)
    has_value = (F.col("status") == 200) & F.coalesce(F.exists(payloads.records(F.col("listed")), usable), F.lit(False))
    attempt = F.struct("fetched_at", "response_id", "status", payloads.outcome(F.col("status"), F.col("blank"), F.col("listed")).alias("outcome"))
    seen = tested.select("request_area", "indicator_code", attempt.alias("attempt"), has_value.alias("has_value")).groupBy(
        F.col("request_area").alias("area_code"), "indicator_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("attempt").alias("last"), F.max("has_value").alias("has_value"))
    return pairs.join(seen, ["area_code", "indicator_code"], "left").where("has_value is null or not has_value").select(
        "area_code", "indicator_code", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.status").alias("last_status"), F.coalesce("last.outcome", F.lit("not_requested")).alias("outcome"))


REFETCH_LIST_SQL = r"""
WITH r AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
    THEN json_extract(body, '$[1]') END AS recs FROM responses),
e AS (SELECT response_id, unnest(json_extract(recs, '$[*]')) AS rec FROM r WHERE status = 200 AND recs IS NOT NULL),
usable AS (SELECT DISTINCT response_id FROM e WHERE regexp_full_match(rec ->> '$.date', '[0-9]+')
    AND TRY_CAST(rec ->> '$.date' AS INTEGER) BETWEEN 1980 AND 2025 AND isfinite(TRY_CAST(trim(rec ->> '$.value') AS DOUBLE))),
a AS (SELECT request_area, indicator_code, count(*) AS attempts, bool_or(response_id IN (SELECT response_id FROM usable)) AS found,
    max({'t': fetched_at, 'id': response_id, 'status': status, 'outcome': CASE WHEN status <> 200 THEN 'http_error'
      WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty' WHEN recs IS NULL THEN 'no_data' ELSE 'ok' END}) AS last
  FROM r GROUP BY request_area, indicator_code)
SELECT p.area_code, i.indicator_code, coalesce(attempts, 0)::BIGINT AS attempts, last.t AS last_fetched_at, last.status AS last_status,
  coalesce(last.outcome, 'not_requested') AS outcome
FROM areas p CROSS JOIN indicators i LEFT JOIN a ON a.request_area = p.area_code AND a.indicator_code = i.indicator_code
WHERE NOT p.is_aggregate AND i.source = 'main' AND i.fetched AND NOT coalesce(found, false)
"""

VINTAGE_YEAR = 2026
#: Observations for each partition in which their months are laid out.
VINTAGE_ROWS = 500_000
# Metrics of the wide panel as they are written in observations; each is a column in lower case with underscores.
VINTAGE_METRICS = (
    "GDP", "Population", "GDP Growth", "GDP per Capita", "Inflation Rate", "Unemployment Rate", "Foreign Direct Investment", "Exports",
    "Imports", "Government Spending", "Investment", "Government Debt", "Interest Rate", "Life Expectancy", "exchange_rate",
)


def panel_vintages(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """The wide panel as it was known at the end of each month of 2026, without reports and revisions that came later.

    Each report counts from the month in which it was loaded until a later one replaces
    it. The latest of a month is found first, so a key that is reported again and again
    is small before the months are laid out. A value then counts in up to twelve months,
    so there are as many partitions as the number of observations asks for.
    """
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "vintages"))
    ends = [dt.date(VINTAGE_YEAR, m, calendar.monthrange(VINTAGE_YEAR, m)[1]) for m in range(1, 13)]
    closed = [calendar.timegm((d + dt.timedelta(days=1)).timetuple()) for d in ends]  # the first second (UTC) after each month
    observations = read_table(spark, tables_dir, "observations")
    parts = max(spark.sparkContext.defaultParallelism, observations.count() // VINTAGE_ROWS)
    rows = observations.where(F.col("year").between(*MAIN_YEARS) & (F.unix_seconds("loaded_at") < closed[-1]))
    month = sum((F.unix_seconds("loaded_at") >= second).cast("int") for second in closed[:-1])
    known = F.when(~F.isnan("value"), F.col("value"))  # NULL, which is less than any number
    monthly = latest_per_key(rows.withColumns({"month": month, "value": known}), [*KEY, "month"], [F.col("loaded_at"), F.col("value"), F.col("area_name")], ["metric", "value"])
    following = F.lead("month", 1, len(ends)).over(Window.partitionBy("area_code", "year", "indicator_code").orderBy("month"))
    # All later steps group by area and year, which one exchange serves.
    valid = monthly.repartition(parts, "area_code", "year").withColumn("until", following).where(finite_or_null("value").isNotNull())
    shown = valid.select("area_code", "year", "metric", "value", F.explode(F.sequence("month", F.col("until") - 1)).alias("month"))
    measures = [F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(metric_column_name(m)) for m in VINTAGE_METRICS]
    wide = shown.where(F.col("metric").isin(list(VINTAGE_METRICS))).groupBy("area_code", "year", "month").agg(*measures)
    as_of = F.array(*[F.lit(d) for d in ends])
    return store.write("vintages", wide.select(F.get(as_of, F.col("month")).alias("as_of"), "area_code", "year", *map(metric_column_name, VINTAGE_METRICS)))


PANEL_VINTAGES_SQL = """
WITH months AS (SELECT last_day(make_date(2026, m::INTEGER, 1)) AS as_of FROM generate_series(1, 12) g(m)),
latest AS (SELECT as_of, o.* FROM months JOIN observations o ON o.loaded_at < as_of + INTERVAL 1 DAY WHERE year BETWEEN 1980 AND 2025
  QUALIFY row_number() OVER (PARTITION BY as_of, area_code, indicator_code, year ORDER BY loaded_at DESC,
    (value IS NOT NULL AND NOT isnan(value)) DESC, CASE WHEN NOT isnan(value) THEN value END DESC NULLS LAST, area_name DESC, metric DESC) = 1)
SELECT as_of, area_code, year, """ + ", ".join(f"avg(value) FILTER (WHERE metric = '{m}') AS {metric_column_name(m)}" for m in VINTAGE_METRICS) + """
FROM latest WHERE isfinite(value) AND metric IN (""" + ", ".join(f"'{m}'" for m in VINTAGE_METRICS) + """)
GROUP BY as_of, area_code, year
"""

# The columns that name a group, by level.
LEVELS = {"region_income": ["region", "income_group"], "region": ["region"], "income": ["income_group"], "all": []}


def regional_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas, GDP, population, inflation weighted by GDP and like-for-like growth per year, by region and income group with all subtotals.

    Growth compares only the countries whose GDP is known in both calendar years.
    """
    areas = read_table(spark, tables_dir, "areas").where(~F.col("is_aggregate")).groupBy(F.col("area_name").alias("country")).agg(
        F.min(F.struct("area_code", "region", "income_group")).alias("area")).select("country", "area.region", "area.income_group")
    by_year = Window.partitionBy("country").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("gdp").over(by_year))
    rows = panel(spark, tables_dir).select("country", "year", "gdp", "population", "inflation_rate", before.alias("before")).join(areas, "country")
    weighted = F.col("gdp").isNotNull() & F.col("inflation_rate").isNotNull()
    both = F.col("gdp").isNotNull() & F.col("before").isNotNull()
    totals = rows.groupingSets([[F.col(c) for c in ["year", *own]] for own in LEVELS.values()], "year", "region", "income_group").agg(
        F.grouping("region").alias("_r"), F.grouping("income_group").alias("_i"), F.count(F.lit(1)).alias("areas"), F.sum("gdp").alias("gdp"),
        F.sum("population").alias("population"),
        F.try_divide(F.sum(F.when(weighted, F.col("gdp") * F.col("inflation_rate"))), F.sum(F.when(weighted, F.col("gdp")))).alias("inflation_rate"),
        (F.try_divide(F.sum(F.when(both, F.col("gdp"))), F.sum(F.when(both, F.col("before")))) - 1).alias("growth"))
    level = F.when(F.expr("_r + _i = 0"), "region_income").when(F.expr("_r = 0"), "region").when(F.expr("_i = 0"), "income").otherwise("all")
    return totals.select(level.alias("level"), "region", "income_group", "year", "areas", "gdp", "population", "inflation_rate", "growth")


REGIONAL_OVERVIEW_SQL = CLEAN_PANEL_SQL + """, a AS (SELECT area_name AS country, arg_min({'r': region, 'i': income_group}, area_code) AS g
  FROM areas WHERE NOT is_aggregate GROUP BY area_name),
j AS (SELECT p.*, q.gdp AS before, g.r AS region, g.i AS income_group FROM p JOIN a ON p.country = a.country
  LEFT JOIN p q ON q.country = p.country AND q.year = p.year - 1)
SELECT CASE WHEN grouping(region) + grouping(income_group) = 0 THEN 'region_income' WHEN grouping(region) = 0 THEN 'region'
    WHEN grouping(income_group) = 0 THEN 'income' ELSE 'all' END AS level, region, income_group, year, count(*)::BIGINT AS areas,
  sum(gdp) AS gdp, sum(population) AS population,
  sum(gdp * inflation_rate) / NULLIF(sum(gdp) FILTER (WHERE inflation_rate IS NOT NULL), 0) AS inflation_rate,
  sum(gdp) FILTER (WHERE before IS NOT NULL) / NULLIF(sum(before) FILTER (WHERE gdp IS NOT NULL), 0) - 1 AS growth
FROM j GROUP BY GROUPING SETS ((year, region, income_group), (year, region), (year, income_group), (year))
"""
