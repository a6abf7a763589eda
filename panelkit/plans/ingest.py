"""Ingest jobs: landed payloads to long rows, audits, the wide panel and the
exchange-rate side panel, and the long observation table's maintenance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import reshape
from panelkit.session import dataset_root, landing_root, spread
from panelkit.sources import catalog, payloads
from panelkit.sources.observations import observation_table
from panelkit.sources.stage import StageStore
from panelkit.sources.tables import read_table
from panelkit.spec import MEASURES, metric_column_name

log = logging.getLogger(__name__)

MAIN_YEARS = (1980, 2025)
SIDE_RATE_YEARS = (1980, 2024)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "responses"))


def parse_indicator_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of every per-area record-list payload."""
    return payloads.parse_indicator_records(_responses(spark, tables_dir), *MAIN_YEARS)


_RECORDS_SQL = """
WITH r AS (SELECT response_id, request_area, indicator_code, fetched_at, json_extract(body, '$[1]') AS recs
           FROM responses WHERE status = 200 AND json_valid(body)),
e AS (SELECT response_id, request_area, indicator_code, fetched_at,
             unnest(json_extract(recs, '$[*]')) AS rec, generate_subscripts(json_extract(recs, '$[*]'), 1) - 1 AS position
      FROM r WHERE json_type(recs) = 'ARRAY'),
f AS (SELECT *, json_extract_string(rec, '$.date') AS d, json_extract_string(rec, '$.value') AS v FROM e),
g AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS year,
             CASE WHEN isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END AS value FROM f)
"""

PARSE_INDICATOR_RECORDS_SQL = _RECORDS_SQL + """
SELECT response_id, request_area AS area_code, indicator_code, year, value FROM g
WHERE request_area <> 'all' AND value IS NOT NULL AND year BETWEEN 1980 AND 2025
"""


def parse_bulk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of paged all-area payloads, keeping NULL values."""
    return payloads.parse_bulk_records(_responses(spark, tables_dir))


PARSE_BULK_RECORDS_SQL = _RECORDS_SQL + """
SELECT response_id, position::INTEGER AS position, json_extract_string(rec, '$.country.value') AS country,
  json_extract_string(rec, '$.country.id') AS country_id, year, value, indicator_code AS indicator
FROM g WHERE request_area = 'all' AND year IS NOT NULL
"""


def parse_nested_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of side-source payloads keyed by area, then year (2000-2024)."""
    return payloads.parse_nested_map(read_table(spark, tables_dir, "map_responses"))


PARSE_NESTED_MAP_SQL = """
WITH r AS (SELECT response_id, indicator_code, json_extract(body, '$.data') AS data FROM map_responses
           WHERE status = 200 AND json_valid(body)),
a AS (SELECT response_id, indicator_code, unnest(map_entries(data::MAP(VARCHAR, JSON))) AS e FROM r
      WHERE json_type(data) = 'OBJECT'),
c AS (SELECT response_id, indicator_code, e.key AS country, unnest(map_entries(e.value::MAP(VARCHAR, JSON))) AS y
      FROM a WHERE json_type(e.value) = 'OBJECT'),
d AS (SELECT response_id, indicator_code, country, y.key AS yk, y.value ->> '$' AS v FROM c)
SELECT response_id, country AS Country, TRY_CAST(yk AS INTEGER) AS Year, indicator_code AS Metric,
  TRY_CAST(trim(v) AS DOUBLE) AS Value
FROM d WHERE regexp_full_match(yk, '[0-9]+') AND TRY_CAST(yk AS INTEGER) BETWEEN 2000 AND 2024
  AND isfinite(TRY_CAST(trim(v) AS DOUBLE))
"""


def audit_from_exploded(exploded: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per catalog indicator (fetched, main or bulk): response outcomes and usable record counts."""
    cat = indicators.where(F.col("fetched") & F.col("source").isin("main", "bulk")).select("indicator_code", "metric")
    first_row = F.coalesce(F.col("position"), F.lit(0)) == 0
    counts = exploded.where(first_row).groupBy("indicator_code").agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o)
          for o in (payloads.OK, payloads.HTTP_ERROR, payloads.EMPTY, payloads.NO_DATA)])
    per_area = payloads.indicator_rows(exploded, *MAIN_YEARS).select("indicator_code")
    bulk = payloads.bulk_rows(exploded).where(F.col("value").isNotNull()).select(
        F.col("indicator").alias("indicator_code"))
    recs = per_area.unionByName(bulk).groupBy("indicator_code").agg(F.count(F.lit(1)).alias("records"))
    out = cat.join(counts, "indicator_code", "left").join(recs, "indicator_code", "left")
    cols = ["ok", "http_error", "empty", "no_data", "records"]
    out = out.select("indicator_code", "metric", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return out.withColumn("is_error", F.col("records") == 0)


def record_audit(responses: DataFrame, indicators: DataFrame) -> DataFrame:
    """The audit of landed responses, parsing each body once."""
    return audit_from_exploded(payloads.explode_with_outcome(responses), indicators)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response outcomes and usable records per catalog indicator; flags indicators yielding nothing."""
    return record_audit(_responses(spark, tables_dir), read_table(spark, tables_dir, "indicators"))


INGEST_AUDIT_SQL = _RECORDS_SQL + """,
o AS (SELECT indicator_code,
        CASE WHEN status <> 200 THEN 'http_error'
             WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
             WHEN NOT coalesce(json_valid(body), false) OR coalesce(json_type(json_extract(body, '$[1]')), '') <> 'ARRAY'
               THEN 'no_data'
             ELSE 'ok' END AS outcome FROM responses),
oc AS (SELECT indicator_code, count(*) FILTER (WHERE outcome = 'ok') AS ok,
        count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
        count(*) FILTER (WHERE outcome = 'empty') AS empty, count(*) FILTER (WHERE outcome = 'no_data') AS no_data
      FROM o GROUP BY indicator_code),
rc AS (SELECT indicator_code, count(*) AS records FROM g
       WHERE (request_area <> 'all' AND value IS NOT NULL AND year BETWEEN 1980 AND 2025)
          OR (request_area = 'all' AND year IS NOT NULL AND value IS NOT NULL)
       GROUP BY indicator_code)
SELECT i.indicator_code, i.metric, coalesce(ok, 0)::BIGINT AS ok, coalesce(http_error, 0)::BIGINT AS http_error,
  coalesce(empty, 0)::BIGINT AS empty, coalesce(no_data, 0)::BIGINT AS no_data,
  coalesce(records, 0)::BIGINT AS records, coalesce(records, 0) = 0 AS is_error
FROM indicators i LEFT JOIN oc ON i.indicator_code = oc.indicator_code
  LEFT JOIN rc ON i.indicator_code = rc.indicator_code
WHERE i.fetched AND i.source IN ('main', 'bulk')
"""


def map_audit(map_responses: DataFrame) -> DataFrame:
    """Per side-source indicator: response outcomes and usable value counts."""
    outcome = map_responses.select("indicator_code",
                                   payloads.map_outcome(F.col("status"), F.col("body")).alias("outcome"))
    counts = outcome.groupBy("indicator_code").agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).cast("long").alias(o)
          for o in (payloads.OK, payloads.HTTP_ERROR, payloads.EMPTY, payloads.NO_DATA)])
    vals = payloads.parse_nested_map(map_responses).groupBy(F.col("Metric").alias("indicator_code")).agg(
        F.count(F.lit(1)).alias("values"))
    out = counts.join(vals, "indicator_code", "left").withColumn(
        "values", F.coalesce(F.col("values"), F.lit(0)).cast("long"))
    return out.withColumn("is_error", F.col("values") == 0)


def side_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-source response outcomes and usable values per indicator."""
    return map_audit(read_table(spark, tables_dir, "map_responses"))


SIDE_INGEST_AUDIT_SQL = PARSE_NESTED_MAP_SQL.replace(
    "SELECT response_id, country AS Country", ", parsed AS (SELECT response_id, country AS Country", 1).rstrip() + """),
o AS (SELECT indicator_code,
        CASE WHEN status <> 200 THEN 'http_error'
             WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
             WHEN NOT coalesce(json_valid(body), false) OR coalesce(json_type(json_extract(body, '$.data')), '') <> 'OBJECT'
               THEN 'no_data'
             ELSE 'ok' END AS outcome FROM map_responses),
oc AS (SELECT indicator_code, count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS ok,
        count(*) FILTER (WHERE outcome = 'http_error')::BIGINT AS http_error,
        count(*) FILTER (WHERE outcome = 'empty')::BIGINT AS empty,
        count(*) FILTER (WHERE outcome = 'no_data')::BIGINT AS no_data FROM o GROUP BY indicator_code),
vc AS (SELECT Metric, count(*) AS n FROM parsed GROUP BY Metric)
SELECT oc.indicator_code, ok, http_error, empty, no_data, coalesce(n, 0)::BIGINT AS "values", coalesce(n, 0) = 0 AS is_error
FROM oc LEFT JOIN vc ON oc.indicator_code = vc.Metric
"""


def wide_from_long(long: DataFrame, indicators: DataFrame, areas: DataFrame) -> DataFrame:
    """The wide yearly panel from usable per-area rows: mean value per area, year and main metric."""
    pairs = catalog.catalog_metrics(indicators, ("main",))
    long = long.where(F.col("indicator_code").isin([c for c, _ in pairs]))
    long = catalog.resolve_names(long, "area_code", areas, "country")
    metric = F.create_map(*[x for c, m in pairs for x in (F.lit(c), F.lit(catalog.metric_column_name(m)))])
    long = long.withColumn("metric", metric[F.col("indicator_code")])
    names = [catalog.metric_column_name(m) for _, m in pairs]
    order = [m for m in MEASURES if m in names] + sorted(n for n in names if n not in MEASURES)
    wide = reshape.to_wide(long, ["country", "year"], "metric", "value", {n: n for n in order})
    return wide.select("country", F.col("year").cast("int").alias("year"), *order)


def build_wide_panel(responses: DataFrame, indicators: DataFrame, areas: DataFrame) -> DataFrame:
    """The wide yearly panel from per-area main-source responses."""
    codes = [c for c, _ in catalog.catalog_metrics(indicators, ("main",))]
    main = responses.where(F.col("indicator_code").isin(codes))
    return wide_from_long(payloads.parse_indicator_records(main, *MAIN_YEARS), indicators, areas)


def _daily_store(spark: SparkSession, tables_dir: str, run_id: str | None = None, resume: bool = False) -> StageStore:
    return StageStore(spark, dataset_root(spark, tables_dir, "daily"), run_id=run_id, resume=resume)


def ingest_main_indicators(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled ingest stage: landed main-source responses to the wide panel, committed as a stage.

    Bodies are parsed once into a staged table of records with each
    response's outcome; the audit (skipped responses and usable records per
    indicator) and the wide panel are both computed from it.
    """
    store = store or _daily_store(spark, tables_dir)
    responses, indicators = _responses(spark, tables_dir), read_table(spark, tables_dir, "indicators")
    exploded = store.write("parsed_responses", payloads.explode_with_outcome(responses))
    audit = store.write("ingest_audit", audit_from_exploded(exploded, indicators))
    for r in audit.where(F.col("http_error") + F.col("empty") + F.col("no_data") > 0).collect():
        log.info("indicator %s skipped %d http errors, %d empty and %d no-data responses",
                 r["indicator_code"], r["http_error"], r["empty"], r["no_data"])
    long = payloads.indicator_rows(exploded, *MAIN_YEARS)
    wide = wide_from_long(long, indicators, read_table(spark, tables_dir, "areas"))
    return store.write("wide_panel", wide)


INGEST_MAIN_INDICATORS_SQL = _RECORDS_SQL + """,
m AS (SELECT g.*, coalesce(a.area_name, g.request_area) AS country,
        lower(replace(i.metric, ' ', '_')) AS col
      FROM g JOIN indicators i ON g.indicator_code = i.indicator_code
      LEFT JOIN areas a ON a.area_code = g.request_area
      WHERE i.source = 'main' AND i.fetched AND i.metric <> 'exchange_rate' AND g.request_area <> 'all'
        AND g.value IS NOT NULL AND g.year BETWEEN 1980 AND 2025)
SELECT country, year::INTEGER AS year, """ + ", ".join(
    f"avg(value) FILTER (WHERE col = '{c}') AS {c}" for c in MEASURES) + " FROM m GROUP BY country, year\n"


def side_panel_from_exploded(exploded: DataFrame, code: str, areas: DataFrame) -> DataFrame:
    """Exchange-rate side panel from exploded responses; the latest response wins per code and year."""
    per_area = exploded.where((F.col("indicator_code") == code) & (F.col("status") == 200)
                              & (F.col("request_area") != payloads.BULK_AREA) & F.col("rec").isNotNull())
    rows = per_area.select("response_id", "request_area", "fetched_at", "position",
                           payloads.integer_year(F.col("rec.date")).alias("year"),
                           payloads.number(F.col("rec.value")).alias("value"))
    rows = rows.where(F.col("value").isNotNull() & F.col("year").between(*SIDE_RATE_YEARS))
    latest = reshape.latest_per_key(
        rows, ["request_area", "year"], [F.col("fetched_at"), F.col("response_id"), F.col("position")], ["value"])
    named = catalog.resolve_names(latest, "request_area", areas, "country")
    return named.select("country", F.col("request_area").alias("country_code"), F.col("year").cast("int"),
                        F.col("value").alias("exchange_rate"))


def build_side_panel(responses: DataFrame, indicators: DataFrame, areas: DataFrame) -> DataFrame:
    """Exchange-rate side panel (country, country_code, year, exchange_rate) from landed responses."""
    code = catalog.code_of(indicators, catalog.EXCHANGE_RATE)
    mine = responses.where(F.col("indicator_code") == code)
    return side_panel_from_exploded(payloads.explode_with_outcome(mine), code, areas)


def ingest_exchange_rates(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled side ingest: the exchange-rate side panel from landed responses, committed as a stage."""
    store = store or _daily_store(spark, tables_dir)
    responses, indicators = _responses(spark, tables_dir), read_table(spark, tables_dir, "indicators")
    code = catalog.code_of(indicators, catalog.EXCHANGE_RATE)
    outcome = payloads.record_outcome(F.col("status"), F.col("body"))
    counts = (responses.where((F.col("indicator_code") == code) & (F.col("request_area") != payloads.BULK_AREA))
              .groupBy(outcome.alias("outcome")).count().collect())
    for r in counts:
        if r["outcome"] != payloads.OK:
            log.info("exchange-rate ingest skipped %d %s responses", r["count"], r["outcome"])
    areas = read_table(spark, tables_dir, "areas")
    parsed = store.reused("parsed_responses") if store.resume else None
    if parsed is None and "parsed_responses" in store.written:
        parsed = store.read_run("parsed_responses")
    side = (side_panel_from_exploded(parsed, code, areas) if parsed is not None
            else build_side_panel(responses, indicators, areas))
    return store.write("side_panel", side)


INGEST_EXCHANGE_RATES_SQL = _RECORDS_SQL + """,
x AS (SELECT g.*, row_number() OVER (PARTITION BY request_area, year
          ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rk
      FROM g JOIN indicators i ON g.indicator_code = i.indicator_code
      WHERE i.metric = 'exchange_rate' AND request_area <> 'all' AND value IS NOT NULL AND year BETWEEN 1980 AND 2024)
SELECT coalesce(a.area_name, x.request_area) AS country, x.request_area AS country_code, year::INTEGER AS year,
  value AS exchange_rate
FROM x LEFT JOIN areas a ON a.area_code = x.request_area WHERE rk = 1
"""


SIDE_YEARS = (2000, 2024)
SIDE_MEASURES = ("public_debt", "current_account", "policy_rate", "exchange_rate_index", "fiscal_balance")


def ingest_side_panel(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled side ingest: nested-map responses of all side indicators to one wide yearly panel, committed as a stage.

    While the long rows are written, the same pass counts for each indicator the
    responses without data and the entries inside payloads that give no row; the counts
    are stored as ``side_skipped``.
    """
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "side_ingest"))
    names = {c: metric_column_name(m) for c, m in catalog.catalog_metrics(read_table(spark, tables_dir, "indicators"), ("side",), exclude=())}
    exploded = payloads.explode_map(spread(read_table(spark, tables_dir, "map_responses").where(F.col("indicator_code").isin(list(names)))))
    ok = F.col("outcome") == payloads.OK
    unusable = ok & F.col("Country").isNotNull() & ~F.coalesce(F.col("Value").isNotNull() & F.col("Year").between(*SIDE_YEARS), F.lit(False))
    skipped, codes = Observation(), sorted(names)
    if codes:
        exploded = exploded.observe(skipped, *[
            F.count_if((F.col("indicator_code") == c) & test).alias(f"{kind}{i}") for i, c in enumerate(codes) for kind, test in (("responses", ~ok), ("entries", unusable))])
    long = store.write("side_long", payloads.map_rows(exploded, *SIDE_YEARS))
    if codes:
        counts = skipped.get
        rows = [(c, counts[f"responses{i}"], counts[f"entries{i}"]) for i, c in enumerate(codes)]
        store.write("side_skipped", spark.createDataFrame(rows, "indicator_code string, responses long, entries long"))
        for code, responses, entries in rows:
            log.info("side indicator %s: skipped %d responses and %d entries", code, responses, entries)
    measure = lambda name: F.avg(F.when(F.col("Metric").isin([c for c, own in names.items() if own == name]), F.col("Value"))).alias(name)
    wide = long.groupBy(F.col("Country").alias("country"), F.col("Year").alias("year")).agg(*map(measure, SIDE_MEASURES))
    return store.write("side_indicators", wide)


INGEST_SIDE_PANEL_SQL = "WITH parsed AS (" + PARSE_NESTED_MAP_SQL + ") SELECT Country AS country, Year AS year, " + ", ".join(
    f"avg(Value) FILTER (WHERE lower(replace(metric_name, ' ', '_')) = '{c}') AS {c}" for c in SIDE_MEASURES) + """
FROM parsed JOIN (SELECT indicator_code, metric AS metric_name FROM indicators WHERE source = 'side' AND fetched) i ON i.indicator_code = parsed.Metric
GROUP BY Country, Year
"""


def resolve_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of every requested area code, falling back to the code."""
    codes = _responses(spark, tables_dir).where(F.col("request_area") != payloads.BULK_AREA).select(
        "request_area").distinct()
    return catalog.resolve_names(codes, "request_area", read_table(spark, tables_dir, "areas")).select(
        "request_area", "area_name")


RESOLVE_AREA_NAMES_SQL = """
SELECT r.request_area, coalesce(a.area_name, r.request_area) AS area_name
FROM (SELECT DISTINCT request_area FROM responses WHERE request_area <> 'all') r
LEFT JOIN areas a ON a.area_code = r.request_area
"""

# Metrics of the indicator selection, and the aggregate area it always includes.
SELECTED_METRICS = ("GDP", "Inflation Rate", "exchange_rate")
SELECTED_AGGREGATE = "ZQA"


def select_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long observations of chosen metrics for the aggregate and all areas outside the high-income group."""
    areas = read_table(spark, tables_dir, "areas")
    chosen = areas.where(~F.col("is_aggregate") & ~F.coalesce(F.col("income_group") == "High", F.lit(False)))
    codes = chosen.select("area_code").unionByName(
        spark.createDataFrame([(SELECTED_AGGREGATE,)], "area_code string"))
    return catalog.select_indicators(read_table(spark, tables_dir, "observations"), SELECTED_METRICS, codes)


SELECT_INDICATORS_SQL = """
SELECT * FROM observations
WHERE metric IN ('GDP', 'Inflation Rate', 'exchange_rate')
  AND area_code IN (SELECT 'ZQA' UNION SELECT area_code FROM areas
                    WHERE NOT is_aggregate AND coalesce(income_group, '') <> 'High')
"""


def stack_long_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-source and side-source long rows in one table with a source label."""
    main = payloads.parse_indicator_records(_responses(spark, tables_dir), *MAIN_YEARS)
    main = catalog.resolve_names(main, "area_code", read_table(spark, tables_dir, "areas"), "Country")
    main = main.select(F.lit("main").alias("source"), "response_id", "Country", F.col("year").alias("Year"),
                       F.col("indicator_code").alias("Metric"), F.col("value").alias("Value"))
    side = payloads.parse_nested_map(read_table(spark, tables_dir, "map_responses")).withColumn(
        "source", F.lit("side"))
    return reshape.stack([main, side]).select("source", "response_id", "Country", "Year", "Metric", "Value")


STACK_LONG_SOURCES_SQL = PARSE_INDICATOR_RECORDS_SQL.replace(
    "SELECT response_id, request_area AS area_code", ", pm AS (SELECT response_id, request_area AS area_code", 1
).rstrip() + "), sm AS (" + PARSE_NESTED_MAP_SQL.replace("WITH r AS", "SELECT * FROM (WITH r AS", 1).rstrip() + """))
SELECT 'main' AS source, pm.response_id, coalesce(a.area_name, pm.area_code) AS Country, pm.year AS Year,
  pm.indicator_code AS Metric, pm.value AS Value
FROM pm LEFT JOIN areas a ON a.area_code = pm.area_code
UNION ALL SELECT 'side', response_id, Country, Year, Metric, Value FROM sm
"""


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long observations with exact repeated rows removed; revisions stay."""
    return reshape.drop_repeats(read_table(spark, tables_dir, "observations"))


DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations\n"


def upsert_long_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of current observations after merging the long observations into it."""
    table = observation_table(spark, landing_root(spark, tables_dir, "current_observations", "observations"))
    table.apply(read_table(spark, tables_dir, "observations"))
    return table.read()


UPSERT_LONG_OBSERVATIONS_SQL = """
SELECT area_code, indicator_code, year, area_name, metric, value, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY area_code, indicator_code, year
    ORDER BY loaded_at DESC, (value IS NOT NULL AND NOT isnan(value)) DESC,
             CASE WHEN NOT isnan(value) THEN value END DESC NULLS LAST, area_name DESC, metric DESC) AS rk
  FROM observations) t WHERE rk = 1
"""


def _column_name(metric: str) -> str:
    import re

    return re.sub(r"[^0-9a-z]+", "_", metric.strip().lower()).strip("_")


def align_bulk_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paged all-area series side by side: one row per (country, country_id, year), one column per
    bulk metric of the catalog, NULL keys matching NULL keys; repeated reports of a key are averaged."""
    indicators = read_table(spark, tables_dir, "indicators")
    pairs = catalog.catalog_metrics(indicators, ("bulk",))
    rows = payloads.parse_bulk_records(_responses(spark, tables_dir))
    frames = {_column_name(m): rows.where(F.col("indicator") == c) for c, m in sorted(pairs, key=lambda p: p[1])}
    keys = ["country", "country_id", "year"]
    return reshape.align(frames, keys).select(*keys, *sorted(frames))


ALIGN_BULK_INDICATORS_SQL = _RECORDS_SQL + """,
b AS (SELECT json_extract_string(rec, '$.country.value') AS country, json_extract_string(rec, '$.country.id') AS country_id,
        year, value, indicator_code FROM g WHERE request_area = 'all' AND year IS NOT NULL)
SELECT country, country_id, year::INTEGER AS year,
  avg(value) FILTER (WHERE indicator_code = 'QG.TAX.REV.PC') AS tax_revenue,
  avg(value) FILTER (WHERE indicator_code = 'QL.JOB.SRV.PC') AS unemployment_rate_labour_survey
FROM b WHERE indicator_code IN (SELECT indicator_code FROM indicators WHERE source = 'bulk' AND fetched)
GROUP BY country, country_id, year
"""
