"""Relational jobs over the panel and its side tables: stage reads, slices,
joins, coverage comparisons and entity encodings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import encode
from panelkit.plans.common import CLEAN_PANEL_SQL, TRAIN_END, panel, rates, split_label
from panelkit.session import dataset_root
from panelkit.sources.stage import StageStore
from panelkit.sources.tables import read_table

log = logging.getLogger(__name__)


def stage_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide stage panel with its declared schema, non-finite values NULL, repeats once."""
    return panel(spark, tables_dir, cluster=False)


READ_STAGE_PANEL_SQL = CLEAN_PANEL_SQL + "SELECT * FROM p\n"

# Regions whose areas the slice keeps, and its inclusive year range.
SLICE_REGIONS = ("Central Belt", "Highlands")
SLICE_YEARS = (2000, 2015)


def slice_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the areas of chosen regions within an inclusive year range."""
    p = panel(spark, tables_dir, cluster=False).where(F.col("year").between(*SLICE_YEARS))
    chosen = read_table(spark, tables_dir, "areas").where(F.col("region").isin(list(SLICE_REGIONS)))
    keep = p.join(chosen.select(F.col("area_name").alias("country")), "country", "left_semi")
    return keep.select("country", "year", "gdp", "inflation_rate")


SLICE_PANEL_SQL = CLEAN_PANEL_SQL + """
SELECT country, year, gdp, inflation_rate FROM p
WHERE year BETWEEN 2000 AND 2015
  AND country IN (SELECT area_name FROM areas WHERE region IN ('Central Belt', 'Highlands'))
"""

COMPLETE_COLUMNS = ("gdp", "inflation_rate", "unemployment_rate", "exports", "imports")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with every listed measure present."""
    p = panel(spark, tables_dir, cluster=False)
    return p.na.drop(how="any", subset=list(COMPLETE_COLUMNS)).select("country", "year", *COMPLETE_COLUMNS)


DROP_INCOMPLETE_SQL = CLEAN_PANEL_SQL + "SELECT country, year, " + ", ".join(COMPLETE_COLUMNS) + " FROM p WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_COLUMNS) + "\n"


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of the wide panel with the exchange-rate side panel on area name and year."""
    p = panel(spark, tables_dir, cluster=False).select("country", "year", "gdp")
    r = rates(spark, tables_dir).select("country", "year", "exchange_rate")
    return p.join(r, ["country", "year"], "inner").select("country", "year", "gdp", "exchange_rate")


MERGE_SOURCES_SQL = CLEAN_PANEL_SQL + """
SELECT p.country, p.year, p.gdp, r.exchange_rate FROM p JOIN rates r ON p.country = r.country AND p.year = r.year
"""


def compare_entity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area names present in only one of the wide panel and the side panel."""
    a = read_table(spark, tables_dir, "panel").select(F.col("country").alias("name")).distinct()
    b = rates(spark, tables_dir).select(F.col("country").alias("name")).distinct()
    only_a = a.join(b, "name", "left_anti").withColumn("side", F.lit("panel_only"))
    only_b = b.join(a, "name", "left_anti").withColumn("side", F.lit("rates_only"))
    return only_a.unionByName(only_b)


COMPARE_ENTITY_COVERAGE_SQL = """
SELECT DISTINCT country AS name, 'panel_only' AS side FROM panel WHERE country NOT IN (SELECT country FROM rates)
UNION ALL
SELECT DISTINCT country AS name, 'rates_only' AS side FROM rates WHERE country NOT IN (SELECT country FROM panel)
"""

# Window length of the training sequences: an area with n rows gives n - 5 windows.
WINDOW_LENGTH = 5


def entity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: panel years, first and last year, gaps and trainable windows."""
    p = panel(spark, tables_dir, cluster=False)
    agg = p.groupBy("country").agg(F.count(F.lit(1)).alias("periods"), F.min("year").alias("first_year"),
                                   F.max("year").alias("last_year"))
    return agg.select(
        "country", "periods", "first_year", "last_year",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("periods")).cast("long").alias("gaps"),
        F.greatest(F.col("periods") - WINDOW_LENGTH, F.lit(0)).cast("long").alias("windows"))


ENTITY_COVERAGE_SQL = CLEAN_PANEL_SQL + """
SELECT country, count(*)::BIGINT AS periods, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
  (max(year) - min(year) + 1 - count(*))::BIGINT AS gaps, greatest(count(*) - 5, 0)::BIGINT AS windows
FROM p GROUP BY country
"""


def encode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer ids for areas in sorted order of the train split; areas unseen in train get NULL."""
    p = read_table(spark, tables_dir, "panel").select("country", "year")
    out = encode.encode_entities(p, "country", F.col("year") <= TRAIN_END, "country_id", "num_countries")
    unseen = out.where(F.col("country_id").isNull())
    n_unseen = unseen.count()
    if n_unseen:
        log.warning("%d areas appear only after %d; their rows in the result have no id", n_unseen, TRAIN_END)
    return out


ENCODE_ENTITIES_SQL = """
WITH t AS (SELECT DISTINCT country FROM panel WHERE year <= 2018),
ids AS (SELECT country, (row_number() OVER (ORDER BY country) - 1)::INTEGER AS country_id FROM t)
SELECT a.country, ids.country_id, (SELECT count(*) FROM t)::INTEGER AS num_countries
FROM (SELECT DISTINCT country FROM panel) a LEFT JOIN ids ON a.country = ids.country
"""


def one_hot_entities(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Each panel row with the dummies of its area as a sparse vector; the encoder is fitted on train years and saved."""
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "area_dummies"))
    p = panel(spark, tables_dir, cluster=False).select("country", "year")
    dummies = encode.EntityDummies.fit(p.where(F.col("year") <= TRAIN_END), "country")
    store.save_model("area_dummies", dummies)
    return dummies.transform(p.withColumn("split", split_label("year")), "area_dummies")
