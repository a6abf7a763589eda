"""Streaming jobs. Progress and results are kept for each folder of tables, so a later call adds only what landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import landing_root
from panelkit.sources.tables import table_path
from panelkit.streaming.board import board_table, update_board
from panelkit.streaming.responses import LONG_COLUMNS, run_until_caught_up

# Landed files per micro-batch: bounds the work of one batch however much has piled up.
FILES_PER_BATCH = 1000
BOARD_METRICS = ("GDP", "Inflation Rate", "Unemployment Rate")


def _landed(tables_dir: str, name: str) -> str:
    """The files of a table as a pattern, as a stream reads a folder or a pattern but no single file."""
    return table_path(tables_dir, name).replace(f"/{name}.", f"/{name}[.]")


def stream_indicator_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed responses of ``tables_dir`` as a stream into a long observation table."""
    root = landing_root(spark, tables_dir, "stream", "responses")
    cores = spark.sparkContext.defaultParallelism
    # Few large files scan as few tasks; only then is it worth moving the bodies before they are parsed.
    few = spark.read.parquet(table_path(tables_dir, "responses")).rdd.getNumPartitions() < cores
    out = run_until_caught_up(spark, _landed(tables_dir, "responses"), f"{root}/long", f"{root}/checkpoint",
                              max_files_per_trigger=FILES_PER_BATCH, partitions=cores if few else None)
    return out.select(*LONG_COLUMNS)


def live_indicator_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's latest GDP, inflation and unemployment with the change from before, from the stream of observations."""
    root = landing_root(spark, tables_dir, "live_board", "observations")
    return update_board(board_table(spark, f"{root}/observations", BOARD_METRICS), _landed(tables_dir, "observations"),
                        f"{root}/checkpoint", FILES_PER_BATCH)


LIVE_INDICATOR_BOARD_SQL = """
WITH latest AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY area_code, indicator_code, year
    ORDER BY loaded_at DESC, (value IS NOT NULL AND NOT isnan(value)) DESC,
             CASE WHEN NOT isnan(value) THEN value END DESC NULLS LAST, area_name DESC, metric DESC) = 1),
known AS (SELECT *, lead(year) OVER w AS previous_year, lead(value) OVER w AS previous_value, row_number() OVER w AS rk
  FROM latest WHERE metric IN ('GDP', 'Inflation Rate', 'Unemployment Rate') AND year BETWEEN 1980 AND 2025 AND isfinite(value)
  WINDOW w AS (PARTITION BY area_code, indicator_code ORDER BY year DESC))
SELECT area_code, indicator_code, area_name, metric, year, value, previous_year, previous_value, value - previous_value AS change
FROM known WHERE rk = 1
"""
