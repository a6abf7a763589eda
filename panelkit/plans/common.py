"""Shared loading of the panel tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.stage import read_stage_panel
from panelkit.sources.tables import read_table, table_path
from panelkit.spec import MEASURES, PanelSpec

SPEC = PanelSpec("country", "year")
# Year cut points of the forecasting splits: the early cut ends the short
# training period (validation up to the main cut), the main cut ends training.
TRAIN_END = 2018
EARLY_TRAIN_END = 2015


def panel(spark: SparkSession, tables_dir: str, cluster: bool = True) -> DataFrame:
    """The wide stage panel of ``tables_dir``: declared schema, non-finite as NULL, repeats once."""
    return read_stage_panel(spark, table_path(tables_dir, "panel"), SPEC, cluster=cluster)


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rates")


def split_label(year_col, cut: int = TRAIN_END):
    from pyspark.sql import functions as F
    return F.when(F.col(year_col) <= cut, F.lit("train")).otherwise(F.lit("test"))


# DuckDB text of the cleaned panel, shared by the DuckDB queries of the jobs.
CLEAN_PANEL_SQL = (
    "WITH p AS (SELECT DISTINCT country, year, "
    + ", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURES)
    + " FROM panel)\n"
)
