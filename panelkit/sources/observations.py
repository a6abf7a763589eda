"""The current long observations: one row per area, indicator and year, merged load by load.

Each key keeps the report with the latest ``loaded_at``; among reports tied on time the
larger value wins, and NULL and NaN lose to any number. The merge is a maximum, so loads
applied in any order and grouping give the same table, and applying one again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.operators.reshape import latest_per_key, number_rank
from panelkit.sources.keyed import KeyedTable
from panelkit.sources.tables import OBSERVATIONS_SCHEMA

KEY = ("area_code", "indicator_code", "year")
CARRIED = ("area_name", "metric", "value", "loaded_at")


def latest_reports(rows: DataFrame) -> DataFrame:
    """The report that counts for each key."""
    return latest_per_key(rows.select(*KEY, *CARRIED), list(KEY), [F.col("loaded_at"), number_rank(F.col("value"))], list(CARRIED))


def observation_table(spark: SparkSession, root: str, parts: int = 64, **views) -> KeyedTable:
    """The table of current observations at ``root``."""
    schema = StructType([OBSERVATIONS_SCHEMA[c] for c in (*KEY, *CARRIED)])
    return KeyedTable(spark, root, schema, KEY, latest_reports, parts, views)
