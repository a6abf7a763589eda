"""A board of each area's latest indicators, kept up to date while loads and revisions arrive.

Every micro-batch is merged into the keyed table of current observations, and the board
is a view of that table: the two are renewed and published together, for the areas a
batch changed. As the merge doesn't depend on order or grouping, nor does the board. A
batch that is run again after a stop is recognised by its number and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import finite_or_null
from panelkit.sources.keyed import KeyedTable
from panelkit.sources.observations import observation_table
from panelkit.sources.tables import OBSERVATIONS_SCHEMA

BOARD = "board"


def latest_values(metrics: Sequence[str], first_year: int, last_year: int):
    """The view: the latest known value of each area and indicator of ``metrics``, with the change from the one before."""
    def view(current: DataFrame) -> DataFrame:
        known = current.where(F.col("metric").isin(list(metrics)) & F.col("year").between(first_year, last_year) & finite_or_null("value").isNotNull())
        years = F.sort_array(F.collect_list(F.struct("year", "value", "area_name", "metric")), asc=False)  # one for each year at most
        last, before = F.get("years", F.lit(0)), F.get("years", F.lit(1))
        return known.groupBy("area_code", "indicator_code").agg(years.alias("years")).select(
            "area_code", "indicator_code", last["area_name"].alias("area_name"), last["metric"].alias("metric"), last["year"].alias("year"),
            last["value"].alias("value"), before["year"].alias("previous_year"), before["value"].alias("previous_value"),
            (last["value"] - before["value"]).alias("change"))
    return view


def board_table(spark: SparkSession, root: str, metrics: Sequence[str], first_year: int = 1980, last_year: int = 2025) -> KeyedTable:
    """The table at ``root`` of current observations, with the board as its view."""
    return observation_table(spark, root, **{BOARD: latest_values(metrics, first_year, last_year)})


def update_board(table: KeyedTable, source: str, checkpoint: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Merge all observations that landed in ``source`` since the last call, and return the board."""
    landed = table.spark.readStream.schema(OBSERVATIONS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (landed.writeStream.foreachBatch(lambda batch, number: table.apply(batch, "stream", number) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(BOARD)
