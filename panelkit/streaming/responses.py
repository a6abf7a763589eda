"""Continuous parsing of landed per-area responses into long observation rows.

Landed response files are read as a file stream with the declared schema and
parsed with the same stateless expressions as the batch parser. The Parquet
sink and the checkpoint folder together make each response land exactly once:
the source log records which files each micro-batch read, and the sink's
commit log records which batches were written, so a restarted query resumes
after the last committed batch without losing or repeating a response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.sources import payloads
from panelkit.sources.tables import RESPONSES_SCHEMA

LONG_SCHEMA = "response_id long, area_code string, indicator_code string, year int, value double"
LONG_COLUMNS = ("response_id", "area_code", "indicator_code", "year", "value")


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed responses from a folder or a file pattern."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_record_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start parsing ``source`` into the long Parquet table at ``sink``.

    With ``available_now`` the query processes what has landed, in as many
    micro-batches as ``max_files_per_trigger`` asks for, and stops; otherwise
    it runs every ``processing_time``. ``partitions`` spreads each batch
    round-robin before parsing, for sources that land few large files.
    """
    landed = response_stream(spark, source, max_files_per_trigger)
    if partitions:
        landed = landed.repartition(partitions)
    rows = payloads.parse_indicator_records(landed)
    writer = (rows.select(*LONG_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(sink)


def run_until_caught_up(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Process everything landed so far (resuming from ``checkpoint``) and return the long table."""
    q = start_record_stream(spark, source, sink, checkpoint, max_files_per_trigger, partitions=partitions)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(LONG_SCHEMA).parquet(sink)
