"""Readers of the input tables, each with its declared schema.

Reading with a declared schema (instead of inferring one) keeps column types
stable across loads and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.spec import PANEL_SCHEMA, RATES_SCHEMA

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_area", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MAP_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("indicator_code", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("gap_rule", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("fetched", T.BooleanType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_group", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("is_aggregate", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "panel": PANEL_SCHEMA,
    "rates": RATES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "map_responses": MAP_RESPONSES_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "indicators": INDICATORS_SCHEMA,
    "areas": AREAS_SCHEMA,
}


class MissingColumnError(ValueError):
    """A declared column is absent from a stored table."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` (Parquet, or header CSV with ``fmt='csv'``) and project it onto ``schema``.

    Fails when the path is missing or a declared column is absent; casts each
    column to its declared type so that downstream operators see one schema.
    CSV is read without schema inference: every column as text, then cast.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables in ``tables_dir`` with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name])
