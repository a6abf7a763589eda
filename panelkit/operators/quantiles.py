"""Exact quantiles with bounded memory per task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task. Here equal values are counted first, so a value that fills most of a
column is one row. The distinct values are range-partitioned and sorted; a
partition-sized table of counts turns running totals into global positions.
Only the values at the positions a quantile needs come back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint
from panelkit.spec import quote


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> dict:
    """{(group value, p): quantile} by linear interpolation at p * (n - 1) over non-null values."""
    vals = long.where(F.col(quote(value)).isNotNull()).select(F.col(quote(group)).alias("_g"),
                                                              F.col(quote(value)).cast("double").alias("_v"))
    distinct = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = checkpoint(distinct.repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()))
    counts = ordered.groupBy("_part", "_g").agg(F.sum("_n").alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = {r["_g"]: r["n"] for r in counts.groupBy("_g").agg(F.sum("_c").alias("n")).collect()}
    wanted = []
    for g, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            wanted += [(g, int(math.floor(pos))), (g, int(math.ceil(pos)))]
    need = ordered.sparkSession.createDataFrame(
        sorted(set(wanted)), f"_g {ordered.schema['_g'].dataType.simpleString()}, _k long")
    local = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    positioned = (ordered.withColumn("_upto", F.sum("_n").over(local))
                  .join(F.broadcast(offsets.select("_part", "_g", "_off")), ["_part", "_g"])
                  .withColumn("_end", F.col("_off") + F.col("_upto")))
    found = positioned.join(F.broadcast(need.withColumnRenamed("_g", "_ng")), F.expr("_g = _ng and _k < _end and _k >= _end - _n"))
    picked = {(r["_g"], r["_k"]): r["_v"] for r in found.select("_g", "_k", "_v").collect()}
    out = {}
    for g, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = picked[(g, lo)], picked[(g, hi)]
            out[(g, p)] = a + (b - a) * (pos - lo)
    return out


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict:
    """{(column, p): exact quantile} of each column's non-null values (NULL for an all-NULL column)."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(quote(c)).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    found = exact_quantiles(long, "column", "value", probs)
    return {(c, p): found.get((c, p)) for c in cols for p in probs}
