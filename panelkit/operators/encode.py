"""Entity encodings: dense integer ids in sorted order, and one-hot dummies.

The id table is built without a single-partition window: distinct values are
range-partitioned by a global sort, each partition counts its rows, and a
partition-sized prefix sum gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint
from panelkit.spec import quote


def dense_index(values: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Ids 0..K-1 for the distinct non-null values of ``col`` in ascending (code point) order."""
    ordered = checkpoint(values.select(F.col(quote(col)).alias("_v")).where(F.col("_v").isNotNull())
                         .distinct().orderBy("_v")
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (ordered.join(offsets, "_part")
            .select(F.col("_v").alias(col), (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("int").alias(out)))


def encode_entities(df: DataFrame, entity: str, train_filter, id_col: str = "entity_id",
                    count_col: str = "num_entities") -> DataFrame:
    """One row per distinct entity of ``df`` with its id among the training entities.

    Training entities (rows passing ``train_filter``) get ids in sorted order;
    entities never seen in training get NULL. ``count_col`` carries K, the
    number of training entities, on every row.
    """
    ids = dense_index(df.where(train_filter), entity, id_col)
    k = ids.count()
    everyone = df.select(entity).distinct()
    return (everyone.join(ids, entity, "left")
            .select(entity, id_col, F.lit(k).cast("int").alias(count_col)))


def exclusive_prefix_sum(df: DataFrame, order: str, value: str, out: str = "offset") -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in ``order`` (ties broken by row order).

    Distributed: a range-partitioned sort, one total per partition (a
    partition-sized table, broadcast), and a running sum inside each
    partition. No task sees more than its own range.
    """
    ordered = checkpoint(df.orderBy(order).withColumn("_part", F.spark_partition_id()))
    totals = ordered.groupBy("_part").agg(F.sum(value).alias("_t"))
    part_off = totals.withColumn("_poff", F.coalesce(F.sum("_t").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.join(F.broadcast(part_off.select("_part", "_poff")), "_part")
            .withColumn(out, F.col("_poff") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_part", "_poff"))


class EntityDummies:
    """One dummy for each training entity but the first in sorted order, as a sparse vector that models can read.

    The first entity, and any that training didn't have, have zeros only.
    """

    def __init__(self, entity: str, ids: DataFrame, count: int):
        self.entity, self.ids, self.count = entity, ids, count

    @classmethod
    def fit(cls, train: DataFrame, entity: str) -> EntityDummies:
        ids = dense_index(train, entity, "_id")
        return cls(entity, ids, ids.count())

    def transform(self, df: DataFrame, out: str = "dummies") -> DataFrame:
        """``df`` with the vector column ``out``, whose position i stands for the entity with id i + 1."""
        size = max(self.count, 1)
        # MLlib drops the last category, so the first entity and the unknown ones take its place.
        place = F.when(F.col("_id") >= 1, F.col("_id") - 1).otherwise(size - 1).cast("double")
        encoder = OneHotEncoder(inputCol="_place", outputCol=out).fit(df.sparkSession.createDataFrame([(float(size - 1),)], "_place double"))
        return encoder.transform(df.join(self.ids, self.entity, "left").withColumn("_place", place)).select(*map(quote, df.columns), out)

    def save(self, spark: SparkSession, path: str) -> None:
        self.ids.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EntityDummies:
        ids = spark.read.parquet(path)
        return cls(next(c for c in ids.columns if c != "_id"), ids, ids.count())
