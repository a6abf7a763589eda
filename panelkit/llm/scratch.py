"""Tables an operator keeps between its steps.

They are Parquet folders in the shared folder that the session names in
``spark.checkpoint.dir``, so any executor can read them again after others were
lost, and the next step starts from stored rows instead of a long lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import work_root


class Scratch:
    """A new folder for one run of one operator; it is removed when the application ends."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.made = 0
        self.kept: dict[int, tuple[DataFrame, str]] = {}
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        self.made += 1
        path = f"{self.root}/{self.made}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.kept[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned and that no later step reads."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.kept.pop(id(table))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
