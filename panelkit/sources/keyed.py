"""A stored table with one row per key, into which loads are merged.

Rows are split into parts by a hash of the first key column. A load rewrites only the
parts in which it changes a row; all other files stay as they are. Which folder holds
each part, and which loads were applied, is written as a new numbered commit, so a
reader sees all of a load or nothing of it, and a load that is applied again after a
stop changes nothing.

Views are tables derived from the rows, part by part. They are renewed with the parts
and published in the same commit, so they always agree with the rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.session import checkpoint

ROWS = "rows"


@dataclass
class Commit:
    """The state after a load: for the rows and each view the folder of every part, and the newest load of each source."""

    number: int = 0
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """The table at ``root``; ``merge`` turns several rows of a key into the one that counts.

    ``merge`` takes a table with ``schema`` and returns one row for each ``keys``. Its result
    may not depend on the order or grouping in which rows are merged. Each of ``views``
    is a function of such rows; it may combine rows that agree in the first key column.
    ``parts`` must stay the same for a stored table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame],
                 parts: int = 64, views: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark, self.root, self.schema, self.keys, self.merge, self.parts = spark, root.rstrip("/"), schema, list(keys), merge, parts
        self.views = dict(views or {})

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def commit(self) -> Commit:
        """The newest commit; an empty one if nothing was loaded yet."""
        path, files = self._file("*.json")
        newest = max((f.getPath().getName() for f in files.globStatus(path) or []), default=None)
        if newest is None:
            return Commit()
        path, files = self._file(newest)
        stream = files.open(path)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Commit(**json.loads(text))

    def _write(self, commit: Commit) -> None:
        """Publish ``commit`` under its number; fails if another writer was faster."""
        path, files = self._file(f"{commit.number:012d}.json")
        draft = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path.toString()}.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(json.dumps(asdict(commit)).encode())
        stream.close()
        if files.exists(path) or not files.rename(draft, path):
            raise RuntimeError(f"another load was committed to {self.root} meanwhile; apply this one again")

    def read(self, view: str = ROWS, commit: Commit | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of the table, or of a view (only those in ``parts``, if given), as of ``commit``, the newest by default."""
        schema = self.schema if view == ROWS else self.views[view](self.spark.createDataFrame([], self.schema)).schema
        folders = (commit or self.commit()).folders.get(view, {})
        chosen = [f for part, f in folders.items() if parts is None or int(part) in parts]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.parts)).cast("int")

    def _store(self, folder: str, rows: DataFrame, parts: list[int]) -> dict[str, str]:
        """Write ``rows`` split by part; returns the folder of each part that has any."""
        rows.withColumn("_part", self.part()).repartition(len(parts), "_part").write.partitionBy("_part").parquet(folder)
        paths = {str(part): f"{folder}/_part={part}" for part in parts}
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return {part: own for part, own in paths.items() if files.exists(path(own))}

    def apply(self, load: DataFrame, source: str | None = None, number: int = 0) -> list[int]:
        """Merge ``load`` into the table; returns the parts in which rows were added or changed.

        With ``source``, loads are numbered by their source in rising order, and one that
        was applied before is skipped.
        """
        before = self.commit()
        if source is not None and before.loads.get(source, -1) >= number:
            return []
        columns = self.schema.names
        new = checkpoint(self.merge(load.select(*columns)).select(*columns).withColumn("_part", self.part()))
        touched = [r[0] for r in new.select("_part").distinct().collect()]  # a row for each part at most
        merged, parts = new.drop("_part"), sorted(touched)
        if before.folders.get(ROWS, {}).keys() & set(map(str, touched)):
            current = self.read(ROWS, before, touched)
            merged = checkpoint(self.merge(current.unionByName(merged)).select(*columns))
            same = F.xxhash64(*columns)
            changed = merged.select(*self.keys, same.alias("_new")).join(
                current.select(*self.keys, same.alias("_old")), self.keys, "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
            parts = sorted(r[0] for r in changed.select(self.part()).distinct().collect())
        after = Commit(before.number + 1, {view: dict(f) for view, f in before.folders.items()},
                       before.loads | ({source: number} if source is not None else {}))
        if parts:
            folder = f"{self.root}/data/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            renewed = merged.where(self.part().isin(parts))
            for view, rows in [(ROWS, renewed), *((name, derive(renewed)) for name, derive in self.views.items())]:
                kept = {part: own for part, own in after.folders.get(view, {}).items() if int(part) not in parts}
                after.folders[view] = kept | self._store(f"{folder}/{view}", rows, parts)
        if parts or source is not None:
            self._write(after)
        return parts
