"""Stage tables: the wide panel and its successors, stored as Parquet.

Each write of a stage goes to a fresh version folder ``<stage>/run=<id>``, so a
rerun never deletes what an earlier run wrote, and readers take the newest
committed version. A run that is restarted with the same id reuses the stages it
had already committed, which is how a stopped flow resumes.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import finite_or_null
from panelkit.sources.tables import read_declared
from panelkit.spec import MEASURES, PANEL_SCHEMA, PanelSpec

_RUN_RE = re.compile(r"/run=([^/]+)/")


class StageMissingError(FileNotFoundError):
    """A stage table was asked for but no committed version exists."""


def normalise_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN, +inf and -inf become NULL in ``cols``; other columns are untouched."""
    return df.withColumns({c: finite_or_null(c) for c in cols})


def clean_panel(df: DataFrame, spec: PanelSpec | None = None, measures: Sequence[str] = MEASURES,
                cluster: bool = True) -> DataFrame:
    """Normalise non-finite measures to NULL and keep repeated rows once.

    A stage panel comes out of a pivot, so rows that agree on (entity, time)
    are copies of one another; de-duplicating on that key alone lets Spark
    read only the columns a job uses. With ``cluster`` the rows are
    hash-partitioned by entity first; the de-duplication and every later
    per-entity window then reuse that one exchange instead of shuffling again.
    """
    spec = spec or PanelSpec()
    out = normalise_measures(df, [m for m in measures if m in df.columns])
    if cluster:
        out = out.repartition(F.col(spec.entity))
    return out.dropDuplicates(spec.keys)


def read_stage_panel(spark: SparkSession, path: str, spec: PanelSpec | None = None,
                     cluster: bool = True, fmt: str = "parquet") -> DataFrame:
    """Load a wide stage panel with its declared schema, non-finite values as NULL, repeats once.

    ``fmt`` is ``parquet`` or ``csv`` (a header CSV as older stages were
    stored). Raises when the table is missing or a declared column is absent.
    """
    try:
        raw = read_declared(spark, path, PANEL_SCHEMA, fmt)
    except AnalysisException as exc:
        raise StageMissingError(f"stage table {path} is missing") from exc
    return clean_panel(raw, spec, cluster=cluster)


class StageStore:
    """Versioned stage tables under one root folder.

    ``write`` commits a DataFrame as a new version of a stage and returns it read
    back from storage, which also cuts the lineage for the next stage. ``read``
    returns the newest committed version. With ``resume`` a stage already
    committed under the same run id is reused instead of recomputed.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None, resume: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.resume = resume
        self.skipped: list[str] = []
        self.written: list[str] = []

    def path(self, stage: str, run_id: str | None = None) -> str:
        return f"{self.root}/{stage}/run={run_id or self.run_id}"

    def _finished(self, pattern: str) -> list[str]:
        """Folders matching ``pattern`` whose write was completed, which its last file ``_SUCCESS`` shows."""
        jvm = self.spark._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        return sorted(f.getPath().getParent().toString() for f in found)

    def _committed(self, path: str, schema=None) -> DataFrame | None:
        """The table of the attempt at ``path`` that was completed; what a stopped attempt left is not read."""
        done = self._finished(f"{path}/attempt-*")
        if not done:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(done[0])

    def exists(self, stage: str) -> bool:
        return self._committed(self.path(stage)) is not None

    def reused(self, stage: str) -> DataFrame | None:
        """The committed table of ``stage`` in this run when resuming, else None."""
        if not self.resume:
            return None
        done = self._committed(self.path(stage))
        if done is not None and stage not in self.skipped:
            self.skipped.append(stage)
        return done

    def write_csv(self, stage: str, df: DataFrame) -> str:
        """Commit ``df`` as a header CSV version of ``stage`` (an export for other tools); returns its path."""
        path = self.path(stage)
        df.write.mode("errorifexists").option("header", True).csv(path)
        return path

    def write(self, stage: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = self.path(stage)
        if self.resume:
            done = self._committed(path, df.schema)
            if done is not None:
                self.skipped.append(stage)
                return done
        if self._finished(f"{path}/attempt-*"):
            raise FileExistsError(f"stage {stage} is already committed in run {self.run_id}")
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # Every attempt has a folder of its own, so a retry never mixes with what a stopped one left.
        writer.parquet(f"{path}/attempt-{time.time_ns():020d}")
        self.written.append(stage)
        return self._committed(path, df.schema)

    def save_model(self, name: str, model) -> str:
        """Save an MLlib model (or anything with ``save(spark, path)``) under this run, once; returns its folder.

        A restarted run keeps the model its earlier attempt saved whole. What a stopped
        attempt left lacks the mark that is written last, and is saved anew.
        """
        done = self._finished(f"{self.path(name)}/attempt-*")
        if done:
            return done[0]
        path = f"{self.path(name)}/attempt-{time.time_ns():020d}"
        if hasattr(model, "write"):
            model.write().save(f"{path}/model")
        else:
            model.save(self.spark, path)
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(mark, True).close()
        self.written.append(name)
        return path

    def saved_model(self, name: str, run_id: str | None = None) -> str:
        """The folder of the newest model saved whole under ``name`` (in run ``run_id``, if given)."""
        done = self._finished(f"{self.root}/{name}/run={run_id or '*'}/attempt-*")
        if not done:
            raise StageMissingError(f"no saved model {name} under {self.root}")
        return done[-1]

    def latest_run(self, stage: str) -> str:
        runs = sorted({m.group(1) for f in self._finished(f"{self.root}/{stage}/run=*/attempt-*") if (m := _RUN_RE.search(f))})
        if not runs:
            raise StageMissingError(f"no committed version of stage {stage} under {self.root}")
        return runs[-1]

    def read_run(self, stage: str) -> DataFrame:
        """The committed version of ``stage`` written under this store's run id."""
        path = self.path(stage)
        done = self._committed(path)
        if done is None:
            raise StageMissingError(f"stage {stage} has no committed version in run {self.run_id}")
        return done

    def read(self, stage: str) -> DataFrame:
        """The newest committed version of ``stage``."""
        return self._committed(self.path(stage, self.latest_run(stage)))
