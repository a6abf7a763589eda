"""Where the library keeps stage tables and checkpoints.

Stage tables and checkpoints live in the shared folder the session names in
``spark.checkpoint.dir``, so that every executor can read them back after a
failure. A folder is only chosen here when the session names none and runs in
local mode, which is the case for tests and single-machine use.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_SESSION_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints of this session.

    ``spark.checkpoint.dir`` when the session names it; else the folder set
    with ``SparkContext.setCheckpointDir``; else, in local mode only, a new
    folder kept for the rest of the application.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = _SESSION_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
        if not root:
            if not (sc.master or "").startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_CONF} to a folder every executor can reach before running stage jobs")
            root = tempfile.mkdtemp(prefix="panelkit-")
        _SESSION_ROOTS[sc.applicationId] = root
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Point ``DataFrame.checkpoint`` (and MLlib's tree checkpoints) at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir((root or work_root(spark)).rstrip("/") + "/rdd")


def checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Round-robin ``df`` over the cluster's default parallelism when it has fewer partitions.

    A few large files (or one file with a single row group) scan as a handful
    of tasks; spreading their rows before CPU-heavy work such as JSON parsing
    uses every core. Inputs that already scan as many partitions are returned
    unchanged, so large inputs are never reshuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def broadcast_if_small(df, max_rows: int = 2_000_000):
    """Mark ``df`` for broadcasting when a count shows it has at most ``max_rows`` rows.

    For small sides derived at run time (whose size the planner cannot
    estimate) this replaces a shuffle of the large side with a broadcast;
    above the bound the plain DataFrame is returned and Spark shuffles both
    sides (with adaptive skew handling).
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def dataset_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stage folder for one job over one input folder, stable across reruns."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/panelkit/{job}/{tag}"


def landing_root(spark: SparkSession, tables_dir: str, job: str, table: str) -> str:
    """A folder for what ``job`` keeps of a landed table between calls.

    Files that land later are added to what is there. If the table's oldest file is
    another one, the table was replaced as a whole, and the job starts anew.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}.parquet")
    files = [f for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path) if f.isFile() and f.getPath().getName()[0] not in "._"]
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default=None)
    return f"{dataset_root(spark, tables_dir, job)}/{hashlib.sha1(repr(oldest).encode()).hexdigest()[:12]}"
