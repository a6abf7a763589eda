"""Sliding windows of consecutive rows per entity, training batches and the
latest window of each entity.

Windows are built from ``lag`` expressions over one entity window, which is
linear in the rows (a frame aggregate such as ``collect_list`` over a sliding
frame is recomputed row by row). Feature rows keep NULL elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.spec import PanelSpec, quote

_ROW = "_pk_row"


def _row_array(features: Sequence[str]) -> Column:
    return F.array(*[F.col(quote(c)).cast("double") for c in features])


def make_sequences(df: DataFrame, features: Sequence[str], targets: Sequence[str] | str,
                   spec: PanelSpec | None = None, window: int = 5, horizon: int = 1) -> DataFrame:
    """One sample per row that has a full window behind it.

    With ``horizon=1`` the window is the ``window`` rows before the labelled
    row (next-step forecasting); with ``horizon=0`` it ends at the labelled row.
    ``x`` lists the feature rows oldest first. ``y`` is the target's value (a
    single name) or an array of target values (a list of names). An entity
    with n rows gives max(0, n - window - horizon + 1) samples.
    """
    spec = spec or PanelSpec()
    if horizon not in (0, 1):
        raise ValueError("horizon must be 0 or 1")
    if horizon == 0 and not isinstance(targets, str) and set(targets) & set(features):
        raise ValueError("a same-step label must not also be a feature")
    w = spec.window()
    with_row = df.withColumn(_ROW, _row_array(features))
    lags = range(window + horizon - 1, horizon - 1, -1)
    x = F.array(*[F.lag(F.col(_ROW), k).over(w) if k else F.col(_ROW) for k in lags])
    y = (F.col(quote(targets)).cast("double") if isinstance(targets, str)
         else F.array(*[F.col(quote(t)).cast("double") for t in targets]))
    first_lag = window + horizon - 1
    full = F.lag(F.lit(1), first_lag).over(w).isNotNull()
    return (with_row.select(*spec.partition_cols, spec.time, x.alias("x"), y.alias("y"), full.alias("_full"))
            .where("_full").drop("_full"))


def latest_window(df: DataFrame, features: Sequence[str], spec: PanelSpec | None = None,
                  window: int = 5, last_col: str = "last_year") -> DataFrame:
    """Each entity's last ``window`` feature rows (oldest first) and its last period.

    Entities with fewer rows give none. One ordered pass: the last row of each
    entity is the one without a following row.
    """
    spec = spec or PanelSpec()
    w = spec.window()
    with_row = df.withColumn(_ROW, _row_array(features))
    x = F.array(*[F.lag(F.col(_ROW), k).over(w) if k else F.col(_ROW) for k in range(window - 1, -1, -1)])
    last = F.lead(F.lit(1), 1).over(w).isNull()
    full = F.lag(F.lit(1), window - 1).over(w).isNotNull()
    return (with_row.select(*spec.partition_cols, F.col(spec.time).alias(last_col), x.alias("x"),
                            (last & full).alias("_keep")).where("_keep").drop("_keep"))


def has_null(x: Column) -> Column:
    """True when a nested array holds a NULL element."""
    return F.exists(F.flatten(x), lambda v: v.isNull())


def assign_batches(samples: DataFrame, keys: Sequence[str], batch_size: int = 32, seed: int = 42,
                   shards: int = 64, out: str = "batch") -> DataFrame:
    """Seeded shuffle of samples into batches of at most ``batch_size``.

    Each sample gets a seeded hash of its keys. Samples are spread over
    ``shards`` by that hash and ordered by it within a shard; each shard fills
    whole batches, and the few samples left over in every shard are pooled and
    cut into batches after all full ones. At most one batch is partial. Only
    per-shard counts (``shards`` rows) are combined across the data.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(quote(k)) for k in keys])
    tagged = samples.withColumns({"_h": h, "_shard": F.pmod(h, F.lit(shards))})
    in_shard = Window.partitionBy("_shard").orderBy("_h", *keys)
    ranked = tagged.withColumn("_rn", F.row_number().over(in_shard) - 1)
    counts = tagged.groupBy("_shard").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumns({"_full": F.floor(F.col("_n") / batch_size),
                                 "_left": F.col("_n") % batch_size})
    everything = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({
        "_full_off": F.coalesce(F.sum("_full").over(everything), F.lit(0)),
        "_left_off": F.coalesce(F.sum("_left").over(everything), F.lit(0)),
        "_total_full": F.sum("_full").over(Window.partitionBy()),
    })
    j = ranked.join(counts, "_shard")
    in_full = F.col("_rn") < F.col("_full") * batch_size
    batch = F.when(in_full, F.col("_full_off") + F.floor(F.col("_rn") / batch_size)).otherwise(
        F.col("_total_full") + F.floor((F.col("_left_off") + F.col("_rn") - F.col("_full") * batch_size) / batch_size))
    drop = [c for c in j.columns if c.startswith("_")]
    return j.withColumn(out, batch.cast("long")).drop(*drop)
