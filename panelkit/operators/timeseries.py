"""Per-entity time-series features: lags, changes, rolling statistics, shocks and ranks.

All features of one call share a single ``Window.partitionBy(entity)``, so
Spark plans one exchange and one sort for all of them. Windows count rows, not
calendar distance. Rolling statistics follow pandas' ``min_periods``: a full
window must hold that many non-null values, otherwise the result is NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import safe_div
from panelkit.session import broadcast_if_small, checkpoint
from panelkit.spec import PanelSpec, quote

Agg = Callable[[Column], Column]


def _x(name: str) -> Column:
    return F.col(quote(name))


def lag(spec: PanelSpec, name: str, k: int = 1) -> Column:
    """Value of the k-th previous row of the entity (NULL on its first k rows)."""
    return F.lag(_x(name), k).over(spec.window())


def diff(spec: PanelSpec, name: str, k: int = 1) -> Column:
    """Change from the previous row; NULL when either value is NULL."""
    return _x(name) - lag(spec, name, k)


def pct_change(spec: PanelSpec, name: str) -> Column:
    """x / previous x - 1 with no forward fill; NULL when either is NULL or the previous is 0."""
    return safe_div(_x(name), lag(spec, name)) - F.lit(1.0)


def frame_bounds(n: int, include_current: bool) -> tuple[int, int]:
    """Row frame of ``n`` rows ending at the current row, or at the previous row."""
    return (-(n - 1), 0) if include_current else (-n, -1)


def rolling(spec: PanelSpec, name: str, agg: Agg, n: int, include_current: bool = True,
            min_periods: int | None = None) -> Column:
    """``agg`` over the trailing ``n`` rows.

    ``min_periods`` (default ``n``) is the number of non-null values the frame
    needs; fewer give NULL.
    """
    w = spec.frame(*frame_bounds(n, include_current))
    need = n if min_periods is None else min_periods
    return F.when(F.count(_x(name)).over(w) >= F.lit(need), agg(_x(name)).over(w))


def rolling_mean(spec: PanelSpec, name: str, n: int, include_current: bool = True,
                 min_periods: int | None = None) -> Column:
    return rolling(spec, name, F.avg, n, include_current, min_periods)


def rolling_std(spec: PanelSpec, name: str, n: int, include_current: bool = True,
                min_periods: int | None = None) -> Column:
    """Sample standard deviation over the trailing frame (NULL below two values)."""
    need = n if min_periods is None else max(min_periods, 2)
    return rolling(spec, name, F.stddev_samp, n, include_current, need)


def shock_flag(spec: PanelSpec, name: str, n: int = 5, k: float = 2.0,
               include_current: bool = False) -> Column:
    """1 when x exceeds mean + k * sample std of a full trailing frame, else 0 (never NULL).

    By default the frame is the ``n`` previous rows. With ``include_current`` the
    frame holds the row itself; then a point can be at most (n-1)/sqrt(n) sample
    deviations above the mean, so with n=5 and k=2 the flag never fires.
    """
    w = spec.frame(*frame_bounds(n, include_current))
    x = _x(name)
    full = F.count(x).over(w) == F.lit(n)
    test = x > F.avg(x).over(w) + F.lit(k) * F.stddev_samp(x).over(w)
    return F.coalesce(F.when(full, test.cast("int")), F.lit(0))


def add_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add many window features in one projection so they share one exchange and sort."""
    return df.withColumns(dict(features))


def _value_ranks(rows: DataFrame, by: list[str], buckets: int, accuracy: int) -> DataFrame:
    """Average ascending rank and count of each distinct value ``_v`` within groups ``by``.

    Equal values are counted before the shuffle, so they are one row here. Running
    totals are taken within ranges of values, and shifted by the totals of lower ranges.
    """
    counts = checkpoint(rows.where("_v is not null").groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n")))
    splits = counts.groupBy(*by).agg(F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], accuracy).alias("_splits"))
    ranged = counts.join(splits, by).withColumn("_bucket", F.size(F.filter("_splits", lambda s: s < F.col("_v")))).drop("_splits")
    before = Window.unboundedPreceding, -1
    offsets = ranged.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_in")).withColumn(
        "_lower", F.coalesce(F.sum("_in").over(Window.partitionBy(*by).orderBy("_bucket").rowsBetween(*before)), F.lit(0))).drop("_in")
    smaller = F.coalesce(F.sum("_n").over(Window.partitionBy(*by, "_bucket").orderBy("_v").rowsBetween(*before)), F.lit(0))
    return ranged.withColumn("_smaller", smaller).join(offsets, [*by, "_bucket"]).select(
        *by, "_v", "_n", (F.col("_lower") + F.col("_smaller") + (F.col("_n") + 1) / 2).cast("double").alias("_rank"))


def period_average_ranks(df: DataFrame, values: Mapping[str, str], keys: list[str], period: str = "year",
                         buckets: int = 128, accuracy: int = 10000) -> DataFrame:
    """Ascending ranks of several columns among the rows of the same period: one row per key, one rank column per entry.

    Ties share their mean rank. NULL values get a NULL rank and don't count. Ranks
    belong to distinct values, and rows look theirs up: those of values that make up
    more than a thousandth of their period, at most a thousand for each, in a broadcast
    table, the others in a shuffled join. So no task holds a period or a large tie.
    """
    by = [period, "_col"]
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(o).alias("_col"), F.col(quote(c)).cast("double").alias("_v")) for c, o in values.items()
    ])).alias("_kv")).select(*keys, "_kv.*")
    ranks = checkpoint(_value_ranks(long, by, buckets, accuracy))
    common = ranks.join(ranks.groupBy(*by).agg((F.sum("_n") / 1000).alias("_many")), by).where("_n > greatest(_many, 1)")
    found = long.join(F.broadcast(common.select(*by, "_v", F.col("_rank").alias("_common"))), [*by, "_v"], "left")
    rare = found.where("_common is null and _v is not null").drop("_common").join(ranks.drop("_n"), [*by, "_v"])
    ranked = found.where("_common is not null or _v is null").withColumnRenamed("_common", "_rank").unionByName(rare)
    return ranked.groupBy(*keys).agg(*[F.max(F.when(F.col("_col") == o, F.col("_rank"))).alias(o) for o in values.values()])


def period_means(df: DataFrame, values: Mapping[str, str], period: str = "year") -> DataFrame:
    """Attach the cross-entity mean of each value column for the row's period.

    ``values`` maps an input column to its output name. The means have one row for each
    period, and are broadcast unless there are very many, so rows stay where they are.
    """
    means = df.groupBy(period).agg(*[F.avg(quote(c)).alias(o) for c, o in values.items()])
    return df.join(broadcast_if_small(means), on=period, how="left")
