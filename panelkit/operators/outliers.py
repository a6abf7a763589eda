"""Rolling robust statistics and the Hampel filter, per entity.

The trailing frame is collected into a sorted array (at most ``n`` values), so
medians are exact and stay inside built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import median_of_sorted
from panelkit.spec import PanelSpec, quote

# Scale factor that turns a median absolute deviation into a standard deviation
# estimate for normally distributed data.
MAD_TO_STD = 1.4826


def rolling_median_mad(df: DataFrame, name: str, n: int = 5, spec: PanelSpec | None = None,
                       median_col: str = "rolling_median", mad_col: str = "rolling_mad",
                       complete_col: str | None = None) -> DataFrame:
    """Trailing ``n``-row median and median absolute deviation (about that median).

    Non-null values of the frame count; a frame without any gives NULL for both.
    ``complete_col`` optionally marks frames that hold no NULL value.
    """
    spec = spec or PanelSpec()
    w = spec.frame(-(n - 1), 0)
    x = F.col(quote(name))
    out = df.withColumn("_pk_vals", F.array_sort(F.collect_list(x).over(w)))
    if complete_col:
        out = out.withColumn(complete_col, F.count(x).over(w) == F.count(F.lit(1)).over(w))
    out = out.withColumn(median_col, median_of_sorted(F.col("_pk_vals")))
    dev = F.array_sort(F.transform("_pk_vals", lambda v: F.abs(v - F.col(median_col))))
    return out.withColumn(mad_col, median_of_sorted(dev)).drop("_pk_vals")


def hampel(df: DataFrame, name: str, out: str = "cleaned", n: int = 5, n_sigmas: float = 3.0,
           spec: PanelSpec | None = None, flag_col: str | None = None, require_complete: bool = False,
           keep_stats: bool = False) -> DataFrame:
    """Replace x by the trailing median when |x - median| > n_sigmas * 1.4826 * MAD.

    Not recursive: later frames see raw values. With MAD 0 any deviation is
    replaced. With ``require_complete`` a frame holding a NULL flags nothing.
    """
    stats = rolling_median_mad(df, name, n, spec, "_pk_med", "_pk_mad", "_pk_complete")
    x = F.col(quote(name))
    hit = x.isNotNull() & (F.abs(x - F.col("_pk_med")) > F.lit(n_sigmas) * F.lit(MAD_TO_STD) * F.col("_pk_mad"))
    if require_complete:
        hit = hit & F.col("_pk_complete")
    hit = F.coalesce(hit, F.lit(False))
    result = stats.withColumn(out, F.when(hit, F.col("_pk_med")).otherwise(x))
    if flag_col:
        result = result.withColumn(flag_col, hit)
    if keep_stats:
        result = result.withColumnRenamed("_pk_med", "rolling_median").withColumnRenamed("_pk_mad", "rolling_mad")
    return result.drop("_pk_med", "_pk_mad", "_pk_complete")
