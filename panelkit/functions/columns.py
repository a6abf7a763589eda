"""Null-safe column arithmetic.

Spark runs with ANSI mode on, where ``x / 0`` raises and ``NaN > 1`` is true.
Measures therefore carry NULL for every missing or non-finite value, and
divisions go through ``try_divide`` so a zero denominator yields NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_INF = float("inf")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def finite_or_null(x: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +/-inf become NULL)."""
    c = _c(x)
    return F.when(~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF)), c)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when either side is NULL or b is zero."""
    return F.try_divide(_c(a), _c(b))


def full_window(x: Column | str, w: WindowSpec, n: int, value: Column) -> Column:
    """``value`` only where the frame ``w`` holds ``n`` non-null values of ``x``.

    Row frames are clipped at the entity's edges, so n non-null values means the
    frame is complete and gap-free: the equivalent of a pandas rolling window
    with ``min_periods`` equal to the window length.
    """
    return F.when(F.count(_c(x)).over(w) == F.lit(n), value)


def sample_std_full(x: Column | str, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation over a frame of exactly ``n`` non-null values."""
    return full_window(x, w, n, F.stddev_samp(_c(x)).over(w))


def median_of_sorted(arr: Column) -> Column:
    """Median of a sorted array without nulls; NULL for an empty array.

    Even sizes take the mean of the two middle elements.
    """
    n = F.size(arr)
    mid_hi = F.get(arr, F.floor(n / 2).cast("int"))
    mid_lo = F.get(arr, (F.floor((n - 1) / 2)).cast("int"))
    return F.when(n > 0, (mid_lo + mid_hi) / 2)


def right_closed_bins(x: Column | str, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Label and ordinal of right-closed bins: x <= e0 -> 0, e0 < x <= e1 -> 1, ..., above last -> len(edges).

    ``labels`` has one more entry than ``edges``. NULL input gives NULL for both.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = _c(x)
    code = label = None
    for i, e in enumerate(edges):
        if code is None:
            code, label = F.when(c <= F.lit(e), F.lit(i)), F.when(c <= F.lit(e), F.lit(labels[i]))
        else:
            code, label = code.when(c <= F.lit(e), F.lit(i)), label.when(c <= F.lit(e), F.lit(labels[i]))
    code = code.when(c.isNotNull(), F.lit(len(edges)))
    label = label.when(c.isNotNull(), F.lit(labels[-1]))
    return label, code.cast("int")
