"""Row-wise features: balances, ratios, per-capita values, interactions,
powers, trends, interval flags and bins. None of them shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.columns import right_closed_bins, safe_div
from panelkit.spec import quote


def _x(name: str) -> Column:
    return F.col(quote(name))


def balance(a: str, b: str) -> Column:
    """a - b, e.g. exports minus imports."""
    return _x(a) - _x(b)


def ratio(num: Column | str, base: str) -> Column:
    """num / base, NULL when either is NULL or base is 0."""
    n = _x(num) if isinstance(num, str) else num
    return safe_div(n, _x(base))


def openness(a: str, b: str, base: str) -> Column:
    """(a + b) / base, e.g. trade openness."""
    return safe_div(_x(a) + _x(b), _x(base))


def product(a: str, b: str) -> Column:
    return _x(a) * _x(b)


def square(name: str) -> Column:
    return _x(name) * _x(name)


def sqrt_nonneg(name: str) -> Column:
    """Square root, NULL for negative or NULL input (Spark gives NaN for sqrt(-1))."""
    return F.when(_x(name) >= 0, F.sqrt(_x(name)))


def years_since(time: str, origin: int) -> Column:
    return (_x(time) - F.lit(origin)).cast("int")


def time_squared(time: str) -> Column:
    return _x(time).cast("long") * _x(time).cast("long")


def interval_flag(time: str, start: int, end: int) -> Column:
    """1 when start <= time <= end, else 0."""
    return _x(time).between(start, end).cast("int")


def membership_flag(time: str, periods: Iterable[int]) -> Column:
    """1 when time is one of ``periods``, else 0."""
    return F.coalesce(_x(time).isin(list(periods)).cast("int"), F.lit(0))


def flag_total(flags: Sequence[str]) -> Column:
    total: Column | None = None
    for f in flags:
        total = _x(f) if total is None else total + _x(f)
    return total


def interval_flags(time: str, intervals: Mapping[str, tuple[int, int]]) -> dict[str, Column]:
    """One 0/1 column per named inclusive interval."""
    return {name: interval_flag(time, a, b) for name, (a, b) in intervals.items()}


def bin_levels(name: str, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Right-closed bins: a value on an edge goes to the lower bin."""
    return right_closed_bins(_x(name), edges, labels)


def log_positive(name: str) -> Column:
    """Natural log; NULL for zero, negative or NULL input."""
    return F.when(_x(name) > 0, F.ln(_x(name)))


def log1p_safe(name: str) -> Column:
    """ln(1 + x); NULL for x <= -1 or NULL."""
    return F.when(_x(name) > -1, F.log1p(_x(name)))


def signed_log1p(name: str) -> Column:
    """sign(x) * ln(1 + |x|); 0 at 0, NULL for NULL."""
    return F.signum(_x(name)) * F.log1p(F.abs(_x(name)))
