"""Column expressions shared by the operators; all are built-in Spark functions."""

from panelkit.functions.columns import (
    finite_or_null,
    full_window,
    median_of_sorted,
    right_closed_bins,
    safe_div,
    sample_std_full,
)

__all__ = [
    "finite_or_null",
    "full_window",
    "median_of_sorted",
    "right_closed_bins",
    "safe_div",
    "sample_std_full",
]
