"""Panel layout: which columns identify a row, which carry time and which are measures."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fourteen measures of the wide indicator panel, in stage-table column order.
MEASURES: tuple[str, ...] = (
    "gdp",
    "population",
    "gdp_growth",
    "gdp_per_capita",
    "inflation_rate",
    "unemployment_rate",
    "foreign_direct_investment",
    "exports",
    "imports",
    "government_spending",
    "investment",
    "government_debt",
    "interest_rate",
    "life_expectancy",
)

PANEL_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("exchange_rate", T.DoubleType()),
    ]
)


def metric_column_name(metric: str) -> str:
    """Column name of a catalog metric in the wide panel: lower case, spaces as underscores."""
    return metric.strip().lower().replace(" ", "_")


@dataclass(frozen=True)
class PanelSpec:
    """Names the entity and time columns of a panel.

    Time is positional: windows count rows within an entity, not calendar
    distance, so a missing period is bridged by the next present one.
    Extra partition columns (for example a split label) keep windows from
    crossing those boundaries.
    """

    entity: str = "country"
    time: str = "year"
    partition_extra: tuple[str, ...] = field(default_factory=tuple)

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.time]

    @property
    def partition_cols(self) -> list[str]:
        return [self.entity, *self.partition_extra]

    def with_partition(self, *cols: str) -> "PanelSpec":
        return PanelSpec(self.entity, self.time, tuple(self.partition_extra) + tuple(cols))

    def window(self) -> WindowSpec:
        """Rows of one entity in time order."""
        return Window.partitionBy(*self.partition_cols).orderBy(F.col(self.time))

    def window_desc(self) -> WindowSpec:
        """Rows of one entity in reverse time order (for backward fills without
        frames that end in unboundedFollowing)."""
        return Window.partitionBy(*self.partition_cols).orderBy(F.col(self.time).desc())

    def frame(self, start: int, end: int) -> WindowSpec:
        """A row frame relative to the current row, e.g. (-4, 0) is a trailing 5-row frame."""
        return self.window().rowsBetween(start, end)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running_desc(self) -> WindowSpec:
        return self.window_desc().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def period_window(self) -> WindowSpec:
        """All entities in one period (a cross-section)."""
        return Window.partitionBy(F.col(self.time))

    def col(self, name: str) -> Column:
        return F.col(quote(name))


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces and dots are taken literally."""
    return "`" + name.replace("`", "``") + "`"


DEFAULT_SPEC = PanelSpec()
