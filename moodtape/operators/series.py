"""Window specifications for per-asset hourly time series.

These windows are only applied to data aggregated to one row per asset and hour. That bounds the
partition size (at most 8,784 rows per year), however many scores or ticks a hot asset has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, first

from moodtape.functions.columns import ColumnOrName
from moodtape.functions.times import epoch_hour

HOUR_KEY = ["asset", "hour_start"]


def with_hour_number(hourly_df: DataFrame) -> DataFrame:
    """Add ``hour_no``, the ordering column for the windows in this module."""
    return hourly_df.withColumn("hour_no", epoch_hour("hour_start"))


def ordered_window(newest_first: bool = False) -> WindowSpec:
    """Return a per-asset window ordered by hour, for ranking and row-based offsets."""
    return Window.partitionBy("asset").orderBy(
        desc("hour_no") if newest_first else "hour_no"
    )


def expanding_window(newest_first: bool = False) -> WindowSpec:
    """Return a per-asset window over the current row and all preceding rows."""
    return ordered_window(newest_first).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def asset_window() -> WindowSpec:
    """Return a window over all of an asset's rows."""
    return Window.partitionBy("asset")


def hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a window from ``start`` to ``end`` hours after the current row. Missing hours count toward the range."""
    return ordered_window().rangeBetween(start, end)


def lead_by_hours(value: ColumnOrName, hours: int) -> Column:
    """Return ``value`` exactly ``hours`` clock hours later (earlier if negative), or null if that hour has no row."""
    return first(value).over(hour_range_window(hours, hours))
