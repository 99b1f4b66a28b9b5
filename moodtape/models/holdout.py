"""Time-based train/test split, so that models are evaluated on data newer than their training set."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from moodtape.functions.times import utc_date

HOLDOUT_FRACTION = Fraction(1, 5)


def split_by_date(
    df: DataFrame, time_col: str, fraction: Fraction = HOLDOUT_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return (train, holdout), holding out the fewest most recent dates that cover at least ``fraction`` of rows."""
    day = unix_date(utc_date(time_col))
    daily_counts = sorted(df.groupBy(day).count().collect())
    rows_needed = fraction * sum(count for _, count in daily_counts)
    cutoff_day = 0
    while rows_needed > 0:
        cutoff_day, count = daily_counts.pop()
        rows_needed -= count
    return df.filter(day < cutoff_day), df.filter(day >= cutoff_day)
