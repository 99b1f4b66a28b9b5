"""UTC date ranges used to prune date partitions and skip files on read."""

from datetime import datetime
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, unix_date

from moodtape.functions.times import in_utc, utc_date

# SQL predicate templates by column type: (on or after a day, on or before a day).
_BOUNDS = {
    "date": ("{} >= date_from_unix_date({})", "{} <= date_from_unix_date({})"),
    "timestamp": (
        "{} >= timestamp_seconds({} * 86400L)",
        "{} < timestamp_seconds(({} + 1) * 86400L)",
    ),
    "string": (
        "{} >= string(date_from_unix_date({}))",
        "{} < concat(date_from_unix_date({}), '~')",
    ),
}


def date_of(df: DataFrame, time_col: str) -> Column:
    """Return the UTC date of a timestamp or the date prefix of a string, or null if there is none."""
    if dict(df.dtypes)[time_col] == "string":
        return regexp_extract(time_col, r"\A\d{4}-\d\d-\d\d", 0).try_cast("date")
    return utc_date(time_col)


class DateRanges(NamedTuple):
    """Inclusive ranges of epoch days. An end of None is unbounded; ``undated`` also matches null dates."""

    spans: tuple[tuple[int, int | None], ...]
    undated: bool = False

    @classmethod
    def since(cls, start_time: datetime) -> Self:
        return cls(((int(in_utc(start_time).timestamp() // 86400), None),))

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> Self:
        """Build ranges from the dates in a column. Only distinct dates are collected, so the result is small."""
        epoch_days = {
            day
            for (day,) in df.select(unix_date(date_of(df, time_col)))
            .distinct()
            .collect()
        }
        indexed_days = enumerate(sorted(epoch_days - {None}))
        runs = (
            [day for _, day in run]
            for _, run in groupby(indexed_days, lambda pair: pair[1] - pair[0])
        )
        return cls(tuple((run[0], run[-1]) for run in runs), None in epoch_days)

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Filter a date, timestamp or string column to these ranges, using predicates that can be pushed down."""
        lower_bound, upper_bound = _BOUNDS[dict(df.dtypes)[column]]
        predicates = [
            lower_bound.format(column, start)
            + ("" if end is None else f" and {upper_bound.format(column, end)}")
            for start, end in self.spans
        ]
        return df.filter(
            " or ".join([*predicates, f"{column} is null" if self.undated else "false"])
        )
