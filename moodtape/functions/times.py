"""Timestamp parsing, formatting and truncation, always in UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from moodtape.functions.columns import ColumnOrName, as_column

HOUR_MICROS = 3_600_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def in_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_hour(dt: datetime) -> datetime:
    """Round ``dt`` down to the hour."""
    return in_utc(dt).replace(minute=0, second=0, microsecond=0)


def ceil_hour(dt: datetime) -> datetime:
    """Round ``dt`` up to the hour."""
    return floor_hour(in_utc(dt) + timedelta(hours=1, microseconds=-1))


def _parse(text: ColumnOrName, pattern: str, zone_suffix: str) -> Column:
    """Parse a timestamp. The regex enforces the format, since the cast is lenient; the cast rejects invalid dates."""
    matches_format = as_column(text).rlike(rf"\A{pattern}\z")
    return when(matches_format, concat(text, lit(zone_suffix)).try_cast("timestamp"))


def parse_plain_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Returns null for any other input."""
    return _parse(text, f"{_DATE} {_CLOCK}", "Z")


def parse_tick_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits as UTC. Returns null for any other input."""
    return _parse(text, rf"{_DATE}T{_CLOCK}(?:\.\d{{1,6}})?", "Z")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or an offset. Returns null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return _parse(
        with_seconds, rf"{_DATE}T{_CLOCK}(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)", ""
    )


def to_utc_clock(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to UTC wall-clock time, as ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def from_utc_clock(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` holding UTC wall-clock time to a timestamp."""
    return timestamp_seconds(
        (as_column(timestamp_ntz) - expr(_EPOCH)).cast("decimal(18,6)")
    )


def format_plain_time(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``."""
    return to_utc_clock(timestamp).cast("string").substr(1, 19)


def format_minute(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``."""
    return to_utc_clock(timestamp).cast("string").substr(1, 16)


def format_tick_time(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless they are all zero."""
    micros = pmod(unix_micros(timestamp), 1_000_000)
    fraction = when(micros > 0, format_string(".%06d", micros))
    return concat_ws("", translate(format_plain_time(timestamp), " ", "T"), fraction)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, the unit used for hourly ranges."""
    return floor(unix_seconds(timestamp) / 3600)


def from_epoch_hour(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an ``epoch_hour``."""
    return timestamp_seconds(as_column(hour) * 3600)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def run_label(job: str, as_of: datetime) -> str:
    """Build a deterministic label that identifies a job's run for ``as_of`` across restarts."""
    return f"{job}-{in_utc(as_of):%Y%m%dT%H%M%S}"
