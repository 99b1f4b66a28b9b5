"""Constants and defaults shared across jobs."""

from datetime import UTC, datetime

# Jobs take the current time as an argument so that runs are reproducible. This default is for ad hoc calls from
# Python. The CLI never uses it, and neither do persisted runs: see ``resolve_run_time``.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

# The aspects of an article that are scored separately.
ASPECTS = ("price", "adoption", "regulation", "technology")

# Stored labels of the fetch strategies, in the fallback order used for unknown domains.
STRATEGIES = ("requests", "trafilatura", "selenium")

# Midpoint of the 0-100 scales, used as the default for missing values.
NEUTRAL = 50.0

# Computed doubles are rounded to this many decimals before comparison, so that summation order can't affect results.
DECIMALS = 9


def resolve_run_time(as_of: datetime | None, work_dir: str | None) -> datetime:
    """Return the timestamp that identifies a run. Persisted runs must set it, or later ones would count as reruns."""
    if as_of is None and work_dir is not None:
        raise ValueError(
            "as_of names the run, so it is required along with a work folder"
        )
    return as_of or AS_OF
