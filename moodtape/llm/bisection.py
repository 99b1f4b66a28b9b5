"""Find top-N cutoffs by binary search on row counts, without sorting or shuffling the rows."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit


def top_n_condition(
    df: DataFrame, keys: Sequence[Column], n: int, bisections_per_job: int = 4
) -> Column:
    """Return a filter matching exactly the first ``n`` rows ordered by ``keys``, or all rows if there are fewer.

    Keys must be non-null integers that together identify a row. Each key's cutoff is found by binary search among
    the rows tied at the previous cutoffs, and only if those exceed the remaining limit. ``df`` is scanned once
    per job, so materialize it first.
    """
    selected, tied = lit(False), lit(True)
    if n <= 0:
        return selected
    for key in keys:
        low, high, count = (
            df.filter(tied).agg(F.min(key), F.max(key), F.count("*")).first()
        )
        if count <= n:
            break
        cutoff, count_lt, count_le = _find_cutoff(
            df.filter(tied), key, n, (low, 0), (high, count), bisections_per_job
        )
        if count_le == n:
            return selected | tied & (key <= cutoff)
        selected = selected | tied & (key < cutoff)
        tied = tied & (key == cutoff)
        n = n - count_lt
    return selected | tied


def _find_cutoff(
    df: DataFrame,
    key: Column,
    n: int,
    lower: tuple[int, int],
    upper: tuple[int, int],
    bisections: int,
) -> tuple[int, int, int]:
    """Return a cutoff with fewer than ``n`` rows below it and at least ``n`` at or below it, plus both counts.

    Each job counts rows at every midpoint the next ``bisections`` steps could visit, and narrows the interval
    to the minimum and maximum key found in it.
    """
    (low, count_lt), (high, count_le) = lower, upper
    while low < high and count_le > n:
        probes = sorted(
            {low + ((high - low) * i >> bisections) for i in range(1, 1 << bisections)}
        )
        count_exprs = (count_if(key <= probe) + count_lt for probe in probes)
        low, high, *counts = (
            df.filter(key.between(low, high))
            .agg(F.min(key), F.max(key), *count_exprs)
            .first()
        )
        probe_idx = bisect_left(counts, n)
        if probe_idx < len(probes):
            high, count_le = min(high, probes[probe_idx]), counts[probe_idx]
        if probe_idx > 0:
            low, count_lt = max(low, probes[probe_idx - 1] + 1), counts[probe_idx - 1]
    return high, count_lt, count_le
