"""Running totals over groups or whole tables that are too large for one task.

Rows are split into ranges by sort key. Each range is summed independently and offset by the total of preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, struct, zeroifnull

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.tasks import ScratchStore
from moodtape.operators.tuning import get_shuffle_partitions


def running_totals_by_hash(
    df: DataFrame, group_col: str, tiebreakers: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Add running totals for each non-null ``group_col`` value, ordered by the 64-bit hash in column ``draw``.

    Every group is spread across all partitions, regardless of its size. ``df`` is scanned twice.
    """
    range_id = floor(col("draw") / (2.0**64 / get_shuffle_partitions(df)))
    return _with_running_totals(
        df.withColumn("_stretch", range_id), [group_col], ["draw", *tiebreakers], totals
    )


def running_totals_in_order(
    df: DataFrame, order: Sequence[ColumnOrName], store: ScratchStore, **totals: Column
) -> DataFrame:
    """Add global running totals using range partitioning. The ranges are materialized so retries can't resample them."""
    partitioned = store(
        df.repartitionByRange(*order).withColumn("_stretch", spark_partition_id()),
        "ranges",
    )
    return _with_running_totals(partitioned, [], order, totals)


def _with_running_totals(
    df: DataFrame,
    group_cols: list[str],
    order: Sequence[ColumnOrName],
    totals: dict[str, Column],
) -> DataFrame:
    range_keys = [*group_cols, "_stretch"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_sums = df.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in totals)
    )
    return (
        df.join(range_sums.select(*range_keys, offsets.alias("_start")), range_keys)
        .withColumns(
            {
                name: col("_start")[name] + F.sum(value).over(running_window)
                for name, value in totals.items()
            }
        )
        .drop("_stretch", "_start")
    )
