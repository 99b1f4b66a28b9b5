"""Ranking and row numbering without sorting a whole table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import fits_broadcast, get_shuffle_partitions
from moodtape.session import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33

# Running totals are computed over key ranges of this size. For 32-bit keys, it is also the maximum number of ranges.
_RANGE_SIZE = 1 << 16


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def with_global_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a 0-based global row index in ascending ``order``.

    Range partitions are numbered independently and materialized, so a task retry can't change their
    boundaries. Only the partition sizes are collected, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "positions"
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    row_index = f"_id % {1 << _ROW_BITS}"
    partition_sizes = dict(numbered.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    position_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + {row_index}"
    return numbered.withColumn("position", expr(position_sql)).drop("_id")


def with_group_row_number(
    df: DataFrame, group_col: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number in ascending ``order`` within each non-null ``group_col`` value.

    A window would sort a whole group in one task. Instead, a global sort spreads skewed groups across range partitions,
    and each row is numbered by its offset from the group's first row. Inputs small enough for one task use a window.
    """
    if fits_broadcast(df):
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(group_col).orderBy(*order)),
        )
    numbered = with_global_position(df, [group_col, *order])
    group_offsets = numbered.groupBy(group_col).agg(F.min("position").alias("_first"))
    row_number = (col("position") - col("_first") + 1).cast("int")
    return lookup_join(numbered, group_offsets, [group_col], "inner").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add a running total of ``value`` ordered by the unique, non-null ``order_col``. No task processes all rows."""
    bucketed = df.withColumn("_stretch", floor(col(order_col) / _RANGE_SIZE))
    subtotals = bucketed.groupBy("_stretch").agg(F.sum(value).alias("_sum"))
    offsets = subtotals.select(
        "_stretch",
        (F.sum("_sum").over(Window.orderBy("_stretch")) - col("_sum")).alias("_start"),
    )
    running_total = col("_start") + F.sum(value).over(
        Window.partitionBy("_stretch").orderBy(order_col)
    )
    return bucketed.join(broadcast(offsets), "_stretch").select(
        *df.columns, running_total.alias(output_col)
    )


def assign_batches(df: DataFrame, order: Sequence[str], batch_size: int) -> DataFrame:
    """Assign rows to batches of ``batch_size`` in ascending ``order``. ``batch_no`` and ``slot`` are 1-based."""
    if batch_size < 1:
        raise ValueError(f"batch size must be positive, not {batch_size}")
    return with_global_position(df, order).selectExpr(
        *df.columns,
        f"position div {batch_size} + 1 as batch_no",
        f"cast(position % {batch_size} + 1 as int) as slot",
    )


def with_new_ids(
    df: DataFrame, key_col: str, existing_ids: DataFrame, output_col: str, step: int = 1
) -> DataFrame:
    """Allocate ``step`` consecutive unique IDs to each row, above the maximum of the single-column ``existing_ids``.

    ``output_col`` holds each row's first ID. ``key_col`` must be unique. IDs are interleaved across hash
    buckets of the key, so they are deterministic and nearly contiguous without a global sort.
    """
    num_buckets = get_shuffle_partitions(df)
    bucket = pmod(xxhash64(key_col), num_buckets)
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key_col)).cast("long")
        - 1
    )
    max_id = coalesce(existing_ids.agg(F.max(existing_ids.columns[0])).scalar(), lit(0))
    return df.withColumn(
        output_col, (row_index * num_buckets + bucket) * step
    ).withColumn(output_col, col(output_col) + max_id + 1)
