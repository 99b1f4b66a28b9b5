"""Helpers for tuning the physical plan. None of them changes query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from moodtape.session import materialize

# Inputs smaller than this per core are read by too few tasks to keep every core busy.
SMALL_INPUT_BYTES_PER_CORE = 16 << 20


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Spark inlines a projected expression into every filter and inferred null check on it. It can't push
    those predicates through a generator, so the columns are wrapped in a single-row generator.
    As a result, they are computed even if nothing downstream reads them.
    """
    return df.withColumns(columns).select(*df.columns, inline(array(struct(*columns))))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and doesn't trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_for_size_stats(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to give joins accurate size statistics, unless it is already small enough to broadcast.

    Spark estimates a filter or an aggregate to be as large as its input, however few rows remain.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Other inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < cores * SMALL_INPUT_BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df
