"""Helpers for writing streams to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from moodtape.session import materialized, scratch_scope, setting
from moodtape.sources.days import DateRanges
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse

# For unbounded state: RocksDB stores it on disk rather than on the heap, and each batch checkpoints only its changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so serialize starts to keep its overrides out of other queries.
_QUERY_START_LOCK = Lock()


def run_stream(
    store: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    output_tables: Sequence[Table],
    every: str | None = None,
    output_mode: str = "append",
    conf_overrides: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_handler(batch, label)`` on each micro-batch in turn, compacting ``output_tables`` after each.

    A batch replayed after a restart gets the same label, so its completed writes aren't repeated.
    Scratch tables are dropped after each batch, so the stream can run indefinitely.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            batch_handler(batch, f"{name}-{batch_id}")
        for table in output_tables:
            store.compact(table)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.work.path(f"_checkpoints/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in (conf_overrides or {}).items():
            stack.enter_context(setting(store.spark, key, value))
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each ``key`` once, in the micro-batch where it first appears. Requires update output mode.

    There is no watermark, so the state store retains every key. ``dropDuplicates`` would too, but it shuffles all
    rows of a hot key to one task, whereas an aggregation combines them map-side. Micro-batches are identified by
    their timestamp, which is stable across replays.
    """
    timestamped = stream.select(key, current_timestamp().alias("batch_time"))
    return (
        timestamped.groupBy(key)
        .agg(expr("min(batch_time) = max(batch_time) as is_new"))
        .filter("is_new")
        .select(key)
    )


def upsert_updates(
    store: Warehouse, table: Table, updates: DataFrame, label: str
) -> DataFrame:
    """Upsert the output of a stateful aggregation and return the stored rows.

    Spark commits state only when a batch is fully consumed, so replayed batches are written to a noop sink. It also
    doesn't coalesce small partitions in stateful streams, so they are coalesced here to avoid small files.
    """
    if store.written(table, label) is not None:
        updates.write.format("noop").mode("append").save()
    return store.upsert(
        table, updates.coalesce(store.spark.sparkContext.defaultParallelism), label
    )


def fold_hours(
    store: Warehouse,
    table: Table,
    combine: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    label: str,
) -> None:
    """Merge a batch into an hourly table. ``combine`` aggregates rows in the table's schema to one row per hour.

    Reads only the dates in the batch, even if they aren't contiguous, and writes only the affected hours.
    """
    if not store.exists(table):
        store.replace(table, combine(batch), label, keep_empty=False)
        return
    with materialized(combine(batch), "hours") as deltas:
        existing = store.read(table, DateRanges.of(deltas, "hour_start")).join(
            deltas, list(table.key), "left_semi"
        )
        store.upsert(
            table, combine(existing.union(deltas.select(existing.columns))), label
        )
