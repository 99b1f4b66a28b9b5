"""Helpers for Spark session setup, the shared scratch directory and concurrent writes."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import moodtape
from moodtape.sources.files import Folder, escape_glob

T = TypeVar("T")

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 timestamps have no Parquet statistics, so filters on them can't skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of date partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Spread the date partitions of a small write across tasks; a single task would write them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative and streaming jobs repeat the same stages; these settings let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SCRATCH = f"file:{tempfile.gettempdir()}/moodtape-{uuid4().hex}"

# Thread-local Spark property that holds the directory of the innermost ``scratch_scope``.
_SCRATCH_SCOPE_KEY = "moodtape.scratch.scope"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("moodtape").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session SQL setting for the actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def enable_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(moodtape)


def new_scratch_path(
    spark: SparkSession, purpose: str, unique_name: str | None = None
) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    if not (root := _scratch_root(spark)):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{root.rstrip('/')}/moodtape-{purpose}-{unique_name or uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    fallback = _LOCAL_SCRATCH if sc.master.partition("[")[0] == "local" else None
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or fallback
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote inside the block, even if the block raises.

    Operators return DataFrames that lazily read their intermediate results, so only the caller knows when cleanup
    is safe. The scope covers this thread and the actions it starts with ``run_concurrently``, but no other job in
    the session. Tables in a work directory are kept. DataFrames built inside the block must not be read after it.
    """
    if not _scratch_root(spark):
        # Nothing can be materialized without a scratch directory, but jobs that don't need one can still run.
        yield
        return
    sc = spark.sparkContext
    path = new_scratch_path(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        _remove_scratch_dir(spark, path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, so that they are computed only once.

    The result survives executor loss, has no lineage, and has accurate size statistics for join planning. The
    files are deleted when the enclosing ``scratch_scope`` exits; outside a scope they are kept indefinitely.
    """
    scope_dir = rows.sparkSession.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    path = (
        f"{scope_dir}/{purpose}-{uuid4().hex}"
        if scope_dir
        else new_scratch_path(rows.sparkSession, purpose)
    )
    return _materialize_to_parquet(rows, path)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes its scratch directory on exit."""
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield _materialize_to_parquet(rows, path)
    finally:
        _remove_scratch_dir(rows.sparkSession, path)


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory whose path the caller obtained from ``new_scratch_path``."""
    root, _, dir_name = path.rpartition("/")
    Folder(spark, root).remove(dir_name)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
