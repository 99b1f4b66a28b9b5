"""Helpers for running NumPy code on Arrow data in Spark tasks and materializing intermediate results.

Task functions are pickled by value, so executors don't need this package installed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.arrays import slices_by_size
from moodtape.session import (
    materialized,
    new_scratch_path,
    enable_pickle_by_value,
    setting,
)
from moodtape.sources.files import Folder, escape_glob

enable_pickle_by_value()

# Texts are processed in slices of this many bytes to bound the size of intermediate arrays.
SLICE_BYTES = 2 << 20

# A batch of rows as a sequence of columns, each convertible to an Arrow array.
Columns = Sequence


class ScratchStore:
    """Materializes DataFrames in the shared scratch directory and deletes them when ``cleanup`` closes."""

    def __init__(self, spark: SparkSession, cleanup: ExitStack):
        self._spark, self._cleanup = spark, cleanup

    def __call__(self, df: DataFrame, label: str) -> DataFrame:
        return self._cleanup.enter_context(materialized(df, label))

    def in_steps(
        self, dfs: Iterable[DataFrame], label: str, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Append the DataFrames sequentially to one table partitioned by ``partition_cols``, and return it."""
        path = new_scratch_path(self._spark, label)
        root, _, table_dir = path.rpartition("/")
        self._cleanup.callback(Folder(self._spark, root).remove, table_dir)
        for df in dfs:
            df.write.parquet(path, "append", list(partition_cols))
        return (
            self._spark.read.schema(df.schema)
            .parquet(escape_glob(path))
            .select(df.columns)
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a store for intermediate tables that survive executor loss and are deleted on exit.

    A table's upstream shuffle files are cleaned up as soon as it is written.
    """
    with ExitStack() as cleanup, setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield ScratchStore(spark, cleanup)


def map_text(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], ddl: str
) -> Column:
    """Apply ``func`` to size-bounded slices of whole texts, returning a column of type ``ddl``."""
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]).cast(arrow_type)
            for chunk in slices_by_size(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)(make_valid_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, returning a DataFrame with schema ``ddl``."""
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), schema)
            for batch in batches
            for columns in func(batch)
        ),
        ddl,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each ``key`` group, with output schema ``ddl``. The caller must bound the group size."""
    schema = arrow_schema(ddl)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=schema), ddl
    )


def map_shards(
    df: DataFrame,
    shard: Column,
    shards: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Repartition into ``shards`` partitions by shard id and apply ``func`` to each whole shard in its own task.

    The caller must bound the shard size. Empty shards are skipped.
    """
    schema = arrow_schema(ddl)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            for columns in func(pa.Table.from_batches(shard_batches)):
                yield from pa.table(list(columns), schema=schema).to_batches()

    return df.repartitionById(shards, shard.cast("int")).mapInArrow(process_shard, ddl)


def shard_id(shards: int, *keys: ColumnOrName) -> Column:
    """Hash the keys to a uniformly distributed shard id in ``[0, shards)``."""
    return pmod(xxhash64(*keys), lit(shards)).cast("int")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))
