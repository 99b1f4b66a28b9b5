"""Helpers for sharding embeddings and pairing each query block with each shard."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, exists, forall, lit

from moodtape.llm.tasks import Columns, ScratchStore, arrow_schema, map_shards

# Maximum total number of vector elements in a shard, regardless of the vector dimension.
_MAX_ELEMENTS_PER_SHARD = 1 << 24

# Even small tables get this many shards, so their indexes are built in parallel.
MIN_SHARDS = 4

# Shards are replicated for this many shard pairs per core at a time, to bound shuffle disk usage.
_MEETINGS_PER_CORE = 8
_STREAMS_PER_CORE = 2

_ShardPairBatch = tuple[tuple[int, int], ...]


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite numbers."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return (is_finite & exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length."""
    return df.agg(F.count("*"), coalesce(F.max(F.size("vector")), lit(1))).first()


def compute_num_shards(count: int, dim: int, shard_size: int) -> int:
    return max(
        1,
        math.ceil(count / shard_size),
        math.ceil(count * dim / _MAX_ELEMENTS_PER_SHARD),
    )


def to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert numeric lists to a zero-padded float64 matrix with one row per list."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows are rescaled first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled


def map_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    shard_pairs: Iterable[tuple[int, int]],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    ddl: str,
    store: ScratchStore,
    reduce_results: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``func`` to each pair of ``left`` and ``right`` shards in its own task, skipping pairs with an empty side.

    Pairs run in batches. Each batch's output passes through ``reduce_results`` and is written before the next starts.
    If both inputs are stored partitioned by ``shard``, partition pruning limits each batch to the shards it needs.
    """

    def process_pair(table: pa.Table) -> Iterable[Columns]:
        sides = [table.filter(pc.field("side") == side) for side in (0, 1)]
        return func(*sides) if all(map(len, sides)) else ()

    def process_pair_batch(pair_batch: _ShardPairBatch) -> DataFrame:
        return reduce_results(
            map_shards(
                _replicate_for_shard_pairs(left, right, pair_batch),
                col("meeting"),
                len(pair_batch),
                process_pair,
                ddl,
            )
        )

    pair_batches = batched(
        shard_pairs,
        _MEETINGS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism,
    )
    return store.in_steps(map(process_pair_batch, pair_batches), "meetings")


def stream_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    shard_pairs: Iterable[tuple[int, int]],
    func: Callable[[Iterator[pa.Table], pa.Table], Iterable[Columns]],
    ddl: str,
    store: ScratchStore,
    chunk_size: int,
    reduce_results: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like ``map_shard_pairs``, but buffer only the right shard and stream the left in chunks of ``chunk_size`` rows.

    The left shard can be any size, and anything ``func`` builds from the right shard is reused for all chunks.
    """
    schema = arrow_schema(ddl)

    def process_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right_batches = []
        for batch in batches:
            right_batches.append(batch.filter(pc.field("side") == 1))
            if len(right_batches[-1]) < len(batch) and len(right_batches[0]):
                left_chunks = _rebatch(
                    chain([batch[len(right_batches[-1]) :]], batches), chunk_size
                )
                for columns in func(left_chunks, pa.Table.from_batches(right_batches)):
                    yield from pa.table(list(columns), schema=schema).to_batches()

    def process_pair_batch(pair_batch: _ShardPairBatch) -> DataFrame:
        partitioned = (
            _replicate_for_shard_pairs(left, right, pair_batch)
            .repartitionById(len(pair_batch), "meeting")
            .sortWithinPartitions(desc("side"))
        )
        return reduce_results(partitioned.mapInArrow(process_pair, ddl))

    pair_batches = batched(
        shard_pairs,
        _STREAMS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism,
    )
    return store.in_steps(map(process_pair_batch, pair_batches), "meetings")


def _replicate_for_shard_pairs(
    left: DataFrame, right: DataFrame, pair_batch: _ShardPairBatch
) -> DataFrame:
    """Replicate each shard's rows once per pair that uses it, tagged with ``side`` and the pair index ``meeting``."""
    left_rows, right_rows = (
        df.filter(
            f"shard in ({', '.join({str(pair[side]) for pair in pair_batch})})"
        ).withColumn("side", lit(side))
        for side, df in enumerate((left, right))
    )
    assignments = [
        (pair_id, side, shard)
        for pair_id, pair in enumerate(pair_batch)
        for side, shard in enumerate(pair)
    ]
    assignments = pa.table(
        list(np.array(assignments, np.int32).T), ["meeting", "side", "shard"]
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    return combined.join(
        broadcast(left.sparkSession.createDataFrame(assignments)), ["side", "shard"]
    )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) // size * size
        yield from (
            table.slice(start, size) for start in range(0, remainder_start, size)
        )
        pending = list(filter(len, table[remainder_start:].to_batches()))
    if pending:
        yield pa.Table.from_batches(pending)


def materialize_shards(df: DataFrame, shard: Column, store: ScratchStore) -> DataFrame:
    """Add a ``shard`` column and materialize the result partitioned by it."""
    return store.in_steps(
        [df.withColumn("shard", shard).hint("rebalance", "shard")], "shards", ["shard"]
    )
