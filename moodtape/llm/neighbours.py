"""Approximate nearest neighbours by inner product, from a hash-prefix forest in every shard.

How many candidates a query needs depends on the data. So some queries are first answered by brute force
over all shards, and the forests get the smallest budget that finds the wanted share of those answers.
Further queries, which had no say in that, audit the result, and the budget is doubled until they are content.

A task builds the forest of one shard, and the queries stream past it. A few shards are searched first. The last
score that a query keeps from those is its floor in all others, which therefore report next to nothing in vain.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, xxhash64

from moodtape.llm.leaders import CandidatePool, TopKAccumulator
from moodtape.llm.prefix_forest import PrefixForest
from moodtape.llm.tasks import Columns, shard_id, workspace
from moodtape.llm.vectors import (
    MIN_SHARDS,
    to_padded_matrix,
    get_count_and_dimension,
    materialize_shards,
    is_valid_vector,
    compute_num_shards,
    stream_shard_pairs,
)
from moodtape.operators.ranking import top_n_per_group
from moodtape.session import materialize

log = logging.getLogger(__name__)

_QUERY_KEYS = ["query_id", "query_key"]
_CANDIDATE_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score double"

# A task holds this many queries at a time, or fewer if they would have more components than this.
_QUERY_BATCH_SIZE = 8192
_COMPONENTS_PER_BATCH = 1 << 21


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.96,
    audit_queries: int = 128,
    trees: int = 64,
    shard_size: int = 65_536,
    seed: int = 0,
    least_recall: float = 0.92,
    queries_per_task: int = 1 << 20,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query, or all if fewer.

    The score is the exact inner product in double precision; ties go to the smaller integer id. Every
    vector is indexed, and is a candidate for all queries with another id. Column ``recall`` is the share of
    the true neighbours of ``audit_queries`` queries that the result holds, and is ``least_recall`` or more. They
    are drawn by hash, apart from as many that set the budget; with fewer queries than both need, all are audited.
    A shard's forest is built once for the audit and once for every ``queries_per_task``, which bounds what a lost
    executor undoes.

    Rows without an id or with a vector that is null, zero or not finite take no part. A repeated row counts
    once, different vectors under one id count apart, and shorter vectors are padded with zeros. Very long ones
    count whole and make shards smaller. Other columns are ignored, and without vectors or queries there are no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    with workspace(vectors.sparkSession) as store:
        vectors, queries = (
            store(_distinct_valid_vectors(rows, id_col, vector_col), "vectors")
            for rows in (vectors, queries)
        )
        (n_vectors, width), (n_queries, query_width) = get_count_and_dimension(
            vectors
        ), get_count_and_dimension(queries)
        search = _ShardSearch(k, max(width, query_width), trees, seed)
        shards = max(
            compute_num_shards(n_vectors, search.width, shard_size), MIN_SHARDS
        )
        vectors = materialize_shards(vectors, shard_id(shards, "key"), store)

        def nearest(found: DataFrame) -> DataFrame:
            return top_n_per_group(found, _QUERY_KEYS, [desc("score"), "vec_id"], k)

        def ask(
            asked: DataFrame,
            blocks: int,
            among: range,
            work,
            ddl: str = _CANDIDATE_SCHEMA,
        ) -> DataFrame:
            at_once = max(
                min(_QUERY_BATCH_SIZE, _COMPONENTS_PER_BATCH // search.width), 1
            )
            return stream_shard_pairs(
                asked,
                vectors,
                product(range(blocks), among),
                work,
                ddl,
                store,
                at_once,
                nearest,
            )

        def ask_all_shards(asked: DataFrame, blocks: int, work) -> DataFrame:
            first = max(
                math.isqrt(shards),
                math.ceil(asked.sparkSession.sparkContext.defaultParallelism / blocks),
            )
            found = store(
                nearest(ask(asked, blocks, range(min(first, shards)), work)), "nearest"
            )
            if first >= shards:
                return found
            floors = (
                found.filter(col("place") == k)
                .select(*_QUERY_KEYS, "score")
                .toDF("id", "key", "floor")
            )
            asked = materialize_shards(
                asked.join(floors, ["id", "key"], "left"), col("shard"), store
            )
            return store(
                nearest(
                    found.unionByName(ask(asked, blocks, range(first, shards), work))
                ),
                "nearest",
            )

        drawn = (
            queries.orderBy("key").limit(2 * audit_queries).withColumn("shard", lit(0))
        )
        answers = ask(
            drawn, 1, range(shards), search.exact, f"{_CANDIDATE_SCHEMA}, budget bigint"
        )
        truth = setting = audit = store(nearest(answers), "nearest")
        if n_queries >= 2 * audit_queries:
            (middle,) = (
                drawn.orderBy("key").limit(audit_queries).agg(F.max("key")).first()
            )
            setting, audit = truth.filter(col("query_key") <= middle), truth.filter(
                col("query_key") > middle
            )
        budgets = setting.select("budget").toArrow()["budget"].to_numpy()
        audited = audit.count()
        budget = (
            int(np.quantile(budgets, target_recall, method="inverted_cdf"))
            if len(budgets)
            else 1
        )

        blocks = max(math.ceil(n_queries / queries_per_task), 1)
        queries = materialize_shards(queries, shard_id(blocks, "key"), store)
        while True:
            found = ask_all_shards(
                queries, blocks, partial(search.approximate, budget=budget)
            )
            recall = (
                audit.join(found, [*_QUERY_KEYS, "vec_id"], "left_semi").count()
                / audited
                if audited
                else 1.0
            )
            log.info(
                "recall is %.3f with %d entries per query in each of %d shards",
                recall,
                budget,
                shards,
            )
            if recall >= min(least_recall, 1):
                break
            budget *= 2
        ranked = found.select("query_id", col("place").alias("rank"), "vec_id", "score")
        return materialize(ranked.withColumn("recall", lit(recall)), "neighbours")


def _distinct_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    usable = rows.filter(isnotnull("id") & is_valid_vector(col("vector")))
    return usable.distinct().withColumn("key", xxhash64("id", "vector"))


@dataclass(frozen=True)
class _ShardSearch:
    """What a task does with one shard and the queries that pass it."""

    k: int
    width: int
    trees: int
    seed: int

    def approximate(
        self, passing: Iterator[pa.Table], shard: pa.Table, budget: int
    ) -> Iterator[Columns]:
        field, forest = self._indexed(shard)
        for queries in passing:
            vectors, leaders = self._entered(queries, field)
            for asking, rows in forest.candidates(vectors, budget, field.enough):
                leaders.offer(asking, rows)
            yield _as_columns(queries, field, *leaders.best())

    def exact(self, passing: Iterator[pa.Table], shard: pa.Table) -> Iterator[Columns]:
        """The true neighbours, each with the budget that the forest needs to find it."""
        field, forest = self._indexed(shard)
        for queries in passing:
            vectors, leaders = self._entered(queries, field)
            leaders.offer(np.arange(len(queries)), np.arange(len(shard)))
            query, rows, scores = leaders.best()
            by_query = np.split(rows, np.searchsorted(query, range(1, len(queries))))
            budgets = np.concatenate(
                list(map(forest.budgets_to_find, vectors, by_query))
            )
            yield *_as_columns(queries, field, query, rows, scores), budgets

    def _indexed(self, shard: pa.Table) -> tuple[CandidatePool, PrefixForest]:
        """A forest is several times the size of its vectors, so it is built where it is used and never shipped."""
        shard = shard.sort_by("id")
        vectors = to_padded_matrix(shard["vector"], self.width)
        return CandidatePool(shard["id"].to_numpy(), vectors, self.k), PrefixForest(
            vectors, self.trees, self.seed
        )

    def _entered(
        self, queries: pa.Table, field: CandidatePool
    ) -> tuple[np.ndarray, TopKAccumulator]:
        vectors = to_padded_matrix(queries["vector"], self.width)
        floors = (
            queries["floor"]
            if "floor" in queries.column_names
            else pa.nulls(len(queries), pa.float64())
        )
        return vectors, TopKAccumulator(
            field,
            queries["id"].to_numpy(),
            vectors,
            floors.fill_null(-math.inf).to_numpy(),
        )


def _as_columns(
    queries: pa.Table,
    field: CandidatePool,
    query: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> Columns:
    return *queries.select(["id", "key"]).take(query).columns, field.ids[rows], scores
