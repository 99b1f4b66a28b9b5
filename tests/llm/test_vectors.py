"""Tests for nearest neighbour search and embedding deduplication against brute-force results."""

import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from moodtape.llm import jobs
from moodtape.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from moodtape.llm.hnsw import HNSWIndex
from moodtape.llm.leaders import CandidatePool, TopKAccumulator
from moodtape.llm.neighbours import nearest_neighbours
from moodtape.llm.prefix_forest import PrefixForest
from moodtape.llm.tasks import workspace
from moodtape.llm.vectors import (
    materialize_shards,
    map_shard_pairs,
    stream_shard_pairs,
    normalize_rows,
)
from moodtape.session import setting
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows, collect_sql_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", list(rows))
    )


def compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that every twentieth vector has ``k`` ranked neighbours with exact scores."""
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    query, rank, neighbour, score = np.array(
        collect_rows(result_df, "query_id", "rank", "vec_id", "score")
    ).T
    assert rank.tolist() == list(range(1, k + 1)) * len(scores)
    assert score == pytest.approx(
        scores[query.astype(int) // 20, neighbour.astype(int)], abs=1e-12
    )
    assert (np.diff(score.reshape(-1, k)) <= 0).all()
    return (score.reshape(-1, k) >= np.sort(scores)[:, [-k]] - 1e-12).mean()


@pytest.mark.parametrize("norm_spread", [0, 1])
def test_nearest_neighbours_meets_recall_on_unaudited_queries(spark, norm_spread):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.standard_normal((6000, 24))) * rng.lognormal(
        0, norm_spread, (6000, 1)
    )
    df = table(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 20 = 0"),
        10,
        audit_queries=60,
        trees=16,
        shard_size=1500,
    )
    assert compute_recall(result_df, vectors, 10) >= 0.92

    sampled_rows = (
        df.filter("vec_id % 20 = 0").orderBy(xxhash64("vec_id", "embedding")).take(120)
    )
    audit_ids = [row.vec_id for row in sampled_rows[60:]]
    pairs = set(collect_rows(result_df, "query_id", "vec_id"))
    scores = vectors @ vectors[audit_ids].T
    scores[audit_ids, range(60)] = -np.inf
    top_k = np.argsort(-scores, axis=0)[:10].T
    held_out_recall = np.mean(
        [
            (query, n) in pairs
            for query, neighbours in zip(audit_ids, top_k)
            for n in neighbours
        ]
    )
    assert (
        result_df.first().recall == pytest.approx(held_out_recall)
        and held_out_recall >= 0.92
    )


def test_search_budget_increases_when_recall_audit_fails(spark):
    vectors = normalize_rows(np.random.default_rng(3).standard_normal((4000, 24)))
    df = table(spark, enumerate(vectors.tolist()))
    options = {
        "target_recall": 0.7,
        "least_recall": 0.96,
        "audit_queries": 60,
        "trees": 16,
    }
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, **options)
    assert (
        compute_recall(result_df, vectors, 10) >= 0.92
        and result_df.first().recall >= 0.96
    )


def test_shard_pair_batches_prune_partitions_and_write_one_table(
    spark, monkeypatch, capsys
):
    def explain_batch(batch_df):
        batch_df.explain()
        return batch_df

    monkeypatch.setattr("moodtape.llm.vectors._MEETINGS_PER_CORE", 1)
    num_shards = spark.sparkContext.defaultParallelism + 1
    with workspace(spark) as store:
        df = materialize_shards(
            spark.range(3 * num_shards), (col("id") % num_shards).cast("int"), store
        )
        pairs = [(shard, shard) for shard in range(num_shards)]
        result_df = map_shard_pairs(
            df,
            df,
            pairs,
            lambda a, b: [[[len(a) + len(b)]]],
            "met int",
            store,
            explain_batch,
        )
        assert collect_rows(result_df) == [(6,)] * num_shards
        assert (
            len(re.findall(r"PartitionFilters: \[[^\]]*shard", capsys.readouterr().out))
            == 4
        )
        result_df.explain()
        assert capsys.readouterr().out.count("FileScan") == 1


def test_high_dimensional_vectors_are_not_truncated(spark):
    first, second = np.random.default_rng(4).standard_normal((2, 20_000))
    tail_negated = np.concatenate([first[:15_000], -first[15_000:]])
    df = table(
        spark,
        enumerate(
            vector.tolist()
            for vector in (first, second, tail_negated, first + second / 9)
        ),
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 0"), 2, trees=2)
    assert_rows(
        result_df.select("vec_id", "score"),
        [(2, first @ tail_negated), (3, first @ (first + second / 9))],
    )
    assert collect_rows(near_duplicate_vectors(df), "vec_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def get_candidate_rows(
    forest: PrefixForest, query: np.ndarray, budget: int, min_candidates: int = 1
) -> np.ndarray:
    return np.unique(
        np.concatenate(
            [rows for _, rows in forest.candidates(query[None], budget, min_candidates)]
        )
    )


def test_prefix_forest_prunes_candidates_and_reports_minimum_budget():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((5000, 16)))
    forest = PrefixForest(vectors, trees=16, seed=0)
    candidate_counts = []
    for query in vectors[:30]:
        nearest = np.argsort(-vectors @ query)[:10]
        budget = forest.budgets_to_find(query, nearest).max()
        at_budget, below_budget = (
            get_candidate_rows(forest, query, size) for size in (budget, budget - 1)
        )
        assert (
            np.isin(nearest, at_budget).all()
            and not np.isin(nearest, below_budget).all()
        )
        candidate_counts.append(len(at_budget))
    assert np.median(candidate_counts) < 1500


@pytest.mark.parametrize(
    "kind", ["spread", "copies", "ties", "within rounding", "one giant"]
)
def test_per_prefix_scoring_matches_per_query_scoring(kind):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 12))
    ids = np.arange(3000) // 2
    if kind == "ties":
        vectors = np.sign(vectors)
    elif kind == "one giant":
        vectors[7] *= 1e100
    elif kind != "spread":
        vectors[::3] = vectors[0] + (
            kind == "within rounding"
        ) * 1e-15 * rng.standard_normal((1000, 12))
    pool = CandidatePool(ids, vectors, 5)
    forest = PrefixForest(vectors, trees=8, seed=0)
    queries = vectors[::20]
    min_scores = np.where(np.arange(len(queries)) % 2, 8.0, -np.inf)
    top_k = TopKAccumulator(pool, ids[::20], queries, min_scores)
    for query_indices, rows in forest.candidates(queries, 400, pool.enough):
        top_k.offer(query_indices, rows)

    expected = []
    for i, (query_id, query, min_score) in enumerate(
        zip(ids[::20], queries, min_scores)
    ):
        rows = get_candidate_rows(forest, query, 400, pool.enough)
        ranked = sorted(zip(-np.einsum("ij,j->i", vectors[rows], query), rows))
        expected += [
            (i, row, -negated)
            for negated, row in ranked
            if ids[row] != query_id and -negated >= min_score
        ][:5]
    assert list(zip(*top_k.best())) == expected


def test_shard_is_loaded_once_for_all_streamed_batches(spark):
    def count_rows(batches, shard):
        yield [len(shard)], [[len(batch) for batch in batches]]

    with workspace(spark) as store, setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        left_df = materialize_shards(spark.range(50), lit(0), store)
        right_df = materialize_shards(
            spark.range(24), (col("id") >= 10).cast("int"), store
        )
        pairs = [(0, 0), (0, 1), (0, 2), (1, 0)]
        result_df = stream_shard_pairs(
            left_df,
            right_df,
            pairs,
            count_rows,
            "held int, passed array<int>",
            store,
            20,
        )
        assert sorted(map(tuple, result_df.collect())) == [
            (10, [20, 20, 10]),
            (14, [20, 20, 10]),
        ]


def test_score_thresholds_from_first_shards_preserve_neighbours_and_ties(spark):
    vectors = np.sign(np.random.default_rng(7).standard_normal((600, 6)))
    df = table(spark, enumerate(vectors.tolist()))
    shards = spark.sparkContext.defaultParallelism + 2
    options = {
        "target_recall": 1,
        "least_recall": 0,
        "shard_size": 600 // shards,
        "queries_per_task": 15,
        "trees": 2,
    }
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 12, **options)
    rankings = {
        query: np.argsort(-vectors @ vectors[query], kind="stable")
        for query in range(0, 600, 20)
    }
    expected = [
        (query, *match)
        for query, ids in rankings.items()
        for match in enumerate(ids[ids != query][:12], 1)
    ]
    assert collect_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_nearest_neighbours_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 7.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(spark, rows + list(enumerate(INVALID_VECTORS, 20)))
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 or vec_id >= 20"), 20)
    assert collect_rows(result_df) == [
        (0, 1, 2, 2.0, 1.0),
        (0, 2, 3, 2.0, 1.0),
        (0, 3, 1, -1.0, 1.0),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = normalize_rows(np.random.default_rng(2).standard_normal((900, 33)))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(df, df.filter("vec_id = 3"), 5)
    assert collect_rows(result_df, "rank", "vec_id") == list(
        enumerate([0, 6, 9, 12, 15], 1)
    )


def test_embedding_neighbours_job_meets_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sql_rows(
                sample_dir, "SELECT vec_id, embedding FROM embeddings"
            )
        ]
    )
    assert (
        compute_recall(jobs.embedding_neighbours(spark, sample_dir), vectors, 20)
        >= 0.96
    )


def expected_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    is_linked = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    adjacency = is_linked.tolist()
    roots = brute_force.components(len(vectors), lambda i, j: adjacency[i][j])
    return [
        (vec_id, int(is_linked[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_dedup_handles_borderline_pairs_chains_and_clusters_larger_than_beam(
    spark, no_broadcasts
):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((700, 32)))
    borderline = base[:150] + 0.085 * rng.standard_normal((150, 32))
    cluster = base[200] + 0.05 * rng.standard_normal((450, 32))
    chain = np.array(
        [
            math.cos(angle) * base[300] + math.sin(angle) * base[301]
            for angle in np.arange(0, 3, 0.3)
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [base, borderline, cluster, chain, [cluster[0]] * 100, 5 * base[400:410]]
        )
    )
    result_df = near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    assert collect_rows(result_df) == expected_duplicate_groups(vectors)


def test_beam_width_increases_to_meet_target_recall(spark):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.standard_normal((1200, 48)))
    df = table(
        spark,
        enumerate(
            np.vstack([base, base + 0.05 * rng.standard_normal(base.shape)]).tolist()
        ),
    )

    def count_linked_vectors(target_recall: float) -> int:
        settings = GraphSettings(degree=4, first_beam=1, target_recall=target_recall)
        return (
            near_duplicate_vectors(df, settings=settings).filter("n_links = 1").count()
        )

    assert count_linked_vectors(0.0) < 2000 and count_linked_vectors(0.99) >= 2390


def test_hnsw_layers_shrink_and_search_finds_indexed_points():
    points = normalize_rows(
        np.random.default_rng(5).standard_normal((2000, 16))
    ).astype(np.float32)
    index = HNSWIndex.build(points, degree=8, beam=32)
    query_ids, node_ids = index.search(points, beam=16, floor=0.9999)
    assert [len(layer) for layer in index.layers] == [2000, 250, 31, 3]
    assert (query_ids == node_ids).all() and len(query_ids) >= 1990


def test_dedup_handles_edge_case_rows(spark):
    valid = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1e300]),
        (None, [1e-300, 0.0]),
        (9, [0.0, 1.0]),
        (None, [-1.0]),
    ]
    expected = [(5, 3, 4, False)] * 2 + [
        (4, 3, 4, True),
        (None, 3, 4, False),
        (9, 0, 9, True),
        (None, 0, None, True),
    ]
    invalid = list(enumerate(INVALID_VECTORS * 2, 20))
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in invalid]
    assert_rows(
        near_duplicate_vectors(table(spark, valid + invalid)), expected + singletons
    )


def test_embedding_groups_job_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sql_rows(
                sample_dir, "SELECT vec_id, embedding FROM embeddings"
            )
        ]
    )
    assert collect_rows(
        jobs.embedding_groups(spark, sample_dir)
    ) == expected_duplicate_groups(vectors)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(empty_df, empty_df, 3).isEmpty()
        and near_duplicate_vectors(empty_df).isEmpty()
    )
