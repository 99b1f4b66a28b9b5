import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from moodtape.llm import jobs
from moodtape.llm.bisection import top_n_condition
from moodtape.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    importance_ranks,
    resample,
)
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, prose


def expected_ranks(docs, target_texts, features, config):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            b" ".join(words[start : start + n])
            for n in lengths
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram) % features.buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_total
        / ((count + 1) * target_total)
        for bucket, count in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows = []
    for doc_id, text in docs:
        doc_buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(
            sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            [doc_id, len(doc_buckets), weight, score, None, len(tokenize(text))]
        )
    eligible = [row for row in rows if row[5] >= config.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[5]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


@pytest.mark.parametrize(
    ("features", "draw"),
    [
        (NgramFeatures(1, 1), SamplingConfig(10, 20, 2024)),
        (NgramFeatures(1, 3, 97), SamplingConfig(100, 0)),
        (NgramFeatures(2, 2), SamplingConfig(0)),
    ],
)
def test_ranks_match_brute_force_on_edge_cases(spark, features, draw):
    rows = [*make_edge_case_documents(), (9, "A_b-C[d]`É{9}/:@Z", "ka", "s0")]
    target_texts = [prose(Random(2), 300, "lö"), None, "", "KA ki"]
    ranks_df = importance_ranks(
        documents(spark, rows),
        create_df(spark, "text string", list(zip(target_texts))),
        features,
        draw,
    )
    assert_rows(
        ranks_df,
        expected_ranks([row[:2] for row in rows], target_texts, features, draw),
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    target_texts = [
        text
        for (text,) in collect_rows(
            jobs.read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    expected = expected_ranks(
        docs, target_texts, jobs.TARGET_FEATURES, jobs.TARGET_DRAW
    )
    assert_rows(jobs.benchmark_importance_ranks(spark, sample_dir), expected)


def test_rank_cutoff_can_split_duplicate_rows(spark):
    docs = documents(
        spark, [(7, "one and the same text", "ka", "s0")] * 50
    ).repartition(3)
    ranks_df = importance_ranks(docs, docs.limit(0), draw=SamplingConfig(30, 1))
    assert collect_rows(ranks_df, "rank") == [(None,)] * 35 + [
        (rank,) for rank in range(1, 16)
    ]


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    sampled_df = resample(
        docs,
        create_df(spark, "text string", [(prose(Random(3), 20_000, "мы"),)]),
        draw=SamplingConfig(20),
    )
    assert sampled_df.columns == docs.columns
    assert (
        Counter(collect_rows(sampled_df, "lang"))["мы",] >= 0.7 * sampled_df.count() > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert importance_ranks(documents(spark, []), documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("wanted", "halvings"), [(0, 1), (1, 4), (23, 1), (40, 6), (60, 4), (99, 4)]
)
def test_bisection_selects_exact_top_n_rows(spark, wanted, halvings):
    rng = Random(wanted)
    ids = (
        [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 58)]
        if halvings > 1
        else range(60)
    )
    rows = [(rng.choice([-3, 0, 0, 0, 40]), doc_id) for doc_id in ids]
    scored_df = create_df(spark, "score bigint, id bigint", rows)
    is_top_n = top_n_condition(scored_df, [col("score"), col("id")], wanted, halvings)
    assert_rows(scored_df.filter(is_top_n), sorted(rows)[:wanted])


@pytest.mark.parametrize(
    "build",
    [
        lambda: NgramFeatures(2, 1),
        lambda: NgramFeatures(buckets=1 << 30),
        lambda: SamplingConfig(101),
    ],
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()


def test_resample_avoids_shuffle_even_when_cutoff_splits_duplicates(spark, tmp_path):
    path = str(tmp_path / "docs")
    config = SamplingConfig(percent=25, min_words=2)
    duplicates_df = spark.range(
        210, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr("id div 7 as doc_id")
    duplicates_df.selectExpr(
        "*", "'one word ' || doc_id as text", "1 as original", "2 as found"
    ).write.parquet(path)
    docs = spark.read.parquet(path)
    ranked_df = importance_ranks(docs, docs.filter("doc_id < 3"), draw=config).filter(
        "rank is not null"
    )
    sampled_df = resample(docs, docs.filter("doc_id < 3"), draw=config)

    assert sampled_df.columns == docs.columns and sampled_df.count() == 52
    assert collect_rows(sampled_df, "doc_id") == collect_rows(ranked_df, "doc_id")
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == plan.count("by_slice(") == 1
    )
