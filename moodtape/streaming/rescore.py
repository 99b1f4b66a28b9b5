"""Streaming job that applies scoring runs to the sentiment and hourly tables as their model calls arrive."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moodtape.functions.json import allow_duplicate_keys
from moodtape.functions.scores import is_failed_scoring
from moodtape.operators import rescoring, scoring
from moodtape.operators.hourly import METRIC_COLUMNS
from moodtape.operators.skew import lookup_join, prefilter_if_large
from moodtape.plans.market import refresh_hourly_metrics
from moodtape.plans.score import purge_failures
from moodtape.session import run_concurrently, materialized
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse
from moodtape.streaming.runner import run_stream

_WRITES = [
    tables.RECEIVED_CALLS,
    tables.RETRACTED_SENTIMENTS,
    tables.ARTICLE_SENTIMENTS,
    tables.HOURLY_METRICS,
]


def _filter_by_urls(urls: DataFrame, history: DataFrame) -> DataFrame:
    return lookup_join(
        prefilter_if_large(history, urls), urls, ["article_url"], "left_semi"
    )


def _update_latest_batch_id(store: Warehouse, calls: DataFrame, label: str) -> int:
    batch_ids = store.read(tables.NEWEST_RUN).union(calls.select("batch_id"))
    return store.replace(
        tables.NEWEST_RUN, batch_ids.agg(F.max("batch_id").alias("batch_id")), label
    ).first()[0]


def _stage_sentiment_edits(store: Warehouse, calls: DataFrame, label: str) -> DataFrame:
    """Stage sentiment edits for the articles in ``calls`` and for those whose failures are about to be purged."""
    existing_failures = store.read(tables.SENTIMENT_EDITS).filter(is_failed_scoring())
    affected_urls = (
        calls.select("article_url")
        .union(existing_failures.select("article_url"))
        .distinct()
    )
    last_write = max(
        (part.last for part in store.live_parts(tables.ARTICLE_SENTIMENTS)), default=0
    )
    with materialized(affected_urls, "touched") as urls:
        scores = _filter_by_urls(urls, store.read(tables.ARTICLE_SENTIMENTS))
        prior_calls = _filter_by_urls(urls, store.read(tables.RECEIVED_CALLS))
        with materialized(
            rescoring.trace_scores_to_calls(scores, prior_calls), "traced"
        ) as lineage:
            new_calls = rescoring.exclude_externally_scored(calls, lineage).withColumn(
                "received_after", lit(last_write)
            )
            new_calls, latest_batch_id = run_concurrently(
                store.spark,
                partial(store.append, tables.RECEIVED_CALLS, new_calls, label),
                partial(_update_latest_batch_id, store, calls, label),
            )
            # Deduplicate because prior_calls may already include this batch's calls after a restart.
            all_calls = (
                rescoring.exclude_externally_scored(prior_calls, lineage)
                .unionByName(new_calls)
                .dropDuplicates(["call_id"])
            )
            with materialized(
                scoring.resolve_retry_outcomes(all_calls), "outcomes"
            ) as outcomes:
                edits = rescoring.sentiment_edits(
                    lineage,
                    rescoring.resolve_final_sentiments(outcomes, latest_batch_id),
                )
                return store.replace(tables.SENTIMENT_EDITS, edits, label)


def _apply_calls(store: Warehouse, calls: DataFrame, label: str) -> None:
    """Apply a batch of model calls. Edits are staged first, so a restart resumes with the same edits."""
    edits = store.written(tables.SENTIMENT_EDITS, label)
    if edits is None:
        if calls.isEmpty():
            return
        # The initial purge writes the existing history to a separate snapshot that retractions never touch.
        store.once("purge-rescore-start", partial(purge_failures, store))
        edits = _stage_sentiment_edits(store, calls, label)
    if store.written(tables.ARTICLE_SENTIMENTS, label) is None:
        (min_received_after,) = edits.agg(F.min("received_after")).first()
        retracted_keys = (
            None
            if min_received_after is None
            else edits.filter("withdrawn").select(scoring.SCORE_KEY)
        )
        purge_failures(
            store,
            retracted_keys,
            math.inf if min_received_after is None else min_received_after,
        )
        store.append(tables.ARTICLE_SENTIMENTS, edits.filter("not withdrawn"), label)
    refresh_hourly_metrics(store)


def stream_purge_rescore(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update and return ``hourly_metrics`` as successive runs purge and rescore failed articles.

    Each ``batch_id`` in ``model_replies`` is one run. Regardless of arrival order or batching, the sentiment table
    ends up as if the runs had completed sequentially: only the latest run's failures remain, and no article gets
    a second score. A late call retracts the row computed without it, and hours left empty are deleted.
    """
    store = Warehouse(spark, data_dir, work_dir)
    # A streaming query captures the session config at startup, so set this first.
    allow_duplicate_keys(spark)
    calls = store.stream(tables.MODEL_REPLIES, max_files)
    run_stream(
        store, "purge-rescore", calls, partial(_apply_calls, store), _WRITES, every
    )
    refresh_hourly_metrics(store)
    return store.read(tables.HOURLY_METRICS).select(METRIC_COLUMNS)
