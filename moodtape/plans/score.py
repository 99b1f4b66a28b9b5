"""Jobs that score scraped articles and maintain the sentiment table."""

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from moodtape.functions.scores import is_failed_scoring
from moodtape.functions.times import run_label
from moodtape.operators import backlog, scoring
from moodtape.operators.lexicon import Lexicon, with_lexicon_scores
from moodtape.operators.skew import lookup_join, prefilter_if_large
from moodtape.operators.tuning import materialize_for_size_stats
from moodtape.plans.history import read_history_for_keys
from moodtape.session import run_concurrently, materialize, scratch_scope
from moodtape.settings import resolve_run_time
from moodtape.sources import tables
from moodtape.sources.warehouse import REPLACE, Positions, Warehouse

SCORE_COLUMNS = [
    "article_url",
    "asset",
    "scored_at",
    "model_version",
    "overall_sentiment",
    "confidence_score",
]

BACKLOG_SOURCES = (tables.URL_TEXT, tables.ARTICLE_SENTIMENTS)


def purge_failures(
    store: Warehouse, withdrawn: DataFrame | None = None, back_to: float = math.inf
) -> None:
    """Delete failed rows from the sentiment table, along with ``withdrawn`` scores written after write ``back_to``.

    The rows are first appended to ``retracted_sentiments`` so that streams see the deletes. If the job stops between
    the two writes, the next purge appends only the rows not already logged, so each row is retracted exactly once.
    """

    def retract_and_filter(sentiments: DataFrame, last_purge: int) -> DataFrame:
        retractions = sentiments.filter(is_failed_scoring())
        retained = sentiments.filter(~is_failed_scoring())
        if withdrawn is not None:
            retractions = retractions.unionByName(
                lookup_join(retained, withdrawn, scoring.SCORE_KEY, "left_semi")
            )
            retained = lookup_join(retained, withdrawn, scoring.SCORE_KEY, "left_anti")
        retractions = retractions.withColumn("after_purge", lit(last_purge))
        if store.exists(tables.RETRACTED_SENTIMENTS):
            already_retracted = store.read(tables.RETRACTED_SENTIMENTS).filter(
                col("after_purge") == last_purge
            )
            retractions = retractions.exceptAll(already_retracted)
        store.append(tables.RETRACTED_SENTIMENTS, retractions.hint("rebalance"))
        return retained

    store.purge(tables.ARTICLE_SENTIMENTS, retract_and_filter, "purge-failed", back_to)


def get_retracted_scores(store: Warehouse, since: Positions) -> DataFrame:
    """Return successful scores purged after the sentiment table position in ``since``, and possibly just before it."""
    retractions = store.read(tables.RETRACTED_SENTIMENTS)
    prior_retractions = retractions.filter(
        col("after_purge") <= since[tables.ARTICLE_SENTIMENTS.name].last
    )
    in_purge_range = col("after_purge") >= zeroifnull(
        prior_retractions.agg(F.max("after_purge")).scalar()
    )
    return retractions.filter(in_purge_range & ~is_failed_scoring()).drop("after_purge")


def store_scores(store: Warehouse, outcomes: DataFrame, label: str) -> DataFrame:
    """Append ``outcomes`` to the outcome log, then append the sentiment rows derived from it."""
    return store.append(
        tables.ARTICLE_SENTIMENTS,
        store.append(tables.SCORING_OUTCOMES, outcomes, label),
        label,
    )


def store_outcomes(store: Warehouse, outcomes: DataFrame, label: str) -> DataFrame:
    """Append a run's outcomes to the outcome log, then append the sentiment rows and batch metrics derived from it."""
    outcomes = store.append(tables.SCORING_OUTCOMES, outcomes, label)
    run_concurrently(
        store.spark,
        lambda: store.append(tables.ARTICLE_SENTIMENTS, outcomes, label),
        lambda: store.append(
            tables.PROCESSING_METRICS, scoring.batch_metrics(outcomes), label
        ),
    )
    return outcomes


def get_unprocessed_outcomes(
    store: Warehouse, urls: DataFrame, zero_is_missing: bool = False
) -> DataFrame:
    """Return the not yet persisted outcomes of recorded calls for the distinct ``urls``, parsing only those replies."""
    calls = lookup_join(
        read_history_for_keys(store, tables.MODEL_REPLIES, urls),
        urls,
        ["article_url"],
        "left_semi",
    )
    if store.exists(tables.SCORING_OUTCOMES):
        processed_keys = prefilter_if_large(
            store.read(tables.SCORING_OUTCOMES).select(scoring.ATTEMPT_KEY), urls
        )
        processed_keys = materialize_for_size_stats(
            lookup_join(processed_keys, urls, ["article_url"], "left_semi"), "taken"
        )
        calls = lookup_join(calls, processed_keys, scoring.ATTEMPT_KEY, "left_anti")
    return scoring.resolve_retry_outcomes(calls, zero_is_missing)


def backlog_urls(store: Warehouse) -> DataFrame:
    """Return each scraped URL that has no successful score, with a ``failed_before`` flag.

    Once a run has checkpointed its backlog, only those URLs and newly scraped ones are checked against the scores.
    """
    sentiments = store.read(tables.ARTICLE_SENTIMENTS)
    if checkpoint := store.noted(tables.BACKLOG_URLS):
        (new_texts, text_write_modes), (_, score_write_modes) = (
            store.changes(table, checkpoint) for table in BACKLOG_SOURCES
        )
        if (
            REPLACE not in text_write_modes | score_write_modes
            and get_retracted_scores(store, checkpoint).isEmpty()
        ):
            return backlog.update_unscored_urls(
                store.read(tables.BACKLOG_URLS), new_texts, sentiments
            )
    return backlog.find_unscored_urls(
        backlog.get_scraped_urls(store.read(tables.URL_TEXT)), sentiments
    )


def keep_backlog(store: Warehouse) -> DataFrame:
    """Checkpoint and return ``backlog_urls`` so the next run can update it incrementally."""
    positions = store.positions(*BACKLOG_SOURCES)
    return store.replace(tables.BACKLOG_URLS, backlog_urls(store), note=positions)


def failed_sentiment_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete failed sentiment rows so that their articles are rescored, and return the remaining rows."""
    store = Warehouse(spark, data_dir, work_dir)
    purge_failures(store)
    return store.read(tables.ARTICLE_SENTIMENTS).select(SCORE_COLUMNS)


def scoring_backlog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the scraped articles that still need a score."""
    store = Warehouse(spark, data_dir, work_dir)
    return backlog.get_texts_for_urls(backlog_urls(store), store.read(tables.URL_TEXT))


def scoring_prompts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_size: int = backlog.BATCH_SIZE,
) -> DataFrame:
    """Build the backlog's model requests in numbered batches, each request with a shorter prompt for a retry."""
    return backlog.build_prompt_batches(
        scoring_backlog(spark, data_dir, work_dir), batch_size
    )


def lexicon_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Compute provisional lexicon scores for the backlog, for use when no model is available. Nothing is persisted."""
    articles = backlog.deduplicate_articles(scoring_backlog(spark, data_dir, work_dir))
    return with_lexicon_scores(articles, "article_text", lexicon).drop("article_text")


def reply_cleanup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every model reply with its code fence stripped and common JSON errors repaired."""
    return scoring.clean_replies(
        Warehouse(spark, data_dir, work_dir).read(tables.MODEL_REPLIES)
    )


def reply_parse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    zero_is_missing: bool = False,
) -> DataFrame:
    """Classify every model reply as ``ok``, ``unusable`` or ``invalid``, and extract scores from the ``ok`` ones."""
    calls = (
        Warehouse(spark, data_dir, work_dir)
        .read(tables.MODEL_REPLIES)
        .filter("reply is not null")
    )
    return scoring.parse_replies(
        calls.select("call_id", "reply"), zero_is_missing
    ).drop("reply")


def scoring_retry_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the final call per batch and article under the retry policy, with its error type if it failed."""
    outcomes = scoring.resolve_retry_outcomes(
        Warehouse(spark, data_dir, work_dir).read(tables.MODEL_REPLIES)
    )
    return outcomes.select(
        "batch_id",
        "article_url",
        "call_id",
        "success",
        "error_type",
        "tries",
        "elapsed_s",
    )


def scoring_batch_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a summary of each scoring batch not yet in ``batch_metrics``, and return that table."""
    store = Warehouse(spark, data_dir, work_dir)
    existing_batch_ids = store.read(tables.BATCH_METRICS).select("batch_id")
    calls = lookup_join(
        store.read(tables.MODEL_REPLIES), existing_batch_ids, ["batch_id"], "left_anti"
    )
    store.append(tables.BATCH_METRICS, scoring.compute_recorded_batch_metrics(calls))
    return store.read(tables.BATCH_METRICS)


def sentiment_scoring_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    limit: int | None = None,
    zero_is_missing: bool = False,
) -> DataFrame:
    """Purge failures, score the backlog from recorded model calls, and return the appended sentiment rows.

    Each article uses its earliest unprocessed outcome, or stays in the backlog if it has none.
    Failures are appended too, and remain until the next run. A run is identified by its ``as_of``;
    rerunning it is idempotent and only completes the missing writes.
    """
    store = Warehouse(spark, data_dir, work_dir)
    label = run_label("scoring", resolve_run_time(as_of, work_dir))
    outcomes = store.written(tables.SCORING_OUTCOMES, label)
    if outcomes is None:
        # A purge replaces the files its Warehouse last listed, so nothing else may list files through that instance.
        purge_store = Warehouse(spark, data_dir, store.work.root)
        _, urls = run_concurrently(
            spark, partial(purge_failures, purge_store), partial(keep_backlog, store)
        )
        outcomes = scoring.get_first_outcomes(
            get_unprocessed_outcomes(store, urls.select("article_url"), zero_is_missing)
        )
        if limit is not None:
            outcomes = outcomes.orderBy("article_url").limit(limit)
    return store_outcomes(store, outcomes, label).select(
        *SCORE_COLUMNS, "sentiment_aspects", "error_type"
    )


def scoring_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Repeatedly purge and score until the backlog can shrink no further, and return a summary of each round.

    Each round writes what a scoring run would: outcomes, sentiment rows and batch metrics. The assignment of
    outcomes to rounds is computed once and persisted in ``drain_queue``. A restart with the same
    ``as_of`` reads that queue and skips completed rounds. The long tail of a repeatedly failing article is written
    several rounds at a time (``backlog.iter_drain_steps``), which produces the same rows.
    """
    store = Warehouse(spark, data_dir, work_dir)
    drain_label = run_label("drain", resolve_run_time(as_of, work_dir))
    queue = store.written(tables.DRAIN_QUEUE, drain_label)
    if queue is None:
        with scratch_scope(spark):
            urls = keep_backlog(store).select("article_url")
            schedule = backlog.build_drain_schedule(
                urls, materialize(get_unprocessed_outcomes(store, urls), "outcomes")
            )
            # Sort by round to enable data skipping when each step scans the queue.
            queue = store.replace(
                tables.DRAIN_QUEUE,
                schedule.sortWithinPartitions("round_no"),
                drain_label,
            )

    for first_round, last_round in backlog.iter_drain_steps(
        queue.agg(F.max("round_no")).first()[0] or 0
    ):
        step_label = f"{drain_label}-{last_round}"
        step_outcomes = queue.filter(col("round_no").between(first_round, last_round))
        if store.written(tables.SCORING_OUTCOMES, step_label) is None:
            purge_failures(store)
        run_concurrently(
            spark,
            partial(store_scores, store, step_outcomes, step_label),
            partial(
                store.append,
                tables.PROCESSING_METRICS,
                scoring.batch_metrics(step_outcomes, "round_no"),
                step_label,
            ),
        )
    return backlog.summarize_drain_progress(queue)
