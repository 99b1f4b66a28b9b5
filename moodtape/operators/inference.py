"""Distributed model inference on articles under a cluster-wide rate limit.

Each queued request tracks its previous ``calls`` and its ``due_at`` time. Each processing round (wave) sends
the requests that are due, and the retry policy then either finalizes an article or requeues it with a new due time.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_extract,
    size,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from moodtape.functions.replies import scoring_prompt
from moodtape.functions.times import in_utc
from moodtape.functions.urls import post_link
from moodtape.operators.backlog import BATCH_SIZE, deduplicate_articles
from moodtape.operators.ranking import top_n_per_group, with_global_position
from moodtape.operators.remote import NOT_RECORDED, call_per_task
from moodtape.operators.scoring import MAX_CALLS
from moodtape.operators.skew import prefilter_if_large
from moodtape.sources.batching import iter_model_batches, score_batch
from moodtape.sources.model import RETRY_AFTER_MESSAGE, BatchModel
from moodtape.sources.pacing import RateLimiter
from moodtape.sources.tables import MODEL_REPLIES, RETRY_QUEUE, SCORING_REQUESTS

UNKNOWN_ASSET = "unknown"


@dataclass(frozen=True)
class RateLimit:
    """Cluster-wide rate limit and retry settings for model calls.

    ``workers`` tasks share ``calls_per_minute`` equally; a batch of prompts counts as one call. Replies are stored
    after each task processes ``articles_per_task`` new articles, which bounds the calls wasted if an executor is
    lost. Quota errors are retried with exponential backoff, starting at ``quota_wait_s`` and doubling each time.
    A longer retry-after delay in the error is honored, up to ``longest_retry_after_s``. Retries due within
    ``wave_span_s`` of each other may share a wave, so that is the longest one waits for another to become due.
    """

    calls_per_minute: float = 15.0
    workers: int = 4
    articles_per_task: int = 500
    quota_wait_s: float = 60.0
    longest_retry_after_s: float = 3600.0
    wave_span_s: float = 30.0


def resolve_article_assets(
    urls: DataFrame, listings: DataFrame, posts: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Look up the asset that each of the ``urls`` was collected for, since article texts don't record it.

    If several assets match, the first by name is used. Existing sentiment rows are only a fallback for URLs
    with no listing or post. The result may also contain URLs that are not in ``urls``.
    """
    collected = listings.selectExpr("url as article_url", "asset").union(
        posts.select(post_link(), "asset")
    )
    scored = sentiments.filter(col("asset") != UNKNOWN_ASSET).selectExpr(
        "article_url", "asset as scored_for"
    )
    mentions = prefilter_if_large(
        collected.unionByName(scored, allowMissingColumns=True), urls
    )
    return mentions.groupBy("article_url").agg(
        coalesce(F.min("asset"), F.min("scored_for")).alias("asset")
    )


def scoring_requests(
    backlog: DataFrame, assets: DataFrame, calls: DataFrame, limit: RateLimit
) -> DataFrame:
    """Build one request per backlog URL, with a batch id and call ids not yet used in ``calls``.

    ``portion`` is the zero-based index of the request's group. One group is enqueued per wave.
    """
    articles = deduplicate_articles(backlog)
    max_batch_id, max_call_id = calls.selectExpr(
        "coalesce(max(batch_id), 0)", "coalesce(max(call_id), 0)"
    ).first()
    return with_global_position(
        articles.join(assets, "article_url", "left"), ["article_url"]
    ).selectExpr(
        f"position div {limit.workers * limit.articles_per_task} as portion",
        f"{max_batch_id} + 1 + position div {BATCH_SIZE} as batch_id",
        f"{max_call_id} + 1 + position * {MAX_CALLS} as first_call_id",
        "article_url",
        f"coalesce(asset, '{UNKNOWN_ASSET}') as asset",
        "article_text",
    )


def init_request_queue(requests: DataFrame) -> DataFrame:
    """Initialize requests with an empty call history and a null ``due_at``, which makes them due immediately."""
    defaults = {"was_invalid": lit(False), "due_at": lit(None), "calls": array()}
    return requests.withColumns(
        {
            name: value.cast(RETRY_QUEUE.stored_types[name])
            for name, value in defaults.items()
        }
    )


def _due_epoch_seconds() -> Column:
    return zeroifnull(col("due_at").cast("double"))


def get_next_due_requests(
    queue: DataFrame, now: datetime, limit: RateLimit
) -> DataFrame:
    """Return the requests that are due or, if none are, the earliest upcoming ones, each to be sent at its due time.

    Replies are stored only when a wave ends, so requests due much later are deferred to another wave.
    """
    (earliest_s,), now_s = (
        queue.agg(zeroifnull(F.min(_due_epoch_seconds()))).first(),
        in_utc(now).timestamp(),
    )
    return queue.filter(
        _due_epoch_seconds()
        <= (now_s if earliest_s <= now_s else earliest_s + max(limit.wave_span_s, 0))
    )


def get_call_history(queue: DataFrame, new_calls: DataFrame) -> DataFrame:
    """Union the previous calls of all queued requests with ``new_calls``."""
    return queue.select(inline("calls")).unionByName(new_calls)


def requeue_retries(
    queue: DataFrame, calls: DataFrame, progress: DataFrame, limit: RateLimit
) -> DataFrame:
    """Return the requests that ``progress`` marks for retry, each with its ``calls`` and next due time."""
    retries = progress.filter("retried").select(
        "article_url", "was_invalid", "setback", "quota_errors"
    )
    retry_after_s = zeroifnull(
        regexp_extract("error_message", RETRY_AFTER_MESSAGE, 1).try_cast("double")
    )
    capped_delay_s = least(
        max_by(retry_after_s, "call_id"), lit(limit.longest_retry_after_s)
    ).alias("asked_s")
    last_reply_s = F.max(
        col("called_at").cast("double") + zeroifnull("elapsed_s")
    ).alias("answered_s")
    call_list = collect_list(struct(*calls.columns)).alias("calls")
    history = calls.groupBy("article_url").agg(call_list, last_reply_s, capped_delay_s)
    pending = (
        queue.select(*SCORING_REQUESTS.stored_types)
        .join(retries, "article_url")
        .join(history, "article_url")
    )
    wait_s = expr(
        f"if(setback = 'quota', greatest({limit.quota_wait_s} * pow(2, quota_errors - 1), asked_s), 0)"
    )
    return pending.withColumn(
        "due_at", when(wait_s > 0, timestamp_seconds(col("answered_s") + wait_s))
    )


def call_model(requests: DataFrame, model: BatchModel, limit: RateLimit) -> DataFrame:
    """Make the next call for each queued request and record its reply or error. Materialize the result before using it.

    Each non-empty task loads the model once and batches prompts of similar length to minimize padding.
    A failed call never fails the task, but a failure to load the model does.
    """
    interval_s = 60 * limit.workers / limit.calls_per_minute

    def score_partition(rows: Iterator[dict], limiter: RateLimiter) -> Iterator[dict]:
        # Throttle the first call too, since another task may have just made its last call.
        scorer = None
        throttle = partial(
            limiter.wait, model.version, interval_s, first_after_s=interval_s
        )
        for batch in iter_model_batches(rows, model):
            scorer = model.load() if scorer is None else scorer
            time.sleep(max(0.0, batch[-1]["due_s"] - time.time()))
            calls = score_batch(
                scorer, [request["prompt"] for request in batch], throttle
            )
            yield from (
                request | call | {"model_version": model.version}
                for request, call in zip(batch, calls)
            )

    retry_prompt, initial_prompt = (
        scoring_prompt("article_text", is_retry) for is_retry in (True, False)
    )
    prompt = (
        when(col("was_invalid"), retry_prompt).otherwise(initial_prompt)
        if model.prompted
        else col("article_text")
    )
    prompts = requests.repartition(limit.workers).select(
        (col("first_call_id") + size("calls")).alias("call_id"),
        "batch_id",
        "article_url",
        "asset",
        make_valid_utf8(prompt).alias("prompt"),
        _due_epoch_seconds().alias("due_s"),
    )
    return call_per_task(
        prompts.sortWithinPartitions("due_s", octet_length("prompt")),
        score_partition,
        MODEL_REPLIES.ddl,
    )


def replay_calls(requests: DataFrame, recorded: DataFrame, now: datetime) -> DataFrame:
    """Replay ``call_model`` using the next call from each article's earliest ``recorded`` batch.

    Unmatched requests fail at ``now`` with the error class ``NOT_RECORDED``.
    """
    first_batch_calls = (
        top_n_per_group(recorded, ["article_url"], ["batch_id", "call_id"], MAX_CALLS)
        .withColumn(
            "first_batch", F.min("batch_id").over(Window.partitionBy("article_url"))
        )
        .filter("batch_id = first_batch")
        .drop("call_id", "batch_id", "asset")
    )
    next_calls = requests.selectExpr(
        "first_call_id + size(calls) as call_id",
        "batch_id",
        "article_url",
        "asset",
        "size(calls) + 1 as place",
    )
    return next_calls.join(
        first_batch_calls, ["article_url", "place"], "left"
    ).withColumns(
        {
            "error_class": when(isnull("first_batch"), NOT_RECORDED).otherwise(
                col("error_class")
            ),
            "called_at": coalesce("called_at", lit(in_utc(now))),
        }
    )
