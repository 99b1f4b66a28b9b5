"""Jobs that call remote services: the web and the hosted scoring model.

Both run in rounds. A round sends one request per URL or article and persists the responses; the same
rules that later process those tables decide what to retry. A restart resumes from the persisted rounds, so only
the requests of an incomplete round are repeated. Keep ``spark.speculation`` off for these jobs.

Each job has a *replay*, which runs the same steps but serves every request from the recorded
pages or calls. Use it to dry-run a job or a policy change offline and at no cost. Its output
goes to a separate directory under ``WORK/_rehearsals``; production tables are not modified.
"""

import sys
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.functions.times import run_label
from moodtape.operators import backlog, fetching, inference, scoring, scraping
from moodtape.operators.fetching import FetchPolicy
from moodtape.operators.frontier import build_url_frontier
from moodtape.operators.inference import RateLimit
from moodtape.operators.tuning import materialize_for_size_stats
from moodtape.plans.history import read_history_for_keys
from moodtape.plans.score import (
    backlog_urls,
    keep_backlog,
    purge_failures,
    store_scores,
)
from moodtape.plans.urls import SOURCES, read_excluded_urls, get_candidate_urls
from moodtape.session import run_concurrently, materialized, scratch_scope
from moodtape.settings import resolve_run_time
from moodtape.sources import tables
from moodtape.sources.model import BatchModel, Model
from moodtape.sources.warehouse import Warehouse
from moodtape.sources.web import FETCHERS, Fetcher

# Makes the next call for each queued request and returns one ``model_replies`` row per request.
ModelCaller = Callable[[DataFrame], DataFrame]


def _create_replay_warehouse(store: Warehouse, label: str) -> Warehouse:
    """Create an isolated warehouse whose tables start empty and are not read by any other job."""
    store.work.touch(f"_rehearsals/{label}/_started")
    replay_dir = store.work.path(f"_rehearsals/{label}")
    return Warehouse(store.spark, replay_dir, replay_dir)


def live_page_fetch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
    politeness: FetchPolicy = FetchPolicy(),
    fetchers: Mapping[str, Fetcher] = FETCHERS,
) -> DataFrame:
    """Fetch the URL frontier of one or both sources from the web and append every response to ``page_captures``.

    Retries and fallback strategies stop for a URL as soon as a page yields usable text.
    Returns the new captures; a later scrape run extracts their text.
    """
    fetch_pages = partial(fetching.fetch, fetchers=fetchers, politeness=politeness)
    store = Warehouse(spark, data_dir, work_dir)
    return _fetch_in_rounds(
        store, store, source, resolve_run_time(as_of, work_dir), politeness, fetch_pages
    )


def page_fetch_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Dry-run ``live_page_fetch`` against the recorded captures and return the captures it would append."""
    store, as_of = Warehouse(spark, data_dir, work_dir), resolve_run_time(
        as_of, work_dir
    )

    def replay_requests(requests: DataFrame, request_count: int) -> DataFrame:
        return fetching.replay_captures(
            requests,
            read_history_for_keys(store, tables.PAGE_CAPTURES, requests.select("url")),
            as_of,
        )

    return _fetch_in_rounds(
        store,
        _create_replay_warehouse(store, run_label("fetch", as_of)),
        source,
        as_of,
        FetchPolicy(),
        replay_requests,
    )


def _fetch_in_rounds(
    store: Warehouse,
    target: Warehouse,
    source: str | None,
    as_of: datetime,
    politeness: FetchPolicy,
    answer: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    sources = [source] if source else list(SOURCES)
    label = run_label(f"fetch-{'-'.join(sources)}", as_of)
    candidate_urls = reduce(
        DataFrame.union, (get_candidate_urls(store, name, as_of) for name in sources)
    )
    with scratch_scope(store.spark):
        plan = fetching.fetch_plan(
            build_url_frontier(candidate_urls, *read_excluded_urls(store)),
            store.read(tables.DOMAIN_STRATEGIES),
            store.read(tables.PAGE_CAPTURES),
            politeness,
        )
        plan = pending = target.replace(tables.FETCH_PLAN, plan, label)

    round_captures = [store.read(tables.PAGE_CAPTURES).limit(0)]
    for try_no in range(fetching.MAX_TRIES):
        with scratch_scope(store.spark), materialized(
            fetching.build_requests_for_try(pending, try_no), "requests"
        ) as requests:
            if not (request_count := requests.count()):
                break
            round_captures.append(
                target.append(
                    tables.PAGE_CAPTURES,
                    answer(requests, request_count),
                    f"{label}-{try_no}",
                )
            )
        pending = plan.join(
            scraping.extract_valid_texts(round_captures[-1]).filter("text is null"),
            "url",
            "left_semi",
        )
    return reduce(DataFrame.union, round_captures)


def hosted_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: Model | BatchModel,
    rate_limit: RateLimit = RateLimit(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Score the backlog with a model, one prompt at a time or in batches, and return each article's outcome.

    Earlier failures are purged first. Every call is appended to ``model_replies`` before it is parsed. An article's
    sentiment row is appended in the round that finalizes its outcome, so quota backoff does not block other articles.
    Batch metrics are appended at the end.
    """
    store = Warehouse(spark, data_dir, work_dir)
    label = run_label("hosted", resolve_run_time(as_of, work_dir))
    return score_backlog(store, BatchModel.of(model), rate_limit, label)


def score_backlog(
    store: Warehouse, model: BatchModel, limit: RateLimit, label: str
) -> DataFrame:
    """Start or resume the ``hosted_model_scoring`` run identified by ``label``."""
    requests = store.written(tables.SCORING_REQUESTS, label)
    if requests is None:
        requests = store.replace(
            tables.SCORING_REQUESTS,
            _build_scoring_requests(store, keep_backlog(store), limit),
            label,
        )
    return _score_in_rounds(
        store,
        requests,
        partial(inference.call_model, model=model, limit=limit),
        limit,
        label,
    )


def model_scoring_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Dry-run ``hosted_model_scoring`` against each article's earliest recorded calls and return the outcomes.

    The whole backlog is processed as a single chunk, with no throttling or backoff.
    """
    store, as_of = Warehouse(spark, data_dir, work_dir), resolve_run_time(
        as_of, work_dir
    )
    label = run_label("scoring", as_of)
    no_rate_limit = RateLimit(
        workers=1,
        articles_per_task=sys.maxsize,
        quota_wait_s=0,
        longest_retry_after_s=0,
    )

    def replay_requests(requests: DataFrame) -> DataFrame:
        recorded_calls = read_history_for_keys(
            store, tables.MODEL_REPLIES, requests.select("article_url")
        )
        return inference.replay_calls(requests, recorded_calls, as_of)

    target = _create_replay_warehouse(store, label)
    urls = materialize_for_size_stats(backlog_urls(store), "backlog")
    requests = target.replace(
        tables.SCORING_REQUESTS,
        _build_scoring_requests(store, urls, no_rate_limit),
        label,
    )
    return _score_in_rounds(target, requests, replay_requests, no_rate_limit, label)


def _build_scoring_requests(
    store: Warehouse, urls: DataFrame, limit: RateLimit
) -> DataFrame:
    asset_sources = map(
        store.read,
        (tables.NEWS_ARTICLES, tables.SOCIAL_POSTS, tables.ARTICLE_SENTIMENTS),
    )
    assets = inference.resolve_article_assets(
        urls.select("article_url"), *asset_sources
    )
    articles = backlog.get_texts_for_urls(urls, store.read(tables.URL_TEXT))
    return inference.scoring_requests(
        articles, assets, store.read(tables.MODEL_REPLIES), limit
    )


def _score_in_rounds(
    store: Warehouse,
    requests: DataFrame,
    call_model: ModelCaller,
    limit: RateLimit,
    label: str,
) -> DataFrame:
    """Score ``requests`` in rounds, each processing the next chunk (``portion``) and any retries that are due."""
    (chunk_count, *batch_id_range), _ = run_concurrently(
        store.spark,
        requests.selectExpr(
            "coalesce(max(portion) + 1, 0)", "min(batch_id)", "max(batch_id)"
        ).first,
        partial(store.once, f"{label}-purge", partial(purge_failures, store)),
    )
    retry_queue = inference.init_request_queue(requests.limit(0))
    for round_no in count():
        if round_no >= chunk_count and retry_queue.isEmpty():
            break
        queue = retry_queue.unionByName(
            inference.init_request_queue(requests.filter(col("portion") == round_no))
        )
        with scratch_scope(store.spark):
            retry_queue = _run_scoring_round(
                store, queue, call_model, limit, f"{label}-{round_no}"
            )

    outcomes = store.read(tables.SCORING_OUTCOMES).filter(
        col("batch_id").between(*batch_id_range)
    )
    store.append(tables.PROCESSING_METRICS, scoring.batch_metrics(outcomes), label)
    return outcomes


def _run_scoring_round(
    store: Warehouse,
    queue: DataFrame,
    call_model: ModelCaller,
    limit: RateLimit,
    label: str,
) -> DataFrame:
    """Send the due requests and persist final outcomes. The retry queue is written last to mark the round complete."""
    if (retry_queue := store.written(tables.RETRY_QUEUE, label)) is not None:
        return retry_queue
    new_calls = store.append(
        tables.MODEL_REPLIES,
        call_model(inference.get_next_due_requests(queue, datetime.now(UTC), limit)),
        label,
    )
    calls = inference.get_call_history(queue, new_calls)
    with materialized(scoring.compute_retry_progress(calls), "progress") as progress:
        store_scores(store, progress.filter("not retried"), label)
        return store.replace(
            tables.RETRY_QUEUE,
            inference.requeue_retries(queue, calls, progress, limit),
            label,
        )
