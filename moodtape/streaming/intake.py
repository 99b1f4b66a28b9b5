"""Streaming jobs that ingest feed responses, queue their URLs, and scrape and score the articles."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from moodtape.functions.json import allow_duplicate_keys
from moodtape.functions.scores import is_failed_scoring
from moodtape.functions.urls import is_valid_url
from moodtape.operators import feeds, frontier, scoring, texts
from moodtape.operators.hourly import METRIC_COLUMNS
from moodtape.operators.skew import exclude_seen_keys
from moodtape.plans.market import refresh_hourly_metrics
from moodtape.plans.score import (
    purge_failures,
    store_outcomes,
    get_unprocessed_outcomes,
)
from moodtape.plans.scrape import compute_scrape_outcomes
from moodtape.plans.urls import SOURCES, read_excluded_urls, get_url_source
from moodtape.session import run_concurrently, materialized
from moodtape.settings import AS_OF
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse
from moodtape.streaming.runner import LARGE_STATE_CONF, deduplicate_stream, run_stream

# Maps each feed to the table its rows are read from and its poll parser. Streams write to the ``fed_by`` table.
FEEDS = {
    "price": (tables.PRICE_TICKS, feeds.price_rows),
    "news": (tables.NEWS_ARTICLES, feeds.news_rows),
    "social": (tables.SOCIAL_POSTS, feeds.post_rows),
}

_LOADING_WRITES = [tables.LOADED_POLLS, *(table.fed_by for table, _ in FEEDS.values())]
_ENRICHING_WRITES = [
    tables.ENRICHED_URLS,
    tables.URL_TEXT,
    tables.SCORING_OUTCOMES,
    tables.ARTICLE_SENTIMENTS,
    tables.PROCESSING_METRICS,
]


def _count_rows_per_poll(loaded: Iterable[DataFrame]) -> DataFrame:
    """Count the rows loaded per poll. ``loaded`` must hold one DataFrame per feed, in ``FEEDS`` order."""
    tagged_dfs = (
        df.select("poll_id", lit(feed).alias("feed"), "asset")
        for feed, df in zip(FEEDS, loaded)
    )
    by_poll = (
        reduce(DataFrame.union, tagged_dfs)
        .filter("poll_id is not null")
        .groupBy("poll_id", "feed", "asset")
    )
    return by_poll.agg(count("*").alias("rows_written"))


def _read_poll_stream(store: Warehouse, max_files: int | None) -> DataFrame:
    """Return the poll stream, first adding polls loaded by batch jobs to the ledger so they are skipped."""
    if any(store.live_parts(table) for table, _ in FEEDS.values()):
        row_counts = _count_rows_per_poll(
            store.read(table) for table, _ in FEEDS.values()
        )
        store.append(
            tables.LOADED_POLLS,
            row_counts.join(store.read(tables.LOADED_POLLS), "poll_id", "left_anti"),
        )
    # A streaming query captures the session config at startup, so set this first.
    allow_duplicate_keys(store.spark)
    return store.stream(tables.FEED_POLLS, max_files).filter(col("feed").isin(*FEEDS))


def _load_polls(store: Warehouse, batch: DataFrame, label: str) -> dict[str, DataFrame]:
    """Append the rows of a batch's new polls, record the polls in the ledger, and return the rows by feed."""

    def load_feed(feed: str, polls: DataFrame) -> DataFrame:
        table, parse_polls = FEEDS[feed]
        return store.append(table.fed_by, parse_polls(polls), label)

    with materialized(
        feeds.deduplicate_polls(batch, store.read(tables.LOADED_POLLS)), "polls"
    ) as polls:
        loaded = run_concurrently(
            store.spark, *(partial(load_feed, feed, polls) for feed in FEEDS)
        )
        ledger = polls.join(
            _count_rows_per_poll(loaded), ["poll_id", "feed", "asset"], "left"
        ).fillna({"rows_written": 0})
        store.append(tables.LOADED_POLLS, ledger, label)
    return dict(zip(FEEDS, loaded))


def _enrich(
    store: Warehouse, offers: DataFrame, label: str, rescore: bool = True
) -> None:
    """Scrape and score a batch's eligible URLs. If ``rescore`` is false, skip scoring those with a valid score."""
    pending_urls = frontier.build_url_frontier(
        offers, *read_excluded_urls(store), store.read(tables.ENRICHED_URLS)
    )
    with materialized(pending_urls, "frontier") as urls:
        scraped = store.replace(
            tables.SCRAPE_OUTCOMES, compute_scrape_outcomes(store, urls), label
        )
    articles = scraped.filter("success").selectExpr("url as article_url")
    if not rescore:
        valid_scores = store.read(tables.ARTICLE_SENTIMENTS).filter(
            ~is_failed_scoring()
        )
        articles = exclude_seen_keys(articles, valid_scores, "article_url")
    _, scored = run_concurrently(
        store.spark,
        lambda: store.append(tables.URL_TEXT, texts.encode_texts(scraped), label),
        lambda: store_outcomes(
            store,
            scoring.get_first_outcomes(get_unprocessed_outcomes(store, articles)),
            label,
        ),
    )
    state = """case when scraping_method is null then 'not_scraped' when call_id is null then 'waiting'
                    when error_type is null then 'scored' else 'failed' end"""
    enriched = scraped.drop("success").join(
        scored.withColumnRenamed("article_url", "url"), "url", "left"
    )
    store.append(tables.ENRICHED_URLS, enriched.withColumn("state", expr(state)), label)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest price, news and social responses as they arrive, loading each poll exactly once.

    Rows are appended to ``streamed_ticks``, ``streamed_listings`` and ``streamed_posts``, which all jobs and
    streams read along with the stored ticks, listings and posts. Returns the ``loaded_polls`` ledger, which is
    used to deduplicate polls no matter how late they are redelivered.
    """
    store = Warehouse(spark, data_dir, work_dir)
    polls = _read_poll_stream(store, max_files)
    run_stream(
        store, "feed-ingest", polls, partial(_load_polls, store), _LOADING_WRITES, every
    )
    return store.read(tables.LOADED_POLLS)


def stream_new_urls(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append each scrapeable URL to ``url_queue`` once, as listings and posts arrive, and return the queue.

    The state store tracks every URL seen, so micro-batches never read the queue. A URL is evaluated only when
    first seen: if it was blacklisted then, it is left to ``frontier_backfill_batches``. URLs queued before the
    stream's first start are snapshotted once and excluded in the same way as scraped URLs.
    """
    store = Warehouse(spark, data_dir, work_dir)

    def snapshot_existing_queue() -> None:
        if store.exists(tables.URL_QUEUE):
            store.replace(tables.INHERITED_QUEUE, store.read(tables.URL_QUEUE))

    def enqueue(batch: DataFrame, label: str) -> None:
        # Spark commits state when a batch is fully consumed, so read every batch exactly once, even on replay.
        with materialized(batch.hint("rebalance"), "new-urls") as new_urls:
            urls = frontier.build_url_frontier(
                new_urls, *read_excluded_urls(store), store.read(tables.INHERITED_QUEUE)
            )
            store.append(tables.URL_QUEUE, urls, label)

    store.once("url-queue-inherited", snapshot_existing_queue)
    url_streams = (
        extract_urls(store.stream(table, max_files), as_of)
        for table, extract_urls in SOURCES.values()
    )
    unique_urls = deduplicate_stream(
        reduce(DataFrame.union, url_streams).filter(is_valid_url("url")), "url"
    )
    run_stream(
        store,
        "url-queue",
        unique_urls,
        enqueue,
        [tables.URL_QUEUE],
        every,
        "update",
        LARGE_STATE_CONF,
    )
    return store.read(tables.URL_QUEUE)


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    source: str = "news",
    as_of: datetime = AS_OF,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Scrape and score the articles of a source, ``news`` or ``social``, as their listings or posts arrive.

    Appends texts, scores and batch metrics. Micro-batches run sequentially, so only one scoring run is active
    at a time; don't run both sources concurrently. Strategies aren't relearned, so the result is independent
    of batch boundaries. Returns ``enriched_urls`` with the state of each URL. That table is written last, and
    URLs in it are never reprocessed.
    """
    store = Warehouse(spark, data_dir, work_dir)
    table, extract_urls = get_url_source(source)
    candidate_urls = extract_urls(store.stream(table, max_files), as_of)
    run_stream(
        store,
        f"enrich-{source}",
        candidate_urls,
        partial(_enrich, store),
        _ENRICHING_WRITES,
        every,
    )
    return store.read(tables.ENRICHED_URLS)


def stream_feeds_to_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run incoming polls through ingestion, scraping and scoring, and return the updated ``hourly_metrics``.

    Existing scoring failures are purged on the first start. Every micro-batch runs all stages, and each stage
    reads the previous one's persisted output, so a restart completes the batch without duplicate writes.
    """
    store = Warehouse(spark, data_dir, work_dir)

    def process_batch(polls: DataFrame, label: str) -> None:
        loaded = _load_polls(store, polls, label)
        url_dfs = (
            extract_urls(loaded[source], as_of)
            for source, (_, extract_urls) in SOURCES.items()
        )
        _enrich(store, reduce(DataFrame.union, url_dfs), label, rescore=False)
        refresh_hourly_metrics(store)

    store.once("feeds-to-metrics-purge", partial(purge_failures, store))
    output_tables = [*_LOADING_WRITES, *_ENRICHING_WRITES, tables.HOURLY_METRICS]
    run_stream(
        store,
        "feeds-to-metrics",
        _read_poll_stream(store, max_files),
        process_batch,
        output_tables,
        every,
    )
    refresh_hourly_metrics(store)
    return store.read(tables.HOURLY_METRICS).select(METRIC_COLUMNS)
