"""Jobs that select the URLs to scrape and track their progress from collection to scoring."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import frontier
from moodtape.settings import AS_OF
from moodtape.sources import tables
from moodtape.sources.days import DateRanges
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse

# Maps each URL source to its table and the function that extracts candidate URLs from it.
SOURCES = {
    "news": (tables.NEWS_ARTICLES, frontier.news_offers),
    "social": (tables.SOCIAL_POSTS, frontier.social_offers),
}


def read_excluded_urls(store: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the blacklisted and already scraped URLs, which are excluded from the frontier."""
    return store.read(tables.BLACKLISTED_URLS), store.read(tables.URL_TEXT)


def get_url_source(
    source: str | None,
) -> tuple[Table, Callable[[DataFrame, datetime | None], DataFrame]]:
    """Look up ``source`` in ``SOURCES``, raising ``ValueError`` if it is missing or unknown."""
    if source not in SOURCES:
        raise ValueError(f"source must be one of {', '.join(SOURCES)}, not {source!r}")
    return SOURCES[source]


def get_candidate_urls(
    store: Warehouse, source: str | None, as_of: datetime | None
) -> DataFrame:
    """Return a source's candidate URLs at ``as_of``."""
    table, extract_candidates = get_url_source(source)
    return extract_candidates(
        store.read(table, as_of and DateRanges.since(as_of - frontier.HORIZON)), as_of
    )


def get_frontier_urls(
    store: Warehouse,
    source: str | None,
    as_of: datetime | None,
    limit: int | None = None,
) -> DataFrame:
    """Return a source's URL frontier: the candidates that are valid, not blacklisted and not yet scraped."""
    return frontier.build_url_frontier(
        get_candidate_urls(store, source, as_of),
        *read_excluded_urls(store),
        limit=limit,
    )


def url_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each collected URL with a validity flag and the domain used to track its site."""
    store = Warehouse(spark, data_dir, work_dir)
    return frontier.summarize_collected_urls(
        store.read(tables.NEWS_ARTICLES), store.read(tables.SOCIAL_POSTS)
    )


def news_url_frontier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = AS_OF,
    limit: int | None = None,
) -> DataFrame:
    """Return the news URLs listed in the last 24 hours that are valid, not blacklisted and not yet scraped."""
    return get_frontier_urls(Warehouse(spark, data_dir, work_dir), "news", as_of, limit)


def social_url_frontier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = AS_OF,
    limit: int | None = None,
) -> DataFrame:
    """Return the links in English posts from the last 24 hours that are valid, not blacklisted and not yet scraped."""
    return get_frontier_urls(
        Warehouse(spark, data_dir, work_dir), "social", as_of, limit
    )


def frontier_backfill_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_size: int = frontier.BATCH_SIZE,
) -> DataFrame:
    """Rebuild ``backfill_queue`` from all collected URLs that were never scraped, split into numbered batches."""
    store = Warehouse(spark, data_dir, work_dir)
    listings = store.read(tables.NEWS_ARTICLES)
    posts = store.read(tables.SOCIAL_POSTS)
    batches = frontier.build_backfill_batches(
        listings, posts, *read_excluded_urls(store), size=batch_size
    )
    return store.replace(tables.BACKFILL_QUEUE, batches)


def article_funnel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each domain's URLs by state: scored, awaiting scoring, failed, blacklisted or awaiting scraping."""
    store = Warehouse(spark, data_dir, work_dir)
    return frontier.compute_funnel(
        store.read(tables.NEWS_ARTICLES),
        store.read(tables.SOCIAL_POSTS),
        store.read(tables.BLACKLISTED_URLS),
        store.read(tables.URL_TEXT),
        store.read(tables.ARTICLE_SENTIMENTS),
    )
