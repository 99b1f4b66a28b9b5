"""Jobs that load landed feed responses into tables.

Loads are idempotent: each loaded row has its poll ID, so a rerun skips polls that are already loaded.
"""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import feeds
from moodtape.operators.interest import chain_link_snapshots
from moodtape.session import materialize
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def price_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a tick for each new spot-price response, and return the appended rows."""
    store = Warehouse(spark, data_dir, work_dir)
    ticks = feeds.price_rows(
        store.read(tables.FEED_POLLS), loaded=store.read(tables.PRICE_TICKS)
    )
    return store.append(tables.PRICE_TICKS, ticks)


def news_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append and return the articles of each new news response, deduplicated by URL within the response."""
    store = Warehouse(spark, data_dir, work_dir)
    articles = feeds.news_rows(
        store.read(tables.FEED_POLLS), loaded=store.read(tables.NEWS_ARTICLES)
    )
    return store.append(tables.NEWS_ARTICLES, articles)


def social_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the posts of each new social response, and return them.

    Posts are staged in ``post_export``, which keeps the latest batch as newline-delimited JSON.
    """
    store = Warehouse(spark, data_dir, work_dir)
    posts = feeds.post_rows(
        store.read(tables.FEED_POLLS), loaded=store.read(tables.SOCIAL_POSTS)
    )
    return store.append(
        tables.SOCIAL_POSTS, store.replace(tables.POST_EXPORT, posts, keep_empty=False)
    )


def trends_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace each asset's search interest with its latest poll, and return the full refreshed table.

    An asset whose latest poll failed falls back to a week of neutral values. The write is skipped if no poll
    yields any data points.
    """
    store = Warehouse(spark, data_dir, work_dir)
    polled = materialize(
        feeds.polled_interest(store.read(tables.FEED_POLLS)), "polled-interest"
    )
    refreshed = feeds.refresh_interest(store.read(tables.SEARCH_INTEREST), polled)
    return (
        refreshed
        if polled.isEmpty()
        else store.replace(tables.SEARCH_INTEREST, refreshed)
    )


def search_interest_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild ``interest_history`` by chain-linking each asset's overlapping snapshots onto a common scale.

    Each poll is scaled independently and a refresh keeps only the latest, so this is the only long-term series.
    """
    store = Warehouse(spark, data_dir, work_dir)
    polled = feeds.extract_trends_points(store.read(tables.FEED_POLLS))
    return store.replace(
        tables.INTEREST_HISTORY,
        chain_link_snapshots(store.read(tables.SEARCH_INTEREST), polled),
    )


def feed_payload_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count landed responses by feed, asset and validation result, and write invalid ones to ``quarantined_polls``."""
    store = Warehouse(spark, data_dir, work_dir)
    validated_polls = materialize(
        feeds.validate_polls(store.read(tables.FEED_POLLS)), "verdicts"
    )
    store.replace(tables.QUARANTINED_POLLS, validated_polls.filter(feeds.is_bad_poll()))
    return feeds.count_verdicts(validated_polls)


def post_html_to_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the HTML content of every polled post to plain text."""
    polls = Warehouse(spark, data_dir, work_dir).read(tables.FEED_POLLS)
    return feeds.post_rows(polls).select("poll_id", "seq", "content")
