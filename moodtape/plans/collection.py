"""Search, compaction and reach jobs for the collected news listings and social posts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodtape.functions.times import in_utc
from moodtape.operators import news, social
from moodtape.operators.texts import deduplicate_texts
from moodtape.session import run_concurrently
from moodtape.settings import AS_OF
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def news_topic_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    limit: int = 100
) -> DataFrame:
    """Return the latest articles that mention each asset, published on the two days before the ``as_of`` date."""
    listings = Warehouse(spark, data_dir, work_dir).read(tables.NEWS_ARTICLES)
    return news.search_by_topic(
        listings, in_utc(as_of).date() - timedelta(days=1), limit
    )


def social_keyword_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keyword: str = "zorvyx"
) -> DataFrame:
    """Return the stored posts that contain a keyword, regardless of the asset they were collected for."""
    return social.search_by_keyword(
        Warehouse(spark, data_dir, work_dir).read(tables.SOCIAL_POSTS), keyword
    )


def news_history_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild ``compact_news``, deduplicating listings from overlapping batches to one row per asset and URL."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.replace(
        tables.COMPACT_NEWS, news.compact_listings(warehouse.read(tables.NEWS_ARTICLES))
    )


def social_post_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild ``compact_posts`` with one row per post. Rows without an id are written to ``posts_without_id``."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    posts = warehouse.read(tables.SOCIAL_POSTS)
    compacted, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(tables.COMPACT_POSTS, social.compact_posts(posts)),
        lambda: warehouse.replace(
            tables.POSTS_WITHOUT_ID, posts.filter("id = '' or id is null")
        ),
    )
    return compacted


def shared_link_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each linked article's social reach, its sentiment and whether it appeared in the news feed."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return social.compute_link_reach(
        warehouse.read(tables.SOCIAL_POSTS),
        warehouse.read(tables.NEWS_ARTICLES),
        warehouse.read(tables.ARTICLE_SENTIMENTS),
    )


def hashtag_daily_leaders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Return the most used hashtags per asset and day."""
    return social.get_top_hashtags(
        Warehouse(spark, data_dir, work_dir).read(tables.SOCIAL_POSTS), limit
    )


def article_topic_relevance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each scraped article's relevance to the asset it was listed for."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return news.compute_topic_relevance(
        warehouse.read(tables.NEWS_ARTICLES),
        deduplicate_texts(warehouse.read(tables.URL_TEXT)),
    )


def approx_social_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, days: int = 7
) -> DataFrame:
    """Estimate distinct authors and links per asset, for each day and its trailing window (a week by default).

    The daily sketches are saved to ``reach_sketches``, so any period can be queried without rescanning the posts.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    sketches = warehouse.replace(
        tables.REACH_SKETCHES,
        social.build_daily_reach_sketches(warehouse.read(tables.SOCIAL_POSTS)),
    )
    return social.estimate_trailing_reach(sketches, days)
