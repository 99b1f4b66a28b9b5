"""Track collected URLs and build the crawl frontier of URLs still to be scraped."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from moodtape.functions.scores import is_failed_scoring
from moodtape.functions.times import in_utc, parse_plain_time
from moodtape.functions.urls import is_valid_url, post_link, url_domain
from moodtape.operators.ranking import assign_batches
from moodtape.operators.skew import exclude_seen_keys
from moodtape.operators.texts import is_scorable

HORIZON = timedelta(hours=24)
LANGUAGE = "en"
BATCH_SIZE = 101

# Processing states of a URL, from most to least advanced.
FUNNEL_STATES = (
    "scored",
    "awaiting_score",
    "scrape_failed",
    "blacklisted",
    "awaiting_scrape",
)


def news_offers(listings: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return URLs listed at or after ``as_of - HORIZON``. No time filter applies if ``as_of`` is None."""
    if as_of is not None:
        cutoff = in_utc(as_of) - HORIZON
        # The string comparison is pushed down to the scan; the timestamp comparison drops unparseable values.
        listings = listings.filter(col("uploaded_at") >= f"{cutoff:%Y-%m-%d %H:%M:%S}")
        listings = listings.filter(parse_plain_time("uploaded_at") >= cutoff)
    return listings.select("url")


def social_offers(posts: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return links from English posts created strictly after ``as_of - HORIZON``.

    No time filter applies if ``as_of`` is None.
    """
    if as_of is not None:
        posts = posts.filter(col("created_at") > in_utc(as_of) - HORIZON)
    return posts.filter(col("lang") == LANGUAGE).select(post_link().alias("url"))


def _exclude_closed_urls(
    urls: DataFrame, exclusions: tuple[DataFrame, ...]
) -> DataFrame:
    if not exclusions:
        return urls
    return exclude_seen_keys(
        urls, reduce(DataFrame.union, (df.select("url") for df in exclusions)), "url"
    )


def build_url_frontier(
    candidates: DataFrame, *exclusions: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the distinct valid candidate URLs not found in any of the ``exclusions``, with their domains.

    Null URLs in those tables are ignored. If ``limit`` is set, only the first URLs in sort order are returned.
    """
    pending = _exclude_closed_urls(
        candidates.filter(is_valid_url("url")).distinct(), exclusions
    )
    if limit is not None:
        pending = pending.orderBy("url").limit(limit)
    return pending.select("url", url_domain("url").alias("domain"))


def build_backfill_batches(
    listings: DataFrame,
    posts: DataFrame,
    *exclusions: DataFrame,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the full-history frontier into numbered batches, labeling each URL with its source feed or feeds."""
    from_news = news_offers(listings, None).withColumn("news", lit(True))
    from_posts = social_offers(posts, None).withColumn("news", lit(False))
    origin = (
        when(bool_and("news"), "news").when(bool_or("news"), "both").otherwise("social")
    )
    candidates = (
        from_news.union(from_posts)
        .filter(is_valid_url("url"))
        .groupBy("url")
        .agg(origin.alias("origin"))
    )
    return assign_batches(_exclude_closed_urls(candidates, exclusions), ["url"], size)


def _get_url_mentions(listings: DataFrame, posts: DataFrame) -> DataFrame:
    return (
        listings.select("url")
        .union(posts.select(post_link()))
        .filter("url is not null")
    )


def summarize_collected_urls(listings: DataFrame, posts: DataFrame) -> DataFrame:
    """Return every URL from listings and posts in any language, with its validity, domain and mention count."""
    url_counts = (
        _get_url_mentions(listings, posts)
        .groupBy("url")
        .agg(count("*").alias("mentions"))
    )
    return url_counts.select(
        "url",
        is_valid_url("url").alias("valid"),
        url_domain("url").alias("domain"),
        "mentions",
    )


def compute_funnel(
    listings: DataFrame,
    posts: DataFrame,
    blacklist: DataFrame,
    texts: DataFrame,
    sentiments: DataFrame,
) -> DataFrame:
    """Count the valid collected URLs in each of ``FUNNEL_STATES`` per domain.

    To avoid four joins, the states from all tables are unioned and one aggregation keeps the most advanced per URL.
    """
    scored, awaiting_score, scrape_failed, blacklisted, collected = (
        lit(n) for n in range(len(FUNNEL_STATES))
    )

    def select_url_state(df: DataFrame, url_col: str, state: Column) -> DataFrame:
        return df.select(col(url_col).alias("url"), state.alias("state"))

    url_states = (
        select_url_state(
            _get_url_mentions(listings, posts).filter(is_valid_url("url")),
            "url",
            collected,
        )
        .union(select_url_state(blacklist, "url", blacklisted))
        .union(
            select_url_state(
                texts,
                "url",
                when(is_scorable(), awaiting_score).otherwise(scrape_failed),
            )
        )
        .union(
            select_url_state(
                sentiments.filter(~is_failed_scoring()), "article_url", scored
            )
        )
        .groupBy("url")
        .agg(
            F.min("state").alias("state"),
            (F.max("state") == collected).alias("was_collected"),
        )
        .filter("was_collected")
    )
    counts = (
        count_if(col("state") == index).alias(state)
        for index, state in enumerate(FUNNEL_STATES)
    )
    return url_states.groupBy(url_domain("url").alias("domain")).agg(
        count("*").alias("urls"), *counts
    )
