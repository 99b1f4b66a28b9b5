"""Searching and compacting stored news listings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    lower,
    size,
    struct,
    try_divide,
)

from moodtape.functions.text import contains_keyword, words
from moodtape.functions.times import parse_plain_time
from moodtape.operators.ranking import top_n_per_group


def search_by_topic(listings: DataFrame, run_date: date, limit: int = 100) -> DataFrame:
    """Return each asset's latest articles from ``run_date`` and the previous day that mention it as a whole word."""
    # Valid timestamp strings sort chronologically, so the range can be pushed down to the scan as a string filter.
    start_date = str(run_date - timedelta(days=1))
    end_date = str(run_date + timedelta(days=1))
    in_range = (col("published_at") >= start_date) & (col("published_at") < end_date)
    mentions_asset = contains_keyword(
        concat_ws("\n", "title", "description"), "asset", whole_word=True
    )
    articles = (
        listings.filter(in_range & col("url").isNotNull() & mentions_asset)
        .groupBy("asset", "url")
        .agg(F.max(parse_plain_time("published_at")).alias("published_at"))
        .filter("published_at is not null")
    )
    latest_articles = top_n_per_group(
        articles, ["asset"], [desc("published_at"), "url"], limit
    )
    return latest_articles.select("asset", "place", "url", "published_at")


def compact_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by asset and URL, keeping counts, first and last upload times, and the earliest listing's fields."""
    first_listing = F.min(
        struct(isnull("uploaded"), "uploaded", "source", "title", "published_at")
    )
    return (
        listings.filter("url is not null")
        .withColumn("uploaded", parse_plain_time("uploaded_at"))
        .groupBy("asset", "url")
        .agg(
            count("*").alias("listings"),
            F.min("uploaded").alias("first_uploaded"),
            F.max("uploaded").alias("last_uploaded"),
            count_distinct("title").alias("title_versions"),
            *(
                first_listing[name].alias(name)
                for name in ("source", "title", "published_at")
            ),
        )
    )


def get_first_publication_times(listings: DataFrame) -> DataFrame:
    """Return the earliest valid publication time per URL across all assets, omitting URLs that have none."""
    return (
        listings.groupBy(col("url").alias("article_url"))
        .agg(F.min(parse_plain_time("published_at")).alias("published_at"))
        .dropna()
    )


def compute_topic_relevance(listings: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the share of each article's words that match its listed asset. ``texts`` must have one row per URL."""
    word_count = size("words").cast("long")
    mention_count = word_count - size(array_remove("words", lower("asset")))
    return (
        listings.select("asset", "url")
        .distinct()
        .join(texts, "url")
        .select("asset", "url", words("text").alias("words"))
        .select(
            "asset", "url", word_count.alias("words"), mention_count.alias("mentions")
        )
        .withColumn("relevance", coalesce(try_divide("mentions", "words"), lit(0.0)))
    )
