"""Search, compaction and reach metrics for stored social posts.

Distinct counts use Spark's two-stage aggregation, which includes the counted value in the shuffle key,
so a viral link or tag is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    when,
)

from moodtape.functions.scores import has_score
from moodtape.functions.text import contains_keyword, null_if_empty
from moodtape.functions.times import utc_date
from moodtape.functions.urls import post_link
from moodtape.operators.ranking import top_n_per_group

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def search_by_keyword(posts: DataFrame, keyword: str) -> DataFrame:
    """Return each post version that contains the keyword (case-insensitive), with its number of copies."""
    return (
        posts.filter(contains_keyword("content", lit(keyword)))
        .groupBy("id", "author", "created_at", "content")
        .agg(count("*").alias("copies"))
    )


def compact_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id. Edit order isn't recorded, so the version that sorts last is kept."""
    max_version = F.max(struct("content", "author"))
    return (
        posts.filter("id != ''")
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct("content").alias("versions"),
            sort_array(collect_set("asset")).alias("assets"),
            F.min("created_at").alias("created_at"),
            max_version["author"].alias("author"),
            max_version["content"].alias("content"),
        )
    )


def _reach_aggs() -> list[Column]:
    return [
        count_distinct(null_if_empty("id")).alias("posts"),
        count_distinct(null_if_empty("author")).alias("authors"),
    ]


def compute_link_reach(
    posts: DataFrame, listings: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Compute each link's post and author counts, first and last share times, news feed presence and latest score."""
    shares = (
        posts.filter("card_url != ''")
        .groupBy("card_url")
        .agg(
            *_reach_aggs(),
            F.min("created_at").alias("first_shared"),
            F.max("created_at").alias("last_shared"),
        )
    )
    news_urls = (
        listings.select(col("url").alias("card_url"))
        .distinct()
        .withColumn("in_news", lit(True))
    )
    latest_scores = (
        sentiments.filter(has_score())
        .groupBy(col("article_url").alias("card_url"))
        .agg(
            F.max(struct("scored_at", "overall_sentiment"))["overall_sentiment"].alias(
                "sentiment"
            )
        )
    )
    return (
        shares.join(news_urls, "card_url", "left")
        .join(latest_scores, "card_url", "left")
        .fillna({"in_news": False})
    )


def get_top_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top lowercased hashtags per asset and day, ranked by distinct post count."""
    tag_counts = (
        posts.filter("id != '' and created_at is not null")
        .select(
            "asset",
            utc_date("created_at").alias("post_date"),
            "id",
            "author",
            explode("tags").alias("tag"),
        )
        .filter("tag != ''")
        .groupBy("asset", "post_date", lower("tag").alias("tag"))
        .agg(*_reach_aggs())
    )
    top_tags = top_n_per_group(
        tag_counts, ["asset", "post_date"], [desc("posts"), "tag"], limit
    )
    return top_tags.select("asset", "post_date", "place", "tag", "posts", "authors")


def build_daily_reach_sketches(posts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of authors and links per asset and day."""
    return (
        posts.filter("created_at is not null")
        .groupBy("asset", utc_date("created_at").alias("post_date"))
        .agg(
            count("*").alias("post_rows"),
            hll_sketch_agg(null_if_empty("author"), SKETCH_PRECISION).alias("authors"),
            hll_sketch_agg(null_if_empty(post_link()), SKETCH_PRECISION).alias("links"),
        )
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct authors and links per day and over the ``days`` days ending on it, using only the sketches."""
    is_same_day = col("day") == col("post_date")
    sketch_cols = ("authors", "links")
    return (
        sketches.withColumnRenamed("post_date", "day")
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("post_date", date_add("day", "age"))
        .groupBy("asset", "post_date")
        .agg(
            F.max(when(is_same_day, col("post_rows"))).alias("post_rows"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(f"{name}_{days}d")
                for name in sketch_cols
            ),
        )
        .filter("post_rows is not null")
    )
