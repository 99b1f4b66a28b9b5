"""Build the hourly sentiment and price table used by most of the market analytics.

Scores and ticks are each aggregated to one row per asset and hour before they are joined. Both
aggregations shuffle on the join key, so the join needs no additional shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, when

from moodtape.functions.scores import aspect_score, has_score, is_failed_scoring
from moodtape.functions.times import hour_start, parse_plain_time
from moodtape.functions.urls import post_link
from moodtape.operators.prices import compute_hourly_closes
from moodtape.operators.series import HOUR_KEY
from moodtape.operators.skew import lookup_join, prefilter_if_broadcastable
from moodtape.operators.tuning import materialize_for_size_stats
from moodtape.settings import DECIMALS

SENTIMENT_COLUMNS = [*HOUR_KEY, "avg_sentiment", "price_sentiment", "article_count"]
METRIC_COLUMNS = [*SENTIMENT_COLUMNS, "price"]


def _scores(aspects: Sequence[str]) -> dict[str, Column]:
    return {
        "avg": col("overall_sentiment"),
        **{name: aspect_score(name) for name in aspects},
    }


def hourly_sentiment(
    sentiments: DataFrame,
    aspects: Sequence[str] = ("price",),
    time_col: str = "scored_at",
) -> DataFrame:
    """Compute the row count (including failures) and mean overall and aspect scores per asset and hour.

    Each mean ``X_sentiment`` has a matching ``X_count`` of non-null scores. ``failed_count``
    is the number of rows that the next purge will delete.
    """
    scores = _scores(aspects)
    return sentiments.groupBy("asset", hour_start(time_col).alias("hour_start")).agg(
        F.count("*").alias("article_count"),
        count_if(is_failed_scoring()).alias("failed_count"),
        *(avg(score).alias(f"{name}_sentiment") for name, score in scores.items()),
        *(F.count(score).alias(f"{name}_count") for name, score in scores.items()),
    )


def to_hourly_deltas(
    changes: DataFrame, is_retraction: Column, aspects: Sequence[str] = ("price",)
) -> DataFrame:
    """Convert each score to a partial hourly aggregate for ``sentiment_merge_aggs``. Retractions have weight -1."""
    scores = _scores(aspects)
    weight = when(is_retraction, -1).otherwise(1)
    return changes.select(
        "asset",
        hour_start("scored_at").alias("hour_start"),
        weight.alias("article_count"),
        *(score.alias(f"{name}_sentiment") for name, score in scores.items()),
        *(
            (weight * score.isNotNull().cast("int")).alias(f"{name}_count")
            for name, score in scores.items()
        ),
        *((weight * score).alias(f"{name}_sum") for name, score in scores.items()),
    )


def sentiment_merge_aggs(aspects: Sequence[str] = ("price",)) -> list[Column]:
    """Return aggregate expressions that merge an hour's partial counts and sums into a single row.

    A retraction may arrive before its score, so a count can pass through zero, where a mean alone would lose
    information. The sum is derived from the mean only for rows that have no sum.
    """
    aggregates = [F.sum("article_count").alias("article_count")]
    for name in ("avg", *aspects):
        total = expr(f"sum(coalesce({name}_sum, {name}_sentiment * {name}_count))")
        count = F.sum(f"{name}_count")
        mean = when(count > 0, total / count)
        aggregates += [
            mean.alias(f"{name}_sentiment"),
            count.alias(f"{name}_count"),
            total.alias(f"{name}_sum"),
        ]
    return aggregates


def is_fully_retracted(aspects: Sequence[str] = ("price",)) -> Column:
    """Return whether retractions have zeroed all counts and sums in a row merged by ``sentiment_merge_aggs``."""
    zero_checks = (
        f"{name}_count = 0 and abs(zeroifnull({name}_sum)) < 1e-{DECIMALS}"
        for name in ("avg", *aspects)
    )
    return expr(" and ".join(["article_count = 0", *zero_checks]))


def hourly_metrics(
    sentiments: DataFrame, valid_ticks: DataFrame, include_unscored_hours: bool = False
) -> DataFrame:
    """Join each hour's sentiment to its closing ``price``.

    Hours with ticks but no scores are kept only if ``include_unscored_hours`` is set, with a null ``article_count``.
    """
    join_type = "full" if include_unscored_hours else "left"
    hourly = hourly_sentiment(sentiments).join(
        compute_hourly_closes(valid_ticks), HOUR_KEY, join_type
    )
    return hourly.select(*METRIC_COLUMNS, "failed_count")


def join_sentiment_to_ticks(sentiments: DataFrame, valid_ticks: DataFrame) -> DataFrame:
    """Left join hourly sentiment to every tick in that hour. Hours without ticks appear once, with null tick columns.

    This uses an inner join plus an anti join, because Spark can't split a skewed hour on an outer join's nullable side.
    """
    hourly = materialize_for_size_stats(
        hourly_sentiment(sentiments).select(SENTIMENT_COLUMNS), "hours"
    )
    ticks = materialize_for_size_stats(valid_ticks, "ticks").withColumn(
        "hour_start", hour_start("tick_time")
    )
    matched = lookup_join(ticks, hourly, HOUR_KEY, "inner")
    unmatched = hourly.join(ticks.select(HOUR_KEY).distinct(), HOUR_KEY, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *SENTIMENT_COLUMNS, "price", "tick_time"
    )


def get_affected_hours(sentiments: DataFrame, valid_ticks: DataFrame) -> DataFrame:
    """Return the asset and hour of each given score and tick."""
    scored_hours = sentiments.select(
        "asset", hour_start("scored_at").alias("hour_start")
    )
    return scored_hours.union(valid_ticks.select("asset", hour_start("tick_time")))


def recompute_stale_hours(
    stale: DataFrame, stored: DataFrame, sentiments: DataFrame, valid_ticks: DataFrame
) -> DataFrame:
    """Recompute the distinct ``stale`` hours. A ``stored`` hour with no remaining scores gets null metrics.

    The other DataFrames only need to cover the dates of those hours.
    """

    def prefilter_to_stale(df: DataFrame, time_col: str) -> DataFrame:
        return prefilter_if_broadcastable(
            df.withColumn("hour_start", hour_start(time_col)), stale, HOUR_KEY
        )

    updated = hourly_metrics(
        prefilter_to_stale(sentiments, "scored_at"),
        prefilter_to_stale(valid_ticks, "tick_time"),
    )
    return (
        stale.join(updated, HOUR_KEY, "left")
        .join(stored.selectExpr(*HOUR_KEY, "true as was_stored"), HOUR_KEY, "left")
        .filter("was_stored or article_count is not null")
        .select(updated.columns)
    )


def aggregate_sentiment_by_publication(
    sentiments: DataFrame, listings: DataFrame, posts: DataFrame
) -> DataFrame:
    """Aggregate sentiment by the hour in which each article first appeared.

    Uses the earliest news publication time, falling back to the earliest post time and then the scoring time.
    """
    news_times = listings.select(
        col("url").alias("article_url"),
        parse_plain_time("published_at").alias("listed_at"),
    )
    post_times = posts.select(
        post_link().alias("article_url"), col("created_at").alias("posted_at")
    )
    first_seen = (
        news_times.unionByName(post_times, allowMissingColumns=True)
        .groupBy("article_url")
        .agg(coalesce(F.min("listed_at"), F.min("posted_at")).alias("appeared_at"))
    )
    scores = sentiments.filter(has_score()).select(
        "article_url", "asset", "scored_at", "overall_sentiment"
    )
    return (
        lookup_join(scores, first_seen, ["article_url"])
        .groupBy(
            "asset",
            hour_start(coalesce("appeared_at", "scored_at")).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("article_count"),
            F.count("appeared_at").alias("redated"),
            avg("overall_sentiment").alias("avg_sentiment"),
        )
    )
