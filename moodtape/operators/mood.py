"""Per-asset sentiment metrics computed from stored scores, without price data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from moodtape.functions.numbers import round_for_comparison
from moodtape.functions.scores import (
    EXTREME_FEAR,
    EXTREME_GREED,
    aspect_score,
    has_score,
    is_relevant,
    sentiment_score,
)
from moodtape.functions.times import hour_start, utc_date
from moodtape.operators.series import (
    HOUR_KEY,
    hour_range_window,
    lead_by_hours,
    with_hour_number,
)
from moodtape.settings import ASPECTS

# 2^512 is well within the range of a double, and a weight of 2^-512 is negligible at double precision.
_HALF_LIVES_PER_ERA = 512


def _aggregate_hourly_scores(sentiments: DataFrame) -> DataFrame:
    by_hour = sentiments.filter(has_score()).groupBy(
        "asset", hour_start("scored_at").alias("hour_start")
    )
    return with_hour_number(
        by_hour.agg(
            F.count("*").alias("articles"), F.sum("overall_sentiment").alias("total")
        )
    )


def smooth_sentiment(sentiments: DataFrame, half_life_hours: int = 6) -> DataFrame:
    """Compute rolling mean scores over 6 and 24 clock hours, and an exponentially weighted mean over all history.

    Decaying older weights is equivalent to growing newer ones, so the weighted mean can use running sums.
    To avoid overflow on long histories, weights reset at the start of each fixed-length period (``era``),
    and the previous era's sum is carried over at its decayed weight.
    """
    era_hours = half_life_hours * _HALF_LIVES_PER_ERA
    weight = F.pow(2.0, pmod("hour_no", era_hours) / half_life_hours)
    current_era_window = Window.partitionBy("asset", "era").orderBy("hour_no")
    previous_era_window = (
        Window.partitionBy("asset").orderBy("era").rangeBetween(-1, -1)
    )

    def weighted_sum(name: str) -> Column:
        carryover = coalesce(
            F.sum(col(name) * weight).over(previous_era_window), lit(0.0)
        )
        return (
            F.sum(col(name) * weight).over(current_era_window)
            + carryover * 0.5**_HALF_LIVES_PER_ERA
        )

    def rolling_sum(name: str, hours: int) -> Column:
        return F.sum(name).over(hour_range_window(1 - hours, 0))

    return (
        _aggregate_hourly_scores(sentiments)
        .withColumn("era", floor(col("hour_no") / era_hours))
        .select(
            *HOUR_KEY,
            (rolling_sum("total", 6) / rolling_sum("articles", 6)).alias("mean_6h"),
            (rolling_sum("total", 24) / rolling_sum("articles", 24)).alias("mean_24h"),
            rolling_sum("articles", 24).alias("articles_24h"),
            (weighted_sum("total") / weighted_sum("articles")).alias("decayed_mean"),
        )
    )


def find_extreme_hours(sentiments: DataFrame, min_articles: int = 3) -> DataFrame:
    """Return hours of extreme fear or greed. ``is_new`` is true unless the previous hour was in the same band."""
    score = round_for_comparison("sentiment_score")
    return (
        _aggregate_hourly_scores(sentiments)
        .filter(col("articles") >= min_articles)
        .withColumn("sentiment_score", sentiment_score(col("total") / col("articles")))
        .withColumn(
            "side",
            when(score <= EXTREME_FEAR, "fear").when(score >= EXTREME_GREED, "greed"),
        )
        .filter("side is not null")
        .withColumn("is_new", ~col("side").eqNullSafe(lead_by_hours("side", -1)))
        .select(*HOUR_KEY, "articles", "sentiment_score", "side", "is_new")
    )


def _aggregate_by_asset_day(sentiments: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        sentiments.filter(has_score())
        .groupBy("asset", utc_date("scored_at").alias("score_date"))
        .agg(*aggregates)
    )


def compute_aspect_breakdown(sentiments: DataFrame) -> DataFrame:
    """Compute the count, share and mean aspect score of relevant articles per asset, day and aspect."""
    aspect_stats = (
        struct(
            lit(aspect).alias("aspect"),
            F.count("*").alias("articles"),
            count_if(is_relevant(aspect)).alias("relevant_articles"),
            (count_if(is_relevant(aspect)) / F.count("*")).alias("relevant_share"),
            avg(aspect_score(aspect)).alias("avg_sentiment"),
        )
        for aspect in ASPECTS
    )
    daily_stats = _aggregate_by_asset_day(
        sentiments, array(*aspect_stats).alias("aspects")
    )
    return daily_stats.select("asset", "score_date", inline("aspects"))


def compute_consensus(sentiments: DataFrame) -> DataFrame:
    """Compute article counts by polarity, agreement, dispersion and confidence-weighted mean per asset and day."""
    score = col("overall_sentiment")
    counts = {
        "bullish": count_if(score > 0),
        "bearish": count_if(score < 0),
        "neutral": count_if(score == 0),
    }
    weight = when(col("confidence_score") > 0, col("confidence_score"))
    return _aggregate_by_asset_day(
        sentiments,
        *(count.alias(name) for name, count in counts.items()),
        (greatest(*counts.values()) / F.count("*")).alias("agreement"),
        stddev_samp(score).alias("dispersion"),
        try_divide(F.sum(score * weight), F.sum(weight)).alias("weighted_sentiment"),
    )
