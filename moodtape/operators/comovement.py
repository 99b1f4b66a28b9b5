"""Price and sentiment co-movement metrics, computed from the hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from moodtape.functions.numbers import correlation, percent_change, round_for_comparison
from moodtape.functions.times import from_utc_clock
from moodtape.operators.prices import hourly_return
from moodtape.operators.series import (
    HOUR_KEY,
    hour_range_window,
    lead_by_hours,
    asset_window,
    with_hour_number,
)

_IS_COMPLETE_PAIR = "avg_sentiment is not null and price is not null"


def filter_complete_pairs(hourly_df: DataFrame) -> DataFrame:
    """Keep the hours where both sentiment and price are non-null."""
    return hourly_df.filter(_IS_COMPLETE_PAIR)


def with_trend_line(hourly_df: DataFrame) -> DataFrame:
    """Add each asset's least-squares fit of price on sentiment, and the ``fitted_price`` for complete pairs.

    The added columns are null for assets with constant sentiment.
    """
    sentiment = when(expr(_IS_COMPLETE_PAIR), col("avg_sentiment"))
    has_variance = round_for_comparison(
        F.min(sentiment).over(asset_window())
    ) < round_for_comparison(F.max(sentiment).over(asset_window()))
    coefficients = {
        "slope": when(
            has_variance, regr_slope("price", sentiment).over(asset_window())
        ),
        "intercept": when(
            has_variance, regr_intercept("price", sentiment).over(asset_window())
        ),
    }
    return hourly_df.withColumns(coefficients).withColumn(
        "fitted_price", col("intercept") + col("slope") * sentiment
    )


def compute_price_correlations(
    hourly_df: DataFrame, interest_df: DataFrame
) -> DataFrame:
    """Correlate each asset's price with overall sentiment, price sentiment and on-the-hour search interest."""
    observations_df = interest_df.select(
        "asset", from_utc_clock("observed_at").alias("hour_start"), "interest"
    )
    agg_exprs = (
        struct(
            lit(indicator).alias("indicator"),
            regr_count("price", indicator).alias("pairs"),
            correlation(indicator, "price").alias("correlation"),
        )
        for indicator in ("avg_sentiment", "price_sentiment", "interest")
    )
    per_asset_df = (
        hourly_df.join(observations_df, HOUR_KEY, "left")
        .groupBy("asset")
        .agg(array(*agg_exprs).alias("results"))
    )
    return per_asset_df.select("asset", inline("results"))


def compute_lead_lag_correlations(hourly_df: DataFrame, max_lag: int = 24) -> DataFrame:
    """Correlate hourly sentiment with the return ``lag_hours`` later. A positive lag means sentiment leads.

    ``hourly_df`` must include hours without articles. Pairs are built and aggregated within the existing
    partitioning by asset, so they are never shuffled.
    """
    return_struct = expr(
        "if(return_pct is null, null, struct(hour_no as return_hour, return_pct))"
    )
    return (
        with_hour_number(hourly_df)
        .select(
            "asset", "hour_no", "avg_sentiment", hourly_return().alias("return_pct")
        )
        .withColumn(
            "nearby",
            collect_list(return_struct).over(hour_range_window(-max_lag, max_lag)),
        )
        .filter("avg_sentiment is not null")
        .select("asset", "hour_no", "avg_sentiment", inline("nearby"))
        .groupBy("asset", expr("int(return_hour - hour_no) as lag_hours"))
        .agg(
            count("*").alias("pairs"),
            correlation("avg_sentiment", "return_pct").alias("correlation"),
        )
    )


def find_divergences(hourly_df: DataFrame, lookback_hours: int = 6) -> DataFrame:
    """Return the hours where price and sentiment moved in opposite directions over the past ``lookback_hours``."""
    price_change = round_for_comparison("price_change_pct")
    sentiment_change = round_for_comparison("sentiment_change")
    kind = when((price_change > 0) & (sentiment_change < 0), "bearish").when(
        (price_change < 0) & (sentiment_change > 0), "bullish"
    )
    return (
        with_hour_number(filter_complete_pairs(hourly_df))
        .select(
            *HOUR_KEY,
            percent_change(lead_by_hours("price", -lookback_hours), "price").alias(
                "price_change_pct"
            ),
            (
                col("avg_sentiment") - lead_by_hours("avg_sentiment", -lookback_hours)
            ).alias("sentiment_change"),
        )
        .withColumn("kind", kind)
        .filter("kind is not null")
    )
