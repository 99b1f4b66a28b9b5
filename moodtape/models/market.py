"""Models trained on the hourly table: next-hour price direction and index component weights."""

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, tanh

from moodtape.functions.numbers import percent_change
from moodtape.functions.scores import COMPONENTS, INDEX_WEIGHTS
from moodtape.models import linear
from moodtape.operators.fear_greed import with_index
from moodtape.operators.prices import hourly_return
from moodtape.operators.series import (
    HOUR_KEY,
    hour_range_window,
    lead_by_hours,
    with_hour_number,
)
from moodtape.settings import NEUTRAL

# Direction model features. Each is available by the end of the hour and is 0 when neutral or missing.
DIRECTION_FEATURES = [
    "interest",
    "last_return",
    "price_is_still",
    "price_sentiment",
    "sentiment",
    "sentiment_6h",
]


def build_direction_examples(hourly_df: DataFrame) -> DataFrame:
    """Build ``features`` and the ``went_up`` label for hours with sentiment, a close and a next-hour close.

    ``hourly_df`` must have an ``interest`` column and include hours without articles.
    """
    features = {
        "interest": col("interest") / NEUTRAL - 1,
        "last_return": tanh(hourly_return()),
        "price_is_still": (hourly_return() == 0).cast("double"),
        "price_sentiment": col("price_sentiment"),
        "sentiment": col("avg_sentiment"),
        "sentiment_6h": avg("avg_sentiment").over(hour_range_window(-5, 0)),
    }
    return (
        with_hour_number(hourly_df)
        .select(
            *HOUR_KEY,
            "avg_sentiment",
            (lead_by_hours("price", 1) > col("price")).alias("went_up"),
            array(
                *(coalesce(features[name], lit(0.0)) for name in DIRECTION_FEATURES)
            ).alias("features"),
        )
        .dropna(subset=["avg_sentiment", "went_up"])
        .drop("avg_sentiment")
    )


def train_direction(training: DataFrame) -> DataFrame:
    """Fit a logistic regression for ``went_up`` on ``build_direction_examples`` output and return its weights."""
    features_df = training.withColumn("features", array_to_vector(col("features")))
    return linear.fit(
        features_df, DIRECTION_FEATURES, ["went_up"], logistic=True, penalty=0.01
    )


def predict_direction(examples_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``features`` in ``build_direction_examples`` output with the ``probability`` of a price increase."""
    features_df = examples_df.withColumn("features", array_to_vector(col("features")))
    return (
        linear.LinearModel.load(weights)
        .predict(features_df, DIRECTION_FEATURES)
        .drop("target", "value")
    )


def fit_index_weights(hourly_df: DataFrame) -> DataFrame:
    """Regress next-hour returns on the index components and return each coefficient with its fixed index weight.

    ``hourly_df`` must have an ``interest`` column and include hours without articles.
    """
    returns_df = with_hour_number(hourly_df).withColumn(
        "next_return", percent_change("price", lead_by_hours("price", 1))
    )
    index_df = with_index(returns_df.filter("article_count is not null"))
    examples_df = index_df.filter("next_return is not null").fillna(NEUTRAL, COMPONENTS)
    count, coefficients = linear.fit_least_squares(
        examples_df, COMPONENTS, "next_return"
    )
    terms = ["intercept", *COMPONENTS]
    results = {
        "term": terms,
        "coefficient": pa.array(coefficients or [None] * len(terms), pa.float64()),
        "index_weight": [INDEX_WEIGHTS.get(term) for term in terms],
        "examples": [count] * len(terms),
    }
    return hourly_df.sparkSession.createDataFrame(pa.table(results))
