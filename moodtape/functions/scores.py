"""Predicates on stored sentiment scores, and the scales and labels derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from moodtape.functions.columns import ColumnOrName, as_column
from moodtape.functions.numbers import round_for_comparison
from moodtape.settings import NEUTRAL

# The model_version that marks a failed scoring attempt.
FAILED_VERSION = "failed"

# Weight of each component in the fear and greed index.
INDEX_WEIGHTS = {
    "volatility_score": 0.25,
    "momentum_score": 0.25,
    "sentiment_score": 0.35,
    "interest": 0.15,
}
COMPONENTS = list(INDEX_WEIGHTS)

# Zone thresholds on the 0-100 scale.
EXTREME_FEAR = 25
FEAR = 40
GREED = 60
EXTREME_GREED = 75


def has_score() -> Column:
    """Check whether a sentiment row has an overall score, regardless of its model version."""
    return col("overall_sentiment").isNotNull()


def is_failed_scoring() -> Column:
    """Check whether a sentiment row records a failure, meaning its article needs rescoring."""
    return (
        col("model_version").eqNullSafe(FAILED_VERSION)
        | col("overall_sentiment").isNull()
    )


def is_relevant(aspect: str) -> Column:
    """Check whether an aspect is relevant to the article. A null flag is treated as false."""
    return col(f"sentiment_aspects.{aspect}.relevant").eqNullSafe(True)


def aspect_score(aspect: str) -> Column:
    """Return an aspect's score, or null if the aspect isn't relevant to the article."""
    return when(is_relevant(aspect), col(f"sentiment_aspects.{aspect}.sentiment"))


def sentiment_score(sentiment: ColumnOrName) -> Column:
    """Rescale a sentiment from -1..1 to the index range 0..100."""
    return (as_column(sentiment) + 1) * 50


def weighted_score(weights: Mapping[str, float] = INDEX_WEIGHTS) -> Column:
    """Return the weighted sum of the 0-100 component columns, treating null components as neutral."""
    sum_expr = " + ".join(
        f"{weight}D * coalesce({name}, {NEUTRAL}D)" for name, weight in weights.items()
    )
    return expr(f"greatest(0D, least(100D, {sum_expr}))")


def index_zone(index: ColumnOrName) -> Column:
    """Return the zone label for an index value, after rounding it to six decimals."""
    value = F.round(index, 6)
    return (
        when(value <= EXTREME_FEAR, "Extreme Fear")
        .when(value < FEAR, "Fear")
        .when(value <= GREED, "Neutral")
        .when(value < EXTREME_GREED, "Greed")
        .when(value >= EXTREME_GREED, "Extreme Greed")
    )


def reliability_tier(success_rate: ColumnOrName) -> Column:
    """Classify a success rate as ``low`` (below 50%), ``medium`` (below 75%) or ``high``."""
    rate = round_for_comparison(success_rate)
    return (
        when(rate < 0.5, "low").when(rate < 0.75, "medium").when(rate >= 0.75, "high")
    )
