"""Data quality metrics for stored scores: rule violations, source bias, model drift and scoring latency."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    unix_micros,
    when,
)

from moodtape.functions.scores import FAILED_VERSION, has_score
from moodtape.functions.times import utc_date
from moodtape.functions.urls import url_domain
from moodtape.operators.news import get_first_publication_times
from moodtape.operators.skew import HotKeySalter, lookup_join
from moodtape.operators.tuning import get_shuffle_partitions
from moodtape.session import materialize
from moodtape.settings import ASPECTS

# With this many counters, the frequent-items sketch has an error below 0.04% of the total row count.
DOMAIN_COUNTERS = 10_000

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_CHECKPOINT_INTERVAL = 3


def _is_out_of_range(name: str, low: float, high: float) -> Column:
    return ~col(name).between(low, high).eqNullSafe(True)


def _is_invalid_aspect(aspect: str) -> Column:
    is_relevant = col(f"sentiment_aspects.{aspect}.relevant")
    score_col = f"sentiment_aspects.{aspect}.sentiment"
    return (
        when(is_relevant, _is_out_of_range(score_col, -1, 1))
        .when(~is_relevant, isnotnull(score_col))
        .otherwise(True)
    )


def count_rule_violations(sentiments: DataFrame) -> DataFrame:
    """Count rows that violate each validation rule, and rows with a duplicate URL, per model version and day."""
    rules = {
        "bad_score": _is_out_of_range("overall_sentiment", -1, 1),
        "bad_confidence": _is_out_of_range("confidence_score", 0, 1),
        "bad_aspects": reduce(or_, map(_is_invalid_aspect, ASPECTS)),
    }
    # Duplicates are pre-aggregated, so each URL's window has at most one row per version and day.
    is_duplicate_url = F.sum("row_count").over(Window.partitionBy("article_url")) > 1
    return (
        sentiments.groupBy(
            "article_url", "model_version", utc_date("scored_at").alias("score_date")
        )
        .agg(
            count("*").alias("row_count"),
            *(count_if(is_invalid).alias(name) for name, is_invalid in rules.items()),
        )
        .withColumn("shared_url", when(is_duplicate_url, col("row_count")).otherwise(0))
        .groupBy("model_version", "score_date")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", *rules, "shared_url")))
    )


def compute_version_drift(sentiments: DataFrame) -> DataFrame:
    """Compute each model version's daily mean score difference from other versions on the same assets."""
    day_window = Window.partitionBy("asset", "score_date")
    peer_total, peer_count = (
        F.sum(name).over(day_window) - col(name) for name in ("total", "articles")
    )
    compared_count = F.sum(expr("if(peer_mean is null, 0, articles)"))
    return (
        sentiments.filter(has_score() & (col("model_version") != FAILED_VERSION))
        .groupBy("asset", utc_date("scored_at").alias("score_date"), "model_version")
        .agg(count("*").alias("articles"), F.sum("overall_sentiment").alias("total"))
        .withColumn("peer_mean", try_divide(peer_total, peer_count))
        .groupBy("model_version", "score_date")
        .agg(
            F.sum("articles").alias("articles"),
            (F.sum("total") / F.sum("articles")).alias("avg_sentiment"),
            compared_count.alias("compared"),
            try_divide(
                F.sum(expr("total - articles * peer_mean")), compared_count
            ).alias("mean_gap"),
        )
    )


def estimate_source_bias(sentiments: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each domain's sentiment bias, controlling for the assets and days it covers.

    Fits score = mood(asset, day) + bias(domain) by alternating means, starting from zero bias. Scores
    are pre-aggregated once per domain, asset and day, and every iteration uses only those totals.
    """
    day_key = ["asset", "score_date"]
    daily_totals = materialize(
        sentiments.filter(has_score())
        .groupBy(
            url_domain("article_url").alias("domain"),
            "asset",
            utc_date("scored_at").alias("score_date"),
        )
        .agg(count("*").alias("scores"), F.sum("overall_sentiment").alias("total")),
        "bias-cells",
    )
    domain_salter = HotKeySalter(daily_totals, ["domain"])
    day_salter = HotKeySalter(daily_totals, day_key)
    debiased_mood = expr("sum(total - scores * bias) / sum(scores) as mood")
    domain_aggs = (
        expr("sum(scores) as articles"),
        expr("sum(total) / sum(scores) as avg_sentiment"),
        expr("sum(total - scores * mood) / sum(scores) as bias"),
    )

    initial_mood = materialize(
        daily_totals.withColumn("bias", lit(0.0)).groupBy(day_key).agg(debiased_mood),
        "mood",
    )
    initial_bias = bias = materialize(
        day_salter.join(initial_mood, "inner").groupBy("domain").agg(*domain_aggs),
        "bias",
    )
    for iteration in range(1, num_iterations):
        mood = (
            domain_salter.join(bias.select("domain", "bias"), "inner", initial_bias)
            .groupBy(day_key)
            .agg(debiased_mood)
        )
        bias = (
            day_salter.join(mood, "inner", initial_mood)
            .groupBy("domain")
            .agg(*domain_aggs)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            bias = materialize(bias, "bias")
    return bias


def find_heavy_hitter_domains(sentiments: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all domains with at least ``share`` of the rows in one pass. Domains below half that are never returned.

    Each task keeps one fixed-size sketch, and the sketches are merged in a two-level aggregation.
    """
    cutoff = share * 0.75
    top_k = int(1 / cutoff) + 1
    num_counters = max(DOMAIN_COUNTERS, 20 * top_k)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) as leaders"
    return (
        sentiments.select(
            url_domain("article_url").alias("domain"),
            pmod(spark_partition_id(), get_shuffle_partitions(sentiments)).alias(
                "branch"
            ),
        )
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(domain, {num_counters}) as sketch"),
            count("*").alias("rows"),
        )
        # Unlike a global aggregation, grouping by a constant returns no rows when there are no sketches to merge.
        .groupBy(lit("root"))
        .agg(expr(top_k_sql), F.sum("rows").alias("total_rows"))
        .select(inline("leaders").alias("domain", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * cutoff)
    )


def estimate_scoring_latency(sentiments: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate per-asset quantiles of the latency in seconds from an article's publication to its first score."""
    latency_seconds = (unix_micros("scored_at") - unix_micros("published_at")) / 1e6
    levels = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    quantiles = percentile_approx("delay", list(levels.values()), QUANTILE_ACCURACY)
    scores = sentiments.filter(has_score()).select("asset", "article_url", "scored_at")
    return (
        lookup_join(
            scores, get_first_publication_times(listings), ["article_url"], "inner"
        )
        .groupBy("asset", "article_url")
        .agg(F.min(latency_seconds).alias("delay"))
        .groupBy("asset")
        .agg(
            count("*").alias("articles"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
    )
