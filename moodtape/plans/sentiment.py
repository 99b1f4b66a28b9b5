"""Sentiment analytics and data quality reports on the stored scores."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import mood, quality
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def _scores(spark: SparkSession, data_dir: str, work_dir: str | None) -> DataFrame:
    return Warehouse(spark, data_dir, work_dir).read(tables.ARTICLE_SENTIMENTS)


def rolling_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    half_life_hours: int = 6
) -> DataFrame:
    """Compute each asset's 6-hour, 24-hour and exponentially weighted moving averages of sentiment."""
    return mood.smooth_sentiment(_scores(spark, data_dir, work_dir), half_life_hours)


def aspect_sentiment_breakdown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each asset's daily coverage and sentiment by aspect: price, adoption, regulation and technology."""
    return mood.compute_aspect_breakdown(_scores(spark, data_dir, work_dir))


def extreme_sentiment_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_articles: int = 3
) -> DataFrame:
    """Return the hours in which an asset's sentiment reaches extreme fear or extreme greed."""
    return mood.find_extreme_hours(_scores(spark, data_dir, work_dir), min_articles)


def market_consensus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure agreement among the scored articles for each asset and day."""
    return mood.compute_consensus(_scores(spark, data_dir, work_dir))


def source_sentiment_bias(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, sweeps: int = 10
) -> DataFrame:
    """Estimate each source's sentiment bias, controlling for the assets and days it covers."""
    return quality.estimate_source_bias(_scores(spark, data_dir, work_dir), sweeps)


def model_version_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure each model version's score drift relative to the other versions on the same assets and days."""
    return quality.compute_version_drift(_scores(spark, data_dir, work_dir))


def sentiment_table_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count null or out-of-range values, inconsistent aspects and duplicate URLs per model version and day."""
    return quality.count_rule_violations(_scores(spark, data_dir, work_dir))


def approx_heavy_domains(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter domains that dominate the scored articles (and thus the averages) in bounded memory."""
    return quality.find_heavy_hitter_domains(_scores(spark, data_dir, work_dir), share)


def approx_scoring_delay_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each asset's typical and tail latency from publication to scoring."""
    store = Warehouse(spark, data_dir, work_dir)
    return quality.estimate_scoring_latency(
        store.read(tables.ARTICLE_SENTIMENTS), store.read(tables.NEWS_ARTICLES)
    )
