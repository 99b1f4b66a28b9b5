"""Streaming jobs that maintain aggregates incrementally, upserting only the rows each micro-batch changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from moodtape.functions.times import hour_start
from moodtape.operators import health, hourly, prices, scraping
from moodtape.operators.series import HOUR_KEY
from moodtape.settings import ASPECTS
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse
from moodtape.streaming.runner import fold_hours, run_stream, upsert_updates


def _read_score_change_stream(
    store: Warehouse, max_files: int | None, aspects: Sequence[str]
) -> DataFrame:
    """Stream score changes as hourly deltas, with the sign reversed for purged scores."""
    changes = store.stream(tables.SENTIMENT_CHANGES, max_files)
    return hourly.to_hourly_deltas(changes, isnotnull("after_purge"), aspects)


def _merge_hourly_sentiment(rows: DataFrame) -> DataFrame:
    hourly_df = rows.groupBy(HOUR_KEY).agg(*hourly.sentiment_merge_aggs(ASPECTS))
    return hourly_df.withColumn(tables.DELETED, hourly.is_fully_retracted(ASPECTS))


def _merge_hourly_metrics(rows: DataFrame) -> DataFrame:
    hourly_df = (
        prices.with_tick_order(rows)
        .groupBy(HOUR_KEY)
        .agg(*hourly.sentiment_merge_aggs(), *prices.closing_tick_aggs())
    )
    return hourly_df.withColumn(
        tables.DELETED, hourly.is_fully_retracted() & isnull("price")
    )


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update hourly sentiment, overall and per aspect.

    Late scores update the hour they belong to, purged scores are retracted, and hours left empty are deleted.
    """
    store = Warehouse(spark, data_dir, work_dir)
    table = tables.LIVE_HOURLY_SENTIMENT
    merge_batch = partial(fold_hours, store, table, _merge_hourly_sentiment)
    run_stream(
        store,
        "hourly-sentiment",
        _read_score_change_stream(store, max_files, ASPECTS),
        merge_batch,
        [table],
        every,
    )
    mean_columns = (f"{name}_sentiment" for name in ("avg", *ASPECTS))
    return (
        store.read(table)
        .filter("article_count > 0")
        .select(*table.key, "article_count", *mean_columns)
    )


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update hourly sentiment and price from scores and ticks that arrive independently.

    The streams are unioned rather than joined, so neither blocks the other. Hours with only ticks are stored
    to supply a price for later scores, but aren't returned. Purged scores are retracted.
    """
    store = Warehouse(spark, data_dir, work_dir)
    table = tables.LIVE_HOURLY_METRICS
    scores = _read_score_change_stream(store, max_files, ["price"])
    ticks = prices.parse_valid_ticks(store.stream(tables.PRICE_TICKS, max_files))
    events = scores.unionByName(
        ticks.withColumn("hour_start", hour_start("tick_time")),
        allowMissingColumns=True,
    )
    run_stream(
        store,
        "hourly-metrics",
        events,
        partial(fold_hours, store, table, _merge_hourly_metrics),
        [table],
        every,
    )
    return store.read(table).filter("article_count > 0").select(hourly.METRIC_COLUMNS)


def stream_current_strategies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the latest fetch strategy per domain. Older records arriving late are counted but don't replace it."""
    store = Warehouse(spark, data_dir, work_dir)
    table = tables.CURRENT_STRATEGIES
    strategies = scraping.current_strategies(
        store.stream(tables.DOMAIN_STRATEGIES, max_files)
    )
    run_stream(
        store,
        "strategies",
        strategies,
        partial(upsert_updates, store, table),
        [table],
        every,
        "update",
    )
    return store.read(table)


def stream_processing_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update daily scoring totals, processing time and most frequent error as batch metrics arrive."""
    store = Warehouse(spark, data_dir, work_dir)

    def upsert_daily_health(daily_totals: DataFrame, label: str) -> None:
        updated_totals = upsert_updates(
            store, tables.DAILY_TALLIES, daily_totals, label
        )
        affected_date_totals = store.read(tables.DAILY_TALLIES).join(
            updated_totals, "run_date", "left_semi"
        )
        upsert_updates(
            store, tables.DAILY_HEALTH, health.daily_health(affected_date_totals), label
        )

    daily_totals = health.daily_tallies(
        store.stream(tables.PROCESSING_METRICS, max_files)
    )
    run_stream(
        store,
        "health",
        daily_totals,
        upsert_daily_health,
        [tables.DAILY_TALLIES, tables.DAILY_HEALTH],
        every,
        "update",
    )
    return store.read(tables.DAILY_HEALTH)
