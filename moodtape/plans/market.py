"""Jobs that build the hourly sentiment and price metrics and analyze the relationship between the two."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from moodtape.functions.times import ceil_hour, in_utc
from moodtape.operators import comovement, hourly
from moodtape.operators.interest import with_interest
from moodtape.operators.prices import parse_valid_ticks
from moodtape.operators.series import HOUR_KEY
from moodtape.plans.score import get_retracted_scores
from moodtape.session import materialized
from moodtape.settings import AS_OF
from moodtape.sources import tables
from moodtape.sources.days import DateRanges
from moodtape.sources.warehouse import PURGE, REPLACE, Positions, Warehouse

HOURLY_SOURCES = (tables.ARTICLE_SENTIMENTS, tables.PRICE_TICKS)


def get_week_start(as_of: datetime) -> datetime:
    """Return the first full hour of the seven days ending at ``as_of``."""
    return ceil_hour(in_utc(as_of) - timedelta(days=7))


def _compute_hourly_metrics(
    store: Warehouse, from_hour: datetime | None = None, with_quiet_hours: bool = False
) -> DataFrame:
    sentiments, ticks = (
        store.read(table, from_hour and DateRanges.since(from_hour))
        for table in HOURLY_SOURCES
    )
    if from_hour is not None:
        sentiments = sentiments.filter(col("scored_at") >= from_hour)
    return hourly.hourly_metrics(
        sentiments, parse_valid_ticks(ticks, from_hour), with_quiet_hours
    )


def _read_stored_hourly_metrics(
    store: Warehouse, from_hour: datetime | None
) -> DataFrame:
    stored = store.read(
        tables.HOURLY_METRICS, from_hour and DateRanges.since(from_hour)
    )
    return (
        stored if from_hour is None else stored.filter(col("hour_start") >= from_hour)
    )


def get_current_hourly_metrics(
    store: Warehouse, from_hour: datetime | None = None, with_quiet_hours: bool = False
) -> DataFrame:
    """Return hourly metrics for the current scores and ticks, without reading data before ``from_hour``.

    Reuses the stored table if its sources are unchanged since the last refresh. That table omits hours without
    scores, so ``with_quiet_hours`` always recomputes the metrics.
    """
    if with_quiet_hours or not store.is_current(tables.HOURLY_METRICS, *HOURLY_SOURCES):
        return _compute_hourly_metrics(store, from_hour, with_quiet_hours)
    return _read_stored_hourly_metrics(store, from_hour)


def _rebuild_hourly_metrics(store: Warehouse) -> DataFrame:
    positions = store.positions(*HOURLY_SOURCES)
    return store.replace(
        tables.HOURLY_METRICS, _compute_hourly_metrics(store), note=positions
    )


def _find_stale_hours(store: Warehouse, checkpoint: Positions) -> DataFrame:
    """Find hours with new scores, new ticks or deleted scores since ``checkpoint``, by arrival and not event time."""
    (scores, score_write_types), (ticks, tick_write_types) = (
        store.changes(table, checkpoint) for table in HOURLY_SOURCES
    )
    stored = store.read(tables.HOURLY_METRICS)
    if REPLACE in score_write_types | tick_write_types:
        scores = store.read(tables.ARTICLE_SENTIMENTS)
    elif PURGE in score_write_types:
        stored = stored.filter("failed_count > 0")
        scores = scores.unionByName(get_retracted_scores(store, checkpoint))
    else:
        stored = stored.limit(0)
    return (
        hourly.get_affected_hours(scores, parse_valid_ticks(ticks))
        .union(stored.select(HOUR_KEY))
        .distinct()
    )


def refresh_hourly_metrics(store: Warehouse) -> DataFrame:
    """Incrementally refresh ``hourly_metrics`` in one write, reading only the dates that have changed.

    The resulting table matches a full rebuild. Returns the hours that were written; deleted hours have null metrics.
    """
    if not (checkpoint := store.noted(tables.HOURLY_METRICS)):
        return _rebuild_hourly_metrics(store)
    if store.is_current(tables.HOURLY_METRICS, *HOURLY_SOURCES):
        return store.read(tables.HOURLY_METRICS).limit(0)
    positions = store.positions(*HOURLY_SOURCES)
    with materialized(
        _find_stale_hours(store, checkpoint), "stale-hours"
    ) as stale_hours:
        date_ranges = DateRanges.of(stale_hours, "hour_start")
        stored, sentiments, ticks = (
            store.read(table, date_ranges)
            for table in (tables.HOURLY_METRICS, *HOURLY_SOURCES)
        )
        changes = hourly.recompute_stale_hours(
            stale_hours, stored, sentiments, parse_valid_ticks(ticks)
        )
        changes = changes.withColumn(tables.DELETED, isnull("article_count"))
        return store.upsert(tables.HOURLY_METRICS, changes, note=positions)


def hourly_metrics_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite ``hourly_metrics`` with each asset's hourly sentiment and closing price, and return it."""
    return _rebuild_hourly_metrics(Warehouse(spark, data_dir, work_dir)).select(
        hourly.METRIC_COLUMNS
    )


def hourly_metrics_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the hours that have changed since the last refresh into ``hourly_metrics``.

    Late-arriving scores and ticks are included regardless of event time, and purged failures are removed, so the
    table always matches a full rebuild. Returns every hour present before or after the upsert, with its ``action``.
    """
    store = Warehouse(spark, data_dir, work_dir)
    before = store.read(tables.HOURLY_METRICS).select(hourly.METRIC_COLUMNS)
    written = refresh_hourly_metrics(store)
    store.compact(tables.HOURLY_METRICS)

    action = "case when article_count is null then 'deleted' when was_stored then 'updated' else 'inserted' end"
    changed = written.join(
        before.selectExpr(*HOUR_KEY, "true as was_stored"), HOUR_KEY, "left"
    )
    unchanged = before.join(written, HOUR_KEY, "left_anti").withColumn(
        "action", lit("unchanged")
    )
    return unchanged.union(changed.selectExpr(*before.columns, action))


def recent_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the last seven days of ``hourly_metrics``, newest first, computing them if the table doesn't exist."""
    store = Warehouse(spark, data_dir, work_dir)
    start = get_week_start(as_of)
    recent = (
        _read_stored_hourly_metrics(store, start)
        if store.exists(tables.HOURLY_METRICS)
        else _compute_hourly_metrics(store, start)
    )
    return recent.select(hourly.METRIC_COLUMNS).orderBy(desc("hour_start"), "asset")


def hourly_metrics_all_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join hourly sentiment to every tick in the hour, not just the closing tick."""
    store = Warehouse(spark, data_dir, work_dir)
    return hourly.join_sentiment_to_ticks(
        store.read(tables.ARTICLE_SENTIMENTS),
        parse_valid_ticks(store.read(tables.PRICE_TICKS)),
    )


def publish_time_hourly_sentiment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate sentiment by publication hour, for backfills in which articles were scored much later."""
    store = Warehouse(spark, data_dir, work_dir)
    return hourly.aggregate_sentiment_by_publication(
        store.read(tables.ARTICLE_SENTIMENTS),
        store.read(tables.NEWS_ARTICLES),
        store.read(tables.SOCIAL_POSTS),
    )


def search_interest_asof(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """As-of join each hour that has sentiment to the nearest search interest before and after it."""
    store = Warehouse(spark, data_dir, work_dir)
    interest = store.read(tables.SEARCH_INTEREST)
    hours = hourly.hourly_sentiment(store.read(tables.ARTICLE_SENTIMENTS)).select(
        HOUR_KEY
    )
    for direction, look_ahead in (("before", False), ("after", True)):
        renames = {
            "observed_at": f"{direction}_at",
            "interest": f"interest_{direction}",
        }
        hours = with_interest(hours, interest, look_ahead).withColumnsRenamed(renames)
    return hours


def price_sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each asset's least-squares line of price on sentiment over the last seven days, with fitted prices."""
    pairs = comovement.filter_complete_pairs(
        get_current_hourly_metrics(
            Warehouse(spark, data_dir, work_dir), get_week_start(as_of)
        )
    )
    return comovement.with_trend_line(pairs.select(*HOUR_KEY, "avg_sentiment", "price"))


def price_sentiment_correlation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Correlate each asset's price with overall sentiment, price sentiment and search interest."""
    store = Warehouse(spark, data_dir, work_dir)
    return comovement.compute_price_correlations(
        get_current_hourly_metrics(store), store.read(tables.SEARCH_INTEREST)
    )


def sentiment_lead_lag(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    max_lag: int = 24,
) -> DataFrame:
    """Compute the cross-correlation of sentiment and hourly returns at each lead and lag up to ``max_lag``."""
    return comovement.compute_lead_lag_correlations(
        get_current_hourly_metrics(
            Warehouse(spark, data_dir, work_dir), with_quiet_hours=True
        ),
        max_lag,
    )


def price_sentiment_divergence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, hours: int = 6
) -> DataFrame:
    """Find hours in which price and sentiment have moved in opposite directions."""
    return comovement.find_divergences(
        get_current_hourly_metrics(Warehouse(spark, data_dir, work_dir)), hours
    )
