"""Jobs that compute and analyze the fear and greed index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.functions.scores import COMPONENTS
from moodtape.operators import fear_greed
from moodtape.operators.interest import with_interest
from moodtape.operators.series import HOUR_KEY
from moodtape.plans.market import get_current_hourly_metrics, get_week_start
from moodtape.settings import AS_OF
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse

INDEX_COLUMNS = [*HOUR_KEY, *COMPONENTS, "fear_greed"]


def load_index_inputs(
    store: Warehouse,
    from_hour: datetime | None = None,
    with_quiet_hours: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Load the hourly metrics and add search interest with an as-of join."""
    metrics = get_current_hourly_metrics(store, from_hour, with_quiet_hours)
    return with_interest(
        metrics, store.read(tables.SEARCH_INTEREST), look_ahead, from_hour
    )


def compute_weekly_index(
    store: Warehouse, as_of: datetime, newest_first: bool = False
) -> DataFrame:
    """Return the last seven days of hourly metrics with the index and its components."""
    inputs = load_index_inputs(store, get_week_start(as_of), look_ahead=newest_first)
    return fear_greed.with_index(inputs, newest_first=newest_first)


def fear_greed_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each asset's hourly 0-100 fear and greed index and its four components over the last seven days."""
    return compute_weekly_index(Warehouse(spark, data_dir, work_dir), as_of).select(
        INDEX_COLUMNS
    )


def fear_greed_index_newest_first(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the index on rows ordered newest first, to reconcile with charts that were built that way.

    Every window then has look-ahead bias, and a rising price is scored as fear.
    """
    return compute_weekly_index(
        Warehouse(spark, data_dir, work_dir), as_of, newest_first=True
    ).select(INDEX_COLUMNS)


def fear_greed_zone_episodes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Find runs of consecutive index values in the same fear and greed zone over the last seven days."""
    return fear_greed.find_zone_episodes(
        compute_weekly_index(Warehouse(spark, data_dir, work_dir), as_of)
    )


def fear_greed_point_in_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the point-in-time index for each hour of the full history, without look-ahead bias."""
    index = fear_greed.with_point_in_time_index(
        load_index_inputs(Warehouse(spark, data_dir, work_dir))
    )
    return index.select(*HOUR_KEY, "rows_used", "fear_greed")


def contrarian_signal_returns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    holding_hours: int = 24
) -> DataFrame:
    """Backtest buying in extreme fear and selling in extreme greed, with forward returns over ``holding_hours``."""
    inputs = load_index_inputs(
        Warehouse(spark, data_dir, work_dir), with_quiet_hours=True
    )
    return fear_greed.backtest_contrarian_signals(inputs, holding_hours)


def price_volatility_momentum(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    span: int = fear_greed.WINDOW_ROWS
) -> DataFrame:
    """Compute unscaled price volatility and momentum over each asset's full hourly history."""
    indicators = fear_greed.with_volatility_and_momentum(
        get_current_hourly_metrics(Warehouse(spark, data_dir, work_dir)), span
    )
    return indicators.select(
        *HOUR_KEY, "price", "volatility", "momentum", "momentum_unfilled"
    )
