"""Jobs that load and analyze price history."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.functions.numbers import percent_change
from moodtape.functions.scores import has_score
from moodtape.operators import prices
from moodtape.operators.interest import detect_interest_spikes
from moodtape.session import run_concurrently, materialized
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def _read_usable_ticks(store: Warehouse) -> DataFrame:
    return prices.parse_valid_ticks(store.read(tables.PRICE_TICKS))


def price_ticks_typed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load raw text ticks into ``typed_ticks``, partitioned by date, and quarantine invalid ones.

    Returns every distinct tick with its validation verdict.
    """
    store = Warehouse(spark, data_dir, work_dir)
    with materialized(
        prices.typed_ticks(store.read(tables.PRICE_TICKS)), "typed-ticks"
    ) as ticks:
        valid_ticks, quarantined_ticks = run_concurrently(
            spark,
            lambda: store.replace(tables.TYPED_TICKS, ticks.filter("verdict = 'ok'")),
            lambda: store.replace(
                tables.QUARANTINED_TICKS, ticks.filter("verdict != 'ok'")
            ),
        )
    return valid_ticks.unionByName(quarantined_ticks)


def hourly_price_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return hourly open, high, low and close (OHLC) bars for each asset."""
    return prices.build_ohlc_bars(
        _read_usable_ticks(Warehouse(spark, data_dir, work_dir))
    )


def price_feed_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each gap in the price feed with the number of scored articles it leaves without a price."""
    store = Warehouse(spark, data_dir, work_dir)
    return prices.find_feed_gaps(
        _read_usable_ticks(store), store.read(tables.ARTICLE_SENTIMENTS)
    )


def trend_strength(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, hours: int = 24
) -> DataFrame:
    """Compute the direction and strength of each asset's price trend over a rolling window of ``hours``."""
    return prices.compute_rolling_trend(
        prices.compute_hourly_closes(
            _read_usable_ticks(Warehouse(spark, data_dir, work_dir))
        ),
        hours,
    )


def historical_pattern_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, matches: int = 5
) -> DataFrame:
    """Find the historical windows most similar to each asset's latest price moves, with their forward returns."""
    closes = prices.compute_hourly_closes(
        _read_usable_ticks(Warehouse(spark, data_dir, work_dir))
    )
    return prices.find_similar_windows(closes, matches=matches)


def search_spike_followthrough(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect spikes in search interest and compute the forward returns after each."""
    store = Warehouse(spark, data_dir, work_dir)
    return detect_interest_spikes(
        store.read(tables.SEARCH_INTEREST),
        prices.compute_hourly_closes(_read_usable_ticks(store)),
    )


def article_price_reaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, hours: int = 6
) -> DataFrame:
    """Join each scored article to the price as of its scoring time and ``hours`` later, and compute the return."""
    store = Warehouse(spark, data_dir, work_dir)
    scores = store.read(tables.ARTICLE_SENTIMENTS).filter(has_score())
    articles = scores.select("article_url", "asset", "scored_at", "overall_sentiment")
    articles_with_prices = prices.with_prices_as_of(
        articles,
        _read_usable_ticks(store),
        "scored_at",
        {"price_then": 0, "price_later": hours},
    )
    return articles_with_prices.withColumn(
        "return_pct", percent_change("price_then", "price_later")
    )
