"""Spot-price ticks: parsing, hourly aggregation, price analytics and as-of joins."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName
from moodtape.functions.numbers import (
    double_bits,
    parse_price,
    percent_change,
    round_for_comparison,
)
from moodtape.functions.times import (
    HOUR_MICROS,
    epoch_hour,
    from_epoch_hour,
    hour_start,
    parse_tick_time,
    utc_date,
)
from moodtape.operators.ranking import top_n_per_group
from moodtape.operators.series import (
    hour_range_window,
    lead_by_hours,
    ordered_window,
    expanding_window,
    asset_window,
    with_hour_number,
)
from moodtape.operators.skew import SALT, HotKeySalter, lookup_join
from moodtape.operators.tuning import (
    fits_broadcast,
    materialize_for_size_stats,
    with_columns_evaluated_once,
)
from moodtape.session import materialize

# Width of the as-of join's time buckets (_slot). With delays of a few hours, most ticks stay in a single bucket.
_BUCKET_HOURS = 24

# Number of sub-buckets (_cell) for a bucket just over the skew threshold. Larger buckets are split into more.
_MIN_SUB_BUCKETS = 7200

# Minimum sub-bucket width. Each sub-bucket has at most one price per microsecond and delay.
_SUB_BUCKET_MICROS = 1_000_000


def typed_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and add each one's occurrence count, parsed values and validation status."""
    status_sql = "case when tick_time is null then 'bad_time' when price is null then 'bad_price' else 'ok' end"
    grouped = ticks.groupBy(
        "asset", col("price").alias("price_text"), col("polled_at").alias("time_text")
    )
    tick_counts = grouped.agg(count("*").alias("copies"))
    return with_columns_evaluated_once(
        tick_counts,
        tick_time=parse_tick_time("time_text"),
        price=parse_price("price_text"),
    ).select(
        "asset",
        "price_text",
        "time_text",
        "tick_time",
        utc_date("tick_time").alias("tick_date"),
        "price",
        "copies",
        expr(status_sql).alias("verdict"),
    )


def parse_valid_ticks(ticks: DataFrame, from_hour: datetime | None = None) -> DataFrame:
    """Return ``asset``, ``tick_time`` and ``price`` for ticks with a valid time and a positive plain-number price."""
    if from_hour is not None:
        # Valid timestamp strings sort chronologically, so this filter can be pushed down to the scan.
        ticks = ticks.filter(col("polled_at") >= f"{from_hour:%Y-%m-%dT%H}")
    raw = ticks.select("asset", "polled_at", col("price").alias("price_text"))
    parsed = with_columns_evaluated_once(
        raw, tick_time=parse_tick_time("polled_at"), price=parse_price("price_text")
    )
    return parsed.filter("tick_time is not null and price is not null").select(
        "asset", "tick_time", "price"
    )


def with_tick_order(valid_ticks: DataFrame) -> DataFrame:
    """Add ``tick_order``, a numeric sort key that orders ticks by time and then by price.

    Spark's hash aggregation requires fixed-width values. A struct would force a sort aggregation over all ticks.
    """
    micros = unix_micros("tick_time").cast("decimal(18)")
    price_bits = double_bits("price").cast("decimal(19)")
    return valid_ticks.withColumn(
        "tick_order", micros * lit(Decimal(2**63)) + price_bits
    )


def closing_tick_aggs() -> list[Column]:
    """Return aggregates for the latest ``tick_time`` and ``price`` by ``tick_order``. The highest price breaks ties."""
    return [
        F.max("tick_time").alias("tick_time"),
        max_by("price", "tick_order").alias("price"),
    ]


def compute_hourly_closes(valid_ticks: DataFrame) -> DataFrame:
    """Return the closing tick for each asset and hour. See ``closing_tick_aggs``."""
    return (
        with_tick_order(valid_ticks)
        .groupBy("asset", hour_start("tick_time").alias("hour_start"))
        .agg(*closing_tick_aggs())
    )


def hourly_return(price_col: str = "price") -> Column:
    """Return the percent change from the previous clock hour's close. Requires ``with_hour_number`` on the input."""
    return percent_change(lead_by_hours(price_col, -1), price_col)


def build_ohlc_bars(valid_ticks: DataFrame) -> DataFrame:
    """Build hourly OHLC bars for each asset, with the tick count and hourly return."""
    bars = (
        with_tick_order(valid_ticks)
        .groupBy("asset", hour_start("tick_time").alias("hour_start"))
        .agg(
            min_by("price", "tick_order").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "tick_order").alias("close_price"),
            count("*").alias("ticks"),
        )
    )
    return with_hour_number(bars).select(
        *bars.columns, hourly_return("close_price").alias("return_pct")
    )


def find_feed_gaps(valid_ticks: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Find runs of missing hours between an asset's ticks, and count the articles scored during each gap."""
    tick_hours = valid_ticks.select(
        "asset", epoch_hour("tick_time").alias("hour_no"), lit(True).alias("is_tick")
    )
    score_hours = sentiments.select("asset", epoch_hour("scored_at"), lit(False))
    return (
        tick_hours.union(score_hours)
        .groupBy("asset", "hour_no")
        .agg(bool_or("is_tick").alias("priced"), count("*").alias("rows"))
        .withColumn(
            "unpriced_so_far",
            F.sum(expr("if(priced, 0, rows)")).over(expanding_window()),
        )
        .filter("priced")
        .withColumn(
            "before", lag(struct("hour_no", "unpriced_so_far")).over(ordered_window())
        )
        .filter("hour_no - before.hour_no > 1")
        .select(
            "asset",
            from_epoch_hour(col("before.hour_no") + 1).alias("first_hour"),
            from_epoch_hour(col("hour_no") - 1).alias("last_hour"),
            expr("hour_no - before.hour_no - 1 as missing_hours"),
            expr("unpriced_so_far - before.unpriced_so_far as articles"),
        )
    )


def compute_rolling_trend(
    closes: DataFrame, hours: int = 24, min_closes: int = 6
) -> DataFrame:
    """Compute the slope per hour and R-squared of a rolling linear regression over the last ``hours`` of closes."""
    window = hour_range_window(1 - hours, 0)
    stats = with_hour_number(closes).select(
        "asset",
        "hour_start",
        count("*").over(window).cast("int").alias("closes"),
        covar_pop("hour_no", "price").over(window).alias("covariance"),
        var_pop("hour_no").over(window).alias("time_variance"),
        var_pop("price").over(window).alias("price_variance"),
    )
    slope = when(col("closes") >= min_closes, try_divide("covariance", "time_variance"))
    r_squared = slope * try_divide("covariance", "price_variance")
    strength = when(r_squared > 1, 1.0).otherwise(r_squared)
    return stats.select(
        "asset",
        "hour_start",
        "closes",
        slope.alias("slope"),
        strength.alias("strength"),
    )


def find_similar_windows(
    closes: DataFrame, length: int = 6, matches: int = 5, horizon: int = 6
) -> DataFrame:
    """Find each asset's past windows of ``length`` hourly returns nearest to its latest, with their forward returns.

    Candidates are all windows that end before the latest one starts. Each is compared only with the latest window.
    """
    returns = with_hour_number(closes).select(
        "asset",
        "hour_start",
        "hour_no",
        hourly_return().alias("return_pct"),
        percent_change("price", lead_by_hours("price", horizon)).alias(
            "next_return_pct"
        ),
    )
    squared_diffs = "zip_with(pattern, probe.pattern, (a, b) -> (a - b) * (a - b))"
    candidates = (
        returns.withColumn(
            "pattern", collect_list("return_pct").over(hour_range_window(1 - length, 0))
        )
        .filter(size("pattern") == length)
        .withColumn(
            "probe",
            max_by(struct("hour_no", "hour_start", "pattern"), "hour_no").over(
                asset_window()
            ),
        )
        .filter(col("hour_no") <= col("probe.hour_no") - length)
        .withColumn(
            "distance",
            expr(
                f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
            ),
        )
    )
    return top_n_per_group(
        candidates,
        ["asset"],
        [round_for_comparison("distance"), desc("hour_no")],
        matches,
    ).selectExpr(
        "asset",
        "place",
        "probe.hour_start as probe_hour",
        "hour_start as match_hour",
        "distance",
        "next_return_pct",
    )


def _get_latest_quotes(quotes: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the closing tick and the quote count (``_quotes``) per asset, delay and ``keys``."""
    return (
        with_tick_order(quotes)
        .groupBy("asset", "_delay", *keys)
        .agg(*closing_tick_aggs(), count("*").alias("_quotes"))
    )


def _bucket_quotes(
    valid_ticks: DataFrame, delays: list[int], bucket_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ticks replicated to each distinct delay-shifted bucket, and the latest quotes per bucket.

    The latest quotes (see ``_get_latest_quotes``) are also carried forward into the next bucket.
    """

    def get_bucket(delay: Column | int) -> Column:
        return floor((epoch_hour("tick_time") - delay) / bucket_hours)

    ticks = valid_ticks.select("asset", "tick_time", "price")
    ticks_by_delay = ticks.withColumn("_delay", explode(lit(delays)))
    bucket_closes = materialize_for_size_stats(
        _get_latest_quotes(ticks_by_delay, get_bucket(col("_delay")).alias("_slot")),
        "slot-ends",
    )
    quotes = ticks.withColumn(
        "_slot", explode(array_distinct(array(*map(get_bucket, delays))))
    )
    carried_forward = bucket_closes.withColumn("_slot", col("_slot") + 1).select(
        quotes.columns
    )
    return quotes.unionByName(carried_forward), bucket_closes


def _split_skewed_buckets(
    events: DataFrame,
    quotes: DataFrame,
    bucket_closes: DataFrame,
    delays: list[int],
    bucket_hours: int,
    max_quotes: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_cell`` to events and quotes: the sub-bucket index in buckets larger than ``max_quotes``, otherwise 0.

    Each sub-bucket's last quote is forward-filled, up to and including the next sub-bucket that has a quote.
    """
    bucket_key = xxhash64("asset", "_slot")
    bucket_micros = bucket_hours * HOUR_MICROS
    width = greatest(
        floor(max_quotes / col("_quotes") * bucket_micros / _MIN_SUB_BUCKETS),
        lit(_SUB_BUCKET_MICROS),
    )
    bucket_sizes = bucket_closes.groupBy(bucket_key.alias("_key")).agg(
        F.sum("_quotes").alias("_quotes")
    )
    skewed_buckets = bucket_sizes.filter(col("_quotes") > max_quotes).select(
        "_key", width.alias("_width")
    )
    skewed_buckets = materialize(skewed_buckets, "crowded-slots")
    events, quotes = (
        lookup_join(df.withColumn("_key", bucket_key), skewed_buckets, ["_key"]).drop(
            "_key"
        )
        for df in (events, quotes)
    )

    def get_sub_bucket(micros: Column) -> Column:
        return floor((micros - col("_slot") * bucket_micros) / col("_width"))

    # Salting hashes _cell, so it must have the same type on both sides.
    is_skewed = isnotnull("_width")
    default_sub_bucket = lit(0).cast("long")
    events = events.withColumn(
        "_cell",
        when(is_skewed, get_sub_bucket(col("_micros"))).otherwise(default_sub_bucket),
    )
    output_quotes = (
        quotes.filter(~is_skewed).withColumn("_cell", default_sub_bucket).drop("_width")
    )
    if not skewed_buckets.isEmpty():
        # Quotes from before the bucket go to sub-bucket -1, which is only used to carry its last quote forward.
        quote_sub_bucket = greatest(
            get_sub_bucket(unix_micros("tick_time") - col("_delay") * HOUR_MICROS),
            lit(-1),
        )
        last_sub_bucket = floor((bucket_micros - 1) / col("_width"))
        split_quotes = (
            quotes.filter(is_skewed)
            .groupBy("asset", "_slot", "_width", "tick_time")
            .agg(F.max("price").alias("price"))
            .withColumn("_delay", explode(lit(delays)))
            .withColumn("_cell", quote_sub_bucket)
            .filter(col("_cell") <= last_sub_bucket)
        )
        bucket_window = Window.partitionBy("asset", "_delay", "_slot").orderBy("_cell")
        carried_forward = (
            _get_latest_quotes(split_quotes, "_slot", "_width", "_cell")
            .withColumn(
                "_next",
                coalesce(lead("_cell").over(bucket_window), last_sub_bucket + 1),
            )
            .withColumn("_cell", explode(sequence(col("_cell") + 1, "_next")))
        )
        output_quotes = output_quotes.union(
            split_quotes.filter("_cell >= 0").select(output_quotes.columns)
        ).union(carried_forward.select(output_quotes.columns))
    return events.drop("_width"), output_quotes


def with_prices_as_of(
    events: DataFrame,
    valid_ticks: DataFrame,
    time_col: str,
    delays: Mapping[str, int],
    max_age_hours: int = 2,
    quotes_per_bucket: int = 250_000,
) -> DataFrame:
    """As-of join: add a column per entry of ``delays``, with the asset's price that many hours after ``time_col``.

    The price comes from the latest tick at or before the target time, if it is at most ``max_age_hours`` old.

    Events and ticks are merged in time order within daily buckets, which spreads a hot asset over many
    tasks. Buckets with more than ``quotes_per_bucket`` prices are split into sub-buckets, and buckets with too
    many events are salted; neither affects the result. Each delay is a window frame over the same rows, so events
    are shuffled once for all delays, and a tick is replicated only if a delay shifts it into another bucket.
    """
    delay_hours = sorted(set(delays.values()))
    bucket_hours = max(max_age_hours, _BUCKET_HOURS)
    bucket = floor(epoch_hour(time_col) / bucket_hours)
    partition_cols = ["_slot", "asset"]
    bucketed_events = events.withColumns(
        {"_micros": unix_micros(time_col), "_slot": bucket}
    ).drop(time_col)
    quotes, bucket_closes = _bucket_quotes(valid_ticks, delay_hours, bucket_hours)
    if not fits_broadcast(valid_ticks):
        bucketed_events, quotes = _split_skewed_buckets(
            bucketed_events,
            quotes,
            bucket_closes,
            delay_hours,
            bucket_hours,
            quotes_per_bucket,
        )
        partition_cols.append("_cell")
    quotes = quotes.select(
        *partition_cols,
        unix_micros("tick_time").alias("_micros"),
        col("price").alias("_price"),
    )

    is_event = isnull("_price")
    time_window = Window.partitionBy(*partition_cols, SALT).orderBy("_micros")

    def get_quote_as_of(delay: int) -> Column:
        as_of_window = time_window.rangeBetween(
            Window.unboundedPreceding, delay * HOUR_MICROS
        )
        return F.max(when(~is_event, struct("_micros", "_price"))).over(as_of_window)

    def get_price_if_fresh(quote: Column, delay: int) -> Column:
        return when(
            col("_micros") - quote["_micros"] <= (max_age_hours - delay) * HOUR_MICROS,
            quote["_price"],
        )

    salter = HotKeySalter(bucketed_events, partition_cols)
    return (
        salter.scattered()
        .unionByName(salter.replicated(quotes), allowMissingColumns=True)
        # Repartition explicitly: the window's own shuffle would duplicate each tick's time and price as its argument.
        .repartition(*partition_cols, SALT)
        .withColumns({name: get_quote_as_of(delay) for name, delay in delays.items()})
        .filter(is_event)
        .withColumns(
            {
                name: get_price_if_fresh(col(name), delay)
                for name, delay in delays.items()
            }
        )
        .withColumn(time_col, timestamp_micros("_micros"))
        .select(*events.columns, *delays)
    )
