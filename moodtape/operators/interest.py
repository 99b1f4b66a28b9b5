"""Search interest: alignment with other hourly series and spike detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    product,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from moodtape.functions.numbers import percent_change, round_for_comparison
from moodtape.functions.times import (
    HOUR_MICROS,
    epoch_hour,
    from_epoch_hour,
    from_utc_clock,
    hour_start,
    to_utc_clock,
)
from moodtape.operators.series import HOUR_KEY, with_hour_number
from moodtape.operators.skew import lookup_join
from moodtape.session import materialize


def with_interest(
    hourly_df: DataFrame,
    interest: DataFrame,
    look_ahead: bool = False,
    from_hour: datetime | None = None,
) -> DataFrame:
    """As-of join: add the asset's latest reading at or before ``hour_start``, as ``observed_at`` and ``interest``.

    With ``look_ahead``, use the earliest reading at or after ``hour_start`` instead. There is no limit on
    the time difference, and a reading with a null value still matches.

    Readings between whole hours are pre-aggregated to the nearest one for each hour. Those on the hour
    are already unique per asset and hour, so they skip that shuffle. If ``hourly_df`` starts at ``from_hour``,
    all earlier readings are reduced to one per asset.
    """
    readings = interest.select(
        "asset", from_utc_clock("observed_at").alias("observed_at"), "interest"
    )
    if look_ahead:
        aligned_hour = hour_start("observed_at")
        nearest = F.min
        nearest_by = min_by
        if from_hour is not None:
            readings = readings.filter(col("observed_at") >= from_hour)
    else:
        next_whole_hour = hour_start(
            timestamp_micros(unix_micros("observed_at") + (HOUR_MICROS - 1))
        )
        aligned_hour = greatest(next_whole_hour, lit(from_hour))
        nearest = F.max
        nearest_by = max_by
    is_on_the_hour = coalesce(col("observed_at") == aligned_hour, lit(False))
    readings = readings.withColumn("hour_start", aligned_hour)
    intra_hour_readings = (
        readings.filter(~is_on_the_hour)
        .groupBy(HOUR_KEY)
        .agg(
            nearest("observed_at").alias("observed_at"),
            nearest_by("interest", "observed_at").alias("interest"),
        )
    )

    # Within an hour, sort readings from farthest to nearest, followed by the row from hourly_df.
    combined = (
        intra_hour_readings.withColumn("_turn", lit(0))
        .unionByName(readings.filter(is_on_the_hour).withColumn("_turn", lit(1)))
        .unionByName(hourly_df.withColumn("_turn", lit(2)), allowMissingColumns=True)
    )
    is_hourly_row = col("_turn") == 2
    as_of_window = (
        Window.partitionBy("asset")
        .orderBy(desc("hour_start") if look_ahead else "hour_start", "_turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reading_cols = {
        name: last(when(~is_hourly_row, struct(name)), ignorenulls=True).over(
            as_of_window
        )[name]
        for name in ("observed_at", "interest")
    }
    return (
        combined.withColumns(reading_cols)
        .filter(is_hourly_row)
        .select(*hourly_df.columns, *reading_cols)
    )


def _with_close_price(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the closing ``price`` for each row's asset and hour, or null if there is none. Null assets match each other.

    ``closes`` is already partitioned by that key, and a union of co-partitioned DataFrames preserves the
    partitioning. A null-safe join would reshuffle all the closes.
    """
    lookup_rows = df.withColumn("_asked", lit(True)).repartition(*HOUR_KEY)
    return (
        lookup_rows.unionByName(
            closes.select(*HOUR_KEY, "price"), allowMissingColumns=True
        )
        .withColumn("price", F.max("price").over(Window.partitionBy(*HOUR_KEY)))
        .filter("_asked")
        .drop("_asked")
    )


def detect_interest_spikes(
    interest: DataFrame, closes: DataFrame, factor: float = 2.0, min_readings: int = 12
) -> DataFrame:
    """Return readings of at least ``factor`` times the prior 24-hour mean, with 6- and 24-hour forward returns.

    The baseline window is partitioned by asset and day, with the previous day's readings replicated, to avoid skew
    from densely sampled assets. Spikes are far fewer than closes, so only spikes are shuffled for the price lookup.
    """
    observed_at = timestamp_micros("micros")
    observed_hour = epoch_hour(observed_at)
    observed_day = floor(observed_hour / 24)
    readings = (
        interest.filter(isnotnull("interest"))
        .select(
            "asset",
            unix_micros(from_utc_clock("observed_at")).alias("micros"),
            "interest",
        )
        .withColumn("day", explode(array(observed_day, observed_day + 1)))
    )
    day_window = Window.partitionBy("asset", "day")

    def aggregate_trailing_24h(agg_expr: Column) -> Column:
        total_at_end, total_at_start = (
            agg_expr.over(
                day_window.orderBy("micros").rangeBetween(
                    Window.unboundedPreceding, -lag * HOUR_MICROS - 1
                )
            )
            for lag in (0, 24)
        )
        return total_at_end - coalesce(total_at_start, lit(0))

    def close_at(offset_hours: int) -> Column:
        spike_window = Window.partitionBy("asset", "micros")
        return F.max("price").over(
            spike_window.orderBy("hour_no").rangeBetween(offset_hours, offset_hours)
        )

    reading_count = aggregate_trailing_24h(count("interest"))
    baseline = when(
        reading_count >= min_readings,
        aggregate_trailing_24h(F.sum("interest")) / reading_count,
    )
    is_spike = (round_for_comparison("baseline") > 0) & (
        round_for_comparison("interest")
        >= round_for_comparison(col("baseline") * factor)
    )
    spikes = readings.withColumn("baseline", baseline).filter(
        (col("day") == observed_day) & is_spike
    )

    lookup_hours = array(
        *(from_epoch_hour(observed_hour + offset_hours) for offset_hours in (0, 6, 24))
    )
    returns = {
        "return_6h": percent_change(close_at(0), close_at(6)),
        "return_24h": percent_change(close_at(0), close_at(24)),
    }
    return (
        with_hour_number(
            _with_close_price(
                spikes.withColumn("hour_start", explode(lookup_hours)), closes
            )
        )
        .withColumns(returns)
        .filter(col("hour_no") == observed_hour)
        .select(
            "asset",
            to_utc_clock(observed_at).alias("observed_at"),
            "interest",
            "baseline",
            *returns,
        )
    )


def chain_link_snapshots(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """Rescale each asset's snapshots (the ``stored`` rows, then each poll's points) to match its latest snapshot.

    A snapshot is scaled to its successor by the ratio of their sums over the timestamps where both are positive.
    Without such an overlap the ratio is 1, and ``linked`` is false for that snapshot and all older ones. Each
    timestamp takes its value from the latest snapshot that contains it.
    """
    snapshot = struct(
        isnotnull("origin").alias("is_polled"), "fetched_at", "poll_id"
    ).alias("snapshot")
    combined = (
        stored.drop("origin")
        .unionByName(polled, allowMissingColumns=True)
        .dropna(subset=["interest"])
    )
    points = combined.groupBy("asset", snapshot, "observed_at").agg(
        F.max("interest").alias("interest")
    )
    timestamp_window = Window.partitionBy("asset", "observed_at").orderBy(
        desc("snapshot")
    )
    newer_point = F.lag(struct("snapshot", "interest")).over(timestamp_window)
    points = materialize(points.withColumn("newer", newer_point), "points")

    # These windows run over one row per snapshot, so their size is bounded by the polling schedule.
    snapshot_window = Window.partitionBy("asset").orderBy(desc("snapshot"))
    both_positive = "filter (where interest > 0 and newer.interest > 0)"
    successor = F.lag("snapshot").over(snapshot_window)
    scale_factors = (
        points.groupBy("asset", "snapshot", col("newer.snapshot").alias("partner"))
        .agg(
            expr(
                f"sum(newer.interest) {both_positive} / sum(interest) {both_positive} as ratio"
            )
        )
        .groupBy("asset", "snapshot")
        .agg(
            F.min("partner").alias("partner"), min_by("ratio", "partner").alias("ratio")
        )
        .withColumn(
            "ratio",
            when(successor.isNull(), 1.0).when(
                successor == col("partner"), col("ratio")
            ),
        )
        .withColumn("factor", product("ratio").over(snapshot_window))
        .withColumn("linked", bool_and(isnotnull("ratio")).over(snapshot_window))
    )
    return lookup_join(
        points.filter("newer is null"), scale_factors, ["asset", "snapshot"]
    ).selectExpr(
        "asset",
        "observed_at",
        "interest * factor as interest",
        "snapshot.poll_id",
        "linked",
    )
