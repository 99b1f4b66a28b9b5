"""The fear and greed index: volatility, momentum, sentiment and search interest on one 0-100 scale.

The input is an hourly table with an ``interest`` column. Volatility and momentum windows count rows,
not hours, so they cover more time when an asset's series has gaps.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from moodtape.functions.numbers import percent_change, ratio
from moodtape.functions.scores import (
    INDEX_WEIGHTS,
    index_zone,
    sentiment_score,
    weighted_score,
)
from moodtape.operators.series import (
    HOUR_KEY,
    hour_range_window,
    lead_by_hours,
    ordered_window,
    expanding_window,
    asset_window,
    with_hour_number,
)
from moodtape.operators.tuning import with_columns_evaluated_once

WINDOW_ROWS = 6
LOOKBACK_HOURS = 168


def with_volatility_and_momentum(
    hourly_df: DataFrame, window_rows: int = WINDOW_ROWS, newest_first: bool = False
) -> DataFrame:
    """Add rolling ``volatility`` and momentum (percent price change) over the previous ``window_rows`` rows.

    ``momentum`` uses forward-filled prices, while ``momentum_unfilled`` uses raw prices.
    ``newest_first`` reverses the sort order, so "previous" means later in time.
    """
    window = ordered_window(newest_first)
    return (
        with_hour_number(hourly_df)
        .withColumn(
            "_carried",
            last("price", ignorenulls=True).over(expanding_window(newest_first)),
        )
        .withColumns(
            {
                "volatility": stddev_samp("price").over(
                    window.rowsBetween(1 - window_rows, 0)
                ),
                "momentum": percent_change(
                    lag("_carried", window_rows).over(window), "_carried"
                ),
                "momentum_unfilled": percent_change(
                    lag("price", window_rows).over(window), "price"
                ),
            }
        )
        .drop("_carried")
    )


def _compute_index_scores(
    metrics_df: DataFrame, columns: list[str], weights: Mapping[str, float]
) -> DataFrame:
    """Normalize by ``top_volatility``, ``low_momentum`` and ``top_momentum``, then compute the weighted index."""
    momentum_range = col("top_momentum") - col("low_momentum")
    components_df = metrics_df.select(
        *columns,
        (100 - ratio("volatility", "top_volatility") * 100).alias("volatility_score"),
        (ratio(col("momentum") - col("low_momentum"), momentum_range) * 100).alias(
            "momentum_score"
        ),
        sentiment_score("avg_sentiment").alias("sentiment_score"),
    )
    return with_columns_evaluated_once(
        components_df, fear_greed=weighted_score(weights)
    )


def with_index(
    hourly_df: DataFrame,
    window_rows: int = WINDOW_ROWS,
    newest_first: bool = False,
    weights: Mapping[str, float] = INDEX_WEIGHTS,
) -> DataFrame:
    """Add the component scores and ``fear_greed``, normalized over all input rows for each asset.

    Historical values therefore change as new rows arrive. For backtests use ``with_point_in_time_index``.
    """
    bounds = {
        "top_volatility": F.max("volatility").over(asset_window()),
        "low_momentum": F.min("momentum").over(asset_window()),
        "top_momentum": F.max("momentum").over(asset_window()),
    }
    return _compute_index_scores(
        with_volatility_and_momentum(hourly_df, window_rows, newest_first).withColumns(
            bounds
        ),
        hourly_df.columns,
        weights,
    )


def _with_lookback_start(
    metrics_df: DataFrame, window_rows: int, lookback_hours: int
) -> DataFrame:
    """Add ``row_no`` and a ``start`` struct describing the first row of each row's lookback range.

    The struct holds that row's ``row_no``, the first row number at or after it with a price (``first_priced``),
    and the volatilities of the partial windows starting there (``opening``). An expanding frame finds the last
    row before the range and takes its successor, which avoids rescanning the range for every row.
    """
    window = ordered_window()
    start_struct = struct(
        "row_no",
        F.min(expr("if(price is null, null, row_no)"))
        .over(expanding_window(newest_first=True))
        .alias("first_priced"),
        "opening",
    )
    partial_volatilities = array(
        *(
            stddev_samp("price").over(window.rowsBetween(0, offset))
            for offset in range(window_rows - 1)
        )
    )
    preceding_window = hour_range_window(Window.unboundedPreceding, -lookback_hours - 1)
    return (
        metrics_df.withColumns(
            {"row_no": row_number().over(window), "opening": partial_volatilities}
        )
        .withColumn("start", start_struct)
        .withColumn("next_start", lead("start").over(window))
        .withColumn(
            "start",
            coalesce(
                last("next_start").over(preceding_window),
                first("start").over(expanding_window()),
            ),
        )
    )


def with_point_in_time_index(
    hourly_df: DataFrame,
    window_rows: int = WINDOW_ROWS,
    lookback_hours: int = LOOKBACK_HOURS,
    weights: Mapping[str, float] = INDEX_WEIGHTS,
) -> DataFrame:
    """Add the ``with_index`` columns and ``rows_used``, using only the ``lookback_hours`` up to each row.

    Volatility and momentum are computed once for the whole series rather than per lookback range. They are
    valid within a range except near its start, where volatility windows are truncated and momentum is
    undefined until ``window_rows`` rows after the range's first price.
    """
    # A lookback range fits within its last row's block and the previous block. Rows in a block share
    # one array per metric covering both blocks, and each row slices out its own range.
    block_window = Window.partitionBy("asset").orderBy("block").rangeBetween(-1, 0)
    metric_arrays = {
        name: collect_list(coalesce(name, lit(0.0))).over(block_window)
        for name in ("volatility", "momentum")
    }

    def build_slice_sql(start_row: str, metric: str) -> str:
        return f"slice({metric}_list, {start_row} - list_start + 1, greatest(0, row_no - ({start_row}) + 1))"

    volatility_sql = f"concat(slice(start.opening, 1, rows_used), {build_slice_sql(f'start.row_no + {window_rows - 1}', 'volatility')})"
    momentum_sql = build_slice_sql(f"start.first_priced + {window_rows}", "momentum")
    metrics_df = (
        _with_lookback_start(
            with_volatility_and_momentum(hourly_df, window_rows),
            window_rows,
            lookback_hours,
        )
        .selectExpr(
            "*",
            f"floor(hour_no / {lookback_hours}) as block",
            "row_no - start.row_no + 1 as rows_used",
        )
        .select(
            "*",
            F.min("row_no").over(block_window).alias("list_start"),
            *(values.alias(f"{name}_list") for name, values in metric_arrays.items()),
        )
        .withColumn(
            "volatility",
            expr(
                f"if(rows_used < {window_rows}, get(start.opening, rows_used - 1), volatility)"
            ),
        )
        .selectExpr(
            "*",
            f"array_max({volatility_sql}) as top_volatility",
            f"array_min({momentum_sql}) as low_momentum",
            f"array_max({momentum_sql}) as top_momentum",
        )
    )
    return _compute_index_scores(metrics_df, [*hourly_df.columns, "rows_used"], weights)


def find_zone_episodes(index_df: DataFrame) -> DataFrame:
    """Group each asset's consecutive rows in the same zone into episodes. Missing hours don't end an episode."""
    zone_changed = ~col("zone").eqNullSafe(lag("zone").over(ordered_window()))
    return (
        with_hour_number(index_df)
        .withColumn("zone", index_zone("fear_greed"))
        .withColumn("enters_zone", zone_changed)
        .withColumn("episode", count_if("enters_zone").over(expanding_window()))
        .groupBy("asset", "episode", "zone")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("points"),
            F.min("fear_greed").alias("lowest"),
            F.max("fear_greed").alias("highest"),
        )
        .select(
            "asset", "first_hour", "last_hour", "zone", "points", "lowest", "highest"
        )
    )


def backtest_contrarian_signals(
    hourly_df: DataFrame, holding_hours: int = 24
) -> DataFrame:
    """Backtest buying on extreme fear and selling on extreme greed, using the point-in-time index.

    ``hourly_df`` must include hours without articles, since a position may be closed in one.
    """
    exits_df = with_hour_number(hourly_df).withColumn(
        "exit_price", lead_by_hours("price", holding_hours)
    )
    zone = index_zone("fear_greed")
    return (
        with_point_in_time_index(exits_df.filter("article_count is not null"))
        .withColumn(
            "side",
            when(zone == "Extreme Fear", "buy").when(zone == "Extreme Greed", "sell"),
        )
        .filter("side is not null")
        .select(
            *HOUR_KEY,
            "fear_greed",
            "side",
            col("price").alias("entry_price"),
            "exit_price",
            percent_change("price", "exit_price").alias("return_pct"),
            expr("if(side = 'buy', exit_price > price, exit_price < price) as correct"),
        )
    )
