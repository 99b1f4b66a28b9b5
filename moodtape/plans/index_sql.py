"""DuckDB SQL reference queries for the ``index`` jobs."""

from moodtape.plans.common_sql import CLOSES, WEEK_START
from moodtape.plans.market_sql import HOURLY_METRICS_REBUILD


def _volatility_momentum_sql(
    hourly_sql: str, partition_by: str = "asset", order: str = "ASC"
) -> str:
    window_clause = (
        f"WINDOW walk AS (PARTITION BY {partition_by} ORDER BY hour_start {order})"
    )
    return f"""
    SELECT *, 100 * (carried / lag(carried, 6) OVER walk - 1) AS momentum,
           100 * (price / lag(price, 6) OVER walk - 1) AS momentum_unfilled,
           list_stddev_samp(list(price) OVER (walk ROWS 5 PRECEDING)) AS volatility
    FROM (SELECT *, last_value(price IGNORE NULLS) OVER walk AS carried FROM ({hourly_sql}) {window_clause}) {window_clause}
    """


def _index_sql(hourly_sql: str, partition_by: str = "asset", order: str = "ASC") -> str:
    return f"""
    WITH scaled AS (
        SELECT *, max(volatility) OVER whole AS top, min(momentum) OVER whole AS low,
               max(momentum) OVER whole - low AS spread
        FROM ({_volatility_momentum_sql(hourly_sql, partition_by, order)}) WINDOW whole AS (PARTITION BY {partition_by})
    )
    SELECT h.*, interest,
           if(top > 1e-9, 100 - 100 * volatility / top, NULL) AS volatility_score,
           if(spread > 1e-9, 100 * (momentum - low) / spread, NULL) AS momentum_score,
           50 * (avg_sentiment + 1) AS sentiment_score,
           least(100, greatest(0, 0.25 * coalesce(volatility_score, 50) + 0.25 * coalesce(momentum_score, 50)
                                  + 0.35 * coalesce(sentiment_score, 50) + 0.15 * coalesce(interest, 50))) AS fear_greed
    FROM scaled h
    ASOF LEFT JOIN search_interest i ON i.asset = h.asset AND hour_start {">=" if order == "ASC" else "<="} observed_at
    """


_LAST_WEEK_HOURS = (
    f"SELECT * FROM ({HOURLY_METRICS_REBUILD}) WHERE hour_start >= {WEEK_START}"
)
_INDEX_COLUMNS = "asset, hour_start, volatility_score, momentum_score, sentiment_score, interest, fear_greed"

FEAR_GREED_INDEX = f"SELECT {_INDEX_COLUMNS} FROM ({_index_sql(_LAST_WEEK_HOURS)})"

FEAR_GREED_INDEX_NEWEST_FIRST = (
    f"SELECT {_INDEX_COLUMNS} FROM ({_index_sql(_LAST_WEEK_HOURS, order='DESC')})"
)

FEAR_GREED_ZONE_EPISODES = f"""
WITH zones AS (
    SELECT *, round(fear_greed, 6) AS level,
           CASE WHEN level <= 25 THEN 'Extreme Fear' WHEN level < 40 THEN 'Fear' WHEN level <= 60 THEN 'Neutral'
                WHEN level < 75 THEN 'Greed' ELSE 'Extreme Greed' END AS zone
    FROM ({FEAR_GREED_INDEX})
), stays AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY hour_start)
              - row_number() OVER (PARTITION BY asset, zone ORDER BY hour_start) AS stay
    FROM zones
)
SELECT asset, min(hour_start) AS first_hour, max(hour_start) AS last_hour, zone, count(*) AS points,
       min(fear_greed) AS lowest, max(fear_greed) AS highest
FROM stays GROUP BY asset, zone, stay
"""

# Self-join each hour to its trailing week so that the index is computed independently for each window.
_TRAILING_WEEKS = f"""
WITH hours AS ({HOURLY_METRICS_REBUILD})
SELECT h.*, e.hour_start AS week_end
FROM hours e
JOIN hours h ON h.asset = e.asset AND h.hour_start BETWEEN e.hour_start - INTERVAL 168 HOURS AND e.hour_start
"""

FEAR_GREED_POINT_IN_TIME = f"""
SELECT asset, week_end AS hour_start, count(*)::INT AS rows_used, arg_max(fear_greed, w.hour_start) AS fear_greed
FROM ({_index_sql(_TRAILING_WEEKS, "asset, week_end")}) w GROUP BY asset, week_end
"""

CONTRARIAN_SIGNAL_RETURNS = f"""
WITH hourly AS ({CLOSES})
SELECT s.asset, s.hour_start, fear_greed, if(fear_greed < 50, 'buy', 'sell') AS side,
       bought.price AS entry_price, sold.price AS exit_price, 100 * (exit_price / entry_price - 1) AS return_pct,
       if(side = 'buy', return_pct > 0, return_pct < 0) AS correct
FROM ({FEAR_GREED_POINT_IN_TIME}) s
LEFT JOIN hourly bought ON bought.asset = s.asset AND bought.hour_start = s.hour_start
LEFT JOIN hourly sold ON sold.asset = s.asset AND sold.hour_start = s.hour_start + INTERVAL 24 HOURS
WHERE round(fear_greed, 6) <= 25 OR round(fear_greed, 6) >= 75
"""

PRICE_VOLATILITY_MOMENTUM = f"""
SELECT asset, hour_start, price, volatility, momentum, momentum_unfilled FROM ({_volatility_momentum_sql(HOURLY_METRICS_REBUILD)})
"""
