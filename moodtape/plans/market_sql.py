"""DuckDB SQL reference queries for the jobs in ``market``."""

from moodtape.plans.common_sql import (
    POST_LINK,
    RETURNS,
    SCORED,
    SCORES,
    USABLE_TICKS,
    WEEK_START,
    correlation,
    parse_plain_time,
    utc,
)


def _hourly_sentiment_sql(scores_sql: str) -> str:
    return f"""
    SELECT asset, hour_start, avg(overall_sentiment) AS avg_sentiment,
           avg(sentiment_aspects.price.sentiment) FILTER (sentiment_aspects.price.relevant) AS price_sentiment,
           count(*) AS article_count
    FROM ({scores_sql}) GROUP BY ALL
    """


def hourly_metrics(scores_sql: str, ticks_sql: str) -> str:
    closes_sql = f"SELECT asset, hour_start, last(price ORDER BY tick_time, price) AS price FROM ({ticks_sql}) GROUP BY ALL"
    return f"SELECT * FROM ({_hourly_sentiment_sql(scores_sql)}) LEFT JOIN ({closes_sql}) USING (asset, hour_start)"


HOURLY_METRICS_REBUILD = hourly_metrics(SCORES, USABLE_TICKS)

RECENT_HOURLY_METRICS = (
    f"SELECT * FROM ({HOURLY_METRICS_REBUILD}) WHERE hour_start >= {WEEK_START}"
)

HOURLY_METRICS_ALL_TICKS = f"""
SELECT s.*, price, tick_time FROM ({_hourly_sentiment_sql(SCORES)}) s LEFT JOIN ({USABLE_TICKS}) USING (asset, hour_start)
"""

# In a new work directory, the first run inserts every hour.
HOURLY_METRICS_UPSERT = (
    f"SELECT *, 'inserted' AS action FROM ({HOURLY_METRICS_REBUILD})"
)

PUBLISH_TIME_HOURLY_SENTIMENT = f"""
WITH
listed AS (SELECT url AS article_url, min({parse_plain_time("published_at")}) AS listed_at FROM news_articles GROUP BY 1),
posted AS (SELECT {POST_LINK} AS article_url, {utc("min(created_at)")} AS posted_at FROM social_posts GROUP BY 1)
SELECT asset, date_trunc('hour', coalesce(listed_at, posted_at, scored_at)) AS hour_start, count(*) AS article_count,
       count(coalesce(listed_at, posted_at)) AS redated, avg(overall_sentiment) AS avg_sentiment
FROM ({SCORED}) LEFT JOIN listed USING (article_url) LEFT JOIN posted USING (article_url) GROUP BY 1, 2
"""

SEARCH_INTEREST_ASOF = f"""
SELECT h.asset, hour_start, b.observed_at AS before_at, b.interest AS interest_before,
       a.observed_at AS after_at, a.interest AS interest_after
FROM (SELECT DISTINCT asset, hour_start FROM ({SCORES})) h
ASOF LEFT JOIN search_interest b ON b.asset = h.asset AND hour_start >= b.observed_at
ASOF LEFT JOIN search_interest a ON a.asset = h.asset AND hour_start <= a.observed_at
"""

_PRICE_SENTIMENT_PAIRS = f"SELECT * FROM ({HOURLY_METRICS_REBUILD}) WHERE avg_sentiment IS NOT NULL AND price IS NOT NULL"

PRICE_SENTIMENT_TREND = f"""
WITH pairs AS ({_PRICE_SENTIMENT_PAIRS} AND hour_start >= {WEEK_START}), lines AS (
    SELECT asset, regr_slope(price, avg_sentiment) AS slope, regr_intercept(price, avg_sentiment) AS intercept
    FROM pairs GROUP BY asset HAVING count(DISTINCT round(avg_sentiment, 9)) > 1
)
SELECT asset, hour_start, avg_sentiment, price, slope, intercept, intercept + slope * avg_sentiment AS fitted_price
FROM pairs LEFT JOIN lines USING (asset)
"""

PRICE_SENTIMENT_CORRELATION = f"""
WITH readings AS (
    SELECT h.asset, price, unnest(['avg_sentiment', 'price_sentiment', 'interest']) AS indicator,
           unnest([avg_sentiment, price_sentiment, interest]) AS reading
    FROM ({HOURLY_METRICS_REBUILD}) h LEFT JOIN search_interest i ON i.asset = h.asset AND observed_at = hour_start
), pairs AS (
    SELECT asset, indicator, if(price IS NULL, NULL, reading) AS x, if(reading IS NULL, NULL, price) AS y FROM readings
)
SELECT asset, indicator, count(x) AS pairs, {correlation("x", "y")} AS correlation FROM pairs GROUP BY asset, indicator
"""

SENTIMENT_LEAD_LAG = f"""
SELECT s.asset, date_diff('hour', s.hour_start, r.hour_start)::INT AS lag_hours, count(*) AS pairs,
       {correlation("avg_sentiment", "return_pct")} AS correlation
FROM ({_hourly_sentiment_sql(SCORED)}) s
JOIN ({RETURNS}) r
  ON r.asset = s.asset AND r.hour_start BETWEEN s.hour_start - INTERVAL 24 HOURS AND s.hour_start + INTERVAL 24 HOURS
GROUP BY 1, 2
"""

PRICE_SENTIMENT_DIVERGENCE = f"""
WITH pairs AS ({_PRICE_SENTIMENT_PAIRS})
SELECT l.asset, l.hour_start, 100 * (l.price / e.price - 1) AS price_change_pct,
       l.avg_sentiment - e.avg_sentiment AS sentiment_change, if(price_change_pct > 0, 'bearish', 'bullish') AS kind
FROM pairs l JOIN pairs e ON e.asset = l.asset AND e.hour_start = l.hour_start - INTERVAL 6 HOURS
WHERE round(price_change_pct, 9) * round(sentiment_change, 9) < 0
"""
