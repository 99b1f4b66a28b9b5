"""DuckDB SQL reference queries for the jobs in ``prices``."""

from moodtape.plans.common_sql import (
    CLOSES,
    RETURNS,
    SCORED,
    SCORES,
    USABLE_TICKS,
    parse_positive_price,
    tick_time,
)

PRICE_TICKS_TYPED_LOAD = f"""
SELECT asset, price_text, time_text, {tick_time("time_text")} AS tick_time, tick_time::DATE AS tick_date,
       {parse_positive_price("price_text")} AS price, copies,
       CASE WHEN tick_time IS NULL THEN 'bad_time' WHEN price IS NULL THEN 'bad_price' ELSE 'ok' END AS verdict
FROM (SELECT asset, price AS price_text, polled_at AS time_text, count(*) AS copies FROM price_ticks GROUP BY ALL)
"""

HOURLY_PRICE_BARS = f"""
SELECT * FROM (
    SELECT asset, hour_start, first(price ORDER BY tick_time, price) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY tick_time, price) AS close_price, count(*) AS ticks
    FROM ({USABLE_TICKS}) GROUP BY ALL
) LEFT JOIN ({RETURNS}) USING (asset, hour_start)
"""

PRICE_FEED_GAPS = f"""
WITH gaps AS (
    SELECT asset, hour_start + INTERVAL 1 HOUR AS first_hour,
           lead(hour_start) OVER (PARTITION BY asset ORDER BY hour_start) - INTERVAL 1 HOUR AS last_hour
    FROM ({CLOSES}) QUALIFY first_hour <= last_hour
)
SELECT g.asset, first_hour, last_hour, date_diff('hour', first_hour, last_hour) + 1 AS missing_hours,
       count(s.asset) AS articles
FROM gaps g LEFT JOIN ({SCORES}) s ON s.asset = g.asset AND s.hour_start BETWEEN first_hour AND last_hour
GROUP BY ALL
"""

TREND_STRENGTH = f"""
WITH hourly AS ({CLOSES}), spans AS (
    SELECT c.asset, c.hour_start, p.price, date_diff('hour', c.hour_start, p.hour_start) AS hours
    FROM hourly c
    JOIN hourly p ON p.asset = c.asset AND p.hour_start BETWEEN c.hour_start - INTERVAL 23 HOURS AND c.hour_start
)
SELECT asset, hour_start, count(*)::INT AS closes,
       CASE WHEN closes < 6 THEN NULL WHEN min(price) = max(price) THEN 0 ELSE regr_slope(price, hours) END AS slope,
       CASE WHEN closes >= 6 AND min(price) < max(price) THEN regr_r2(price, hours) END AS strength
FROM spans GROUP BY asset, hour_start
"""

HISTORICAL_PATTERN_MATCH = f"""
WITH hourly AS ({CLOSES}), changes AS ({RETURNS}), patterns AS (
    SELECT e.asset, e.hour_start, list(r.return_pct ORDER BY r.hour_start) AS moves
    FROM changes e
    JOIN changes r ON r.asset = e.asset AND r.hour_start BETWEEN e.hour_start - INTERVAL 5 HOURS AND e.hour_start
    GROUP BY ALL HAVING count(*) = 6
), probes AS (
    SELECT * FROM patterns QUALIFY hour_start = max(hour_start) OVER (PARTITION BY asset)
), candidates AS (
    SELECT p.asset, p.hour_start AS probe_hour, m.hour_start AS match_hour, list_distance(p.moves, m.moves) AS distance,
           100 * (later.price / own.price - 1) AS next_return_pct
    FROM probes p
    JOIN patterns m ON m.asset = p.asset AND m.hour_start <= p.hour_start - INTERVAL 6 HOURS
    JOIN hourly own ON own.asset = m.asset AND own.hour_start = m.hour_start
    LEFT JOIN hourly later ON later.asset = m.asset AND later.hour_start = m.hour_start + INTERVAL 6 HOURS
)
SELECT asset, row_number() OVER (PARTITION BY asset ORDER BY round(distance, 9), match_hour DESC)::INT AS place,
       probe_hour, match_hour, distance, next_return_pct
FROM candidates QUALIFY place <= 5
"""

SEARCH_SPIKE_FOLLOWTHROUGH = f"""
WITH hourly AS ({CLOSES}), spikes AS (
    SELECT s.asset, s.observed_at, s.interest, avg(b.interest) AS baseline, date_trunc('hour', s.observed_at) AS start
    FROM search_interest s
    JOIN search_interest b
      ON b.asset = s.asset AND b.observed_at >= s.observed_at - INTERVAL 24 HOURS AND b.observed_at < s.observed_at
    GROUP BY s.asset, s.observed_at, s.interest
    HAVING count(b.interest) >= 12 AND round(baseline, 9) > 0 AND round(s.interest, 9) >= round(2 * baseline, 9)
)
SELECT s.asset, observed_at, interest, baseline,
       100 * (c6.price / c0.price - 1) AS return_6h, 100 * (c24.price / c0.price - 1) AS return_24h
FROM spikes s
LEFT JOIN hourly c0 ON c0.asset = s.asset AND c0.hour_start = start
LEFT JOIN hourly c6 ON c6.asset = s.asset AND c6.hour_start = start + INTERVAL 6 HOURS
LEFT JOIN hourly c24 ON c24.asset = s.asset AND c24.hour_start = start + INTERVAL 24 HOURS
"""

ARTICLE_PRICE_REACTION = f"""
WITH quotes AS (SELECT asset, tick_time, max(price) AS price FROM ({USABLE_TICKS}) GROUP BY ALL)
SELECT article_url, s.asset, scored_at, overall_sentiment,
       if(a.tick_time >= scored_at - INTERVAL 2 HOURS, a.price, NULL) AS price_then,
       if(b.tick_time >= scored_at + INTERVAL 4 HOURS, b.price, NULL) AS price_later,
       100 * (price_later / price_then - 1) AS return_pct
FROM ({SCORED}) s
ASOF LEFT JOIN quotes a ON a.asset = s.asset AND scored_at >= a.tick_time
ASOF LEFT JOIN quotes b ON b.asset = s.asset AND scored_at + INTERVAL 6 HOURS >= b.tick_time
"""
