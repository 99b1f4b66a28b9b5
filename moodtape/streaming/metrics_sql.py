"""DuckDB reference queries for the output of the ``metrics`` streams once all input is processed."""

from moodtape.plans.common_sql import SCORES
from moodtape.plans.health_sql import DAILY_ERROR_COUNTS, DAILY_TOTALS
from moodtape.plans.market_sql import HOURLY_METRICS_REBUILD
from moodtape.settings import ASPECTS

_ASPECT_MEANS = ", ".join(
    f"avg(sentiment_aspects.{name}.sentiment) FILTER (sentiment_aspects.{name}.relevant) AS {name}_sentiment"
    for name in ASPECTS
)

STREAM_HOURLY_SENTIMENT = f"""
SELECT asset, hour_start, count(*) AS article_count, avg(overall_sentiment) AS avg_sentiment, {_ASPECT_MEANS}
FROM ({SCORES}) GROUP BY ALL
"""

STREAM_HOURLY_METRICS = HOURLY_METRICS_REBUILD

STREAM_CURRENT_STRATEGIES = """
SELECT domain, seq, strategies AS strategy, count(*) OVER (PARTITION BY domain) AS records
FROM domain_strategies QUALIFY seq = max(seq) OVER (PARTITION BY domain)
"""

STREAM_PROCESSING_HEALTH = f"""
WITH leaders AS (
    SELECT run_date, error_type AS top_error, coalesce(error_count, 0) AS top_error_count
    FROM ({DAILY_ERROR_COUNTS}) WHERE error_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY top_error_count DESC, error_type) = 1
)
SELECT * FROM ({DAILY_TOTALS}) LEFT JOIN leaders USING (run_date)
"""
