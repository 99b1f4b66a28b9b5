"""DuckDB SQL reference queries for the ``health`` jobs."""

_REPORT_BATCHES = "SELECT * FROM processing_metrics QUALIFY dense_rank() OVER (ORDER BY run_date DESC) <= 30"


def _unnest_entries(source_sql: str, column: str) -> str:
    unnested_sql = f"SELECT run_date, unnest({column}) AS entry FROM ({source_sql})"
    return f"SELECT run_date, entry.* FROM ({unnested_sql}) WHERE entry IS NOT NULL"


DAILY_TOTALS = """
SELECT run_date, count(*) AS batches, sum(total_articles)::BIGINT AS total_articles,
       sum(successful_scrapes)::BIGINT AS successful_scrapes, sum(failed_scrapes)::BIGINT AS failed_scrapes,
       avg(avg_processing_time) AS avg_processing_time
FROM processing_metrics GROUP BY run_date
"""

DAILY_ERROR_COUNTS = f"""
SELECT run_date, error_type, sum(count)::BIGINT AS error_count
FROM ({_unnest_entries("FROM processing_metrics", "errors")}) GROUP BY ALL
"""

PROCESSING_REPORT = f"""
WITH errors AS (
    SELECT run_date,
           list({{error_type: error_type, count: error_count}} ORDER BY error_count DESC, error_type) AS error_summary
    FROM ({DAILY_ERROR_COUNTS}) GROUP BY run_date
), sources AS (
    SELECT run_date,
           list({{source: source, success_rate: success_rate}} ORDER BY source, success_rate) AS source_stats_summary
    FROM ({_unnest_entries(_REPORT_BATCHES, "source_stats")}) GROUP BY run_date
)
SELECT * EXCLUDE (batches) FROM ({DAILY_TOTALS}) LEFT JOIN errors USING (run_date) LEFT JOIN sources USING (run_date)
ORDER BY run_date DESC LIMIT 30
"""

REPORT_SUMMARY_UNPACK = f"""
SELECT run_date, 'error' AS kind, error_type AS name, count::DOUBLE AS amount
FROM ({_unnest_entries(PROCESSING_REPORT, "error_summary")})
UNION ALL
SELECT run_date, 'source', source, success_rate FROM ({_unnest_entries(PROCESSING_REPORT, "source_stats_summary")})
"""

ERROR_TYPE_DISTRIBUTION = f"""
SELECT error_type, sum(coalesce(count, 0))::BIGINT AS error_count, count(DISTINCT run_date) AS dates_seen
FROM ({_unnest_entries(_REPORT_BATCHES, "errors")}) WHERE error_type IS NOT NULL GROUP BY error_type
"""

SOURCE_RELIABILITY = f"""
SELECT *, 100 * success_rate AS success_percent,
       CASE WHEN round(success_rate, 9) < 0.5 THEN 'low' WHEN round(success_rate, 9) < 0.75 THEN 'medium'
            ELSE 'high' END AS tier
FROM (
    SELECT source, count(*) AS batches, avg(e.success_rate) AS success_rate
    FROM ({_unnest_entries(_REPORT_BATCHES, "source_stats")}) e
    WHERE source IS NOT NULL AND e.success_rate IS NOT NULL GROUP BY source
)
"""

WORST_SOURCES = f"""
SELECT row_number() OVER (ORDER BY round(success_rate, 9), source)::INT AS place, source, success_percent, tier
FROM ({SOURCE_RELIABILITY}) WHERE round(success_rate, 9) > 0 QUALIFY place <= 20
"""

PROCESSING_HEALTH_ALERTS = f"""
SELECT *, coalesce(round(failure_rate, 9) > round(2 * usual_failure_rate, 9), false) AS failure_alert,
       coalesce(round(avg_processing_time, 9) > round(2 * usual_processing_time, 9), false) AS slow_alert
FROM (
    SELECT run_date, failed_scrapes / nullif(total_articles, 0) AS failure_rate, avg_processing_time,
           avg(failure_rate) OVER usual AS usual_failure_rate,
           avg(avg_processing_time) OVER usual AS usual_processing_time
    FROM ({DAILY_TOTALS}) WINDOW usual AS (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
"""
