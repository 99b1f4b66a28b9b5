"""DuckDB SQL equivalents of the jobs in ``workflows``."""

from moodtape.plans.common_sql import IS_GOOD_SCORE, utc
from moodtape.plans.index_sql import FEAR_GREED_INDEX
from moodtape.plans.ingest_sql import NEWS_INGEST, PRICE_INGEST, SOCIAL_INGEST
from moodtape.plans.market_sql import HOURLY_METRICS_REBUILD, PRICE_SENTIMENT_TREND
from moodtape.plans.score_sql import SENTIMENT_SCORING_RUN
from moodtape.plans.scrape_sql import (
    NEWS_SCRAPE_RUN,
    SOCIAL_SCRAPE_RUN,
    STRATEGIES_AFTER_NEWS,
)

# Each stage maps the tables it updates to queries that derive their new contents from the previous state.
_STAGES = (
    {
        "price_ticks": f"FROM price_ticks UNION ALL BY NAME ({PRICE_INGEST})",
        "news_articles": f"FROM news_articles UNION ALL BY NAME ({NEWS_INGEST})",
        "social_posts": (
            f"SELECT * REPLACE ({utc('created_at')} AS created_at) FROM social_posts "
            f"UNION ALL BY NAME ({SOCIAL_INGEST})"
        ),
    },
    {
        "url_text": f"FROM url_text UNION ALL BY NAME ({NEWS_SCRAPE_RUN})",
        "domain_strategies": f"SELECT 1 AS seq, domain, strategy AS strategies FROM ({STRATEGIES_AFTER_NEWS})",
    },
    {
        "url_text": (
            "FROM url_text UNION ALL BY NAME "
            f"SELECT url, text, 'True' AS success FROM ({SOCIAL_SCRAPE_RUN}) o WHERE o.success"
        ),
    },
    {
        "article_sentiments": (
            f"SELECT * REPLACE ({utc('scored_at')} AS scored_at) FROM article_sentiments WHERE {IS_GOOD_SCORE} "
            f"UNION ALL BY NAME ({SENTIMENT_SCORING_RUN})"
        ),
    },
)


def build_staged_query(stages: tuple[dict[str, str], ...], query: str) -> str:
    """Wrap ``query`` in nested CTEs that apply ``stages`` in order, each shadowing the tables it updates."""
    if not stages:
        return query
    result_ctes = ", ".join(
        f"{table}_{len(stages)} AS MATERIALIZED ({sql})"
        for table, sql in stages[0].items()
    )
    alias_ctes = ", ".join(
        f"{table} AS (FROM {table}_{len(stages)})" for table in stages[0]
    )
    return f"WITH {result_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({build_staged_query(stages[1:], query)}))"


FEEDS_TO_METRICS_RUN = build_staged_query(_STAGES, HOURLY_METRICS_REBUILD)

DASHBOARD_REFRESH = f"""
SELECT asset, hour_start, strftime(hour_start, '%Y-%m-%d %H:%M') AS hour_label, epoch(hour_start)::BIGINT AS epoch_s,
       row_number() OVER (PARTITION BY asset ORDER BY hour_start DESC)::INT AS newest_rank,
       h.avg_sentiment, article_count, h.price, fitted_price, fear_greed
FROM ({HOURLY_METRICS_REBUILD}) h
JOIN ({FEAR_GREED_INDEX}) USING (asset, hour_start)
LEFT JOIN ({PRICE_SENTIMENT_TREND}) USING (asset, hour_start)
"""
