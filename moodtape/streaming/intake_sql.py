"""DuckDB reference queries for the output of the ``intake`` streams once all input is processed."""

from moodtape.plans.common_sql import IS_GOOD_SCORE, utc
from moodtape.plans.ingest_sql import NEWS_INGEST, PRICE_INGEST, SOCIAL_INGEST
from moodtape.plans.market_sql import HOURLY_METRICS_REBUILD
from moodtape.plans.score_sql import FINAL_CALLS, SENTIMENT_SCORING_RUN
from moodtape.plans.scrape_sql import NEWS_OUTCOMES, SOCIAL_SCRAPE_RUN
from moodtape.plans.urls_sql import NEWS_URL_FRONTIER, SOCIAL_URL_FRONTIER
from moodtape.plans.workflows_sql import build_staged_query

STREAM_FEED_INGEST = f"""
WITH written AS (
    SELECT poll_id FROM ({PRICE_INGEST})
    UNION ALL SELECT poll_id FROM ({NEWS_INGEST})
    UNION ALL SELECT poll_id FROM ({SOCIAL_INGEST})
)
SELECT p.poll_id, feed, asset, count(w.poll_id) AS rows_written
FROM (SELECT DISTINCT poll_id, feed, asset FROM feed_polls WHERE feed IN ('price', 'news', 'social')) p
LEFT JOIN written w ON w.poll_id = p.poll_id GROUP BY ALL
"""

STREAM_NEW_URLS = (
    f"SELECT * FROM ({NEWS_URL_FRONTIER}) UNION SELECT * FROM ({SOCIAL_URL_FRONTIER})"
)

STREAM_ENRICH = f"""
WITH scorings AS (SELECT * FROM ({FINAL_CALLS}) QUALIFY batch_id = min(batch_id) OVER (PARTITION BY article_url))
SELECT url, CASE WHEN NOT page.success THEN 'not_scraped' WHEN s.success THEN 'scored'
                 WHEN NOT s.success THEN 'failed' ELSE 'waiting' END AS state,
       scraping_method, error_type, if(s.success, overall_sentiment, NULL) AS overall_sentiment,
       if(s.success, confidence_score, NULL) AS confidence_score
FROM ({NEWS_OUTCOMES}) page LEFT JOIN scorings s ON article_url = if(page.success, url, NULL)
"""

# Each stage reads only the listings, posts and texts added by the previous stage.
_STAGES = (
    {
        "price_ticks": f"FROM price_ticks UNION ALL BY NAME ({PRICE_INGEST})",
        "news_articles": NEWS_INGEST,
        "social_posts": SOCIAL_INGEST,
    },
    {
        "url_text": " UNION ".join(
            f"SELECT url, text, 'True' AS success FROM ({outcomes_sql}) o WHERE o.success"
            for outcomes_sql in (NEWS_OUTCOMES, SOCIAL_SCRAPE_RUN)
        ),
    },
    {
        "article_sentiments": (
            f"SELECT * REPLACE ({utc('scored_at')} AS scored_at) FROM article_sentiments WHERE {IS_GOOD_SCORE} "
            f"UNION ALL BY NAME ({SENTIMENT_SCORING_RUN})"
        ),
    },
)

STREAM_FEEDS_TO_METRICS = build_staged_query(_STAGES, HOURLY_METRICS_REBUILD)
