"""DuckDB SQL equivalents of the jobs in ``urls``."""

from moodtape.plans.common_sql import (
    HORIZON_START,
    IS_GOOD_SCORE,
    POST_LINK,
    is_valid_url,
    parse_plain_time,
    url_domain,
    utc,
)

URL_VALIDATION = f"""
SELECT url, {is_valid_url("url")} AS valid, {url_domain("url")} AS domain, count(*) AS mentions
FROM (SELECT url FROM news_articles UNION ALL SELECT {POST_LINK} FROM social_posts)
WHERE url IS NOT NULL GROUP BY url
"""


def _frontier_sql(candidates: str) -> str:
    return f"""
    SELECT DISTINCT *, {url_domain("url")} AS domain
    FROM ({candidates}) ANTI JOIN blacklisted_urls USING (url) ANTI JOIN url_text USING (url)
    WHERE {is_valid_url("url")}
    """


NEWS_URL_FRONTIER = _frontier_sql(
    f"SELECT url FROM news_articles WHERE {parse_plain_time('uploaded_at')} >= {HORIZON_START}"
)

SOCIAL_URL_FRONTIER = _frontier_sql(
    f"SELECT {POST_LINK} AS url FROM social_posts WHERE lang = 'en' AND {utc('created_at')} > {HORIZON_START}"
)

_ALL_CANDIDATE_URLS = f"""
SELECT url, 'news' AS origin FROM news_articles
UNION ALL SELECT {POST_LINK}, 'social' FROM social_posts WHERE lang = 'en'
"""

FRONTIER_BACKFILL_BATCHES = f"""
SELECT url, if(count(*) = 2, 'both', min(origin)) AS origin,
       (row_number() OVER (ORDER BY url) - 1) // 101 + 1 AS batch_no,
       ((row_number() OVER (ORDER BY url) - 1) % 101 + 1)::INT AS slot
FROM ({_frontier_sql(_ALL_CANDIDATE_URLS)}) GROUP BY url
"""

ARTICLE_FUNNEL = f"""
WITH states AS (
    SELECT domain, CASE
        WHEN url IN (SELECT article_url FROM article_sentiments WHERE {IS_GOOD_SCORE}) THEN 'scored'
        WHEN url IN (SELECT url FROM url_text WHERE success = 'True' AND text IS NOT NULL) THEN 'awaiting_score'
        WHEN url IN (SELECT url FROM url_text) THEN 'scrape_failed'
        WHEN url IN (SELECT url FROM blacklisted_urls) THEN 'blacklisted'
        ELSE 'awaiting_scrape' END AS state
    FROM ({URL_VALIDATION}) WHERE valid
)
SELECT domain, count(*) AS urls,
       count(*) FILTER (state = 'scored') AS scored,
       count(*) FILTER (state = 'awaiting_score') AS awaiting_score,
       count(*) FILTER (state = 'scrape_failed') AS scrape_failed,
       count(*) FILTER (state = 'blacklisted') AS blacklisted,
       count(*) FILTER (state = 'awaiting_scrape') AS awaiting_scrape
FROM states GROUP BY domain
"""
