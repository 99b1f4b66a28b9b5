"""DuckDB reference queries for the jobs in ``collection``."""

from moodtape.plans.common_sql import SCORED, parse_plain_time, utc

NEWS_TOPIC_SEARCH = rf"""
WITH listings AS (
    SELECT *, {parse_plain_time("published_at")} AS published,
           '(?i)(^|[^\pL\p{{Nd}}])' || regexp_escape(asset) || '($|[^\pL\p{{Nd}}])' AS pattern
    FROM news_articles
), articles AS (
    SELECT asset, url, max(published) AS published_at
    FROM listings
    WHERE url IS NOT NULL AND published::DATE IN (DATE '2024-01-29', DATE '2024-01-30')
      AND (regexp_matches(title, pattern) OR regexp_matches(description, pattern))
    GROUP BY ALL
)
SELECT asset, row_number() OVER (PARTITION BY asset ORDER BY published_at DESC, url)::INT AS place, url, published_at
FROM articles QUALIFY place <= 100
"""

SOCIAL_KEYWORD_SEARCH = f"""
SELECT id, author, {utc("created_at")} AS created_at, content, count(*) AS copies
FROM social_posts WHERE contains(lower(content), 'zorvyx') GROUP BY ALL
"""

NEWS_HISTORY_COMPACTION = f"""
SELECT asset, url, count(*) AS listings, min(uploaded) AS first_uploaded, max(uploaded) AS last_uploaded,
       count(DISTINCT title) AS title_versions,
       first(source ORDER BY turn) AS source, first(title ORDER BY turn) AS title,
       first(published_at ORDER BY turn) AS published_at
FROM (
    SELECT *, {parse_plain_time("uploaded_at")} AS uploaded,
           row_number() OVER (ORDER BY uploaded, source NULLS FIRST, title NULLS FIRST, published_at NULLS FIRST)
               AS turn
    FROM news_articles WHERE url IS NOT NULL
) GROUP BY ALL
"""

SOCIAL_POST_COMPACTION = f"""
SELECT id, count(*) AS copies, count(DISTINCT content) AS versions, list_sort(list(DISTINCT asset)) AS assets,
       {utc("min(created_at)")} AS created_at,
       last(author ORDER BY content, author) AS author, max(content) AS content
FROM social_posts WHERE id <> '' GROUP BY id
"""

SHARED_LINK_REACH = f"""
WITH shares AS (
    SELECT card_url, count(DISTINCT nullif(id, '')) AS posts, count(DISTINCT nullif(author, '')) AS authors,
           {utc("min(created_at)")} AS first_shared, {utc("max(created_at)")} AS last_shared
    FROM social_posts WHERE card_url <> '' GROUP BY card_url
)
SELECT *, EXISTS (SELECT 1 FROM news_articles WHERE url = card_url) AS in_news,
       (SELECT last(overall_sentiment ORDER BY scored_at, overall_sentiment)
        FROM ({SCORED}) WHERE article_url = card_url) AS sentiment
FROM shares
"""

HASHTAG_DAILY_LEADERS = f"""
WITH uses AS (
    SELECT asset, {utc("created_at")}::DATE AS post_date, id, author, lower(unnest(tags)) AS tag
    FROM social_posts WHERE id <> '' AND created_at IS NOT NULL
), counted AS (
    SELECT asset, post_date, tag, count(DISTINCT id) AS posts, count(DISTINCT nullif(author, '')) AS authors
    FROM uses WHERE tag <> '' GROUP BY ALL
)
SELECT asset, post_date, row_number() OVER (PARTITION BY asset, post_date ORDER BY posts DESC, tag)::INT AS place,
       tag, posts, authors
FROM counted QUALIFY place <= 10
"""

ARTICLE_TOPIC_RELEVANCE = r"""
WITH texts AS (
    SELECT url, regexp_extract_all(max(text), '[\pL\p{Nd}]+') AS tokens
    FROM url_text WHERE success = 'True' AND text IS NOT NULL GROUP BY url
), counted AS (
    SELECT asset, url, len(tokens) AS words, len(list_filter(tokens, lambda t: lower(t) = lower(asset))) AS mentions
    FROM (SELECT DISTINCT asset, url FROM news_articles) JOIN texts USING (url)
)
SELECT *, if(words = 0, 0, mentions / words) AS relevance FROM counted
"""
