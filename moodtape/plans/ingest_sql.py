"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from moodtape.plans.common_sql import (
    decode_entities,
    parse_iso_time,
    json_object,
    parse_plain_time,
    strip,
    utc,
)

_POLLS = f"""
SELECT poll_id, feed, asset, {utc("interval_end")} AS interval_end, {utc("fetched_at")} AS fetched_at, http_status,
       deliveries, CASE WHEN http_status = 200 THEN {json_object("payload")} END AS document
FROM (SELECT *, count(*) AS deliveries FROM feed_polls GROUP BY ALL)
"""


def _unnest_entries(feed: str, key: str) -> str:
    return f"""
    SELECT poll_id, asset, interval_end, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS seq
    FROM (SELECT *, json_extract(document, '$.{key}[*]') AS entries FROM ({_POLLS}) WHERE feed = '{feed}')
    """


PRICE_INGEST = f"""
SELECT poll_id, asset, document ->> '$.data.amount' AS price,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS polled_at
FROM ({_POLLS})
WHERE feed = 'price' AND json_type(document, '$.data.amount') = 'VARCHAR' AND price <> ''
"""

NEWS_INGEST = f"""
SELECT poll_id, seq, asset, entry ->> '$.source.name' AS source, entry ->> 'title' AS title,
       entry ->> 'author' AS author, entry ->> 'description' AS description, entry ->> 'url' AS url,
       strftime({parse_iso_time("(entry ->> 'publishedAt')")}, '%Y-%m-%d %H:%M:%S') AS published_at,
       strftime(interval_end, '%Y-%m-%d %H:%M:%S') AS uploaded_at
FROM ({_unnest_entries("news", "articles")})
QUALIFY seq = min(seq) OVER (PARTITION BY poll_id, url)
"""

_TEXT_PIECES = f"""list_transform(
    regexp_split_to_array(entry ->> 'content', '(?s)<!--.*?-->|<[A-Za-z/!][^>]*>'),
    lambda piece: {strip(decode_entities("piece"))})"""

SOCIAL_INGEST = f"""
SELECT poll_id, seq, asset,
       coalesce(entry ->> 'id', '') AS id,
       coalesce(entry ->> '$.account.username', '') AS author,
       coalesce(entry ->> '$.account.display_name', '') AS author_display_name,
       coalesce(array_to_string(list_filter({_TEXT_PIECES}, lambda text: text <> ''), ' '), '') AS content,
       {parse_iso_time("(entry ->> 'created_at')")} AS created_at,
       coalesce(entry ->> 'url', '') AS url,
       coalesce(entry ->> 'language', '') AS lang,
       coalesce(entry ->> '$.card.url', '') AS card_url,
       coalesce(entry ->> '$.card.title', '') AS card_title,
       coalesce(entry ->> '$.card.description', '') AS card_description,
       coalesce(entry ->> '$.card.provider_name', '') AS card_provider,
       coalesce(list_transform(json_extract(entry, '$.tags[*]'), lambda tag: (tag ->> 'name')), []) AS tags
FROM ({_unnest_entries("social", "statuses")})
"""

POST_HTML_TO_TEXT = f"SELECT poll_id, seq, content FROM ({SOCIAL_INGEST})"

_POINTS = f"""
SELECT asset, poll_id, {parse_plain_time("(entry ->> 'datetime')")} AS observed_at,
       CASE WHEN json_type(entry, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(entry ->> 'value' AS DOUBLE) END AS interest
FROM ({_unnest_entries("trends", "points")})
WHERE observed_at IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY poll_id, observed_at)
"""

SEARCH_INTEREST_HISTORY = f"""
WITH points AS (
    SELECT *, dense_rank() OVER (PARTITION BY asset ORDER BY fetched_at DESC, poll_id DESC) AS age
    FROM (
        SELECT p.*, fetched_at FROM ({_POINTS}) p JOIN ({_POLLS}) USING (poll_id)
        UNION ALL BY NAME SELECT asset, observed_at, max(interest) AS interest FROM search_interest GROUP BY ALL
    ) WHERE interest IS NOT NULL
), ratios AS (
    SELECT p.asset, p.age, sum(s.interest) / sum(p.interest) FILTER (s.interest > 0) AS ratio
    FROM points p LEFT JOIN points s
      ON (s.asset, s.age, s.observed_at) = (p.asset, p.age - 1, p.observed_at) AND s.interest > 0 AND p.interest > 0
    GROUP BY ALL
), factors AS (
    SELECT asset, age, product(coalesce(ratio, 1)) OVER w AS factor,
           bool_and(age = 1 OR ratio IS NOT NULL) OVER w AS linked
    FROM ratios WINDOW w AS (PARTITION BY asset ORDER BY age)
)
SELECT asset, observed_at, interest * factor AS interest, poll_id, linked FROM points JOIN factors USING (asset, age)
QUALIFY age = min(age) OVER (PARTITION BY asset, observed_at)
"""

TRENDS_REFRESH = f"""
WITH newest AS (
    SELECT * FROM ({_POLLS}) WHERE feed = 'trends'
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY fetched_at DESC, poll_id DESC) = 1
), polled AS (
    SELECT asset, observed_at, interest, 'feed' AS origin FROM ({_POINTS}) SEMI JOIN newest USING (poll_id)
    UNION ALL
    SELECT asset, date_trunc('hour', fetched_at) - to_hours(unnest(range(168))), 50, 'fallback'
    FROM newest WHERE json_type(document, 'points') IS DISTINCT FROM 'ARRAY'
)
SELECT * FROM polled
UNION ALL
SELECT asset, observed_at, interest, 'kept' FROM search_interest ANTI JOIN polled USING (asset)
"""

FEED_PAYLOAD_AUDIT = f"""
WITH contents AS (
    SELECT *, CASE feed WHEN 'price' THEN json_extract(document, '$.data.amount')
                        WHEN 'news' THEN json_extract(document, 'articles')
                        WHEN 'social' THEN json_extract(document, 'statuses')
                        WHEN 'trends' THEN json_extract(document, 'points') END AS content
    FROM ({_POLLS})
), verdicts AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response'
                   WHEN http_status = 429 THEN 'rate_limited'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN document IS NULL THEN 'malformed'
                   WHEN json_type(content) IS DISTINCT FROM if(feed = 'price', 'VARCHAR', 'ARRAY') THEN 'no_content'
                   WHEN content::VARCHAR IN ('""', '[]') THEN 'empty'
                   ELSE 'ok' END AS verdict
    FROM contents
)
SELECT feed, asset, verdict, count(*) AS polls, sum(deliveries)::BIGINT AS deliveries,
       sum(CASE WHEN verdict <> 'ok' THEN 0 WHEN feed = 'price' THEN 1 ELSE json_array_length(content) END)::BIGINT
           AS entries
FROM verdicts GROUP BY ALL
"""
