"""DuckDB SQL reference queries for the jobs in ``score``."""

from moodtape.operators.lexicon import ASPECT_KEYWORDS, NEGATIVE_WORDS, POSITIVE_WORDS
from moodtape.plans.common_sql import (
    IS_GOOD_SCORE,
    SCORES,
    json_object,
    strip,
    url_domain,
    utc,
)
from moodtape.settings import ASPECTS

_NO_ASPECTS = ", ".join(
    f"{name}: {{sentiment: NULL, relevant: false}}" for name in ASPECTS
)

FAILED_SENTIMENT_PURGE = f"""
SELECT article_url, asset, scored_at, model_version, overall_sentiment, confidence_score
FROM ({SCORES}) WHERE {IS_GOOD_SCORE}
"""

SCORING_BACKLOG = f"""
SELECT url AS article_url, text AS article_text,
       url IN (SELECT s.article_url FROM article_sentiments s) AS failed_before
FROM url_text
WHERE success = 'True' AND text IS NOT NULL
  AND url NOT IN (SELECT s.article_url FROM article_sentiments s WHERE {IS_GOOD_SCORE})
"""


def _match_count_sql(vocabulary: tuple[str, ...]) -> str:
    return f"len(list_filter(tokens, lambda token: list_contains({list(vocabulary)}, lower(token))))"


_ASPECTS_BY_KEYWORDS = ", ".join(
    f"{name}: {{sentiment: if({_match_count_sql(keywords)} > 0, overall_sentiment, NULL), relevant: {_match_count_sql(keywords)} > 0}}"
    for name, keywords in ASPECT_KEYWORDS.items()
)

LEXICON_SCORING = rf"""
SELECT article_url, (up - down) / (up + down + 2) AS overall_sentiment,
       (up + down) / (up + down + 2) AS confidence_score, {{{_ASPECTS_BY_KEYWORDS}}} AS sentiment_aspects
FROM (
    SELECT *, {_match_count_sql(POSITIVE_WORDS)} AS up, {_match_count_sql(NEGATIVE_WORDS)} AS down
    FROM (
        SELECT article_url, regexp_extract_all(max(article_text), '[\pL\p{{Nd}}]+') AS tokens
        FROM ({SCORING_BACKLOG}) GROUP BY article_url
    )
)
"""

REPLY_CLEANUP = rf"""
WITH stripped AS (
    SELECT call_id, {strip("reply")} AS text, string_split(text, chr(10)) AS lines, starts_with(text, '```') AS fenced
    FROM model_replies WHERE reply IS NOT NULL
), unfenced AS (
    SELECT call_id, fenced, CASE WHEN NOT fenced THEN text WHEN len(lines) <= 2 THEN lines[2]
                                 ELSE array_to_string(lines[2:-2], chr(10)) END AS text
    FROM stripped
)
SELECT call_id, fenced,
       regexp_replace(text, '[\n \t]', '', 'g')
           .replace('}}{{', '}},{{').replace('""', '"').replace(',,', ',') AS cleaned
FROM unfenced
"""


def _aspect_struct_sql(name: str) -> str:
    is_relevant = f"coalesce((answer ->> '$.aspects.{name}.relevant') = 'true', false)"
    sentiment_path = f"'$.aspects.{name}.sentiment'"
    sentiment = f"if(json_exists(answer, {sentiment_path}), try_cast(answer ->> {sentiment_path} AS DOUBLE), 0)"
    return f"{name}: {{sentiment: if({is_relevant}, {sentiment}, NULL), relevant: {is_relevant}}}"


def _is_valid_aspect_sql(name: str) -> str:
    is_object = f"coalesce(json_type(answer, '$.aspects.{name}'), 'OBJECT') = 'OBJECT'"
    return f"{is_object} AND NOT (aspects.{name}.relevant AND aspects.{name}.sentiment IS NULL)"


REPLY_PARSE = f"""
WITH answers AS (
    SELECT call_id, {json_object("cleaned")} AS answer FROM ({REPLY_CLEANUP})
), scores AS (
    SELECT *, try_cast(coalesce(answer ->> 'overall_sentiment', answer ->> 'sentiment') AS DOUBLE) AS overall,
           try_cast(coalesce(answer ->> 'confidence_score', answer ->> 'confidence') AS DOUBLE) AS confidence,
           {{{", ".join(map(_aspect_struct_sql, ASPECTS))}}} AS aspects
    FROM answers
)
SELECT call_id,
       CASE WHEN answer IS NULL THEN 'invalid'
            WHEN isfinite(overall) AND isfinite(confidence)
                 AND coalesce(json_type(answer, 'aspects'), 'OBJECT') = 'OBJECT'
                 AND {" AND ".join(map(_is_valid_aspect_sql, ASPECTS))} THEN 'ok'
            ELSE 'unusable' END AS status,
       if(status = 'ok', least(1, greatest(-1, overall)), NULL) AS overall_sentiment,
       if(status = 'ok', least(1, greatest(-1, confidence)), NULL) AS confidence_score,
       if(status = 'ok', aspects, {{{_NO_ASPECTS}}}) AS sentiment_aspects
FROM scores
"""

FINAL_CALLS = f"""
WITH calls AS (
    SELECT *, CASE WHEN error_class = 'BlockedPromptException' THEN 'blocked'
                   WHEN error_class IS NULL THEN coalesce(status, 'invalid')
                   WHEN contains(error_message, 'RESOURCE_EXHAUSTED') OR error_message ILIKE '%quota%' THEN 'quota'
                   ELSE 'error' END AS kind
    FROM model_replies LEFT JOIN ({REPLY_PARSE}) USING (call_id)
), counted AS (
    SELECT * REPLACE (sum(coalesce(elapsed_s, 0)) OVER attempt AS elapsed_s),
           row_number() OVER attempt::INT AS tries,
           lead(call_id) OVER attempt IS NULL AS is_last,
           row_number() OVER (PARTITION BY batch_id, article_url, kind ORDER BY call_id)
               >= CASE kind WHEN 'quota' THEN 3 WHEN 'invalid' THEN 2 ELSE 1 END AS decides
    FROM calls WINDOW attempt AS (PARTITION BY batch_id, article_url ORDER BY call_id)
)
SELECT *, kind = 'ok' AS success,
       CASE WHEN NOT decides OR kind = 'invalid' THEN 'Exception' WHEN kind = 'blocked' THEN 'blocked_content'
            WHEN kind = 'unusable' THEN 'TypeError' ELSE error_class END AS error_type
FROM counted WHERE decides OR is_last
QUALIFY tries = min(tries) OVER (PARTITION BY batch_id, article_url)
"""

SCORING_RETRY_OUTCOMES = f"""
SELECT batch_id, article_url, call_id, success, error_type, tries, elapsed_s FROM ({FINAL_CALLS})
"""

SCORING_BATCH_METRICS = f"""
WITH outcomes AS MATERIALIZED ({SCORING_RETRY_OUTCOMES}),
dates AS (SELECT batch_id, {utc("max(called_at)")}::DATE AS run_date FROM model_replies GROUP BY batch_id),
totals AS (
    SELECT batch_id, count(*) AS total_articles, count(*) FILTER (success) AS successful_scrapes,
           count(*) FILTER (NOT success) AS failed_scrapes, avg(elapsed_s) AS avg_processing_time
    FROM outcomes GROUP BY batch_id
), errors AS (
    SELECT batch_id, list({{error_type: error_type, count: failures}} ORDER BY error_type) AS errors
    FROM (SELECT batch_id, error_type, count(*) AS failures FROM outcomes WHERE NOT success GROUP BY ALL)
    GROUP BY batch_id
), sources AS (
    SELECT batch_id, list({{source: source, success_rate: rate}} ORDER BY source) AS source_stats
    FROM (SELECT batch_id, {url_domain("article_url")} AS source, avg(success::INT) AS rate FROM outcomes GROUP BY ALL)
    GROUP BY batch_id
)
SELECT * REPLACE (coalesce(errors, []) AS errors)
FROM dates JOIN totals USING (batch_id) LEFT JOIN errors USING (batch_id) JOIN sources USING (batch_id)
"""

_BACKLOG_OUTCOMES = f"""
SELECT *, row_number() OVER (PARTITION BY article_url ORDER BY batch_id)::INT AS turn
FROM ({FINAL_CALLS}) SEMI JOIN ({SCORING_BACKLOG}) USING (article_url)
"""

SENTIMENT_SCORING_RUN = f"""
SELECT article_url, asset, {utc("called_at")} AS scored_at, if(success, model_version, 'failed') AS model_version,
       if(success, overall_sentiment, NULL) AS overall_sentiment,
       if(success, confidence_score, NULL) AS confidence_score,
       if(success, sentiment_aspects, {{{_NO_ASPECTS}}}) AS sentiment_aspects,
       error_type
FROM ({_BACKLOG_OUTCOMES}) WHERE turn = 1
"""

SCORING_BACKLOG_DRAIN = f"""
WITH taken AS (
    SELECT * FROM ({_BACKLOG_OUTCOMES})
    QUALIFY turn <= coalesce(min(turn) FILTER (success) OVER (PARTITION BY article_url), turn)
)
SELECT turn AS round_no, count(*) AS attempted, count(*) FILTER (success) AS succeeded,
       count(*) FILTER (NOT success) AS failed,
       ((SELECT count(DISTINCT article_url) FROM ({SCORING_BACKLOG})) - sum(succeeded) OVER (ORDER BY turn))::BIGINT
           AS remaining
FROM taken GROUP BY turn
"""
