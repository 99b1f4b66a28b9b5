"""DuckDB SQL equivalents of the jobs in ``scrape``."""

from moodtape.plans.common_sql import (
    WHITE_SPACE,
    decode_entities,
    is_valid_url,
    strip,
    url_domain,
)
from moodtape.plans.urls_sql import NEWS_URL_FRONTIER, SOCIAL_URL_FRONTIER

_ALL_STRATEGIES = "['requests', 'trafilatura', 'selenium']"
_STORED_STRATEGIES = "SELECT domain, last(strategies ORDER BY seq) AS strategy FROM domain_strategies GROUP BY domain"
_CAPTURED_URLS = "SELECT DISTINCT url FROM page_captures"

CAPTURE_RESPONSE_GATE = f"""
SELECT capture_id, coalesce(strlen(body), 0) AS body_bytes,
       coalesce(CASE WHEN strategy = 'requests' THEN status_code = 200 AND body_bytes > 1000
                     WHEN strategy IN ('trafilatura', 'selenium') THEN body <> '' END, false) AS accepted,
       accepted AND length({strip("body")}) > 25 AS has_content,
       strategy = 'requests' AND coalesce(status_code IN (408, 409, 429, 500, 502, 503, 504)
                                          OR status_code BETWEEN 520 AND 524, false) AS retryable
FROM page_captures
"""


def _element_regex(*tags: str) -> str:
    return "|".join(
        rf"<{tag}(?:[\s/][^>]*)?>(.*?)(?:</{tag}(?:[\s/][^>]*)?>|$)" for tag in tags
    )


def _element_content_sql(tag: str) -> str:
    return f"WHEN regexp_matches(page, '(?is){_element_regex(tag)}') THEN regexp_extract(page, '(?is){_element_regex(tag)}', 1)"


ARTICLE_TEXT_EXTRACT = rf"""
WITH pages AS (
    SELECT capture_id, regexp_replace(body, '(?is)<!--.*?(?:-->|$)|{_element_regex("script", "style")}', '', 'g') AS page
    FROM page_captures
), articles AS (
    SELECT capture_id, regexp_replace(
        CASE {_element_content_sql("article")} {_element_content_sql("main")} {_element_content_sql("body")} ELSE page END,
        '(?is){_element_regex("nav", "header", "footer", "aside", "form")}', '', 'g') AS markup
    FROM pages
), untagged AS (
    SELECT capture_id, array_to_string(list_transform(regexp_extract_all(markup, '<[^>]*>|<|[^<]+'), lambda part: CASE
        WHEN regexp_matches(part, '(?i)^</?(p|div|br|li|tr|h[1-6])[\s/>]') THEN chr(10)
        WHEN part LIKE '<%>' THEN '' ELSE part END), '') AS raw
    FROM articles
), lines AS (
    SELECT capture_id, list_transform(string_split({decode_entities("raw")}, chr(10)),
                                      lambda line: trim(regexp_replace(line, '[{WHITE_SPACE}]+', ' ', 'g'))) AS lines
    FROM untagged
)
SELECT capture_id, nullif(array_to_string(list_filter(lines, lambda line: line <> ''), chr(10)), '') AS text FROM lines
"""

_FETCH_ATTEMPTS = f"""
SELECT capture_id, url, strategy, attempt, text, has_content AND coalesce(length(text) >= 25, false) AS passed
FROM page_captures JOIN ({CAPTURE_RESPONSE_GATE}) USING (capture_id) JOIN ({ARTICLE_TEXT_EXTRACT}) USING (capture_id)
"""


def _scrape_plan_sql(urls: str, strategies: str) -> str:
    return f"""
    SELECT url, generate_subscripts(choices, 1)::INT AS try_order, domain, known, unnest(choices) AS strategy
    FROM (
        SELECT url, u.domain, s.domain IS NOT NULL AS known, if(known, [s.strategy], {_ALL_STRATEGIES}) AS choices
        FROM (SELECT url, {url_domain("url")} AS domain FROM ({urls})) u LEFT JOIN ({strategies}) s ON s.domain = u.domain
    )
    """


def _scrape_outcomes_sql(
    urls: str, strategies: str = _STORED_STRATEGIES, attempts: str = _FETCH_ATTEMPTS
) -> str:
    return f"""
    WITH latest AS (
        SELECT * FROM ({attempts}) QUALIFY capture_id = max(capture_id) OVER (PARTITION BY url, strategy, attempt)
    )
    SELECT p.url, domain, known, t.url IS NOT NULL AS success, t.strategy AS scraping_method, attempt, text
    FROM ({_scrape_plan_sql(urls, strategies)}) p
    LEFT JOIN (SELECT * FROM latest WHERE passed AND attempt BETWEEN 1 AND 3) t
           ON t.url = p.url AND t.strategy = p.strategy
    QUALIFY row_number() OVER (PARTITION BY p.url ORDER BY attempt, try_order) = 1
    """


def _strategy_changes_sql(outcomes: str, strategies: str = _STORED_STRATEGIES) -> str:
    return f"""
    WITH batch AS ({outcomes}), missed AS (SELECT DISTINCT domain FROM batch WHERE attempt IS DISTINCT FROM 1)
    SELECT s.domain, if(m.domain IS NULL, 'kept', 'evicted') AS action, strategy AS old_strategy,
           if(m.domain IS NULL, strategy, NULL) AS new_strategy
    FROM ({strategies}) s LEFT JOIN missed m ON m.domain = s.domain
    UNION ALL
    SELECT domain, 'learned', NULL, last(scraping_method ORDER BY url) FROM batch
    WHERE success AND NOT known GROUP BY domain
    """


def _updated_strategies_sql(outcomes: str, strategies: str = _STORED_STRATEGIES) -> str:
    return f"SELECT domain, new_strategy AS strategy FROM ({_strategy_changes_sql(outcomes, strategies)}) WHERE action <> 'evicted'"


SCRAPE_PLAN = _scrape_plan_sql(
    f"SELECT DISTINCT url FROM news_articles WHERE {is_valid_url('url')}",
    _STORED_STRATEGIES,
)

SCRAPE_OUTCOMES = _scrape_outcomes_sql(_CAPTURED_URLS)

DOMAIN_STRATEGY_MERGE = _strategy_changes_sql(SCRAPE_OUTCOMES)

NEWS_OUTCOMES = _scrape_outcomes_sql(NEWS_URL_FRONTIER)

STRATEGIES_AFTER_NEWS = _updated_strategies_sql(NEWS_OUTCOMES)

NEWS_SCRAPE_RUN = f"""
SELECT url, text, '200' AS status_code, 'True' AS success, attempt::VARCHAR AS retry_count, scraping_method
FROM ({NEWS_OUTCOMES}) o WHERE o.success
"""

SOCIAL_SCRAPE_RUN = f"""
WITH outcomes AS MATERIALIZED ({_scrape_outcomes_sql(SOCIAL_URL_FRONTIER)})
SELECT url, domain, success, scraping_method, attempt, text, strategy AS strategy_after
FROM outcomes LEFT JOIN ({_updated_strategies_sql("FROM outcomes")}) USING (domain)
"""


def _scrape_pass_sql(number: int) -> str:
    strategies = f"FROM stored_{number - 1}"
    pending_urls = f"SELECT url FROM outcomes_{number - 1} WHERE NOT success"
    return f"""
    outcomes_{number} AS MATERIALIZED ({_scrape_outcomes_sql(pending_urls, strategies, "FROM tries")}),
    stored_{number} AS MATERIALIZED ({_updated_strategies_sql(f"FROM outcomes_{number}", strategies)})
    """


# Passes after convergence are no-ops, so the loop is unrolled to a fixed, sufficiently large number of passes.
_PASSES = range(1, 6)

SCRAPE_UNTIL_SETTLED = f"""
WITH tries AS MATERIALIZED ({_FETCH_ATTEMPTS}),
outcomes_0 AS (SELECT url, false AS success FROM ({_CAPTURED_URLS})),
stored_0 AS ({_STORED_STRATEGIES}),
{",".join(map(_scrape_pass_sql, _PASSES))},
wins AS ({" UNION ALL ".join(f"SELECT *, {n} AS won_round FROM outcomes_{n} WHERE success" for n in _PASSES)})
SELECT o.url, o.domain, won_round, w.scraping_method, w.attempt, s.strategy AS final_strategy
FROM outcomes_1 o LEFT JOIN wins w ON w.url = o.url LEFT JOIN stored_{_PASSES[-1]} s ON s.domain = o.domain
"""

STRATEGY_SUCCESS_RATES = f"""
SELECT *, passes > 0 AND row_number() OVER (
    PARTITION BY domain ORDER BY success_rate DESC, list_position({_ALL_STRATEGIES}, strategy)) = 1 AS is_best
FROM (
    SELECT {url_domain("url")} AS domain, strategy, count(*) AS tries, count(DISTINCT url) AS urls,
           count(*) FILTER (passed) AS passes, avg(passed::INT) AS success_rate
    FROM ({_FETCH_ATTEMPTS}) GROUP BY ALL
)
"""

URL_TEXT_TYPED_LOAD = r"""
SELECT url, CASE t.success WHEN 'True' THEN true WHEN 'False' THEN false END AS success,
       if(regexp_full_match(t.status_code, '\d{1,9}(\.0)?'), try_cast(t.status_code AS INT), NULL) AS status_code,
       if(regexp_full_match(t.retry_count, '\d{1,9}(\.0)?'), try_cast(t.retry_count AS INT), NULL) AS retry_count,
       nullif(nullif(t.scraping_method, 'None'), 'nan') AS scraping_method,
       length(text) AS text_chars,
       t.success IN ('True', 'False')
           AND regexp_full_match(coalesce(t.status_code, 'nan'), '\d{1,9}(\.0)?|None|nan')
           AND regexp_full_match(coalesce(t.retry_count, 'nan'), '\d{1,9}(\.0)?|None|nan') AS readable
FROM url_text t
"""
