"""DuckDB SQL fragments shared by the ``*_sql`` modules. Timestamps are timezone-naive and in UTC."""

WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

HORIZON_START = "TIMESTAMP '2024-01-30'"
WEEK_START = "TIMESTAMP '2024-01-24'"
IS_GOOD_SCORE = (
    "(overall_sentiment IS NOT NULL AND model_version IS DISTINCT FROM 'failed')"
)
POST_LINK = "CASE WHEN card_url <> '' THEN card_url ELSE url END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _parse_time(text: str, separator: str, fraction: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def parse_plain_time(text: str) -> str:
    return _parse_time(text, " ", "")


def tick_time(text: str) -> str:
    return _parse_time(text, "T", r"(\.\d{1,6})?")


def parse_iso_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return utc(
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END"
    )


def parse_positive_price(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d+(\.\d+)?') THEN nullif(try_cast({text} AS DOUBLE), 0) END"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def decode_entities(text: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '&#?\w+;|&|[^&]+'),
        lambda token: CASE
            WHEN regexp_full_match(token, '&#\d+;') THEN chr(token[3:-2]::INT)
            WHEN regexp_full_match(token, '&#[xX][[:xdigit:]]+;') THEN chr(('0x' || token[4:-2])::INT)
            ELSE CASE token WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&quot;' THEN '"'
                            WHEN '&apos;' THEN '''' WHEN '&nbsp;' THEN chr(160) ELSE token END
        END), ''), '')"""


def json_object(text: str) -> str:
    """Parse a JSON object, or return NULL. Explicitly rejects trailing commas, which DuckDB's parser accepts."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_object = rf"regexp_matches({text}, '^\s*\{{') AND NOT regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"CASE WHEN json_valid({text}) AND {is_object} THEN try_cast({text} AS JSON) END"


def _authority(url: str) -> str:
    return f"regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)"


def _has_balanced_brackets(url: str) -> str:
    return f"(contains({_authority(url)}, '[') = contains({_authority(url)}, ']'))"


def is_valid_url(url: str) -> str:
    return f"({url} NOT LIKE '//%' AND {_authority(url)} <> '' AND {_has_balanced_brackets(url)})"


def url_domain(url: str) -> str:
    return f"CASE WHEN {_has_balanced_brackets(url)} THEN replace({_authority(url)}, 'www.', '') ELSE 'unknown' END"


def correlation(x: str, y: str) -> str:
    """Build a correlation aggregate. In each row, ``x`` and ``y`` must be both null or both non-null."""
    both_vary = (
        f"count(DISTINCT round({x}, 9)) > 1 AND count(DISTINCT round({y}, 9)) > 1"
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) END"


SCORES = f"""
SELECT * REPLACE ({utc("scored_at")} AS scored_at),
       date_trunc('hour', {utc("scored_at")}) AS hour_start, {utc("scored_at")}::DATE AS score_date
FROM article_sentiments
"""

SCORED = f"SELECT * FROM ({SCORES}) WHERE overall_sentiment IS NOT NULL"

USABLE_TICKS = f"""
SELECT *, date_trunc('hour', tick_time) AS hour_start
FROM (SELECT asset, {tick_time("polled_at")} AS tick_time, {parse_positive_price("price")} AS price FROM price_ticks)
WHERE tick_time IS NOT NULL AND price IS NOT NULL
"""

CLOSES = f"""
SELECT asset, hour_start, last(price ORDER BY tick_time, price) AS price FROM ({USABLE_TICKS}) GROUP BY ALL
"""

RETURNS = f"""
WITH closes AS ({CLOSES})
SELECT c.asset, c.hour_start, 100 * (c.price / p.price - 1) AS return_pct
FROM closes c JOIN closes p ON p.asset = c.asset AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
"""
