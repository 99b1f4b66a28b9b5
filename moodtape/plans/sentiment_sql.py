"""DuckDB SQL equivalents of the jobs in ``sentiment``, excluding the approximate ones."""

from moodtape.plans.common_sql import SCORED, SCORES, url_domain
from moodtape.settings import ASPECTS

_ASPECT_LIST = f"[{', '.join(f'sentiment_aspects.{aspect}' for aspect in ASPECTS)}]"

_SCORED_HOURS = f"""
SELECT asset, hour_start, count(*) AS articles, sum(overall_sentiment) AS total FROM ({SCORED}) GROUP BY ALL
"""

ROLLING_SENTIMENT = f"""
WITH hours AS ({_SCORED_HOURS}), past AS (
    SELECT h.asset, h.hour_start, p.articles, p.total, date_diff('hour', p.hour_start, h.hour_start) AS age
    FROM hours h JOIN hours p ON p.asset = h.asset AND p.hour_start <= h.hour_start
)
SELECT asset, hour_start,
       sum(total) FILTER (age < 6) / sum(articles) FILTER (age < 6) AS mean_6h,
       sum(total) FILTER (age < 24) / sum(articles) FILTER (age < 24) AS mean_24h,
       (sum(articles) FILTER (age < 24))::BIGINT AS articles_24h,
       sum(total * pow(0.5, age / 6)) / sum(articles * pow(0.5, age / 6)) AS decayed_mean
FROM past GROUP BY asset, hour_start
"""

ASPECT_SENTIMENT_BREAKDOWN = f"""
SELECT asset, score_date, aspect, count(*) AS articles, count(*) FILTER (score.relevant) AS relevant_articles,
       relevant_articles / articles AS relevant_share, avg(score.sentiment) FILTER (score.relevant) AS avg_sentiment
FROM (SELECT asset, score_date, unnest({list(ASPECTS)}) AS aspect, unnest({_ASPECT_LIST}) AS score FROM ({SCORED}))
GROUP BY asset, score_date, aspect
"""

EXTREME_SENTIMENT_ALERTS = f"""
WITH alerts AS (
    SELECT asset, hour_start, articles, 50 * (total / articles + 1) AS sentiment_score,
           if(sentiment_score < 50, 'fear', 'greed') AS side
    FROM ({_SCORED_HOURS})
    WHERE articles >= 3 AND (round(sentiment_score, 9) <= 25 OR round(sentiment_score, 9) >= 75)
)
SELECT a.*, b.asset IS NULL AS is_new
FROM alerts a
LEFT JOIN alerts b ON b.asset = a.asset AND b.side = a.side AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
"""

MARKET_CONSENSUS = f"""
SELECT asset, score_date,
       count(*) FILTER (overall_sentiment > 0) AS bullish,
       count(*) FILTER (overall_sentiment < 0) AS bearish,
       count(*) FILTER (overall_sentiment = 0) AS neutral,
       greatest(bullish, bearish, neutral) / count(*) AS agreement,
       stddev_samp(overall_sentiment) AS dispersion,
       sum(overall_sentiment * confidence_score) FILTER (confidence_score > 0)
           / sum(confidence_score) FILTER (confidence_score > 0) AS weighted_sentiment
FROM ({SCORED}) GROUP BY asset, score_date
"""


def _bias_iteration_sql(number: int) -> str:
    return f"""
    mood_{number} AS MATERIALIZED (
        SELECT asset, score_date, avg(score - bias) AS mood
        FROM scores JOIN bias_{number - 1} USING (domain) GROUP BY ALL
    ), bias_{number} AS MATERIALIZED (
        SELECT domain, count(*) AS articles, avg(score) AS avg_sentiment, avg(score - mood) AS bias
        FROM scores JOIN mood_{number} USING (asset, score_date) GROUP BY domain
    )"""


SOURCE_SENTIMENT_BIAS = f"""
WITH scores AS MATERIALIZED (
    SELECT {url_domain("article_url")} AS domain, asset, score_date, overall_sentiment AS score FROM ({SCORED})
), bias_0 AS (SELECT DISTINCT domain, 0 AS bias FROM scores),
{",".join(map(_bias_iteration_sql, range(1, 11)))}
SELECT * FROM bias_10
"""

MODEL_VERSION_DRIFT = f"""
WITH scores AS (SELECT * FROM ({SCORED}) WHERE model_version <> 'failed'), gaps AS (
    SELECT *, overall_sentiment - (
        SELECT avg(p.overall_sentiment) FROM scores p
        WHERE p.asset = s.asset AND p.score_date = s.score_date AND p.model_version <> s.model_version) AS gap
    FROM scores s
)
SELECT model_version, score_date, count(*) AS articles, avg(overall_sentiment) AS avg_sentiment,
       count(gap) AS compared, avg(gap) AS mean_gap
FROM gaps GROUP BY ALL
"""

SENTIMENT_TABLE_AUDIT = f"""
WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY article_url) AS url_rows,
           list_filter({_ASPECT_LIST},
                       lambda a: (a.relevant AND abs(a.sentiment) <= 1) OR (NOT a.relevant AND a.sentiment IS NULL))
               AS sound_aspects
    FROM ({SCORES})
)
SELECT model_version, score_date, count(*) AS row_count,
       count(*) FILTER (overall_sentiment IS NULL OR abs(overall_sentiment) > 1) AS bad_score,
       count(*) FILTER (confidence_score IS NULL OR confidence_score NOT BETWEEN 0 AND 1) AS bad_confidence,
       count(*) FILTER (len(sound_aspects) < {len(ASPECTS)}) AS bad_aspects,
       count(*) FILTER (url_rows > 1) AS shared_url
FROM checked GROUP BY ALL
"""
