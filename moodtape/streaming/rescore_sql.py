"""DuckDB reference query for the output of the ``rescore`` stream once all input is processed."""

from moodtape.plans.common_sql import IS_GOOD_SCORE, SCORES, USABLE_TICKS, utc
from moodtape.plans.market_sql import hourly_metrics
from moodtape.plans.score_sql import FINAL_CALLS

_REMAINING_SCORES = f"""
WITH stored AS (FROM ({SCORES}) WHERE {IS_GOOD_SCORE} OR NOT EXISTS (FROM model_replies)),
open_outcomes AS (FROM ({FINAL_CALLS}) ANTI JOIN stored USING (article_url))
SELECT asset, hour_start, overall_sentiment, sentiment_aspects FROM stored
UNION ALL
SELECT asset, date_trunc('hour', {utc("called_at")}),
       if(success, overall_sentiment, NULL), if(success, sentiment_aspects, NULL)
FROM open_outcomes WHERE success OR batch_id = (SELECT max(batch_id) FROM model_replies)
QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY batch_id) = 1
"""

STREAM_PURGE_RESCORE = hourly_metrics(_REMAINING_SCORES, USABLE_TICKS)
