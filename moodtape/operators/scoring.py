"""Transform recorded scoring model calls into sentiment rows and batch metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    lead,
    lit,
    sort_array,
    struct,
    try_variant_get,
    when,
)

from moodtape.functions.json import allow_duplicate_keys, parse_json_object
from moodtape.functions.numbers import clamp, finite_or_null
from moodtape.functions.replies import clean_reply, is_fenced
from moodtape.functions.scores import FAILED_VERSION
from moodtape.functions.times import utc_date
from moodtape.functions.urls import url_domain
from moodtape.operators.ranking import top_n_per_group
from moodtape.operators.tuning import (
    repartition_small_input,
    with_columns_evaluated_once,
)
from moodtape.settings import ASPECTS
from moodtape.sources.model import QUOTA_MESSAGE

# Maximum retries per article and batch for each type of retryable error.
QUOTA_RETRIES = 2
INVALID_RETRIES = 1
MAX_CALLS = 1 + QUOTA_RETRIES + INVALID_RETRIES

# Error class recorded when the model refuses a prompt.
BLOCKED_ERROR = "BlockedPromptException"

# Error types for failures that aren't reported under their own error class.
BLOCKED = "blocked_content"
UNUSABLE = "TypeError"
GAVE_UP = "Exception"

ATTEMPT_KEY = ["batch_id", "article_url"]

# Join key from a successful sentiment row to its source call: article, timestamp and reply.
SCORE_KEY = ["article_url", "scored_at", "raw_analysis"]


def clean_replies(calls: DataFrame) -> DataFrame:
    """Clean each reply for parsing and flag whether it was wrapped in a code fence."""
    return calls.filter("reply is not null").select(
        "call_id",
        is_fenced("reply").alias("fenced"),
        clean_reply("reply").alias("cleaned"),
    )


def _aspect_struct_ddl(field_type: str) -> str:
    return f"struct<{', '.join(f'{name}: {field_type}' for name in ASPECTS)}>"


def _score(key: str, alias: str, zero_is_missing: bool) -> Column:
    """Parse a quoted or unquoted number from ``key``, falling back to ``alias``, and clamp it to [-1, 1]."""
    is_missing = f"fields.{key} is null or is_variant_null(fields.{key})"
    if zero_is_missing:
        is_missing += f" or try_cast(to_json(fields.{key}) as double) = 0"
    return clamp(
        finite_or_null(
            expr(f"try_cast(if({is_missing}, fields.{alias}, fields.{key}) as double)")
        ),
        -1.0,
        1.0,
    )


def _parse_aspect(name: str) -> Column:
    """Parse an aspect. Only a relevant aspect has a score, which defaults to 0 and isn't clamped."""
    aspect = f"fields.aspects.{name}"
    is_relevant = expr(f"{aspect}.relevant is true")
    score = finite_or_null(
        expr(
            f"if({aspect}.sentiment is null, 0, try_cast({aspect}.sentiment as double))"
        )
    )
    return struct(
        when(is_relevant, score).alias("sentiment"), is_relevant.alias("relevant")
    )


def _scores_if(condition: str) -> list[str]:
    """Select the score columns where ``condition`` holds; otherwise use null scores and no relevant aspects."""
    empty_aspects = ", ".join(
        f"struct(double(null) as sentiment, false as relevant) as {name}"
        for name in ASPECTS
    )
    return [
        f"if({condition}, overall_sentiment, null) as overall_sentiment",
        f"if({condition}, confidence_score, null) as confidence_score",
        f"if({condition}, sentiment_aspects, struct({empty_aspects})) as sentiment_aspects",
    ]


def parse_replies(calls: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Add each reply's parse ``status`` and, if that is ``ok``, its scores.

    A reply is ``invalid`` unless its cleaned text is a single JSON object. It is ``unusable`` if the overall
    score, the confidence or a relevant aspect's score isn't numeric, or if the aspects aren't objects.
    With ``zero_is_missing``, an overall score or confidence of exactly 0 is treated as missing.
    """
    scores = {
        "overall_sentiment": _score("overall_sentiment", "sentiment", zero_is_missing),
        "confidence_score": _score("confidence_score", "confidence", zero_is_missing),
        "sentiment_aspects": struct(
            *(_parse_aspect(name).alias(name) for name in ASPECTS)
        ),
    }
    # Read the reply twice: `given` shows which aspects are present, and `fields` which values match the schema.
    score_fields = "overall_sentiment: variant, sentiment: variant, confidence_score: variant, confidence: variant"
    schema = f"struct<{score_fields}, aspects: {_aspect_struct_ddl('struct<sentiment: variant, relevant: boolean>')}>"
    aspects_are_valid = " and ".join(
        f"isnull(given.{name}) = isnull(fields.aspects.{name}) "
        f"and sentiment_aspects.{name}.relevant = isnotnull(sentiment_aspects.{name}.sentiment)"
        for name in ASPECTS
    )
    status = f"""case when answer is null then 'invalid'
                      when overall_sentiment is null or confidence_score is null then 'unusable'
                      when given is null and try_variant_get(answer, '$.aspects') is not null then 'unusable'
                      when {aspects_are_valid} then 'ok' else 'unusable' end"""

    allow_duplicate_keys(calls.sparkSession)
    replies = with_columns_evaluated_once(
        repartition_small_input(calls), cleaned=clean_reply("reply")
    )
    replies = with_columns_evaluated_once(replies, answer=parse_json_object("cleaned"))
    replies = with_columns_evaluated_once(
        replies,
        fields=try_variant_get("answer", "$", schema),
        given=try_variant_get("answer", "$.aspects", _aspect_struct_ddl("variant")),
    )
    validated = with_columns_evaluated_once(
        replies.withColumns(scores), status=expr(status)
    )
    return validated.selectExpr(*calls.columns, "status", *_scores_if("status = 'ok'"))


def _select_final_calls(calls: DataFrame) -> DataFrame:
    """Select the first parsed call that isn't retried per article and batch, falling back to the last call."""
    retry_reason = expr(
        f"""case when error_class is null then if(status = 'invalid', 'invalid', null)
                 when error_class != '{BLOCKED_ERROR}' and error_message rlike '{QUOTA_MESSAGE}' then 'quota' end"""
    )
    # Calls after the first MAX_CALLS are unreachable, so dropping them bounds the size of each window partition.
    reachable = top_n_per_group(
        calls.withColumn("setback", retry_reason), ATTEMPT_KEY, ["call_id"], MAX_CALLS
    )
    call_window = Window.partitionBy(*ATTEMPT_KEY).orderBy("call_id")
    running_window = call_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quota_errors, invalid_replies = (
        count_if(col("setback") == reason).over(running_window)
        for reason in ("quota", "invalid")
    )
    should_retry = f"""case setback when 'quota' then quota_errors <= {QUOTA_RETRIES}
                               when 'invalid' then invalid_replies <= {INVALID_RETRIES} else false end"""
    return (
        reachable.withColumns(
            {
                "quota_errors": quota_errors,
                "invalid_replies": invalid_replies,
                "elapsed_s": coalesce(
                    F.sum("elapsed_s").over(running_window), lit(0.0)
                ),
                "is_last": lead("call_id").over(call_window).isNull(),
            }
        )
        .withColumn("retried", expr(should_retry))
        .withColumn("decisions", count_if(~col("retried")).over(running_window))
        .filter("if(retried, is_last and decisions = 0, decisions = 1)")
    )


def resolve_retry_outcomes(
    calls: DataFrame, zero_is_missing: bool = False
) -> DataFrame:
    """Apply the retry policy and return one outcome per article and batch, with its resulting sentiment row.

    Quota errors and invalid replies are retried, each up to its own limit; any other result is final.
    ``tries`` and ``elapsed_s`` cover all calls through the final one. A failure produces a
    placeholder row with no scores and the model version ``FAILED_VERSION``.
    """
    return compute_retry_progress(calls, zero_is_missing).drop(
        "retried", "setback", "was_invalid", "quota_errors"
    )


def compute_retry_progress(
    calls: DataFrame, zero_is_missing: bool = False
) -> DataFrame:
    """Return ``resolve_retry_outcomes`` assuming no further calls, plus the ``retried`` flag and errors so far."""
    return _select_final_calls(parse_replies(calls, zero_is_missing)).selectExpr(
        *ATTEMPT_KEY,
        "call_id",
        "error_class is null and status = 'ok' as success",
        f"""case when retried then '{GAVE_UP}'
                 when error_class = '{BLOCKED_ERROR}' then '{BLOCKED}'
                 when error_class is not null then error_class
                 when status = 'unusable' then '{UNUSABLE}'
                 when status = 'invalid' then '{GAVE_UP}' end as error_type""",
        "place as tries",
        "elapsed_s",
        "asset",
        "called_at as scored_at",
        f"if(success, model_version, '{FAILED_VERSION}') as model_version",
        *_scores_if("success"),
        "if(success, reply, null) as raw_analysis",
        "retried",
        "setback",
        "invalid_replies > 0 as was_invalid",
        "quota_errors",
    )


def get_first_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each article's outcome from its earliest batch."""
    return top_n_per_group(outcomes, ["article_url"], ["batch_id"], 1).drop("place")


def batch_metrics(outcomes: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute per-batch totals, mean seconds per article, failures by type and success rate by source domain.

    ``run_date`` is the date of the batch's last outcome. Outcomes are pre-aggregated by source and by
    error type, so the arrays hold one entry per source or error type rather than per article.
    ``extra_group_cols`` are added to the grouping key, splitting a batch into one row per group.
    """
    group_cols = ["batch_id", *extra_group_cols]
    subtotals = (
        outcomes.withColumn("source", url_domain("article_url"))
        .groupingSets(
            [[*group_cols, "source"], [*group_cols, "error_type"]],
            *group_cols,
            "source",
            "error_type",
        )
        .agg(
            (grouping("source") == 0).alias("per_source"),
            count("*").alias("count"),
            count_if("success").alias("successes"),
            F.sum("elapsed_s").alias("seconds"),
            F.max("scored_at").alias("finished_at"),
        )
    )
    total = expr("sum(count) filter (where per_source)")
    successes = expr("sum(successes) filter (where per_source)")
    errors = expr(
        "collect_list(struct(error_type, count)) filter (where error_type is not null)"
    )
    source_stats = expr(
        "collect_list(struct(source, successes / count as success_rate)) filter (where per_source)"
    )
    return subtotals.groupBy(group_cols).agg(
        utc_date(F.max("finished_at")).alias("run_date"),
        total.alias("total_articles"),
        successes.alias("successful_scrapes"),
        (total - successes).alias("failed_scrapes"),
        (expr("sum(seconds) filter (where per_source)") / total).alias(
            "avg_processing_time"
        ),
        sort_array(errors).alias("errors"),
        sort_array(source_stats).alias("source_stats"),
    )


def compute_recorded_batch_metrics(calls: DataFrame) -> DataFrame:
    """Compute ``batch_metrics`` from recorded calls, dated by each batch's last call, even one after a final outcome."""
    metrics = batch_metrics(resolve_retry_outcomes(calls))
    run_dates = calls.groupBy("batch_id").agg(
        utc_date(F.max("called_at")).alias("run_date")
    )
    return metrics.drop("run_date").join(run_dates, "batch_id").select(metrics.columns)
