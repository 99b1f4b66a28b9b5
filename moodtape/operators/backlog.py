"""Find and drain the backlog of scraped articles that still need scoring."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, count_if, expr, zeroifnull

from moodtape.functions.replies import scoring_prompt
from moodtape.functions.scores import is_failed_scoring
from moodtape.operators.ranking import (
    assign_batches,
    with_running_total,
    with_group_row_number,
)
from moodtape.operators.skew import lookup_join, prefilter_if_large
from moodtape.operators.texts import is_scorable
from moodtape.operators.tuning import materialize_for_size_stats

BATCH_SIZE = 30

# Number of initial drain passes that are written individually. Few articles fail more often than this.
SINGLE_PASSES = 32


def get_scraped_urls(texts_df: DataFrame) -> DataFrame:
    """Return the ``article_url`` of every scorable text."""
    return texts_df.filter(is_scorable()).selectExpr("url as article_url")


def find_unscored_urls(scraped_df: DataFrame, sentiments_df: DataFrame) -> DataFrame:
    """Return the distinct scraped URLs that have no successful score, with a ``failed_before`` flag."""
    attempts_df = sentiments_df.select(
        "article_url", is_failed_scoring().alias("failed")
    )
    return (
        scraped_df.selectExpr("article_url", "true as scraped")
        .unionByName(attempts_df, allowMissingColumns=True)
        .groupBy("article_url")
        .agg(
            bool_or("scraped").alias("scraped"),
            bool_and("failed").alias("always_failed"),
        )
        .filter("scraped and always_failed is not false")
        .selectExpr("article_url", "always_failed is true as failed_before")
    )


def update_unscored_urls(
    pending_df: DataFrame, new_texts_df: DataFrame, sentiments_df: DataFrame
) -> DataFrame:
    """Incrementally update a ``find_unscored_urls`` result, ``pending_df``, with the texts scraped since.

    As long as successful scores are retained, no other URL can need scoring, so only these are looked up.
    """
    candidates_df = materialize_for_size_stats(
        pending_df.select("article_url")
        .union(get_scraped_urls(new_texts_df))
        .distinct(),
        "candidates",
    )
    return find_unscored_urls(
        candidates_df, prefilter_if_large(sentiments_df, candidates_df)
    )


def get_texts_for_urls(urls_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return all scorable texts for the URLs, including duplicates. Texts aren't shuffled if ``urls_df`` is small."""
    urls_df = materialize_for_size_stats(urls_df, "backlog")
    articles = texts_df.filter(is_scorable()).selectExpr(
        "url as article_url", "text as article_text"
    )
    return lookup_join(
        prefilter_if_large(articles, urls_df.select("article_url")),
        urls_df,
        ["article_url"],
        "inner",
    )


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate articles by URL, keeping the text that sorts last."""
    return articles.groupBy("article_url").agg(
        F.max("article_text").alias("article_text")
    )


def build_prompt_batches(articles: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Assign distinct (URL, text) pairs to numbered batches and add their initial and retry prompts."""
    sort_cols = ["article_url", "article_text"]
    return assign_batches(
        articles.select(sort_cols).distinct(), sort_cols, size
    ).select(
        "batch_no",
        "slot",
        *sort_cols,
        scoring_prompt("article_text").alias("prompt"),
        scoring_prompt("article_text", retry=True).alias("retry_prompt"),
    )


def build_drain_schedule(urls_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return each backlog URL's outcomes up to and including its first success, numbered by ``round_no``.

    ``outcomes_df`` must contain only backlog URLs. A URL with no outcomes gets one row with null outcome columns.
    """
    first_success_df = outcomes_df.groupBy("article_url").agg(
        expr("min(batch_id) filter (where success) as last_batch")
    )
    numbered_df = with_group_row_number(
        outcomes_df, "article_url", ["batch_id"], "round_no"
    )
    attempts_df = lookup_join(numbered_df, first_success_df, ["article_url"]).filter(
        "(batch_id > last_batch) is not true"
    )
    pending_df = urls_df.join(first_success_df, "article_url", "left_anti")
    return attempts_df.drop("last_batch").unionByName(
        pending_df, allowMissingColumns=True
    )


def iter_drain_steps(num_passes: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (first, last) pass range for each write step of a drain.

    After ``SINGLE_PASSES`` passes the step size grows exponentially, so an article that fails a million times
    takes about fifty steps. The final pass always gets its own step, since only its failures are not purged afterwards.
    """
    completed = 0
    while completed < num_passes:
        last_pass = (
            completed + 1
            if completed < SINGLE_PASSES
            else max(min(2 * completed, num_passes - 1), completed + 1)
        )
        yield completed + 1, last_pass
        completed = last_pass


def summarize_drain_progress(schedule_df: DataFrame) -> DataFrame:
    """Return the attempted, succeeded, failed and remaining counts for each ``round_no`` of a schedule."""
    # URLs with no outcomes go in round 0, so they count toward the backlog before the first pass.
    counts_df = schedule_df.groupBy(zeroifnull("round_no").alias("round_no")).agg(
        count("*").alias("attempted"), count_if("success").alias("succeeded")
    )
    return (
        with_running_total(
            counts_df,
            "round_no",
            expr("if(round_no <= 1, attempted, 0) - succeeded"),
            "remaining",
        )
        .filter("round_no > 0")
        .selectExpr(
            "round_no",
            "attempted",
            "succeeded",
            "attempted - succeeded as failed",
            "remaining",
        )
    )
