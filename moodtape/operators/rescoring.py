"""Derive the final state of the sentiment table from scoring calls, regardless of their arrival order.

A run deletes all failures and then inserts a row for each of its articles that has none. An article without an
external score therefore ends up with its earliest success, or else its failure in the latest run, or else no row.
This depends only on the article's own calls and on which run is the latest, so runs never need to be replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from moodtape.functions.scores import is_failed_scoring
from moodtape.operators.scoring import SCORE_KEY, get_first_outcomes
from moodtape.operators.skew import lookup_join
from moodtape.sources.tables import ARTICLE_SENTIMENTS


def trace_scores_to_calls(
    sentiments: DataFrame, received_calls: DataFrame
) -> DataFrame:
    """Return the successful scores with the ``received_after`` of their source call, or null if no call matches."""
    source_calls = received_calls.groupBy("article_url", "called_at", "reply").agg(
        F.min("received_after")
    )
    return lookup_join(
        sentiments.filter(~is_failed_scoring()),
        source_calls.toDF(*SCORE_KEY, "received_after"),
        SCORE_KEY,
    )


def exclude_externally_scored(calls: DataFrame, traced_scores: DataFrame) -> DataFrame:
    """Drop calls for articles scored by another source, since no run inserts a row for those articles."""
    externally_scored = (
        traced_scores.filter("received_after is null").select("article_url").distinct()
    )
    return lookup_join(calls, externally_scored, ["article_url"], "left_anti")


def resolve_final_sentiments(outcomes: DataFrame, latest_batch_id: int) -> DataFrame:
    """Return the sentiment rows that remain after all runs through the latest, at most one per article."""
    successes = get_first_outcomes(outcomes.filter("success"))
    failures = outcomes.filter(col("batch_id") == latest_batch_id).join(
        successes, "article_url", "left_anti"
    )
    return successes.unionByName(failures).select(*ARTICLE_SENTIMENTS.stored_types)


def sentiment_edits(traced_scores: DataFrame, target: DataFrame) -> DataFrame:
    """Return the changes that turn ``traced_scores`` into ``target``, assuming all failures have been deleted.

    Rows are inserts unless flagged ``withdrawn``, meaning a late-arriving call has superseded their outcome.
    """
    internal_scores = traced_scores.filter("received_after is not null")
    deletes = internal_scores.join(
        internal_scores.select(target.columns).exceptAll(target),
        "article_url",
        "left_semi",
    )
    inserts = target.exceptAll(internal_scores.select(target.columns))
    changes = deletes.unionByName(inserts, allowMissingColumns=True)
    return changes.withColumn("withdrawn", isnotnull("received_after"))
