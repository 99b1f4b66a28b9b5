"""Jobs that train and save a model, then reload it to predict on unseen examples."""

import math
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from moodtape.functions.times import run_label
from moodtape.models import market, text
from moodtape.models.holdout import split_by_date
from moodtape.models.linear import LinearModel
from moodtape.models.regimes import summarize_regimes, with_regimes
from moodtape.models.text_scorer import build_learned_model
from moodtape.operators import backlog
from moodtape.operators.inference import RateLimit
from moodtape.plans.index import load_index_inputs, compute_weekly_index
from moodtape.plans.market import get_week_start
from moodtape.plans.remote import score_backlog
from moodtape.plans.score import scoring_backlog
from moodtape.session import run_concurrently, materialize
from moodtape.settings import AS_OF, ASPECTS, resolve_run_time
from moodtape.sources import tables
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse


def _train_and_reload(
    store: Warehouse,
    table: Table,
    examples: DataFrame,
    time_col: str,
    train: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Train on the older examples and save the model; return the newer, held-out examples and the reloaded weights."""
    training, held_out = split_by_date(materialize(examples, "examples"), time_col)
    store.replace(table, train(training))
    return held_out, store.read(table)


def _load_labelled_articles(store: Warehouse) -> DataFrame:
    return text.build_labelled_articles(
        store.read(tables.URL_TEXT), store.read(tables.ARTICLE_SENTIMENTS)
    )


def text_sentiment_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a local sentiment model on the stored scores, and predict on the latest articles."""
    store = Warehouse(spark, data_dir, work_dir)
    held_out, weights = _train_and_reload(
        store,
        tables.SENTIMENT_WEIGHTS,
        _load_labelled_articles(store),
        "scored_at",
        text.train_sentiment,
    )
    return text.predict_sentiment(held_out.select("url", "label", "text"), weights)


def aspect_relevance_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train an aspect relevance classifier on the stored flags, and predict on the latest articles."""
    store = Warehouse(spark, data_dir, work_dir)
    held_out, weights = _train_and_reload(
        store,
        tables.RELEVANCE_WEIGHTS,
        _load_labelled_articles(store),
        "scored_at",
        text.train_relevance,
    )
    label = map_from_arrays(lit(list(ASPECTS)), array(*ASPECTS))[col("aspect")]
    return text.predict_relevance(held_out, weights).select(
        "url", "aspect", label.alias("label"), "probability"
    )


def learned_backlog_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return provisional scores for the backlog from the saved text model, training it first if it is missing.

    The scores aren't stored, so the model is never trained on its own predictions.
    """
    store = Warehouse(spark, data_dir, work_dir)
    if not store.exists(tables.SENTIMENT_WEIGHTS):
        text_sentiment_model(spark, data_dir, store.work.root)
    unscored = scoring_backlog(spark, data_dir, store.work.root)
    articles = backlog.deduplicate_articles(unscored).withColumnRenamed(
        "article_text", "text"
    )
    scores = text.predict_sentiment(articles, store.read(tables.SENTIMENT_WEIGHTS))
    return scores.withColumnRenamed("prediction", "overall_sentiment")


def local_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    articles_per_task: int = 50_000,
) -> DataFrame:
    """Score the backlog with the saved text models instead of the hosted model, and store and return the results.

    Missing models are trained first. Each task builds one scorer from the weights. The scores are treated like any
    others and remove their articles from the backlog, but their model version is excluded from training.
    """
    store = Warehouse(spark, data_dir, work_dir)
    label = run_label("local", resolve_run_time(as_of, work_dir))
    trainers = {
        tables.SENTIMENT_WEIGHTS: text_sentiment_model,
        tables.RELEVANCE_WEIGHTS: aspect_relevance_model,
    }

    def load_or_train(table: Table, work_root: str) -> LinearModel:
        if not store.exists(table):
            trainers[table](spark, data_dir, work_root)
        return LinearModel.load(store.read(table))

    model = build_learned_model(
        *run_concurrently(
            spark,
            *(partial(load_or_train, table, store.work.root) for table in trainers),
        )
    )
    rate_limit = RateLimit(
        math.inf, spark.sparkContext.defaultParallelism, articles_per_task
    )
    return score_backlog(store, model, rate_limit, label)


def price_direction_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a next-hour price direction classifier, and predict the probability of a rise for the latest hours."""
    store = Warehouse(spark, data_dir, work_dir)
    examples = market.build_direction_examples(
        load_index_inputs(store, with_quiet_hours=True)
    )
    held_out, weights = _train_and_reload(
        store, tables.DIRECTION_WEIGHTS, examples, "hour_start", market.train_direction
    )
    return market.predict_direction(held_out, weights)


def market_regime_clusters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    regimes: int = 5,
) -> DataFrame:
    """Cluster the last week's asset hours into market regimes, and write their summaries to ``market_regimes``."""
    store = Warehouse(spark, data_dir, work_dir)
    clustered = with_regimes(compute_weekly_index(store, as_of), regimes)
    store.replace(tables.MARKET_REGIMES, summarize_regimes(clustered))
    return clustered.drop("fear_greed")


def index_weight_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check the index's fixed weights against the last week, by regressing next-hour returns on its components."""
    inputs = load_index_inputs(
        Warehouse(spark, data_dir, work_dir),
        get_week_start(as_of),
        with_quiet_hours=True,
    )
    return market.fit_index_weights(inputs)
