"""Bag-of-words models for scoring articles, trained on the scoring model's past outputs.

Words are hashed into ``NUM_HASH_BUCKETS`` buckets, which bounds model size without truncating the
vocabulary. Words that collide share a weight. A model's terms are the bucket indices.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, Interaction, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bool_or,
    col,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    unwrap_udt,
)

from moodtape.functions.numbers import clamp, round_for_comparison
from moodtape.functions.scores import has_score, is_relevant
from moodtape.functions.text import words
from moodtape.models import linear
from moodtape.operators.texts import deduplicate_texts
from moodtape.operators.tuning import (
    repartition_small_input,
    with_columns_evaluated_once,
)
from moodtape.settings import ASPECTS

NUM_HASH_BUCKETS = 1 << 20

# Feature selection keeps buckets whose effect is more than this many standard errors from zero.
MIN_EVIDENCE = 3.0

REG_PARAM = 0.05

# Model version stored with scores produced by these models. Those scores are excluded from training.
LEARNED_MODEL_VERSION = "learned-text"


def build_labelled_articles(texts_df: DataFrame, sentiments_df: DataFrame) -> DataFrame:
    """Build one example per scraped and scored URL: text, first scoring time, mean ``label`` and aspect flags."""
    labels_df = (
        sentiments_df.filter(
            has_score() & ~col("model_version").eqNullSafe(LEARNED_MODEL_VERSION)
        )
        .groupBy(col("article_url").alias("url"))
        .agg(
            F.min("scored_at").alias("scored_at"),
            avg("overall_sentiment").alias("label"),
            *(bool_or(is_relevant(aspect)).alias(aspect) for aspect in ASPECTS),
        )
    )
    return deduplicate_texts(texts_df).join(labels_df, "url")


def _with_term_frequencies(articles_df: DataFrame) -> DataFrame:
    """Add sparse per-bucket ``counts`` and ``word_amount``, a length normalization factor of 1 / sqrt(word count)."""
    tokenized_df = with_columns_evaluated_once(
        repartition_small_input(articles_df), words=words("text")
    )
    counts_df = HashingTF(
        numFeatures=NUM_HASH_BUCKETS, inputCol="words", outputCol="counts"
    ).transform(tokenized_df)
    return counts_df.withColumn(
        "word_amount", 1 / sqrt(greatest(size("words"), lit(1)))
    )


def _with_features(articles_df: DataFrame, buckets: list[int]) -> DataFrame:
    sliced_df = VectorSlicer(
        inputCol="counts", outputCol="chosen", indices=buckets
    ).transform(_with_term_frequencies(articles_df))
    # Interaction requires ML attribute metadata to treat the vector entries as numeric.
    sliced_df = sliced_df.withMetadata(
        "chosen", {"ml_attr": {"attrs": {}, "num_attrs": len(buckets)}}
    )
    scaled_df = Interaction(
        inputCols=["chosen", "word_amount"], outputCol="features"
    ).transform(sliced_df)
    return scaled_df.select(*articles_df.drop("text").columns, "features")


def select_features(training: DataFrame, targets: Sequence[str]) -> list[int]:
    """Return the sorted indices of buckets whose articles differ significantly from the mean on any target."""
    means = training.select(
        *(avg(col(target).cast("double")) for target in targets)
    ).first()

    def abs_z_score(target: str, mean: float | None) -> Column:
        deviation = (col(target).cast("double") - (mean or 0.0)) * col("word_amount")
        return try_divide(F.abs(F.sum(deviation)), sqrt(F.sum(deviation * deviation)))

    significant_df = (
        _with_term_frequencies(training)
        .select(
            *targets,
            "word_amount",
            explode(unwrap_udt("counts")["indices"]).alias("slot"),
        )
        .groupBy("slot")
        .agg(
            round_for_comparison(
                array_max(array(*map(abs_z_score, targets, means)))
            ).alias("evidence")
        )
        .filter(col("evidence") > MIN_EVIDENCE)
    )
    return sorted(significant_df.toArrow()["slot"].to_pylist())


def _train(training: DataFrame, targets: Sequence[str], logistic: bool) -> DataFrame:
    # Spark ML requires at least one feature.
    buckets = select_features(training, targets) or [0]
    return linear.fit(
        _with_features(training, buckets),
        list(map(str, buckets)),
        targets,
        logistic,
        REG_PARAM,
    )


def train_sentiment(training: DataFrame) -> DataFrame:
    """Return ridge regression weights for ``label``, fitted on selected features of ``build_labelled_articles`` rows."""
    return _train(training, ["label"], logistic=False)


def train_relevance(training: DataFrame) -> DataFrame:
    """Return logistic regression weights per aspect, fitted on shared features of ``build_labelled_articles`` rows."""
    return _train(training, ASPECTS, logistic=True)


def _predict(articles_df: DataFrame, weights: DataFrame) -> DataFrame:
    model = linear.LinearModel.load(weights)
    return model.predict(
        _with_features(articles_df, list(map(int, model.terms))), model.terms
    )


def predict_sentiment(articles_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each article's ``text`` with a sentiment ``prediction`` clamped to [-1, 1]."""
    prediction = clamp("value", -1.0, 1.0).alias("prediction")
    return _predict(articles_df, weights).select(
        *articles_df.drop("text").columns, prediction
    )


def predict_relevance(articles_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per article and ``aspect``, replacing ``text`` with the ``probability`` that it is relevant."""
    return _predict(articles_df, weights).selectExpr(
        *articles_df.drop("text").columns, "target as aspect", "probability"
    )
