"""Linear models fitted with Spark ML and stored as a table of weights."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    exp,
    expr,
    inline,
    lit,
    reduce,
    struct,
    unwrap_udt,
)

from moodtape.session import run_concurrently
from moodtape.settings import DECIMALS

# Term name for the intercept, chosen so that it can't collide with a word or a column name.
INTERCEPT = "(intercept)"


def fit(
    df: DataFrame,
    terms: Sequence[str],
    targets: Sequence[str],
    logistic: bool,
    penalty: float,
) -> DataFrame:
    """Fit ridge or logistic regressions on the ``features`` vector; return a ``weight`` per ``target`` and ``term``.

    Two all-zero examples with opposite labels are added as a prior. They keep the model neutral when
    there is no training data, and its weights finite when a class is missing.
    """
    spark = df.sparkSession
    prior_df = spark.range(0, 2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(terms))),
        *(expr("id" if logistic else "2 * id - 1") for _ in targets),
    )
    train_df = (
        df.select("features", *(col(name).cast("double") for name in targets))
        .union(prior_df)
        .persist()
    )

    def fit_target(target: str) -> pa.Table:
        estimator = (
            LogisticRegression(tol=1e-4)
            if logistic
            else LinearRegression(solver="l-bfgs")
        )
        model = estimator.setLabelCol(target).setRegParam(penalty).fit(train_df)
        weights = [model.intercept, *model.coefficients.toArray()]
        return pa.table(
            {
                "target": [target] * len(weights),
                "term": [INTERCEPT, *terms],
                "weight": weights,
            }
        )

    try:
        train_df.count()
        return spark.createDataFrame(
            pa.concat_tables(
                run_concurrently(spark, *(partial(fit_target, t) for t in targets))
            )
        )
    finally:
        train_df.unpersist()


class LinearModel(NamedTuple):
    """In-memory ``weights`` keyed by target and term. Their size is bounded by the number of training features."""

    weights: dict[str, dict[str, float]]

    @classmethod
    def load(cls, weights_df: DataFrame) -> Self:
        weights = defaultdict(dict)
        for target, term, weight in weights_df.select(
            "target", "term", "weight"
        ).collect():
            weights[target][term] = weight
        return cls(dict(weights))

    @property
    def terms(self) -> list[str]:
        return sorted(set().union(*self.weights.values()) - {INTERCEPT})

    def predict(self, df: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Return the raw ``value`` and, for logistic models, the ``probability`` per input row and ``target``.

        These columns replace the ``features`` vector, whose entries correspond to ``terms``. Requires no shuffle.
        """
        passthrough_cols = df.drop("features").columns
        predictions = []
        for i, (target, weights) in enumerate(self.weights.items()):
            coefficients = Vectors.dense([weights.get(term, 0.0) for term in terms])
            output_col = f"products_{i}"
            df = ElementwiseProduct(
                scalingVec=coefficients, inputCol="features", outputCol=output_col
            ).transform(df)
            value = reduce(
                unwrap_udt(output_col)["values"],
                lit(weights[INTERCEPT]),
                lambda acc, x: acc + x,
            )
            predictions.append(
                struct(lit(target).alias("target"), value.alias("value"))
            )
        probability = 1 / (1 + exp(-col("value")))
        return df.select(*passthrough_cols, inline(array(predictions))).withColumn(
            "probability", probability
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target: str
) -> tuple[int, list[float] | None]:
    """Fit ordinary least squares; return the row count and ``[intercept, *slopes]`` (None if not unique).

    Computes the means and covariances in a single aggregation, then solves the normal equations on the driver.
    """
    columns = [*feature_cols, target]
    cov_exprs = (
        f"covar_pop({row}, {column})" for row in feature_cols for column in columns
    )
    count, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(cov_exprs)})",
    ).first()
    if count <= len(feature_cols):
        return count, None
    covariances = np.reshape(covariances, (len(feature_cols), len(columns)))
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    tolerance = 10.0**-DECIMALS
    if (
        stddevs.min() <= tolerance
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs)).min() <= tolerance
    ):
        return count, None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    return count, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
