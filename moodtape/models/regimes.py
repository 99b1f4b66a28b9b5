"""Market regimes: k-means on the four components of the fear and greed index.

Spark ML samples initial centroids per partition, so its results vary with the size of the Spark cluster.
This implementation initializes them deterministically by repeatedly bisecting the cluster with the highest inertia.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, avg, count, expr, lit

from moodtape.functions.scores import COMPONENTS
from moodtape.operators.series import HOUR_KEY
from moodtape.session import materialize
from moodtape.settings import NEUTRAL

Centroids = Sequence[Sequence[float]]

# K-means converges once an iteration reassigns at most this fraction of rows, and raises if none does.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 200


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's index. A single array literal lets Spark reuse generated code for new centroids."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    distance_sql = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(COMPONENTS)
    )
    return expr(
        f"array_min(transform(array({centroids_sql}), (centre, place) -> struct({distance_sql}, place as place))).place"
    )


def _summarize_clusters(
    points_df: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Collect statistics for each non-empty cluster. ``moved`` counts the points reassigned to it."""
    point_sql = f"array({', '.join(COMPONENTS)})"
    agg_exprs = (
        "count(*) as hours",
        "count_if(nearest != nearest_before) as moved",
        "avg(fear_greed) as fear_greed",
        f"array({', '.join(f'avg({name})' for name in COMPONENTS)}) as mean",
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in COMPONENTS)}) as width",
        f"array(min({point_sql}), max({point_sql})) as ends",
    )
    assigned_df = points_df.withColumns(
        {
            "nearest": _nearest_centroid(centroids),
            "nearest_before": _nearest_centroid(prev_centroids),
        }
    )
    return sorted(assigned_df.groupBy("nearest").agg(*map(expr, agg_exprs)).collect())


def _settle(points_df: DataFrame, k: int) -> tuple[Centroids, list[Row]]:
    """Run k-means to convergence and return the centroids and their cluster statistics."""
    centroids = [[NEUTRAL] * len(COMPONENTS)]
    clusters = _summarize_clusters(points_df, centroids, centroids)
    if not clusters:
        return centroids, clusters
    for _ in range(MAX_ITERATIONS):
        splittable = [
            cluster for cluster in clusters if cluster.ends[0] != cluster.ends[1]
        ]
        to_split = (
            max(splittable, key=lambda cluster: cluster.width)
            if splittable and len(clusters) < k
            else None
        )
        next_centroids = [
            cluster.mean for cluster in clusters if cluster is not to_split
        ] + (to_split.ends if to_split else [])
        next_clusters = _summarize_clusters(points_df, next_centroids, centroids)
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in next_clusters)
            for name in ("moved", "hours")
        )
        if not to_split and num_reassigned <= CONVERGENCE_THRESHOLD * num_points:
            return centroids, clusters
        centroids, clusters = next_centroids, next_clusters
    raise RuntimeError(f"{k} regimes did not settle within {MAX_ITERATIONS} steps")


def with_regimes(index_df: DataFrame, k: int = 5) -> DataFrame:
    """Assign each hour of the index a ``regime``, numbered in ascending order of mean ``fear_greed``.

    Null components are imputed as neutral. No regime is empty, and there are fewer than ``k`` regimes only if
    there are fewer than ``k`` distinct points.
    """
    points_df = materialize(
        index_df.select(*HOUR_KEY, *COMPONENTS, "fear_greed").fillna(
            NEUTRAL, COMPONENTS
        ),
        "points",
    )
    centroids, clusters = _settle(points_df, k)
    sorted_cluster_ids = [
        cluster.nearest
        for cluster in sorted(clusters, key=lambda cluster: cluster.fear_greed)
    ]
    regime = (
        array_position(
            lit(sorted_cluster_ids).cast("array<int>"), _nearest_centroid(centroids)
        )
        - 1
    )
    return points_df.withColumn("regime", regime.cast("int"))


def summarize_regimes(hourly_df: DataFrame) -> DataFrame:
    """Return the hour count, mean component scores and mean ``fear_greed`` for each regime."""
    means = (avg(name).alias(name) for name in (*COMPONENTS, "fear_greed"))
    return hourly_df.groupBy("regime").agg(count("*").alias("hours"), *means)
