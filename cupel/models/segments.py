"""K-means user segmentation on order count, order size and idle time."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import mean_and_deviation
from cupel.workspace import materialize

_MIN_TASKS = 8
_USERS_PER_TASK = 250_000


def _with_scaled_features(users: DataFrame) -> DataFrame:
    """Add ``point``, an array of standardised features rounded to remove floating-point noise."""
    log_order_size = F.round(F.log(F.least("avg_order", F.lit(sys.float_info.max))), 8)
    features = [
        F.log("total_orders"),
        log_order_size,
        F.col("days_since_last").cast("double"),
    ]
    feature_stats = users.agg(*map(mean_and_deviation, features)).first()
    scaled_features = [
        (
            F.round((feature - stats.mean) / stats.deviation, 6)
            if stats.deviation
            else F.lit(0.0)
        )
        for feature, stats in zip(features, feature_stats, strict=True)
    ]
    return users.withColumn("point", F.array(*scaled_features))


def segment_users(users: DataFrame, n_segments: int = 4, seed: int = 1) -> DataFrame:
    """Assign each user with a known idle time a ``segment``, numbered from 1 by descending size.

    Users with identical features are fitted as one weighted point, so that duplicates cannot be
    chosen as several initial centroids. Points are partitioned and sorted by value alone, so
    initialisation is deterministic for a given seed.
    """
    columns = ["user_id", "total_orders", "avg_order", "days_since_last"]
    eligible_users = materialize(
        users.filter(F.col("days_since_last").isNotNull()).select(columns)
    )
    n_users = eligible_users.count()
    if not n_users:
        return eligible_users.withColumn("segment", F.lit(1))

    scaled_users = _with_scaled_features(eligible_users)
    vector = array_to_vector(F.col("point"))
    points = materialize(scaled_users.groupBy("point").agg(F.count("*").alias("users")))
    n_partitions = max(_MIN_TASKS, n_users // _USERS_PER_TASK)
    points = points.repartition(n_partitions, "point").sortWithinPartitions("point")
    points = points.withColumn("features", vector)
    kmeans = KMeans(
        k=n_segments, seed=seed, weightCol="users", initSteps=4, maxIter=100, tol=1e-3
    )
    # The block solver fails when there are fewer points than segments.
    model = kmeans.setSolver("row").fit(points)

    cluster_sizes = (
        model.transform(points).groupBy("prediction").agg(F.sum("users").alias("users"))
    )
    ranked_clusters = cluster_sizes.orderBy(F.desc("users"), "prediction").take(
        n_segments
    )
    ids_by_size = [row.prediction for row in ranked_clusters]
    segment = (
        F.array_position(F.lit(ids_by_size), F.col("prediction"))
        .cast("int")
        .alias("segment")
    )
    return model.transform(scaled_users.withColumn("features", vector)).select(
        *columns, segment
    )
