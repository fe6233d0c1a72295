"""Cluster pages by performance profile to find groups that may benefit from the same fix."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.numbers import round_for_comparison
from sitegauge.metrics import DISPLAY_METRICS
from sitegauge.operators.reports import PAGE_KEY, filter_known_pages
from sitegauge.session import run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
SEEDS = (1, 2, 3)

_PAGES_PER_TASK = 50_000
_MIN_TASKS, _MAX_TASKS = 4, 20_000


def cluster_pages(results: DataFrame, clusters: int = 5) -> DataFrame:
    """Return the `results` count, mean display metrics and k-means `cluster` per page and mode.

    Each mode is clustered separately on the standardized logarithms of the means. Pages with a
    null mean are dropped. Clusters are numbered from fastest (0) to slowest.
    """
    profiles = materialize(
        filter_known_pages(results)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("results"),
            *(F.avg(name).alias(name) for name in DISPLAY_METRICS),
        )
        .dropna()
        .withColumn(
            "logs",
            F.array(*(round_for_comparison(F.log1p(name)) for name in DISPLAY_METRICS)),
        )
    )
    log_cols = [F.col("logs")[i] for i in range(len(DISPLAY_METRICS))]
    # Each device mode gets its own model. Safe to collect: one small row per mode.
    mode_stats = profiles.groupBy("mode").agg(
        F.count("*").alias("pages"),
        F.count_distinct(F.xxhash64("logs")).alias("different"),
        F.array(*(round_for_comparison(F.avg(col)) for col in log_cols)).alias("means"),
        F.array(*(round_for_comparison(F.stddev_pop(col)) for col in log_cols)).alias(
            "spreads"
        ),
    )
    jobs = [
        partial(_cluster_mode, profiles, mode, clusters)
        for mode in mode_stats.collect()
    ]
    empty_df = profiles.withColumn("cluster", F.lit(0)).limit(0)
    clustered_dfs = run_concurrently(results.sparkSession, *jobs)
    return reduce(DataFrame.unionByName, clustered_dfs, empty_df).drop("logs")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the number of `pages` and the mean display metrics for each mode and cluster."""
    means = (F.avg(name).alias(name) for name in DISPLAY_METRICS)
    return clustered.groupBy("mode", "cluster").agg(F.count("*").alias("pages"), *means)


def _cluster_mode(profiles: DataFrame, mode: Row, clusters: int) -> DataFrame:
    def standardize(index: int) -> Column:
        stddev = mode.spreads[index]
        return (
            (F.col("logs")[index] - mode.means[index]) / stddev
            if stddev
            else F.lit(0.0)
        )

    mode_profiles = profiles.filter(F.col("mode") == mode.mode)
    if mode.different == 1:
        return mode_profiles.withColumn("cluster", F.lit(0))
    features = array_to_vector(F.array(*map(standardize, range(len(DISPLAY_METRICS)))))
    # K-means samples initial centroids per partition. Deriving the partitioning and row order
    # from the data alone keeps results reproducible on any Spark cluster.
    num_partitions = min(_MIN_TASKS + mode.pages // _PAGES_PER_TASK, _MAX_TASKS)
    partitioned = mode_profiles.repartition(num_partitions, "requested_url")
    training_df = partitioned.sortWithinPartitions("requested_url").withColumn(
        "features", features
    )
    # Spark fails if it finds fewer than k initial centroids. Each init step adds at least one.
    k = min(clusters, mode.different)
    estimators = (
        KMeans(
            k=k,
            initSteps=k - 1,
            seed=seed,
            maxIter=100,
            tol=0.01,
            predictionCol="cluster",
        )
        for seed in SEEDS
    )
    models = run_concurrently(
        training_df.sparkSession, *(partial(est.fit, training_df) for est in estimators)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    cluster_ranks = F.lit(np.argsort(np.argsort(centroid_sums)).tolist())
    predictions = best_model.transform(mode_profiles.withColumn("features", features))
    return predictions.withColumn("cluster", cluster_ranks[F.col("cluster")]).drop(
        "features"
    )
