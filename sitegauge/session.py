"""Spark session configuration tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from sitegauge.folders import is_local

# Performance tuning only: results do not depend on these, and user-set values take precedence.
TUNING_CONFIG = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports and sitemaps compress about 15x and are expensive to parse, so even a few
    # megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "131072",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
    # A sitemap can be several megabytes, and a batch of rows must fit in one buffer.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Allow loop iterations and merge batches to share the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Settings that only take effect at session startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep short concurrent jobs from queuing behind a full scan of the reports.
    "spark.scheduler.mode": "FAIR",
    # Each stream start clones the session, which with isolation would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution (AQE) sends the full plan description to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# For range partitioning, Spark samples keys for each shuffle partition and collects them on the
# driver. With many partitions, the per-partition sample size is reduced to target this total.
TOTAL_RANGE_SAMPLE_SIZE = 20_000
_RANGE_SAMPLE_SIZE_SETTING = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_MIN_SAMPLES_PER_PARTITION = 5

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults without overriding values already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    # A few tasks per core keep all cores busy even when a filter skips most of a file. A cluster
    # may still scale up, so on a cluster the count never falls below Spark's default.
    num_tasks = 3 * cores if is_local(spark) else max(3 * cores, 200)
    parallelism_config = {
        "spark.sql.shuffle.partitions": cores if is_local(spark) else num_tasks,
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
    }
    if (
        not is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # AQE coalesces small partitions, but never splits the partitions of an aggregation.
        parallelism_config[_INITIAL_PARTITIONS_SETTING] = 16 * num_tasks
    set_defaults(spark, TUNING_CONFIG | parallelism_config)
    _limit_range_sample_size(spark)
    return spark


def _limit_range_sample_size(spark: SparkSession) -> None:
    """Cap the range partitioning sample size.

    The samples only set partition boundaries, and AQE coalesces the partitions by actual size.
    """
    conf = spark.conf
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = max(
        TOTAL_RANGE_SAMPLE_SIZE // num_partitions, _MIN_SAMPLES_PER_PARTITION
    )
    if sample_size < int(conf.get(_RANGE_SAMPLE_SIZE_SETTING)):
        set_defaults(spark, {_RANGE_SAMPLE_SIZE_SETTING: sample_size})


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply the `settings` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporarily(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a built-in Spark setting for the duration of a `with` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("sitegauge").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
