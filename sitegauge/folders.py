"""Shared storage utilities: checkpoints, scratch directories and Hadoop file system access."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is accessible to all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="sitegauge-")
        )
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_out(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet, so that the optimizer sees their actual size.

    A checkpoint from `materialize` retains its plan's size estimate. In iterative self-joins that
    estimate is squared on every iteration, until computing it takes longer than the job itself.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame,
    metric: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize `rows` using `keep`, and observe the aggregate `metric` in the same job."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the subdirectory `name` of `out_dir`, or a scratch path if `out_dir` is not set."""
    return f"{out_dir}/{name}" if out_dir else new_scratch_path(spark, name)


def split_filesystem_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split `path` into its file system URI, such as "hdfs://host", and its absolute path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that PyArrow can resolve from within a task."""
    fs_uri, absolute_path = split_filesystem_path(spark, path)
    return fs_uri.replace("s3a:", "s3:") + quote(absolute_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory `path` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in the directory `path`, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the directory `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_number(spark: SparkSession, path: str, number: int) -> None:
    """Overwrite the file `path` with `number` as a 64-bit integer."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeLong(number)


def read_number(spark: SparkSession, path: str) -> int | None:
    """Return the value from `write_number`, or None if the file is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readLong()
    except Py4JJavaError:
        return None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
