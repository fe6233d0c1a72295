"""Tests for Spark session tuning on large clusters."""

from pyspark.sql import functions as F

from sitegauge.operators.ordering import OrderedGroups
from sitegauge.session import apply_tuning_defaults

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
RANGE_SAMPLE_SIZE_SETTING = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


def test_high_partition_count_caps_range_sample_size_and_preserves_order(spark):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS_SETTING, 3200)
    assert (
        3200 * int(apply_tuning_defaults(session).conf.get(RANGE_SAMPLE_SIZE_SETTING))
        <= 20_000
    )
    df = session.range(200_000).withColumn("group", F.col("id") % 2)
    numbered_df = OrderedGroups(df, ["group"], ["id"]).with_numbers("place").rows
    assert (
        numbered_df.filter(F.col("place") == F.floor(F.col("id") / 2) + 1).count()
        == 200_000
    )


def test_user_configured_range_sample_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS_SETTING, 3200)
    session.conf.set(RANGE_SAMPLE_SIZE_SETTING, 77)
    assert apply_tuning_defaults(session).conf.get(RANGE_SAMPLE_SIZE_SETTING) == "77"
