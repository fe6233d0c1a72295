"""Streaming jobs, run by replaying the historical data in a data directory.

Each returns its job's published output once all batches are processed. Use the `watch` command to
run a job continuously on growing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.plans.data import AuditData
