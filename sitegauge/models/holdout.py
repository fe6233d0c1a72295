"""Time-based holdout split: exclude recent scans from training for realistic evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.times import MICROS_PER_DAY, to_epoch_micros


def mark_held_out(scans: DataFrame, days: int = 30) -> DataFrame:
    """Return (scan_id, held_out), flagging scans started less than `days` before the latest."""
    latest_micros = scans.agg(to_epoch_micros(F.max("started_at"))).first()[0]
    is_recent = (
        F.lit(latest_micros) - to_epoch_micros("started_at") < days * MICROS_PER_DAY
    )
    return scans.select("scan_id", is_recent.alias("held_out"))
