"""Distribute each scan's audit tasks across parallel workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.outcomes import REPORT_KEY
from sitegauge.operators.tasks import TASK_ORDER

DEFAULT_WORKERS = 10


def assign_worker_queues(
    timed_tasks: DataFrame, num_workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Assign each task a 1-based `worker` and a `queue_no`, balancing by `expected_seconds`.

    Tasks that write the same file are grouped together. A scan's cumulative load is split into
    equal ranges, one per worker, and each group goes to the range containing its start offset.
    A worker's load therefore exceeds an even share by at most one group.
    """
    if num_workers < 1:
        raise ValueError("There must be at least one worker.")
    tasks = materialize(timed_tasks)
    # Use decimals so that the sum does not depend on row order.
    load = F.sum(F.col("expected_seconds").cast("decimal(18, 9)"))
    task_groups = tasks.groupBy(*REPORT_KEY).agg(
        load.alias("load"), F.min("pos").alias("first_pos")
    )
    cumulative_load = OrderedGroups(
        task_groups, ["scan_id"], ["first_pos", "report_path"]
    ).with_running_sum("load_so_far", F.col("load"), total="scan_load")
    start_offset = F.col("load_so_far").cast("decimal(24, 9)") - F.col("load")
    worker = (
        F.call_function("div", start_offset * num_workers, F.col("scan_load")) + 1
    ).cast("int")
    assigned = lookup_join(
        tasks,
        cumulative_load.rows.select(*REPORT_KEY, worker.alias("worker")),
        REPORT_KEY,
    )
    queues = OrderedGroups(assigned, ["scan_id", "worker"], TASK_ORDER).with_numbers(
        "queue_no"
    )
    return queues.rows.select(*tasks.columns, "worker", "queue_no")
