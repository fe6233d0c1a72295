"""Resolve scan options: defaults, URL source, run numbers and summary file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.text import is_non_empty, strip
from sitegauge.functions.urls import extract_raw_authority
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups

SINGLE = "single"
LIST = "list"
SITEMAP = "sitemap"
NO_SOURCE = "none"

# Default values for scan options that are null.
DEFAULT_OPTIONS = {"max_urls": 99999, "runs_per_url": 1, "disable_mobile": False}


def with_options(scans: DataFrame) -> DataFrame:
    """Fill in defaults and add the URL `source`, by precedence: single target, list, sitemap."""
    source = (
        F.when(is_non_empty("url_target"), SINGLE)
        .when(is_non_empty("csv_input_file"), LIST)
        .when(is_non_empty(strip("base_url")), SITEMAP)
        .otherwise(NO_SOURCE)
    )
    options = {
        name: F.coalesce(name, F.lit(value)) for name, value in DEFAULT_OPTIONS.items()
    }
    return scans.withColumns({**options, "source": source})


def validate_scans(scans: DataFrame, list_lines: DataFrame) -> DataFrame:
    """Apply `with_options` and add a `rejection` reason, which is null for valid scans."""
    list_files = (
        list_lines.select("csv_input_file")
        .distinct()
        .withColumn("list_exists", F.lit(True))
    )
    source = F.col("source")
    rejection = (
        F.when(source == NO_SOURCE, "no_source")
        .when((source == LIST) & F.col("list_exists").isNull(), "list_not_found")
        .when((source != SINGLE) & (F.col("max_urls") < 0), "negative_cap")
    )
    return (
        lookup_join(with_options(scans), list_files, ["csv_input_file"])
        .withColumn("rejection", rejection)
        .drop("list_exists")
    )


def filter_accepted(validated_scans: DataFrame) -> DataFrame:
    """Return the scans that passed validation."""
    return validated_scans.filter(F.col("rejection").isNull())


def filter_rejected(validated_scans: DataFrame) -> DataFrame:
    """Return the scans that failed validation."""
    return validated_scans.filter(F.col("rejection").isNotNull())


def get_run_ranges_at_start(scans: DataFrame, run_folders: DataFrame) -> DataFrame:
    """Return (scan_id, start_run, end_run), continuing from the highest run at each scan's start.

    This is an as-of join, implemented as a running maximum over the union of scans and folders per
    output directory, which avoids comparing every scan with every folder.
    """
    scan_starts = scans.select(
        "output_dir",
        F.col("started_at").alias("time"),
        "scan_id",
        _required_run_count().alias("needed"),
    )
    folders = (
        _parse_run_folders(run_folders)
        .withColumnRenamed("created_at", "time")
        .distinct()
    )
    events = scan_starts.unionByName(folders, allowMissingColumns=True)
    # A scan has a null `run`, so it sorts before a folder created at the same timestamp.
    timeline = OrderedGroups(events, ["output_dir"], ["time", "run", "scan_id"])
    highest_run = F.zeroifnull("highest_run")
    return (
        timeline.with_running_max("highest_run", F.col("run"))
        .rows.filter(F.col("scan_id").isNotNull())
        .select(
            "scan_id",
            (highest_run + 1).alias("start_run"),
            (highest_run + F.col("needed")).alias("end_run"),
        )
    )


def apply_planned_run_ranges(
    run_ranges: DataFrame, planned_ranges: DataFrame
) -> DataFrame:
    """Shift each scan's run range to begin at its `start_run` in `planned_ranges`, if present."""
    planned_starts = planned_ranges.select(
        "scan_id", F.col("start_run").alias("planned_start")
    )
    offset = F.zeroifnull(F.col("planned_start") - F.col("start_run"))
    shifted_bounds = [
        (F.col(bound) + offset).alias(bound) for bound in ("start_run", "end_run")
    ]
    return run_ranges.join(planned_starts, "scan_id", "left").select(
        "scan_id", *shifted_bounds
    )


def allocate_run_ranges(scans: DataFrame, run_folders: DataFrame) -> DataFrame:
    """Allocate unused run numbers so that all scans can be launched concurrently.

    Returns (scan_id, output_dir, start_run, end_run). Scans that share an output directory get
    consecutive ranges above its highest existing run.
    """
    highest_runs = (
        _parse_run_folders(run_folders)
        .groupBy("output_dir")
        .agg(F.max("run").alias("highest"))
    )
    ordered_scans = OrderedGroups(
        scans.select(
            "scan_id", "output_dir", "started_at", _required_run_count().alias("needed")
        ),
        ["output_dir"],
        ["started_at", "scan_id"],
    ).with_running_sum("needed_so_far", F.col("needed"))
    end_run = F.zeroifnull("highest") + F.col("needed_so_far")
    return lookup_join(ordered_scans.rows, highest_runs, ["output_dir"]).select(
        "scan_id",
        "output_dir",
        (end_run - F.col("needed") + 1).alias("start_run"),
        end_run.alias("end_run"),
    )


def label_scans(scans: DataFrame, listed_urls: DataFrame) -> DataFrame:
    """Add `label` and `summary_path`, which name a scan's summary after its site and start time.

    The base URL takes precedence even if the scan uses another URL source. Both columns are null
    if no label can be derived. `listed_urls` comes from `url_lists.listed_urls`.
    """
    first_urls = listed_urls.groupBy("csv_input_file").agg(
        F.min_by("url", "line_id").alias("first_url")
    )
    uses_url_list = (
        (F.col("source") == LIST)
        & F.col("first_url").isNotNull()
        & (F.col("max_urls") > 0)
    )
    raw_label = (
        F.when(is_non_empty("base_url"), F.col("base_url"))
        .when(is_non_empty("url_target"), extract_raw_authority("url_target"))
        .when(uses_url_list, extract_raw_authority("first_url"))
    )
    # Format via a string cast, because `date_format` would apply the session time zone.
    timestamp = F.translate(
        F.substring(F.col("started_at").cast("string"), 1, 19), " -:", "_"
    )
    path = F.concat(
        "output_dir", F.lit("/reports/"), "label", F.lit("-"), timestamp, F.lit(".csv")
    )
    return (
        lookup_join(with_options(scans), first_urls, ["csv_input_file"])
        .withColumn("label", strip(F.translate(raw_label, ":/", "__")))
        .withColumn("summary_path", path)
        .drop("first_url")
    )


def _required_run_count() -> Column:
    runs = F.coalesce("runs_per_url", F.lit(DEFAULT_OPTIONS["runs_per_url"]))
    return F.greatest(runs, F.lit(0)).cast("long")


def _parse_run_folders(run_folders: DataFrame) -> DataFrame:
    """Return folders named like "run_7", "run_007" or "run_7_old", with their number as `run`."""
    run = F.regexp_extract("run_name", r"\Arun_([0-9]{1,9})(?:_|\z)", 1).try_cast(
        "long"
    )
    return (
        run_folders.filter("is_dir")
        .select("output_dir", "created_at", run.alias("run"))
        .filter(F.col("run").isNotNull())
    )
