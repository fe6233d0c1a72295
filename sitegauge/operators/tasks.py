"""Build the audit plan: select each scan's URLs and create one task per URL, run and device mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.text import strip
from sitegauge.functions.urls import file_slug
from sitegauge.metrics import DESKTOP, MODES
from sitegauge.operators.discovery import normalize_base_url
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.scans import LIST, SINGLE, SITEMAP

# Sort columns that define the execution order of tasks within a scan.
TASK_ORDER = ("pos", "run_iteration", "mode")

POOL_KEY = ("source", "pool")
POOL_ORDER = ("line_id", "url")

URLS_PER_BLOCK = 1024


def url_pools(listed_urls: DataFrame, pages: DataFrame | None = None) -> OrderedGroups:
    """Group candidate URLs into pools: one per list in line order, and one per site in URL order.

    Each pool is sorted once, regardless of how many scans use it.
    """
    candidates = listed_urls.select(F.lit(LIST), "csv_input_file", "line_id", "url")
    if pages is not None:
        candidates = candidates.union(
            pages.select(F.lit(SITEMAP), "base", F.lit(0), "url")
        )
    return OrderedGroups(candidates.toDF(*POOL_KEY, *POOL_ORDER), POOL_KEY, POOL_ORDER)


def select_urls(scans: DataFrame, pools: OrderedGroups) -> DataFrame:
    """Return (scan_id, source, pos, url) for the URLs that each scan selects from its source.

    Single-URL scans ignore `max_urls`. Scans that `validate_scans` would reject produce no rows.
    """
    single_urls = scans.filter(F.col("source") == SINGLE).select(
        "scan_id",
        "source",
        F.lit(1).cast("long").alias("pos"),
        strip("url_target").alias("url"),
    )
    return single_urls.unionByName(cap_urls(pools, _build_pool_requests(scans)))


def count_urls(scans: DataFrame, pools: OrderedGroups) -> DataFrame:
    """Return (scan_id, discovered, urls): each scan's URL count before and after `max_urls`."""
    is_single = F.col("source") == SINGLE
    discovered_count = F.zeroifnull("pool_size")
    selected_count = F.least(discovered_count, F.greatest("max_urls", F.lit(0)))
    return lookup_join(
        _build_pool_requests(scans), _count_pool_sizes(pools), POOL_KEY
    ).select(
        "scan_id",
        F.when(is_single, 1).otherwise(discovered_count).alias("discovered"),
        F.when(is_single, 1).otherwise(selected_count).alias("urls"),
    )


def _build_pool_requests(scans: DataFrame) -> DataFrame:
    pool = F.when(F.col("source") == LIST, F.col("csv_input_file")).otherwise(
        normalize_base_url()
    )
    return scans.select("scan_id", "source", pool.alias("pool"), "max_urls")


def _count_pool_sizes(pools: OrderedGroups) -> DataFrame:
    return pools.rows.groupBy(*POOL_KEY).agg(F.count("*").alias("pool_size"))


def cap_urls(
    pools: OrderedGroups, pool_requests: DataFrame, block_size: int = URLS_PER_BLOCK
) -> DataFrame:
    """Return the first `max_urls` URLs of each scan's pool, ordered by `line_id` and `url`.

    Each scan joins only the URL blocks up to its limit. This keeps a small limit on a large site
    cheap, and avoids skew by spreading a large site over many join keys.
    """
    last_block = F.floor(F.least("max_urls", "pool_size") / block_size)
    requested_blocks = lookup_join(
        pool_requests.filter("max_urls > 0"),
        _count_pool_sizes(pools),
        POOL_KEY,
        "inner",
    ).withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    return (
        pools.with_numbers("pos")
        .rows.withColumn("block", F.floor(F.col("pos") / block_size))
        .join(requested_blocks, [*POOL_KEY, "block"])
        .filter(F.col("pos") <= F.col("max_urls"))
        .select("scan_id", "source", "pos", "url")
    )


def build_audit_matrix(
    urls: DataFrame, run_ranges: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return (scan_id, pos, url, run_iteration, mode, report_path) for every planned audit.

    Each URL is audited in every run of its scan, on desktop and, unless disabled, on mobile.
    `report_path` is the auditor's output file.
    """
    scan_options = (
        scans.select("scan_id", "output_dir", "disable_mobile")
        .join(run_ranges, "scan_id")
        .filter(F.col("start_run") <= F.col("end_run"))
    )
    runs = F.sequence(F.col("start_run").cast("int"), F.col("end_run").cast("int"))
    modes = F.when(F.col("disable_mobile"), F.lit([DESKTOP])).otherwise(
        F.lit(list(MODES))
    )
    return (
        lookup_join(urls, scan_options, ["scan_id"], "inner")
        .withColumn("slug", file_slug("url"))
        .withColumn("run_iteration", F.explode(runs))
        .withColumn("mode", F.explode(modes))
        .select("scan_id", "pos", "url", "run_iteration", "mode", _report_path())
    )


def flag_collisions(tasks: DataFrame) -> DataFrame:
    """Add `path_collides`, which is true if another task in any scan has the same `report_path`."""
    path_flags = tasks.groupBy("report_path").agg(
        (F.count("*") > 1).alias("path_collides")
    )
    flagged = lookup_join(tasks, path_flags.filter("path_collides"), ["report_path"])
    return flagged.select(
        *tasks.columns, F.col("path_collides").isNotNull().alias("path_collides")
    )


def _report_path() -> Column:
    run_folder = F.concat(F.lit("run_"), F.col("run_iteration").cast("string"))
    file_name = F.concat("slug", F.lit("_"), "mode", F.lit(".json"))
    return F.concat_ws("/", "output_dir", run_folder, file_name).alias("report_path")
