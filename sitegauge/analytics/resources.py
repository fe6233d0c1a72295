"""Analysis of the resources loaded by audited pages, such as scripts, fonts and images."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.functions.report_json import array_field
from sitegauge.functions.text import default_if_empty
from sitegauge.functions.urls import UNKNOWN_DOMAIN, host, is_web_url
from sitegauge.operators.reports import (
    flatten_reports,
    flatten_unique_reports,
    with_site,
)

# All network requests made by a page during its audit.
REQUESTS = array_field(
    ("audits", "network-requests", "details", "items"),
    "struct<url: string, transferSize: double>",
)

# Maximum number of items that Spark's frequent-items sketch can track.
_MAX_SKETCH_ITEMS = 1_000_000


def filter_web_requests() -> Column:
    """Return the `requests` column without inline `data:` and other non-web URLs."""
    return F.filter("requests", lambda request: is_web_url(request["url"]))


def summarize_third_party_hosts(reports: DataFrame) -> DataFrame:
    """Count the sites, reports, requests and transferred bytes per third-party host."""
    host_requests = F.transform(
        filter_web_requests(),
        lambda request: F.struct(
            host(request["url"]).alias("host"),
            F.zeroifnull(request["transferSize"].try_cast("long")).alias("bytes"),
        ),
    )
    third_party_requests = F.filter(
        host_requests, lambda request: request["host"] != F.col("site")
    )
    # Rows are still partitioned by report_id after deduplication, so the first aggregation needs
    # no shuffle.
    per_report = (
        with_site(flatten_reports(reports, ["requested_url"], requests=REQUESTS))
        .filter(F.col("site") != UNKNOWN_DOMAIN)
        .select("report_id", "site", third_party_requests.alias("loads"))
        .dropDuplicates(["report_id"])
        .select("report_id", "site", F.inline("loads"))
        .groupBy("report_id", "site", "host")
        .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    )
    return per_report.groupBy("host").agg(
        F.count_distinct("site").alias("sites"),
        F.count("*").alias("reports"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("transfer_bytes"),
    )


def summarize_weight_by_type(reports: DataFrame) -> DataFrame:
    """Compute requests, bytes and `share` of the site's bytes per site, mode and resource type."""
    typed_requests = array_field(
        REQUESTS.path, "struct<resourceType: string, transferSize: double>"
    )
    per_type = (
        with_site(flatten_reports(reports, ["requested_url"], requests=typed_requests))
        .dropDuplicates(["report_id"])
        .select("site", "mode", F.explode("requests").alias("request"))
        .filter(F.col("request").isNotNull())
        .groupBy(
            "site",
            "mode",
            default_if_empty(F.col("request.resourceType"), "Other").alias("type"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.zeroifnull(F.sum(F.col("request.transferSize").try_cast("long"))).alias(
                "bytes"
            ),
        )
    )
    # Window partitions are small: one row for each of about a dozen browser resource types.
    site_bytes = F.sum("bytes").over(Window.partitionBy("site", "mode"))
    return per_type.withColumn(
        "share", F.try_divide("bytes", site_bytes)
    ).withColumnsRenamed({"type": "resource_type", "bytes": "transfer_bytes"})


def find_common_resources(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find resources loaded by at least `min_share` of all reports, with exact counts.

    Nearly all resource URLs are rare. A frequent-items sketch selects candidates in bounded
    memory, and only those are counted, which avoids aggregating the long tail.
    """
    resource_urls = F.array_distinct(filter_web_requests()["url"])
    report_resources, (total_reports, total_loads) = materialize_with_metric(
        flatten_unique_reports(reports, [], requests=REQUESTS).select(
            resource_urls.alias("resources")
        ),
        F.array(F.count("*"), F.zeroifnull(F.sum(F.array_size("resources")))),
    )
    resource_loads = report_resources.select(
        F.explode("resources").alias("resource_url")
    )
    threshold = max(1, math.ceil(round(total_reports * min_share, 9)))
    # The sketch error is below 3 * total_loads / sketch_size, so this size has no false negatives.
    sketch_size = 8 * math.ceil((total_loads + 1) / threshold)
    if sketch_size <= _MAX_SKETCH_ITEMS:
        top_k = F.call_function(
            "approx_top_k", "resource_url", F.lit(sketch_size), F.lit(sketch_size)
        )
        candidates = resource_loads.agg(top_k.alias("top")).select(
            F.explode("top.item").alias("resource_url")
        )
        # The broadcast side has at most `sketch_size` rows.
        resource_loads = resource_loads.join(
            F.broadcast(candidates), "resource_url", "left_semi"
        )
    return (
        resource_loads.groupBy("resource_url")
        .agg(
            F.count("*").alias("reports"),
            F.lit(total_reports).cast("long").alias("total_reports"),
        )
        .filter(F.col("reports") >= threshold)
    )
