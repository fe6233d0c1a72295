"""Clean each scan's work list using the audit history of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.analytics.redirects import resolve_redirect_chains
from sitegauge.folders import materialize
from sitegauge.functions.urls import is_asset, page_key, site
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups

ACTION_KEPT = "kept"

# A single failure may be transient.
DEAD_PAGE_MIN_FAILURES = 2


def clean_work_lists(
    selected_urls: DataFrame, results: DataFrame, failures: DataFrame
) -> DataFrame:
    """Add the final redirect `target`, `action` and `new_pos` to each selected URL.

    The first matching action applies:

    - "loop": the redirect chain ends in a cycle, so the target is null.
    - "not_a_page": the target is not an HTTP(S) URL, or is an asset.
    - "off_site": the target is on another site, ignoring a leading "www.".
    - "dead": audits of the target have failed repeatedly and never succeeded.
    - "duplicate": an earlier kept row in the scan has the same normalized page key.
    - "kept": all other rows, numbered from 1 in each scan's original order.

    Duplicates share the `new_pos` of their kept row. It is null for rejected rows.
    """
    results = materialize(
        results.select("report_id", "requested_url", "url", "fetch_time")
    )
    redirect_targets = resolve_redirect_chains(results).withColumnRenamed(
        "requested_url", "url"
    )
    url, target = F.col("url"), F.col("target")
    resolved = lookup_join(selected_urls, redirect_targets, ["url"]).withColumn(
        "target", F.when(F.col("loops").isNull(), url).otherwise(F.col("end_url"))
    )
    rejection_reason = (
        F.when(target.isNull(), "loop")
        .when(~target.rlike(r"(?i)\Ahttps?://") | is_asset(target), "not_a_page")
        .when(_site_without_www(target) != _site_without_www(url), "off_site")
        .when(F.col("failures").isNotNull(), "dead")
    )
    classified = materialize(
        lookup_join(
            resolved,
            find_dead_pages(results, failures).toDF("target", "failures"),
            ["target"],
        )
        .select("scan_id", "pos", "url", "target", rejection_reason.alias("flaw"))
        .withColumn("page", F.when(F.col("flaw").isNull(), page_key(target)))
    )
    valid_urls = classified.filter(F.col("flaw").isNull())
    first_positions = valid_urls.groupBy("scan_id", "page").agg(
        F.min("pos").alias("first")
    )
    numbered = (
        OrderedGroups(first_positions, ["scan_id"], ["first"])
        .with_numbers("new_pos")
        .rows
    )
    action = F.coalesce(
        "flaw",
        F.when(F.col("pos") == F.col("first"), ACTION_KEPT).otherwise("duplicate"),
    )
    return lookup_join(classified, numbered, ["scan_id", "page"]).select(
        "scan_id", "pos", "url", "target", action.alias("action"), "new_pos"
    )


def find_dead_pages(results: DataFrame, failures: DataFrame) -> DataFrame:
    """Return (url, failures) for URLs that failed repeatedly and do not appear in any result."""
    failure_counts = failures.groupBy("url").agg(
        F.count_distinct("failure_id").alias("failures")
    )
    audited_urls = results.select(
        F.explode(F.array("requested_url", "url")).alias("url")
    ).distinct()
    return failure_counts.filter(F.col("failures") >= DEAD_PAGE_MIN_FAILURES).join(
        audited_urls, "url", "left_anti"
    )


def _site_without_www(url: Column) -> Column:
    return F.regexp_replace(site(url), r"\Awww\.", "")
