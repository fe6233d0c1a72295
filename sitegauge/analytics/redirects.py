"""Redirect analysis for audits whose final URL differs from the requested URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.urls import host, strip_web_scheme
from sitegauge.operators.frames import get_latest_per_key
from sitegauge.operators.graphs import resolve_chain_ends
from sitegauge.operators.reports import AUDIT_ORDER, filter_known_pages, with_fetched_at


def summarize_redirect_pairs(results: DataFrame) -> DataFrame:
    """Classify each redirect from a requested URL to a final URL and count its occurrences."""
    redirect_kind = (
        F.when(
            strip_web_scheme("requested_url") == strip_web_scheme("url"), "scheme_only"
        )
        .when((host("url") != "") & (host("url") == host("requested_url")), "same_site")
        .otherwise("other_site")
    )
    return (
        _filter_results_with_both_urls(results)
        .filter(F.col("url") != F.col("requested_url"))
        .groupBy("requested_url", "url")
        .agg(F.count("*").alias("results"), F.count_distinct("scan_id").alias("scans"))
        .select("requested_url", "url", redirect_kind.alias("kind"), "results", "scans")
    )


def resolve_redirect_chains(results: DataFrame) -> DataFrame:
    """Resolve each redirecting page to its final URL, using the latest result for every page."""
    timestamped = with_fetched_at(_filter_results_with_both_urls(results))
    url_history = timestamped.select("requested_url", "url", *AUDIT_ORDER)
    latest_results = get_latest_per_key(url_history, ["requested_url"], AUDIT_ORDER)
    edges = latest_results.filter(F.col("url") != F.col("requested_url")).select(
        "requested_url", "url"
    )
    return resolve_chain_ends(edges.toDF("source", "target")).select(
        F.col("source").alias("requested_url"),
        F.col("end").alias("end_url"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("loops"),
    )


def _filter_results_with_both_urls(results: DataFrame) -> DataFrame:
    return filter_known_pages(results).filter(F.col("url") != "")
