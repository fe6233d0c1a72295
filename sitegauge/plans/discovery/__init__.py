"""Queries that discover site pages from fetched robots.txt files and sitemaps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.analytics import planning, templates
from sitegauge.folders import materialize, resolve_output_dir, new_scratch_path
from sitegauge.operators import discovery, robots, sitemaps
from sitegauge.operators.joins import lookup_join, salted_join
from sitegauge.operators.scans import SITEMAP, filter_accepted
from sitegauge.plans.data import AuditData
from sitegauge.plans.scan_job import write_discovery_results
from sitegauge.session import run_concurrently
from sitegauge.stores.tables import save


def discover_site_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each sitemap scan's discovered pages, and write failed fetches to `fetch_errors`."""
    path = resolve_output_dir(spark, out_dir, "fetch_errors")
    data = AuditData(spark, data_dir)
    # Access `data.pages` before the concurrent steps start so they share one sitemap traversal.
    pages, _ = run_concurrently(
        spark, partial(materialize, data.pages), lambda: save(data.fetch_errors, path)
    )
    return discovery.expand_to_scans(pages, data.bases, "url")


def probed_site_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discover each scan's pages from its resolved base URL, and flag those within `max_urls`.

    Writes scans whose site never responded to `unanswered_scans`, failed fetches to
    `fetch_errors`, and each scan's discovered and selected page counts to `page_counts`.
    """
    data = AuditData(spark, data_dir, SITEMAP, probe_base_urls=True)
    numbered_urls = data.url_pools.with_numbers("pos").rows.select("pool", "pos", "url")
    pages, _ = run_concurrently(
        spark,
        lambda: materialize(numbered_urls.withColumnRenamed("pool", "base")),
        lambda: write_discovery_results(
            data, out_dir or new_scratch_path(spark, "probed")
        ),
    )
    has_origin = F.col("origin").isNotNull().alias("answered")
    accepted_scans = data.aimed_scans.join(
        filter_accepted(data.validated), "scan_id", "left_semi"
    ).select(
        "scan_id", discovery.normalize_base_url().alias("base"), has_origin, "max_urls"
    )
    is_selected = (F.col("pos") <= F.col("max_urls")).alias("selected")
    return salted_join(pages, accepted_scans, ["base"], "url").select(
        "scan_id", "base", "answered", "pos", "url", is_selected
    )


def robots_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered pages disallowed by robots.txt, each with the rule that blocks it."""
    data = AuditData(spark, data_dir)
    pages = materialize(data.pages.select("base", "url"))
    blocked_urls = robots.find_blocked_urls(pages, data.table("robots_fetches"))
    blocked_pages = materialize(lookup_join(pages, blocked_urls, ["url"], "inner"))
    return discovery.expand_to_scans(blocked_pages, data.bases, "url")


def sitemap_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's root sitemaps from robots.txt, falling back to the two default paths."""
    data = AuditData(spark, data_dir)
    return discovery.expand_to_scans(data.roots, data.bases, "sitemap_url")


def sitemap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs listed in each current sitemap or index, tolerating malformed XML."""
    return sitemaps.count_entries(
        sitemaps.get_current_sitemaps(AuditData(spark, data_dir).responses)
    )


def sitemap_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in each current URL set with their last-modified dates, excluding assets."""
    current_sitemaps = sitemaps.get_current_sitemaps(
        AuditData(spark, data_dir).responses
    )
    pages = sitemaps.with_modified_on(sitemaps.extract_page_urls(current_sitemaps))
    return pages.groupBy("sitemap_url", "url").agg(
        F.max("modified_on").alias("modified_on")
    )


def sitemap_index_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from each current sitemap index to its child sitemaps."""
    edges = sitemaps.extract_index_edges(AuditData(spark, data_dir).responses)
    return edges.toDF("parent_url", "child_url")


def sitemap_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sitemaps each scan reaches through nested indexes, with their depth."""
    data = AuditData(spark, data_dir)
    return discovery.expand_to_scans(data.tree, data.bases, "sitemap_url")


def sitemap_index_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sitemap indexes that are part of a cycle and could make a crawler loop forever."""
    return sitemaps.find_index_cycles(
        sitemaps.extract_index_edges(AuditData(spark, data_dir).responses)
    )


def discovery_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robots.txt files and sitemaps that each scan needed but failed to fetch."""
    return AuditData(spark, data_dir).fetch_errors


def sitemap_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referenced sitemaps for malformed XML, empty content, duplicates and asset URLs."""
    data = AuditData(spark, data_dir)
    return sitemaps.check_sitemaps(
        discovery.get_referenced_sitemaps(data.tree, data.responses)
    )


def base_url_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the scheme and host variant at which each scanned site responds."""
    data = AuditData(spark, data_dir)
    return discovery.resolve_base_urls(data.scans, data.responses)


def sitemap_url_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs added to or removed from each sitemap between consecutive fetches."""
    return sitemaps.find_url_changes(AuditData(spark, data_dir).responses)


def stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currently listed pages that were never audited or have changed since their last audit."""
    data = AuditData(spark, data_dir)
    return planning.find_pages_due_for_audit(_get_page_entries(data), data.reports)


def section_page_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random pages per site section, which is less biased than truncating at a limit."""
    data = AuditData(spark, data_dir)
    return planning.sample_sections(data.scan_pages, seed=seed)


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each site's URL templates, with up to three representative pages per template."""
    entries = _get_page_entries(AuditData(spark, data_dir))
    return templates.summarize_templates(templates.assign_templates(entries))


def _get_page_entries(data: AuditData) -> DataFrame:
    return sitemaps.extract_page_urls(
        discovery.get_referenced_sitemaps(data.tree, data.responses)
    )
