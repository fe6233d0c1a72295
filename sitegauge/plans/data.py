"""The input tables of a data directory and the pipeline steps that derive the audit plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.metrics import REPORT_FIELDS
from sitegauge.operators import discovery, robots, scans, sitemaps, tasks, url_lists
from sitegauge.operators.frames import empty_dataframe
from sitegauge.operators.joins import lookup_join, prefilter_by_id
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.reports import check_version, flatten_unique_reports
from sitegauge.session import run_concurrently, apply_tuning_defaults
from sitegauge.sources.tables import SCHEMAS, read_table
from sitegauge.stores.tables import load

# Config key for the table a `ResultStream` maintains. If set, analyses read it instead of parsing reports.
RESULTS_SETTING = "spark.sitegauge.results"


class AuditData:
    """Input tables and derived DataFrames, each built lazily on first access and then reused.

    `source` filters the scans to one URL source, so tables used only by other sources are never
    read. Without a `data_dir`, tables are empty unless supplied through `use_table`.

    With `probe_base_urls`, a sitemap scan starts from the base URL at which its site responds.
    With `respect_robots`, it excludes pages disallowed by robots.txt.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        source: str | None = None,
        probe_base_urls: bool = False,
        respect_robots: bool = False,
    ):
        self.spark = apply_tuning_defaults(spark)
        self.data_dir = data_dir
        self.source = source
        self.probe_base_urls = probe_base_urls
        self.respect_robots = respect_robots
        # The `start_run` values already assigned to scans by an earlier plan.
        self.planned_runs: DataFrame | None = None
        self._tables: dict[str, DataFrame] = {}
        self._has_all_scans = source is None

    def table(self, name: str) -> DataFrame:
        """Return the input table `name`, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = (
                read_table(self.spark, self.data_dir, name)
                if self.data_dir
                else empty_dataframe(self.spark, SCHEMAS[name])
            )
        return self._tables[name]

    def use_table(self, name: str, df: DataFrame) -> None:
        """Override an input table with `df`. Call this before accessing any step that reads it."""
        self._tables[name] = df
        self._has_all_scans &= name != "scans"

    def covers(self, source: str) -> bool:
        """Return whether scans with this URL source are included."""
        return self.source in (None, source)

    @cached_property
    def reports(self) -> DataFrame:
        """All raw reports, including duplicate deliveries. Warns if none of them has a version."""
        check_version(self.table("reports"))
        return self.table("reports")

    @property
    def responses(self) -> DataFrame:
        """The fetch log."""
        return self.table("responses")

    @property
    def failures(self) -> DataFrame:
        """The log of failed audits."""
        return self.table("audit_failures")

    @cached_property
    def scans(self) -> DataFrame:
        """The included scans, with defaults applied and a `source` column."""
        all_scans = scans.with_options(self.table("scans"))
        return (
            all_scans.filter(F.col("source") == self.source)
            if self.source
            else all_scans
        )

    @cached_property
    def list_lines(self) -> DataFrame:
        """The raw records of the URL lists."""
        if self.covers(scans.LIST):
            return self.table("url_list_lines")
        return empty_dataframe(self.spark, SCHEMAS["url_list_lines"])

    @property
    def own_reports(self) -> DataFrame:
        """Reports prefiltered to the included scans. Others may remain, to avoid a shuffle."""
        reports = self.table("reports")
        return (
            reports
            if self._has_all_scans
            else prefilter_by_id(reports, self.scans, "scan_id")
        )

    def results(self, *columns: str) -> DataFrame:
        """Return deduplicated readable reports, flattened to `columns` (all fields by default)."""
        columns = columns or REPORT_FIELDS
        if results_path := self.spark.conf.get(RESULTS_SETTING, None):
            check_version(results := load(self.spark, results_path))
            return results.drop(*set(REPORT_FIELDS).difference(columns))
        return flatten_unique_reports(self.reports, columns)

    @cached_property
    def validated(self) -> DataFrame:
        """The scans with a `rejection` column from validation."""
        return scans.validate_scans(self.scans, self.list_lines)

    @cached_property
    def listed_urls(self) -> DataFrame:
        """The URLs parsed from all URL lists."""
        return url_lists.listed_urls(self.list_lines)

    @cached_property
    def labels(self) -> DataFrame:
        """The scans with their `label` and `summary_path`."""
        return scans.label_scans(self.scans, self.listed_urls)

    @cached_property
    def run_ranges(self) -> DataFrame:
        """The range of run numbers assigned to each scan."""
        ranges = scans.get_run_ranges_at_start(self.scans, self.table("run_folders"))
        return (
            ranges
            if self.planned_runs is None
            else scans.apply_planned_run_ranges(ranges, self.planned_runs)
        )

    @cached_property
    def origins(self) -> DataFrame:
        """The origin at which each sitemap scan's site responds, if any."""
        sitemap_scans = self.scans.filter(F.col("source") == scans.SITEMAP)
        return materialize(discovery.resolve_base_urls(sitemap_scans, self.responses))

    @cached_property
    def aimed_scans(self) -> DataFrame:
        """The scans, with `base_url` replaced by the resolved origin if probing found one."""
        if not self.probe_base_urls:
            return self.scans
        probed_scans = self.scans.join(self.origins, "scan_id", "left")
        return probed_scans.withColumn("base_url", F.coalesce("origin", "base_url"))

    @cached_property
    def robots_responses(self) -> DataFrame:
        """The responses used for robots.txt lookups. Probing may find origins no scan requested."""
        if not self.probe_base_urls:
            return self.responses
        return robots.merge_robots_fetches(self.responses, self.table("robots_fetches"))

    @cached_property
    def bases(self) -> DataFrame:
        """The base URL of each sitemap scan."""
        return discovery.get_scan_base_urls(self.aimed_scans)

    @cached_property
    def roots(self) -> DataFrame:
        """The root sitemaps of each base URL."""
        return materialize(
            discovery.find_root_sitemaps(self.bases, self.robots_responses)
        )

    @cached_property
    def fallbacks(self) -> DataFrame:
        """The sitemap scans whose robots.txt declares no sitemap."""
        return lookup_join(
            self.bases, self.roots.filter("origin = 'fallback'"), ["base"], "left_semi"
        )

    @cached_property
    def tree(self) -> DataFrame:
        """All sitemaps reachable from each base URL. First access runs the traversal eagerly."""
        return discovery.expand_sitemaps(
            self.roots, sitemaps.extract_index_edges(self.responses)
        )

    @cached_property
    def pages(self) -> DataFrame:
        """The pages discovered for each base URL."""
        pages = discovery.get_distinct_page_urls(self.tree, self.responses)
        if not self.respect_robots:
            return pages
        pages = materialize(pages)
        blocked_urls = robots.find_blocked_urls(pages, self.table("robots_fetches"))
        return lookup_join(pages, blocked_urls, ["url"], "left_anti").select(
            *pages.columns
        )

    @cached_property
    def scan_pages(self) -> DataFrame:
        """The pages of each sitemap scan, before `max_urls` is applied."""
        return discovery.expand_to_scans(materialize(self.pages), self.bases, "url")

    @cached_property
    def fetch_errors(self) -> DataFrame:
        """The failed robots.txt and sitemap fetches of each sitemap scan."""
        errors = discovery.fetch_errors(
            self.bases, self.tree, self.responses, self.robots_responses
        )
        return lookup_join(self.bases, errors, ["base"], "inner").drop("base")

    @cached_property
    def url_pools(self) -> OrderedGroups:
        """The candidate URLs of every list and site, in selection order."""
        return tasks.url_pools(
            self.listed_urls, self.pages if self.covers(scans.SITEMAP) else None
        )

    @cached_property
    def url_counts(self) -> DataFrame:
        """Each scan's URL count before and after `max_urls` is applied."""
        return tasks.count_urls(self.aimed_scans, self.url_pools)

    @cached_property
    def selected_urls(self) -> DataFrame:
        """The URLs to audit for each accepted scan."""
        return tasks.select_urls(self.aimed_scans, self.url_pools)

    @cached_property
    def tasks(self) -> DataFrame:
        """All planned audit tasks."""
        urls, run_ranges = run_concurrently(
            self.spark, lambda: self.selected_urls, lambda: self.run_ranges
        )
        return tasks.build_audit_matrix(urls, run_ranges, self.scans)

    @cached_property
    def task_files(self) -> DataFrame:
        """The (scan_id, report_path, pos) of every task. First access materializes the audit plan."""
        return materialize(self.tasks.select("scan_id", "report_path", "pos"))
