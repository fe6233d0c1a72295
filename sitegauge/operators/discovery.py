"""Discover a site's pages from its base URL via robots.txt and sitemaps.

Sites are usually scanned repeatedly, and discovery depends only on the base URL. Each step is
therefore keyed by `base`, and `expand_to_scans` joins the results back to the scans at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.text import is_non_empty, lines, strip
from sitegauge.functions.urls import is_web_url, resolve_url, strip_web_scheme
from sitegauge.operators.frames import repartition_evenly
from sitegauge.operators.graphs import compute_shortest_depths
from sitegauge.operators.joins import join_by_id, lookup_join, salted_join
from sitegauge.operators.responses import (
    get_current_documents,
    current_responses,
    is_successful_fetch,
    lookup_responses,
)
from sitegauge.operators.robots import ROBOTS_PATH
from sitegauge.operators.scans import SITEMAP, with_options
from sitegauge.operators.sitemaps import extract_page_urls

SITEMAP_DIRECTIVE = "sitemap:"

# Default sitemap locations, used when robots.txt declares none.
FALLBACK_PATHS = ("/sitemap.xml", "/sitemap_index.xml")

# Scheme and host prefixes to try for a site, in order of preference.
ORIGIN_PREFIXES = ("https://", "http://", "https://www.", "http://www.")

# Sitemaps shared by more sites than this are salted to spread the join across tasks.
SITES_PER_SALT = 100


def normalize_base_url() -> Column:
    """Trim `base_url` and prepend http:// unless it already has an HTTP(S) scheme."""
    url = strip("base_url")
    return F.when(is_web_url(url), url).otherwise(F.concat(F.lit("http://"), url))


def get_scan_base_urls(scans: DataFrame) -> DataFrame:
    """Return (scan_id, base) for scans that source their URLs from sitemaps."""
    sitemap_scans = with_options(scans).filter(F.col("source") == SITEMAP)
    return sitemap_scans.select("scan_id", normalize_base_url().alias("base"))


def expand_to_scans(
    per_base_df: DataFrame, bases: DataFrame, salt_by: str
) -> DataFrame:
    """Replicate each row for every scan of its `base`, replacing `base` with `scan_id`."""
    joined = salted_join(per_base_df, bases, ["base"], salt_by)
    return joined.select("scan_id", *per_base_df.drop("base").columns)


def extract_robots_sitemaps(bases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (base, sitemap_url) for each unindented "Sitemap:" directive in robots.txt.

    A base whose robots.txt is missing or declares no sitemap gets one row with a null URL.
    """
    line = F.col("line")
    prefix_length = len(SITEMAP_DIRECTIVE)
    directives = (
        get_current_documents(responses.filter(F.col("url").endswith(ROBOTS_PATH)))
        .select("url", F.explode(lines("body")).alias("line"))
        .filter(line.rlike(rf"(?i)\A{SITEMAP_DIRECTIVE}"))
        .select(
            "url", strip(F.substr(line, F.lit(prefix_length + 1))).alias("sitemap_url")
        )
    )
    return lookup_join(_robots_urls(bases), directives, ["url"]).select(
        "base", "sitemap_url"
    )


def resolve_sitemap_urls(sitemaps: DataFrame) -> DataFrame:
    """Resolve each `sitemap_url` that does not start with "http" against its `base`."""
    url = F.col("sitemap_url")
    resolved = F.when(url.startswith("http"), url).otherwise(
        resolve_url(F.col("base"), url)
    )
    return sitemaps.withColumn("sitemap_url", resolved)


def apply_fallback_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """Replace a null `sitemap_url` with one row per fallback path, and add an `origin` column."""
    is_missing = F.col("sitemap_url").isNull()
    base_url = F.rtrim("base", F.lit("/"))
    fallbacks = F.array(*(F.concat(base_url, F.lit(path)) for path in FALLBACK_PATHS))
    return sitemaps.select(
        "base",
        F.explode(
            F.when(is_missing, fallbacks).otherwise(F.array("sitemap_url"))
        ).alias("sitemap_url"),
        F.when(is_missing, "fallback").otherwise("robots").alias("origin"),
    )


def find_root_sitemaps(bases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (base, sitemap_url, origin) for each site's root sitemaps."""
    return apply_fallback_sitemaps(
        resolve_sitemap_urls(extract_robots_sitemaps(bases, responses))
    ).distinct()


def expand_sitemaps(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (base, sitemap_url, depth) once per sitemap reachable from the roots, at any depth."""
    start_nodes = roots.select("base", "sitemap_url").toDF("walk", "node")
    return compute_shortest_depths(start_nodes, edges).toDF(
        "base", "sitemap_url", "depth"
    )


def get_referenced_sitemaps(tree: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (sitemap_url, body) for the successfully fetched sitemaps referenced in `tree`.

    Responses are selected without their bodies, so stale and unused bodies are never shuffled.
    """
    urls = tree.select(F.col("sitemap_url").alias("url")).distinct()
    matched = (
        current_responses(responses)
        .filter(is_successful_fetch())
        .join(urls, "url", "left_semi")
    )
    bodies = join_by_id(
        responses, matched.select("response_id"), "response_id", "left_semi"
    )
    # Compressed bodies are small on disk but slow to parse, so repartition before parsing.
    return repartition_evenly(
        bodies.select(F.col("url").alias("sitemap_url"), "body"), "sitemap_url"
    )


def get_distinct_page_urls(tree: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (base, url, sitemaps): each site's pages and the number of sitemaps listing each.

    A sitemap shared by several sites is parsed only once.
    """
    page_urls = extract_page_urls(get_referenced_sitemaps(tree, responses)).select(
        "sitemap_url", "url"
    )
    site_pages = salted_join(
        tree, page_urls.distinct(), ["sitemap_url"], "base", SITES_PER_SALT
    )
    return site_pages.groupBy("base", "url").agg(F.count("*").alias("sitemaps"))


def fetch_errors(
    bases: DataFrame, tree: DataFrame, responses: DataFrame, robots_responses: DataFrame
) -> DataFrame:
    """Return (base, role, url, error, status) for failed robots.txt and sitemap fetches."""
    robots = _robots_urls(bases).withColumn("role", F.lit("robots"))
    sitemaps = tree.select("base", "sitemap_url", F.lit("sitemap")).toDF(
        *robots.columns
    )
    return (
        lookup_responses(robots, robots_responses)
        .union(lookup_responses(sitemaps, responses))
        .filter(F.col("error").isNotNull())
        .select("base", "role", "url", "error", "status")
    )


def resolve_base_urls(scans: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (scan_id, origin, attempt) for the first variant of each base URL with status 200."""
    schemeless_url = strip_web_scheme(strip("base_url"))
    variants = F.array(
        *(F.concat(F.lit(prefix), schemeless_url) for prefix in ORIGIN_PREFIXES)
    )
    candidates = scans.filter(is_non_empty(strip("base_url"))).select(
        "scan_id", F.posexplode(variants).alias("place", "url")
    )
    attempt = F.when(F.col("status") == 200, F.col("place") + 1)
    return (
        lookup_responses(candidates, responses)
        .groupBy("scan_id")
        .agg(F.min_by("url", attempt).alias("origin"), F.min(attempt).alias("attempt"))
    )


def _robots_urls(bases: DataFrame) -> DataFrame:
    return bases.select("base").distinct().withColumn("url", _robots_url(F.col("base")))


def _robots_url(base: Column) -> Column:
    return F.concat(
        F.regexp_extract(base, r"\Ahttps?://[^/?#]*", 0), F.lit(ROBOTS_PATH)
    )
