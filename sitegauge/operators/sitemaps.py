"""Parse and validate sitemap documents, and detect changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions import markup
from sitegauge.functions.text import strip
from sitegauge.functions.times import leading_date
from sitegauge.functions.urls import is_asset
from sitegauge.operators.frames import with_pinned_column
from sitegauge.operators.graphs import find_cyclic_components
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.responses import (
    FETCH_ORDER,
    get_current_documents,
    is_successful_fetch,
)

INDEX, URLSET = "index", "urlset"
_INDEX_TAG = "sitemapindex"
_SITEMAP_TAG = "sitemap"
_PAGE_TAG = "url"


def get_current_sitemaps(responses: DataFrame) -> DataFrame:
    """Return (sitemap_url, body) for every current document, ignoring unreliable content types."""
    return get_current_documents(responses).withColumnRenamed("url", "sitemap_url")


def classify_sitemaps(documents: DataFrame) -> DataFrame:
    """Add `kind`: "index" if `body` is a sitemap index, otherwise "urlset"."""
    is_index = markup.has_tag(F.col("body"), _INDEX_TAG)
    return documents.withColumn("kind", F.when(is_index, INDEX).otherwise(URLSET))


def parse_sitemaps(documents: DataFrame) -> DataFrame:
    """Explode each `body` into one row per entry, with its `kind`, `loc` and raw `entry`.

    Other columns pass through. Malformed documents yield only their complete entries, and non-XML
    documents yield no rows. Supports batch and streaming DataFrames.
    """
    entry_tag = F.when(F.col("kind") == INDEX, _SITEMAP_TAG).otherwise(_PAGE_TAG)
    children = markup.root_children("body", "entry_tag", (_PAGE_TAG, _SITEMAP_TAG))
    entries = F.when(F.col("body").contains("loc"), children)
    classified = classify_sitemaps(documents).withColumn("entry_tag", entry_tag)
    raw_entries = classified.withColumn("entry", F.explode(entries)).drop(
        "body", "entry_tag"
    )
    return _with_child_text(raw_entries, "loc").filter(F.col("loc") != "")


def with_modified_on(entries: DataFrame) -> DataFrame:
    """Add `modified_on`, the leading date of an entry's `lastmod`, or null if there is none."""
    with_dates = _with_child_text(entries, "lastmod").withColumn(
        "modified_on", leading_date("lastmod")
    )
    return with_dates.drop("lastmod")


def count_entries(sitemaps: DataFrame) -> DataFrame:
    """Return (sitemap_url, kind, loc, times_listed), counting each `loc` per sitemap."""
    entries = parse_sitemaps(sitemaps)
    return entries.groupBy("sitemap_url", "kind", "loc").agg(
        F.count("*").alias("times_listed")
    )


def filter_html_pages(urls: DataFrame) -> DataFrame:
    """Drop the rows whose `url` is an image, document or other asset."""
    return urls.filter(~is_asset(F.col("url")))


def extract_page_urls(sitemaps: DataFrame) -> DataFrame:
    """Return one row per page entry in the URL sets among `sitemaps`, with `loc` as `url`."""
    entries = parse_sitemaps(sitemaps).filter(F.col("kind") == URLSET)
    return filter_html_pages(entries.drop("kind").withColumnRenamed("loc", "url"))


def extract_index_edges(responses: DataFrame) -> DataFrame:
    """Return distinct (source, target) edges from current indexes to the sitemaps they list."""
    # Null out bodies that cannot be an index, which keeps nearly all text out of the shuffle.
    body = F.when(F.col("body").contains(_INDEX_TAG), F.col("body"))
    entries = parse_sitemaps(get_current_sitemaps(responses.withColumn("body", body)))
    edges = entries.filter(F.col("kind") == INDEX).select("sitemap_url", "loc")
    return edges.distinct().toDF("source", "target")


def find_index_cycles(edges: DataFrame) -> DataFrame:
    """Return the sitemap indexes that are part of a cycle, with its smallest URL and its size."""
    edges = materialize(edges)
    cycle_nodes = find_cyclic_components(edges)
    cycles = cycle_nodes.groupBy("leader").agg(
        F.min("node").alias("cycle_root"), F.count("*").alias("cycle_size")
    )
    self_loops = edges.filter(F.col("source") == F.col("target")).toDF(
        "node", "self_link"
    )
    return lookup_join(
        cycle_nodes.join(self_loops, "node", "left"), cycles, ["leader"]
    ).select(
        F.col("node").alias("sitemap_url"),
        "cycle_root",
        "cycle_size",
        F.col("self_link").isNotNull().alias("links_to_self"),
    )


def check_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """Return each sitemap's `kind`, `malformed` flag, and counts of entries, URLs and assets."""
    counts = (
        count_entries(sitemaps)
        .groupBy("sitemap_url")
        .agg(
            F.sum("times_listed").alias("entries"),
            F.count("*").alias("distinct_locs"),
            F.count_if((F.col("kind") == URLSET) & is_asset(F.col("loc"))).alias(
                "assets"
            ),
        )
    )
    validated = classify_sitemaps(sitemaps).select(
        "sitemap_url",
        "kind",
        (~markup.is_well_formed(F.col("body"))).alias("malformed"),
    )
    return validated.join(counts, "sitemap_url", "left").fillna(0)


def find_url_changes(responses: DataFrame) -> DataFrame:
    """Return the URLs "added" to or "removed" from a sitemap between successive successful fetches.

    Each body is parsed once. Its URLs form the "after" side of its own comparison and the "before"
    side of the next fetch's comparison. A single aggregation keeps the URLs found on only one side.
    """
    successful = responses.filter(is_successful_fetch())
    comparisons = (
        OrderedGroups(successful.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER)
        .with_previous("before", ["response_id"])
        .rows.filter(F.col("before").isNotNull())
    )
    comparisons_by_response = (
        comparisons.select(
            F.col("response_id").alias("comparison"),
            F.explode(F.array("response_id", "before.response_id")).alias(
                "response_id"
            ),
        )
        .groupBy("response_id")
        .agg(
            F.array_distinct(F.array(F.min("comparison"), F.max("comparison"))).alias(
                "parts"
            )
        )
    )
    # Compressed bodies are small on disk but slow to parse, so repartition before parsing.
    bodies = successful.select("response_id", "body").repartition("response_id")
    is_after = F.col("comparison") == F.col("response_id")
    changes = (
        parse_sitemaps(bodies.join(comparisons_by_response, "response_id"))
        .withColumn("comparison", F.explode("parts"))
        .groupBy("comparison", "loc")
        .agg(
            F.bool_and(is_after).alias("added"), F.bool_and(~is_after).alias("removed")
        )
        .filter(F.col("added") | F.col("removed"))
        .withColumnRenamed("comparison", "response_id")
    )
    return changes.join(successful.select("url", *FETCH_ORDER), "response_id").select(
        F.col("url").alias("sitemap_url"),
        "response_id",
        "fetched_at",
        "loc",
        F.when(F.col("added"), "added").otherwise("removed").alias("change"),
    )


def _with_child_text(entries: DataFrame, tag: str) -> DataFrame:
    with_raw_child = entries.withColumn(tag, markup.first_child("entry", tag))
    return with_pinned_column(with_raw_child, tag, strip(markup.decoded_text(tag)))
