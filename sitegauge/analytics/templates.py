"""Infer page templates from the structure of a site's URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.urls import site, split_url
from sitegauge.operators.joins import lookup_join

_LAYOUT_KEY = ("site", "layout")
_EXTENSION_PATTERN = r"\.[A-Za-z]{2,5}\z"
_HEX_ID_PATTERN = r"\A(?=.*[0-9])[0-9a-fA-F-]{16,}\z"


def assign_templates(
    urls: DataFrame, min_variants: int = 3, min_pages: int = 5
) -> DataFrame:
    """Return (site, url, template) for each distinct `url`, e.g. template "/blog/{n}/{n}/{*}".

    Numbers become {n}, long hexadecimal IDs become {id}, and query strings keep only their
    parameter names. The rest is inferred per layout group: the pages of a site with the same
    section and path depth. A path position with at least `min_variants` distinct values is
    variable. A value at such a position becomes {*} unless it occurs in at least `min_pages`
    pages and at least 5% of the group.
    """
    _, _, path, query, _ = split_url("url")
    segments = F.transform(F.array_remove(F.split(path, "/"), ""), _mask_segment)
    depth = F.array_size("segments")
    layout = F.concat_ws(
        "/", depth.cast("string"), F.when(depth > 1, F.get("segments", 0))
    )
    param_names = F.regexp_extract_all(query, F.lit("[?&]([^=&]+)"), 1)
    normalized_query = F.array_join(F.array_sort(F.array_distinct(param_names)), "&")
    segments_df = materialize(
        urls.select("url")
        .distinct()
        .select("url", site("url").alias("site"), segments.alias("segments"))
        .select("url", "site", layout.alias("layout"), F.posexplode_outer("segments"))
        .toDF("url", *_LAYOUT_KEY, "place", "segment")
        .fillna({"place": 0, "segment": ""})
    )
    position_key = [*_LAYOUT_KEY, "place"]
    segment_key = [*_LAYOUT_KEY, "place", "segment"]
    segment_counts_df = segments_df.groupBy(*segment_key).agg(
        F.count("*").alias("pages")
    )
    position_stats_df = segment_counts_df.groupBy(*position_key).agg(
        F.count("*").alias("variants"), F.sum("pages").alias("family_pages")
    )
    is_rare = F.col("pages") < F.greatest(F.lit(min_pages), F.col("family_pages") / 20)
    is_placeholder = F.col("segment").isin("{n}", "{id}")
    fixed_df = (
        lookup_join(segment_counts_df, position_stats_df, position_key)
        .filter((F.col("variants") < min_variants) | ~is_rare | is_placeholder)
        .select(*segment_key, F.col("segment").alias("fixed"))
    )
    wildcard = F.concat(
        F.lit("{*}"), F.regexp_extract("segment", _EXTENSION_PATTERN, 0)
    )
    tokens = F.collect_list(
        F.struct("place", F.coalesce("fixed", wildcard).alias("token"))
    )
    path_template = F.concat(
        F.lit("/"), F.array_join(F.sort_array(tokens)["token"], "/")
    )
    template = F.concat_ws("?", path_template, F.nullif(normalized_query, F.lit("")))
    return (
        lookup_join(segments_df, fixed_df, segment_key)
        .groupBy("site", "url")
        .agg(template.alias("template"))
    )


def summarize_templates(assignments: DataFrame, max_examples: int = 3) -> DataFrame:
    """Return the page count, share of the site and sample URLs for each site and template."""
    template_key = ["site", "template"]
    assignments = materialize(assignments)
    template_counts_df = assignments.groupBy(*template_key).agg(
        F.count("*").alias("pages")
    )
    site_counts_df = assignments.groupBy("site").agg(F.count("*").alias("site_pages"))
    # Filtering on row_number lets Spark limit each task to a few rows before the shuffle.
    sample_window = Window.partitionBy(*template_key).orderBy(F.xxhash64("url"), "url")
    samples_df = (
        assignments.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= max_examples)
        .withColumnsRenamed({"draw": "example_no", "url": "example_url"})
    )
    return lookup_join(
        samples_df.join(template_counts_df, template_key), site_counts_df, ["site"]
    ).select(
        *template_key,
        "pages",
        (F.col("pages") / F.col("site_pages")).alias("share"),
        "example_no",
        "example_url",
    )


def _mask_segment(segment: Column) -> Column:
    return (
        F.when(segment.rlike(r"\A[0-9]+\z"), "{n}")
        .when(segment.rlike(_HEX_ID_PATTERN), "{id}")
        .otherwise(segment)
    )
