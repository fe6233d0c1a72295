"""Parse and apply robots.txt Allow and Disallow rules (RFC 9309) for the wildcard user agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.text import default_if_empty, strip
from sitegauge.functions.urls import split_url
from sitegauge.operators.joins import lookup_join, salted_join
from sitegauge.operators.responses import get_current_documents

ROBOTS_PATH = "/robots.txt"

# Rule prefixes shared by more pages than this (e.g. rules starting "/*") are salted to avoid skew.
PAGES_PER_SALT = 1000

# Captures the field and value of a user-agent or rule line, excluding any trailing comment.
_DIRECTIVE_PATTERN = r"(?i)\A[ \t]*+(user-agent|allow|disallow)[ \t]*+:([^#]*)"


def to_response_schema(robots_fetches: DataFrame) -> DataFrame:
    """Convert robots.txt fetches to the fetch log schema."""
    return robots_fetches.withColumnRenamed("fetch_id", "response_id")


def merge_robots_fetches(responses: DataFrame, robots_fetches: DataFrame) -> DataFrame:
    """Union the fetch log's robots.txt responses with `robots_fetches` for URLs not in the log."""
    logged = responses.filter(F.col("url").endswith(ROBOTS_PATH))
    unlogged = lookup_join(
        to_response_schema(robots_fetches),
        logged.select("url").distinct(),
        ["url"],
        "anti",
    )
    return logged.unionByName(unlogged, allowMissingColumns=True)


def parse_robots_rules(robots_fetches: DataFrame) -> DataFrame:
    """Return (robots_url, line_no, allows, rule) for the "*" groups in each current robots.txt.

    A group consists of consecutive user-agent lines and the rules that follow. Other lines are
    ignored and do not end a group.
    """
    lines = F.split(F.regexp_replace("body", r"\A\uFEFF", ""), r"\r\n?|\n")
    field, value = (
        F.regexp_extract("line", _DIRECTIVE_PATTERN, group_index)
        for group_index in (1, 2)
    )
    window = Window.partitionBy("url").orderBy("line_no")
    is_agent = F.col("field") == "user-agent"
    is_group_start = is_agent & ~F.lag(is_agent, default=False).over(window)

    def last_line_no(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("line_no"))).over(window)

    in_wildcard_group = last_line_no(is_agent & (F.col("rule") == "*")) >= last_line_no(
        F.col("opens_group")
    )
    return (
        get_current_documents(to_response_schema(robots_fetches))
        .select("url", F.posexplode(lines).alias("line_no", "line"))
        .select(
            "url", "line_no", F.lower(field).alias("field"), strip(value).alias("rule")
        )
        .filter(F.col("field") != "")
        .withColumn("opens_group", is_group_start)
        .withColumn("applies", in_wildcard_group & ~is_agent & (F.col("rule") != ""))
        .filter("applies")
        .select("url", "line_no", F.col("field") == "allow", "rule")
        .toDF("robots_url", "line_no", "allows", "rule")
    )


def find_blocked_urls(urls: DataFrame, robots_fetches: DataFrame) -> DataFrame:
    """Return (url, robots_url, rule) for each distinct `url` blocked by a Disallow rule.

    The longest matching pattern takes precedence; ties go to Allow, then to the earliest line.
    To avoid testing each page against all of its site's rules, pages are joined on the rule's
    literal prefix (the text before the first "*"), truncating the path to each prefix length.
    """
    pattern = _percent_encode(F.col("rule"))
    rules = materialize(
        parse_robots_rules(robots_fetches)
        .withColumn("order", F.struct(-F.length(pattern), ~F.col("allows"), "line_no"))
        .withColumn("parts", F.split(F.regexp_replace(pattern, r"\$\z", ""), r"\*"))
        .withColumn("start", F.col("parts")[0])
    )
    prefix_lengths = rules.groupBy("robots_url").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )

    scheme, authority, path, query, _ = split_url("url")
    pages = (
        urls.select("url")
        .distinct()
        .filter((scheme != "") & (F.length(authority) > len("//")))
        .withColumn(
            "robots_url", F.lower(F.concat(scheme, authority, F.lit(ROBOTS_PATH)))
        )
        .withColumn(
            "target", _percent_encode(F.concat(default_if_empty(path, "/"), query))
        )
    )
    target = F.col("target")
    candidate_lengths = F.filter("lengths", lambda length: length <= F.length(target))
    page_prefixes = materialize(
        lookup_join(pages, prefix_lengths, ["robots_url"], "inner")
    ).withColumn(
        "start",
        F.explode(
            F.transform(candidate_lengths, lambda length: F.left(target, length))
        ),
    )
    return (
        salted_join(
            page_prefixes, rules, ["robots_url", "start"], "url", PAGES_PER_SALT
        )
        .filter(_matches_pattern(target, F.col("parts"), F.col("rule").endswith("$")))
        .groupBy("url", "robots_url")
        .agg(F.min_by(F.struct("allows", "rule"), "order").alias("deciding"))
        .filter(~F.col("deciding.allows"))
        .select("url", "robots_url", "deciding.rule")
    )


def _percent_encode(text: Column) -> Column:
    """Percent-encode the non-ASCII characters in `text` as UTF-8."""

    def is_ascii(segment: Column) -> Column:
        return F.length(segment) == F.octet_length(segment)

    segments = F.regexp_extract_all(text, F.lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    encoded = F.transform(
        segments, lambda s: F.when(is_ascii(s), s).otherwise(F.url_encode(s))
    )
    return F.when(is_ascii(text), text).otherwise(F.array_join(encoded, ""))


def _matches_pattern(target: Column, parts: Column, is_end_anchored: Column) -> Column:
    """Return whether `target` contains all `parts` in order, given that it starts with the first.

    Matching each part at its earliest occurrence never misses a match, so no backtracking is needed.
    """

    def advance_past(position: Column, part: Column) -> Column:
        match_pos = F.when(part == "", position).otherwise(
            F.position(part, target, position)
        )
        return F.when(
            (position > 0) & (match_pos > 0), match_pos + F.length(part)
        ).otherwise(0)

    end_pos = F.aggregate(parts, F.lit(1), advance_past)
    last_part = F.element_at(parts, -1)
    suffix_matches = F.when(F.array_size(parts) == 1, target == last_part).otherwise(
        target.endswith(last_part)
    )
    return (end_pos > 0) & (~is_end_anchored | suffix_matches)
