"""Allow and block rules for URLs, given as a short list or a table of millions of rows.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. If several
rules match, the longest takes precedence, then the one with the longer host, then a block rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric, write_out
from sitegauge.llm.ids import like
from sitegauge.llm.url_features import ascii_lower
from sitegauge.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_INVALID_RULE_MESSAGE = f"A rule needs a host and the verdict {ALLOW} or {BLOCK}"


class Rule(NamedTuple):
    """A `verdict` for `host` and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def with_best_rule(
    df: DataFrame, rules: Sequence[Rule] | DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`: the name and verdict of the best rule for `host` and `path`, or null.

    A list of rules compiles to a single expression and needs no shuffle. A DataFrame with the
    columns of `Rule` is joined and may be of any size. Its null paths default to "/", and its rules
    are deduplicated.
    """
    if isinstance(rules, DataFrame):
        best_rules = _find_best_rules(df.select("host", "path"), rules).toDF(
            "host", "path", output_column
        )
        return like(
            df.withColumn(output_column, F.lit(None)),
            lookup_join(df, best_rules, ["host", "path"]),
        )
    if invalid_rules := [
        rule for rule in rules if rule.verdict not in (ALLOW, BLOCK) or not rule.host
    ]:
        raise ValueError(f"{_INVALID_RULE_MESSAGE}: {invalid_rules[0]}")

    def precedence_key(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def build_match_expr(rule: Rule) -> Column:
        domain = re.sub("[A-Z]+", lambda match: match[0].lower(), rule.host)
        host_matches = F.concat(F.lit("."), "host").endswith(f".{domain}")
        is_match = host_matches & F.col("path").startswith(rule.path)
        return F.when(is_match, F.lit([domain + rule.path, rule.verdict]))

    match_exprs = map(build_match_expr, sorted(rules, key=precedence_key, reverse=True))
    return df.withColumn(
        output_column, F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )


def _find_best_rules(urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return the best rule for each distinct (host, path) that has a match in `rule_table`.

    URLs are first joined on domain suffix to get the path lengths of that domain's rules, then
    equi-joined on their own path prefixes of those lengths. This avoids a per-site cross join of
    pages and rules, however many of each a site has.
    """
    rules, max_depth = _prepare_rule_table(rule_table)
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    url_domains = urls.withColumn(
        "domain", F.explode(_domain_suffixes(F.col("host"), max_depth))
    )
    url_prefixes = lookup_join(
        url_domains, prefix_lengths, ["domain"], "inner"
    ).withColumn("prefix", F.explode(prefixes))
    rule_name = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule_name), F.length("domain"))
    return (
        lookup_join(url_prefixes, rules, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(F.max_by(F.array(rule_name, "verdict"), precedence))
    )


def _domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the domain suffixes of `host` that have 1 to `max_depth` labels."""
    depths = F.sequence(F.lit(1), F.least(_label_count(host), F.lit(max_depth)))
    return F.transform(
        depths, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit("[.]")) + 1


def _prepare_rule_table(rule_table: DataFrame) -> tuple[DataFrame, int]:
    """Validate the rules and deduplicate them to one `verdict` per `domain` and `prefix`.

    Also returns the maximum number of labels in any domain.
    """
    domain = ascii_lower(F.col("host")).alias("domain")
    verdict = F.col("verdict")
    is_valid = F.coalesce(
        verdict.isin(ALLOW, BLOCK) & (F.col("host") != ""), F.lit(False)
    )
    deduplicated = rule_table.groupBy(
        domain, F.coalesce("path", F.lit("/")).alias("prefix")
    ).agg(
        F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict"),
        F.bool_and(is_valid).alias("is_sound"),
    )
    invalid_rule_expr = F.min(
        F.when(~F.col("is_sound"), F.concat_ws("", "domain", "prefix"))
    )
    max_depth_expr = F.coalesce(F.max(_label_count(F.col("domain"))), F.lit(1))
    rules, (invalid_rule, max_depth) = materialize_with_metric(
        deduplicated, F.struct(invalid_rule_expr, max_depth_expr), write_out
    )
    if invalid_rule is not None:
        raise ValueError(f"{_INVALID_RULE_MESSAGE}: {invalid_rule}")
    return rules, max_depth
