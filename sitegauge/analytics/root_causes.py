"""Root cause analysis of performance regressions, comparing a page's reports between two scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.analytics.pages import SCAN_PAGE_KEY, find_regressions
from sitegauge.analytics.resources import REQUESTS, filter_web_requests
from sitegauge.folders import materialize
from sitegauge.functions.numbers import decimal_number, round_for_comparison
from sitegauge.functions.report_json import JsonField, map_entries_field
from sitegauge.metrics import DISPLAY_METRICS, GOOD_SCORE_THRESHOLD, audit_id
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.reports import PAGE_KEY, deduplicate_reports, flatten_reports

_RESOURCE = "resource"
_AUDIT = "audit"
_VERSION = "version"
_MACHINE = "machine"

_AUDITS = map_entries_field(
    ("audits",), f"struct<score: double, details: struct<items: {REQUESTS.json_type}>>"
)
_BENCHMARK_INDEX = JsonField(("environment", "benchmarkIndex"), decimal_number)

# Load metrics are the outcome being explained, so they are excluded from the candidate causes.
_METRIC_AUDIT_IDS = [audit_id(metric) for metric in DISPLAY_METRICS]

# Builds add hashes to file names and query strings; "app.1f3a9c.js" is normalized to "app.js".
_CACHE_BUSTER_PATTERN = r"[?#].*|[.-](?=[a-f]*[0-9])[0-9a-f]{6,}(?=\.\w+(?:[?#]|\z))"

# Resource sizes and machine speed vary between runs. Smaller relative changes are treated as noise.
MIN_CHANGE = 0.1

# Newly failing audits and new auditor versions have no measurable magnitude, so they are ranked
# as if the page weight had grown by these fractions.
AUDIT_EVIDENCE = 0.02
VERSION_EVIDENCE = 0.05


def rank_causes(reports: DataFrame, scans: DataFrame) -> DataFrame:
    """Rank the likely causes of each regression from `pages.find_regressions`, strongest first.

    `evidence` is the relative extra load attributed to a cause: added bytes as a fraction of the
    previous page weight, or the extra time needed by a slower machine. It is summed over the
    cause's `subjects`. `subject` is the resource, audit or version with the most evidence, with
    its mean bytes, failure rate or benchmark index in `before` and `after`. A regression with no
    evidence gets the single cause "unexplained".

    Bytes are averaged over runs, so a resource loaded in one of three runs counts for a third.
    Total resource evidence is capped at the page's net growth, so removed bytes offset added ones.
    """
    fields = ["requested_url", "performance_score", "auditor_version"]
    results = materialize(
        deduplicate_reports(
            flatten_reports(reports, fields, audits=_AUDITS, speed=_BENCHMARK_INDEX)
            .filter(F.col("performance_score").isNotNull())
            .transform(_add_facts)
            .select("report_id", "scan_id", "mode", *fields, "weight", "facts")
        )
    )
    regressions = materialize(find_regressions(results, scans))
    top_subject = F.max(F.struct("evidence", "subject", "before", "after"))
    causes = (
        _add_evidence(_compare_facts(results, regressions))
        .filter(F.col("evidence") > 0)
        .groupBy(*SCAN_PAGE_KEY, "cause")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.max(F.when(F.col("kind") == _RESOURCE, F.col("growth"))).alias("growth"),
            F.count("*").alias("subjects"),
            *(top_subject[name].alias(name) for name in ("subject", "before", "after")),
        )
        .transform(_scale_evidence_to_growth)
    )
    rank_window = Window.partitionBy(*SCAN_PAGE_KEY).orderBy(
        F.desc("evidence"), "cause"
    )
    return (
        regressions.select(*SCAN_PAGE_KEY, "previous_scan_id", "score_drop")
        .join(causes, list(SCAN_PAGE_KEY), "left")
        .fillna({"cause": "unexplained", "evidence": 0.0, "subjects": 0, "subject": ""})
        .withColumn("place", F.row_number().over(rank_window))
    )


def _scale_evidence_to_growth(causes: DataFrame) -> DataFrame:
    """Scale down the evidence of causes with a non-null `growth` so it sums to at most `growth`."""
    growth = F.col("growth")
    evidence = F.col("evidence")
    total_evidence = F.sum(F.when(growth.isNotNull(), evidence)).over(
        Window.partitionBy(*SCAN_PAGE_KEY)
    )
    scaled_evidence = round_for_comparison(
        evidence * F.least(growth / total_evidence, F.lit(1.0))
    )
    return (
        causes.withColumn("evidence", scaled_evidence)
        .filter(evidence > 0)
        .drop("growth")
    )


def _fact_struct(kind: str, subject: Column, value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        subject.alias("subject"),
        value.cast("double").alias("value"),
    )


def _add_facts(results: DataFrame) -> DataFrame:
    """Add the page `weight` and `facts` about resources, pass/fail audits and the test machine."""
    network_audits = F.filter(
        "audits", lambda audit: audit["key"] == "network-requests"
    )
    transfer_sizes = filter_web_requests()["transferSize"]
    weight = F.aggregate(
        transfer_sizes, F.lit(0.0), lambda total, size: total + F.zeroifnull(size)
    )

    def to_resource_fact(request: Column) -> Column:
        normalized_url = F.regexp_replace(request["url"], _CACHE_BUSTER_PATTERN, "")
        return _fact_struct(_RESOURCE, normalized_url, request["transferSize"])

    def is_pass_fail_audit(audit: Column) -> Column:
        return audit["value"]["score"].isNotNull() & ~audit["key"].isin(
            _METRIC_AUDIT_IDS
        )

    def to_audit_fact(audit: Column) -> Column:
        return _fact_struct(
            _AUDIT, audit["key"], audit["value"]["score"] < GOOD_SCORE_THRESHOLD
        )

    facts = F.array(
        F.transform(filter_web_requests(), to_resource_fact),
        F.transform(F.filter("audits", is_pass_fail_audit), to_audit_fact),
        F.array(_fact_struct(_MACHINE, F.lit("benchmarkIndex"), F.col("speed"))),
    )
    requests = F.get(network_audits, 0)["value"]["details"]["items"]
    return results.withColumn("requests", requests).withColumns(
        {"weight": weight, "facts": F.flatten(F.array_compact(facts))}
    )


def _compare_facts(results: DataFrame, regressions: DataFrame) -> DataFrame:
    """Compute each fact's mean in the previous and current scan of every regression."""
    regression_scans = regressions.select(
        *SCAN_PAGE_KEY,
        F.explode(F.array("previous_scan_id", "scan_id")).alias("measured_in"),
    )
    measurements = results.withColumnRenamed("scan_id", "measured_in")
    runs = measurements.join(regression_scans, ["measured_in", *PAGE_KEY])
    is_current_scan = F.col("measured_in") == F.col("scan_id")
    periods = {"before": ~is_current_scan, "after": is_current_scan}
    weights = {
        period: F.when(in_period, F.col("weight"))
        for period, in_period in periods.items()
    }
    page_stats = runs.groupBy(*SCAN_PAGE_KEY).agg(
        F.avg(weights["before"]).alias("weight"),
        (F.try_divide(F.avg(weights["after"]), F.avg(weights["before"])) - 1).alias(
            "growth"
        ),
        *(
            F.count(weight).alias(f"runs_{period}")
            for period, weight in weights.items()
        ),
    )
    values = {
        period: F.when(in_period, F.col("value"))
        for period, in_period in periods.items()
    }
    version_fact = _fact_struct(_VERSION, F.col("auditor_version"), F.lit(1))
    fact_stats = (
        runs.select(
            *SCAN_PAGE_KEY,
            "measured_in",
            F.inline(F.array_append("facts", version_fact)),
        )
        .groupBy(*SCAN_PAGE_KEY, "kind", "subject")
        .agg(
            F.bool_and(is_current_scan).alias("is_new"),
            *(F.sum(value).alias(period) for period, value in values.items()),
            *(
                F.count(value).alias(f"sightings_{period}")
                for period, value in values.items()
            ),
        )
    )

    def period_mean(period: str) -> Column:
        run_count = F.when(F.col("kind") == _RESOURCE, F.col(f"runs_{period}"))
        return round_for_comparison(
            F.try_divide(period, F.coalesce(run_count, f"sightings_{period}"))
        )

    return lookup_join(fact_stats, page_stats, SCAN_PAGE_KEY).withColumns(
        {period: period_mean(period) for period in periods}
    )


def _add_evidence(fact_changes: DataFrame) -> DataFrame:
    kind, is_new, before, after = map(F.col, ("kind", "is_new", "before", "after"))
    added_load = F.try_divide(after - F.zeroifnull(before), "weight")

    def cause_struct(cause: str, evidence: Column) -> Column:
        return F.struct(
            F.lit(cause).alias("cause"),
            round_for_comparison(evidence).alias("evidence"),
        )

    matched_cause = (
        F.when((kind == _RESOURCE) & is_new, cause_struct("new_resource", added_load))
        .when(
            (kind == _RESOURCE) & (after > before * (1 + MIN_CHANGE)),
            cause_struct("heavier_resource", added_load),
        )
        .when(
            kind == _AUDIT,
            cause_struct("newly_failing_audit", (after - before) * AUDIT_EVIDENCE),
        )
        .when(
            (kind == _VERSION) & is_new & (F.col("subject") != ""),
            cause_struct("new_auditor_version", F.lit(VERSION_EVIDENCE)),
        )
        .when(
            (kind == _MACHINE) & (before > after * (1 + MIN_CHANGE)),
            cause_struct("slower_machine", F.try_divide(before, after) - 1),
        )
    )
    return fact_changes.withColumn("found", matched_cause).select("*", "found.*")
