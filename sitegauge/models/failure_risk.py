"""Predict audit failures so that pages likely to fail do not consume the time limit."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.functions.urls import is_asset, is_web_url, site
from sitegauge.metrics import MOBILE
from sitegauge.models.linear import LinearWeights
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.outcomes import FAILURE_KEY
from sitegauge.operators.reports import filter_known_pages
from sitegauge.stores.tables import StoredTable

_HISTORY_SCHEMA = "scope string, name string, attempts bigint, failures bigint"
_SCOPES = ("site", "url")

# Rates from few attempts are noisy, so they are smoothed with pseudo-counts: a site's prior is
# a fixed global failure rate, and a page's prior is its site's rate.
_PRIOR_FAILURE_RATE = 0.1
_SITE_SMOOTHING = 10
_PAGE_SMOOTHING = 4


def label_audit_attempts(results: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per attempted audit, with `failed` set on any failure, even with a result."""
    completed = filter_known_pages(results).withColumn("url", F.col("requested_url"))
    return (
        completed.select(*FAILURE_KEY, F.lit(False).alias("failed"))
        .union(failures.select(*FAILURE_KEY, F.lit(True)))
        .groupBy(*FAILURE_KEY)
        .agg(F.bool_or("failed").alias("failed"))
    )


@dataclass(frozen=True)
class FailureRiskModel:
    """Logistic regression on page and site failure history and on URL features."""

    weights: LinearWeights
    track_record: DataFrame

    @classmethod
    def fit(cls, attempts: DataFrame) -> FailureRiskModel:
        """Train on the output of `label_audit_attempts`.

        `attempts` is read several times and should be materialized. History features exclude the
        attempt's own scan, which matches inference on a new scan and prevents target leakage.
        """
        scan_counts = materialize(
            attempts.withColumn("site", site("url"))
            .unpivot(["scan_id", "failed"], list(_SCOPES), "scope", "name")
            .groupBy("scan_id", "scope", "name")
            .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        )
        history = scan_counts.groupBy("scope", "name").agg(
            F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")
        )
        totals = history.toDF("scope", "name", "all_attempts", "all_failures")
        other_scan_counts = lookup_join(
            scan_counts, totals, ["name", "scope"]
        ).withColumns(
            {
                column: F.col(f"all_{column}") - F.col(column)
                for column in ("attempts", "failures")
            }
        )
        training_df, (n_total, n_failed) = materialize_with_metric(
            _with_failure_history(attempts, other_scan_counts, "scan_id").select(
                F.array(*_build_features().values()).alias("features"),
                F.col("failed").cast("double").alias("label"),
            ),
            F.array(F.count("*"), F.count_if(F.col("label") == 1)),
        )
        if n_failed in (0, n_total):
            return cls(
                LinearWeights(math.log((n_failed + 1) / (n_total - n_failed + 1)), {}),
                history,
            )
        estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        return cls(LinearWeights.of(model, _build_features()), history)

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add `risk` in [0, 1] to rows with `url` and `mode` columns, such as planned tasks."""
        risk = 1 / (1 + F.exp(-self.weights.applied_to(_build_features())))
        with_history = _with_failure_history(tasks, self.track_record)
        return with_history.select(*tasks.columns, F.round(risk, 6).alias("risk"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that planned tasks can be scored without retraining."""
        StoredTable(spark, f"{path}/track_record", _HISTORY_SCHEMA).replace(
            self.track_record
        )
        self.weights.save(spark, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FailureRiskModel:
        """Load the model most recently saved at `path`."""
        history = StoredTable(spark, f"{path}/track_record", _HISTORY_SCHEMA).read()
        return cls(LinearWeights.load(spark, f"{path}/weights"), history)


def _with_failure_history(
    tasks: DataFrame, history: DataFrame, *extra_keys: str
) -> DataFrame:
    tasks = tasks.withColumn("site", site("url"))
    for scope in _SCOPES:
        counts = history.filter(F.col("scope") == scope).select(
            F.col("name").alias(scope),
            *extra_keys,
            F.struct("attempts", "failures").alias(f"{scope}_record"),
        )
        tasks = lookup_join(tasks, counts, [scope, *extra_keys])
    return tasks


def _build_features() -> dict[str, Column]:
    def smoothed_rate(scope: str, prior: Column | float, smoothing: int) -> Column:
        failures = F.zeroifnull(f"{scope}_record.failures") + smoothing * prior
        return failures / (F.zeroifnull(f"{scope}_record.attempts") + smoothing)

    site_rate = smoothed_rate("site", _PRIOR_FAILURE_RATE, _SITE_SMOOTHING)
    page_rate = smoothed_rate("url", site_rate, _PAGE_SMOOTHING)
    url = F.col("url")
    flags = {
        "mobile": F.col("mode") == MOBILE,
        "asset": is_asset(url),
        "no_scheme": ~is_web_url(url),
        "query": url.contains("?"),
    }
    return {
        "site_log_odds": _log_odds(site_rate),
        "page_log_odds": _log_odds(page_rate),
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def _log_odds(rate: Column) -> Column:
    return F.log((rate + 1e-9) / (1 - rate + 1e-9))
