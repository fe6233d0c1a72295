"""Model training. Scans from the last 30 days are held out to evaluate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize, resolve_output_dir
from sitegauge.metrics import DISPLAY_METRICS
from sitegauge.models.failure_risk import FailureRiskModel, label_audit_attempts
from sitegauge.models.holdout import mark_held_out
from sitegauge.models.mobile_score import MobileScoreModel, build_desktop_profiles
from sitegauge.models.profiles import cluster_pages, describe_clusters
from sitegauge.models.score_factors import fit_score_factors
from sitegauge.operators.reports import flatten_reports
from sitegauge.plans.data import AuditData
from sitegauge.stores.tables import save


def score_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loading metric's effect on the performance score, per device mode."""
    results = AuditData(spark, data_dir).results("performance_score", *DISPLAY_METRICS)
    return fit_score_factors(results)


def mobile_score_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each page's mobile score as predicted from its desktop audit. Saves `mobile_score_model`."""
    path = resolve_output_dir(spark, out_dir, "mobile_score_model")
    data = AuditData(spark, data_dir)
    results = data.results("requested_url", "performance_score", *DISPLAY_METRICS)
    pages = materialize(
        build_desktop_profiles(results).join(mark_held_out(data.scans), "scan_id")
    )
    model = MobileScoreModel.fit(pages.filter(~F.col("held_out")))
    model.save(spark, path)
    return model.predict(pages).select(
        "scan_id",
        "requested_url",
        "held_out",
        "desktop_score",
        "mobile_score",
        "predicted_score",
    )


def audit_failure_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the predicted risk and actual outcome of held-out audits, and save `failure_model`."""
    path = resolve_output_dir(spark, out_dir, "failure_model")
    data = AuditData(spark, data_dir)
    attempts = label_audit_attempts(
        flatten_reports(data.reports, ["requested_url"]), data.failures
    )
    attempts = materialize(attempts.join(mark_held_out(data.scans), "scan_id"))
    FailureRiskModel.fit(attempts.filter(~F.col("held_out"))).save(spark, path)
    return FailureRiskModel.load(spark, path).predict(
        attempts.filter("held_out").drop("held_out")
    )


def page_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster pages by loading metrics, and write cluster sizes and means to `page_clusters`."""
    path = resolve_output_dir(spark, out_dir, "page_clusters")
    clustered = cluster_pages(
        AuditData(spark, data_dir).results("requested_url", *DISPLAY_METRICS)
    )
    save(describe_clusters(clustered), path)
    return clustered.select("requested_url", "mode", "results", "cluster")
