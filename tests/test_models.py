"""Tests for the models: agreement with NumPy, accuracy on held-out scans and data leakage."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from sitegauge.metrics import DISPLAY_METRICS, result_schema_ddl
from sitegauge.models.failure_risk import FailureRiskModel
from sitegauge.models.holdout import mark_held_out
from sitegauge.models.mobile_score import MobileScoreModel, build_desktop_profiles
from sitegauge.models.profiles import cluster_pages
from sitegauge.models.score_factors import TERMS, fit_score_factors
from sitegauge.plans import models
from sitegauge.plans.data import AuditData
from sitegauge.stores.tables import load
from tests.support import (
    time_after_start,
    make_failure,
    make_df,
    make_report,
    report_text,
    run_sql,
    scan,
    collect_tuples,
    write_tables,
)

RESULTS_SQL = "SELECT * FROM report_results"
METRICS_SCHEMA = result_schema_ddl(
    ("requested_url", "mode", "performance_score", *DISPLAY_METRICS)
)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_held_out_scan_ids(spark, data_dir):
    holdout_flags = collect_tuples(mark_held_out(AuditData(spark, data_dir).scans))
    return {scan_id for scan_id, held_out in holdout_flags if held_out}


def test_scan_exactly_thirty_days_old_is_not_held_out(spark):
    start_times = [
        time_after_start(),
        time_after_start(microseconds=1),
        time_after_start(days=30),
    ]
    scans_df = make_df(
        spark,
        "scans",
        [scan(n, started_at=start) for n, start in enumerate(start_times)],
    )
    assert collect_tuples(mark_held_out(scans_df)) == [(0, False), (1, True), (2, True)]


def test_score_factors_match_numpy_least_squares(spark, awkward_data):
    results = run_sql(awkward_data, RESULTS_SQL).to_pandas()
    results = results.dropna(subset=["performance_score", *DISPLAY_METRICS])
    actual = models.score_driver_regression(spark, awkward_data).toPandas()
    actual = actual.set_index(["mode", "term"])
    assert len(actual) == 2 * len(TERMS)
    for mode, rows in results.groupby("mode"):
        design_matrix = np.column_stack(
            [np.ones(len(rows)), np.log1p(rows[list(DISPLAY_METRICS)])]
        )
        coefficients, (residual,), *_ = np.linalg.lstsq(
            design_matrix, rows.performance_score
        )
        fit = actual.loc[mode].loc[list(TERMS)]
        assert list(fit.coefficient) == pytest.approx(coefficients, abs=1e-9)
        assert set(fit.results) == {len(rows)}
        r_squared = 1 - residual / len(rows) / rows.performance_score.var(ddof=0)
        assert list(fit.r_squared) == pytest.approx([r_squared] * len(TERMS))


def test_score_factors_skip_modes_with_degenerate_fit(spark):
    rng = random.Random(6)

    def make_rows(mode, count, transform):
        return [
            ("", mode, *transform([rng.random() for _ in range(7)]))
            for _ in range(count)
        ]

    rows = [
        *make_rows("sound", 7, lambda values: values),
        *make_rows("too few", 6, lambda values: values),
        *make_rows("equal scores", 30, lambda values: [0.1, *values[1:]]),
        *make_rows("constant metric", 30, lambda values: [*values[:6], 0.1]),
        *make_rows("twin metrics", 30, lambda values: [*values[:6], values[5]]),
    ]
    assert set(
        collect_tuples(fit_score_factors(make_df(spark, METRICS_SCHEMA, rows)), "mode")
    ) == {("sound",)}


def test_mobile_score_model_beats_mean_baseline_without_label_leakage(
    spark, medium_data, tmp_path
):
    predictions_df = models.mobile_score_prediction(spark, medium_data, str(tmp_path))
    rows = predictions_df.toPandas()
    assert rows.predicted_score.between(0, 1).all()
    labeled = rows.dropna()
    holdout = labeled[labeled.held_out]
    train = labeled[~labeled.held_out]
    mae = (holdout.predicted_score - holdout.mobile_score).abs().mean()
    assert mae < 0.4 * (train.mobile_score.mean() - holdout.mobile_score).abs().mean()

    columns = ["scan_id", "requested_url", "predicted_score"]
    saved_model = MobileScoreModel.load(spark, f"{tmp_path}/mobile_score_model")
    rescored_df = saved_model.predict(
        build_desktop_profiles(AuditData(spark, medium_data).results())
    )
    assert set(collect_tuples(predictions_df, *columns)) <= set(
        collect_tuples(rescored_df, *columns)
    )

    held_out_ids = get_held_out_scan_ids(spark, medium_data)
    reports = read_table_rows(medium_data, "reports")
    filtered_reports = [
        row
        for row in reports
        if row["mode"] == "desktop" or row["scan_id"] not in held_out_ids
    ]
    data_dir = write_tables(
        tmp_path / "blind",
        scans=read_table_rows(medium_data, "scans"),
        reports=filtered_reports,
    )
    without_holdout_labels_df = models.mobile_score_prediction(spark, data_dir)
    assert collect_tuples(without_holdout_labels_df, *columns) == collect_tuples(
        predictions_df, *columns
    )


def test_failure_risk_ranks_failed_audits_higher_without_label_leakage(
    spark, medium_data, tmp_path
):
    risks_df = models.audit_failure_risk(spark, medium_data, str(tmp_path))
    attempts_sql = """
        SELECT scan_id, url, run_iteration, mode, bool_or(failed) AS failed
        FROM (SELECT scan_id, url, run_iteration, mode, true AS failed FROM audit_failures
              UNION ALL
              SELECT scan_id, requested_url, run_iteration, mode, false FROM report_results
              WHERE requested_url <> '')
        JOIN scans USING (scan_id)
        WHERE started_at > (SELECT max(started_at) - INTERVAL 30 DAY FROM scans)
        GROUP BY ALL
    """
    assert collect_tuples(risks_df.drop("risk")) == collect_tuples(
        run_sql(medium_data, attempts_sql)
    )
    rows = risks_df.toPandas()
    assert rows.risk.between(0, 1).all()
    margins = np.subtract.outer(
        rows.risk[rows.failed].values, rows.risk[~rows.failed].values
    )
    assert np.mean(margins > 0) + np.mean(margins == 0) / 2 > 0.8

    unseen_rows = [("x.pdf", "mobile"), ("https://new/", "mobile")]
    unseen_df = make_df(spark, "url string, mode string", unseen_rows)
    saved_model = FailureRiskModel.load(spark, f"{tmp_path}/failure_model")
    risk_by_url = dict(collect_tuples(saved_model.predict(unseen_df), "url", "risk"))
    assert risk_by_url["x.pdf"] > 0.5 > risk_by_url["https://new/"]

    tables = {name: read_table_rows(medium_data, name) for name in ("scans", "reports")}
    failures = tables["audit_failures"] = read_table_rows(medium_data, "audit_failures")
    for i, (scan_id, url, run, mode, *_) in enumerate(collect_tuples(risks_df)):
        failures.append(
            make_failure(i, url, scan_id=scan_id, run_iteration=run, mode=mode)
        )
    all_failed_df = models.audit_failure_risk(
        spark, write_tables(tmp_path / "failed", **tables)
    )
    assert collect_tuples(all_failed_df.drop("failed")) == collect_tuples(
        risks_df.drop("failed")
    )


@pytest.mark.parametrize("older_scans", [0, 1])
def test_models_predict_with_little_or_no_training_data(spark, tmp_path, older_scans):
    scans = [scan(1), scan(2, started_at=time_after_start(days=-60))][: 1 + older_scans]
    reports = [
        make_report(1, report_text()),
        make_report(2, report_text(), scan_id=2),
        make_report(3, report_text(score=0.25), scan_id=2, mode="mobile"),
    ]
    data_dir = write_tables(tmp_path, scans=scans, reports=reports)
    predictions = collect_tuples(
        models.mobile_score_prediction(spark, data_dir), "scan_id", "predicted_score"
    )
    assert predictions[0] == (1, 0.25 if older_scans else 0.5)
    risks_df = models.audit_failure_risk(spark, data_dir)
    assert collect_tuples(risks_df, "risk") == [(0.25 if older_scans else 0.5,)]


def test_clusters_are_compact_and_deterministic(spark, medium_data, tmp_path, settings):
    clustered_df = models.page_profile_clusters(spark, medium_data, str(tmp_path))
    actual = clustered_df.toPandas().set_index(["mode", "requested_url"]).sort_index()
    results = run_sql(medium_data, RESULTS_SQL).to_pandas().query("requested_url != ''")
    for mode, rows in results.groupby("mode"):
        pages = rows.groupby("requested_url")
        log_metrics = np.log1p(pages[list(DISPLAY_METRICS)].mean().dropna())
        features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
        assert (
            actual.loc[mode].results.to_dict() == pages.size()[features.index].to_dict()
        )
        labels = actual.loc[mode].cluster
        centroids = features.groupby(labels).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(
            axis=2
        )
        assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.97
        assert (
            squared_distances[np.arange(len(features)), labels].sum()
            <= 0.35 * (features.values**2).sum()
        )
    cluster_sizes = collect_tuples(
        load(spark, f"{tmp_path}/page_clusters"), "mode", "cluster", "pages"
    )
    assert cluster_sizes == collect_tuples(
        clustered_df.groupBy("mode", "cluster").count()
    )
    settings({"spark.sql.shuffle.partitions": 3})
    assert collect_tuples(
        models.page_profile_clusters(spark, medium_data)
    ) == collect_tuples(clustered_df)


def test_clustering_handles_few_or_identical_profiles(spark):
    rows = [(page, "desktop", 1.0, *[2.0] * 6) for page in "aab"]
    rows += [("a", "mobile", 1.0, *[3.0] * 6), ("gap", "mobile", 1.0, None, *[3.0] * 5)]
    clustered_df = cluster_pages(make_df(spark, METRICS_SCHEMA, rows))
    assert collect_tuples(
        clustered_df, "requested_url", "mode", "results", "cluster"
    ) == [
        ("a", "desktop", 2, 0),
        ("a", "mobile", 1, 0),
        ("b", "desktop", 1, 0),
    ]
    distinct_rows = [
        (page, "desktop", 1.0, value, *[2.0] * 5)
        for page, value in zip("ab", [1.0, 9.0])
    ]
    assert collect_tuples(
        cluster_pages(make_df(spark, METRICS_SCHEMA, distinct_rows)), "cluster"
    ) == [(0,), (1,)]
