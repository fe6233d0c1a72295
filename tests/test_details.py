"""Tests for the typed audit and item tables. All reports, including malformed ones, are synthetic."""

import pytest

from sitegauge.stores.details import ReportDetails
from sitegauge.stores.tables import save
from tests.support import (
    make_df,
    get_physical_plan,
    make_report,
    report_text,
    inject_failure_once,
    collect_tuples,
)

EDGE_CASE_REPORT = """{"audits": {"replaced": {}}, "requestedUrl": "page", "audits": {
    "twice": {"score": 0}, "Twice": {"score": true, "numericValue": "5", "numericUnit": 7},
    "twice": {"score": 0, "score": 0.5, "numericValue": 1e3, "displayValue": " 1,0\\u00a0s"},
    "text": "{\\"score\\": 1}", "lost": {}, "lost": [{}], "null": null,
    "a.\\u00e9": {"errorMessage": "", "score": [1], "details": {"items": {"url": "no list"}}},
    "": {"details": {"items": [
        {"url": "a", "transferSize": 5, "resourceType": "Script"}, 7, "{}", null, [{}],
        {"url": "b", "url": "a", "transferSize": 0.5}, {"url": 1, "transferSize": "9"}, {}
    ]}}}}"""


def make_report_with_items(count):
    return '{"audits": {"requests": {"details": {"items": [%s]}}}}' % ",".join(
        ["{}"] * count
    )


def test_merge_ignores_mistyped_values_and_keeps_last_duplicate_key(spark, tmp_path):
    details = ReportDetails(spark, str(tmp_path))
    texts = [EDGE_CASE_REPORT, '{"audits": [{}]}', "{}", EDGE_CASE_REPORT[:-1]]
    details.merge(
        make_df(
            spark, "reports", [make_report(n, text) for n, text in enumerate(texts)] * 2
        )
    )
    assert collect_tuples(
        details.read().drop("report_id", "scan_id", "mode", "requested_url")
    ) == [
        ("", None, None, None, None, None, 4, 1, 5.5),
        ("Twice", None, None, None, None, None, 0, 0, None),
        ("a.é", None, None, None, None, "", 0, 0, None),
        ("twice", 0.5, 1000, None, " 1,0\xa0s", None, 0, 0, None),
    ]
    assert collect_tuples(details.items.read()) == [
        (0, "", 1, "a", "Script", 5),
        (0, "", 6, "a", None, 0.5),
        (0, "", 7, None, None, None),
        (0, "", 8, None, None, None),
    ]
    assert collect_tuples(details.quarantine.read(), "report_id", "report_json") == [
        (3, EDGE_CASE_REPORT[:-1])
    ]


@pytest.mark.parametrize("table", ["audits", "items"])
def test_retry_with_different_batches_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, table
):
    rows = [
        make_report(0, "cut {"),
        *(
            make_report(report_id, make_report_with_items(report_id))
            for report_id in (1, 2, 3)
        ),
    ]
    details = ReportDetails(spark, str(tmp_path))
    inject_failure_once(monkeypatch, getattr(details, table), "append")
    with pytest.raises(InterruptedError):
        details.merge(make_df(spark, "reports", rows[:3]))
    for batch in (rows[2:], rows):
        ReportDetails(spark, str(tmp_path)).merge(make_df(spark, "reports", batch))
    assert collect_tuples(details.read(), "report_id", "items") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert details.quarantine.read().count() == 1


def count_shuffled_rows(plan, column):
    """Count the rows written by shuffles that include `column` in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan(), column)
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    is_matching_exchange = (
        plan.nodeName() == "Exchange" and column in plan.schema().simpleString()
    )
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if is_matching_exchange
        else 0
    )
    return rows_written + sum(count_shuffled_rows(child, column) for child in children)


def test_audits_without_items_are_not_shuffled(spark, tmp_path, cluster_like):
    audits = {f"bare{i}": {"details": {"items": []}} for i in range(20)}
    audits |= {"plain": {}, "listing": {"details": {"items": [None, {}, {}]}}}
    details = ReportDetails(spark, str(tmp_path))
    details.merge(
        make_df(spark, "reports", [make_report(1, report_text(audits=audits))])
    )
    details_df = details.read()
    assert sorted(row["items"] for row in details_df.collect()) == [0] * 21 + [2]
    assert count_shuffled_rows(get_physical_plan(details_df), "requested_url") == 1


def test_item_totals_are_correct_without_lists_items_column(spark, tmp_path):
    details = ReportDetails(spark, str(tmp_path))
    details.merge(
        make_df(
            spark,
            "reports",
            [make_report(count, make_report_with_items(count)) for count in (0, 2)],
        )
    )
    save(details.audits.read().drop("lists_items"), details.audits.path)
    assert collect_tuples(details.read(), "report_id", "items") == [(0, 0), (2, 2)]
