"""Test helpers for building small inputs and comparing outputs."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sitegauge.plans.catalog import build_standalone_sql
from sitegauge.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 9, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_after_start(**offset: float) -> datetime:
    """Add `offset` to `START_TIME`, which falls in New York's daylight saving time gap."""
    return START_TIME + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a flat DDL `schema`."""
    columns = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(
    data_dir: Path, base_dir: Path | None = None, **rows_by_table: list[dict]
) -> str:
    """Write all input tables as Parquet, appending the rows to those from `base_dir` if given."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        base_rows = (
            pq.read_table(base_dir / f"{name}.parquet").to_pylist() if base_dir else []
        )
        table = make_arrow_table(schema, base_rows + rows_by_table.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> None:
    """Write each file's contents to its relative path under `root`."""
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


def inject_failure_once(
    monkeypatch, cls: type, method_name: str, after: bool = False
) -> None:
    """Simulate a job interruption on the method's next call, before or `after` it runs."""
    original = getattr(cls, method_name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(cls, method_name, original)
        if after:
            original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(cls, method_name, fail_once)


def scan(scan_id: int, **options) -> dict:
    return {
        "scan_id": scan_id,
        "output_dir": "out",
        "started_at": START_TIME,
        **options,
    }


def make_response(response_id: int, url: str, body: str | None, **overrides) -> dict:
    row = {
        "response_id": response_id,
        "url": url,
        "fetched_at": START_TIME,
        "status": 200,
        "body": body,
    }
    return row | overrides


def make_report(report_id: int, text: str | None, **overrides) -> dict:
    row = {
        "report_id": report_id,
        "scan_id": 1,
        "report_path": f"out/run_1/page{report_id}_desktop.json",
        "run_iteration": 1,
        "mode": "desktop",
        "arrived_at": time_after_start(minutes=report_id),
        "report_json": text,
    }
    return row | overrides


def make_failure(failure_id: int, url: str, **overrides) -> dict:
    row = {"failure_id": failure_id, "scan_id": 1, "url": url, "run_iteration": 1}
    return row | {"mode": "desktop", "failed_at": START_TIME} | overrides


def report_text(
    url: str = "https://a.example/",
    score: object = 0.5,
    time: datetime = START_TIME,
    seo: object = 1,
    **keys,
) -> str:
    """Return the JSON for a synthetic report, with `keys` merged in at the top level."""
    scores = {"performance": score, "accessibility": 1, "best-practices": 1, "seo": seo}
    document = {
        "requestedUrl": url,
        "finalDisplayedUrl": url,
        "auditorVersion": "1.0",
        "fetchTime": time.isoformat(timespec="milliseconds") + "Z",
        "categories": {name: {"score": value} for name, value in scores.items()},
        "timing": {"total": 5000},
    }
    return json.dumps(document | keys, ensure_ascii=False)


def urlset(*urls: str) -> str:
    return (
        "<urlset>"
        + "".join(f"<url><loc>{url}</loc></url>" for url in urls)
        + "</urlset>"
    )


def sitemap_index(*urls: str) -> str:
    entries = "".join(f"<sitemap><loc>{url}</loc></sitemap>" for url in urls)
    return f"<sitemapindex>{entries}</sitemapindex>"


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if given."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def get_physical_plan(df: DataFrame):
    """Return the physical plan of `df`."""
    return df._jdf.queryExecution().executedPlan()


def iter_plan_nodes(plan) -> Iterable:
    """Yield every node of a physical plan."""
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan
    for i in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(i))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement that may reference the input tables and the library's SQL queries."""
    return (
        connect_duckdb(data_dir).sql(build_standalone_sql(statement)).to_arrow_table()
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal schemas and rows, in any row order. Doubles may differ in the ninth decimal."""
    actual_table = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_tuples(actual_table), collect_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual_table.num_rows == expected.num_rows


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1.5e-9)
    return ours == theirs
