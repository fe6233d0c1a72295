"""Profile the JSON keys in raw reports to detect schema drift, such as renamed or retyped keys."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitegauge.operators.joins import lookup_join
from sitegauge.operators.reports import (
    flatten_reports,
    materialize_and_check_version,
    version_key,
)

_SHAPES_SCHEMA = """
    report_id bigint, report_json string, shape binary,
    members array<struct<path: string, json_type: string>>"""
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}

# Spark's parser limits nesting depth, key length and number length. Paths and digit sequences
# shorter than this are always within those limits.
_MAX_SAFE_LENGTH = 300


def profile_json_keys(reports: DataFrame) -> DataFrame:
    """Return the count and `share` of reports per auditor version, path and JSON type.

    Paths are JSON pointers, where "~*" matches any array element. A report's *shape* is its set of
    paths and types. There are few distinct shapes, so reports are counted by shape hash and paths
    are expanded only once per shape.
    """
    parsed_reports = flatten_reports(_add_json_shapes(reports), ["auditor_version"])
    report_shapes = materialize_and_check_version(parsed_reports)
    distinct_report_count = F.count_distinct("report_id").alias("n")
    shape_counts = report_shapes.groupBy("auditor_version", "shape").agg(
        distinct_report_count
    )
    totals = shape_counts.groupBy("auditor_version").agg(F.sum("n").alias("total"))
    members = report_shapes.select("shape", F.inline("members")).distinct()
    path_counts = (
        members.join(shape_counts, "shape")
        .groupBy("auditor_version", "path", "json_type")
        .agg(F.sum("n").alias("reports"))
    )
    share = (F.col("reports") / F.col("total")).alias("share")
    return lookup_join(path_counts, totals, ["auditor_version"], "inner").select(
        *path_counts.columns, share
    )


def _add_json_shapes(reports: DataFrame) -> DataFrame:
    """Add each JSON object's `shape` hash, listing `members` on its first occurrence in a batch.

    Runs in Python because Spark cannot traverse JSON of arbitrary depth. `report_json` is reduced
    to the version field to avoid parsing the full text again. Reports that Spark might reject, or
    whose version is not a string, are passed through in full for Spark to validate.
    """
    spark_schema = StructType.fromDDL(_SHAPES_SCHEMA)
    version_field = version_key(reports.sparkSession)
    arrow_schema = to_arrow_schema(spark_schema)

    def try_parse_json(text: str | None) -> object:
        try:
            # NaN and Infinity are invalid JSON, and `int` rejects them.
            return json.loads(text or "", parse_int=float, parse_constant=int)
        except (ValueError, RecursionError):
            return None

    def collect_members(document: dict) -> list[tuple[bytes, str]]:
        members, stack = set(), [("", document)]
        while stack:
            path, value = stack.pop()
            members.add(
                (path.encode(errors="replace"), _JSON_TYPES.get(type(value), "null"))
            )
            if isinstance(value, dict):
                segments = (key.replace("~", "~0").replace("/", "~1") for key in value)
                stack += zip(
                    (f"{path}/{segment}" for segment in segments), value.values()
                )
            elif isinstance(value, list):
                stack += ((f"{path}/~*", element) for element in value)
        return sorted(members - {(b"", "object")})

    def iter_shape_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch["report_id"]
        texts = batch["text"]
        seen_shapes = set()
        long_number_mask = pc.match_substring_regex(
            texts, f"[0-9]{{{_MAX_SAFE_LENGTH}}}"
        )
        for report_id, text, may_exceed_limits in zip(
            *(c.to_pylist() for c in (ids, texts, long_number_mask))
        ):
            if not isinstance(document := try_parse_json(text), dict):
                continue
            members = collect_members(document)
            version = document.get(version_field, "")
            shape = hashlib.blake2b(repr(members).encode(), digest_size=16).digest()
            new_members = None if shape in seen_shapes else members
            may_exceed_limits = may_exceed_limits or any(
                len(path) >= _MAX_SAFE_LENGTH for path, _ in new_members or ()
            )
            if may_exceed_limits or not isinstance(version, str):
                yield report_id, text, shape, members
            else:
                yield report_id, json.dumps(
                    {version_field: version}
                ), shape, new_members
                seen_shapes.add(shape)

    def compute_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(zip(*iter_shape_rows(batch))):
                yield pa.record_batch(columns, arrow_schema)

    texts = reports.select("report_id", F.make_valid_utf8("report_json").alias("text"))
    return texts.mapInArrow(compute_shapes, spark_schema)
