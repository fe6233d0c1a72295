"""Report audits and their detail items, stored as typed rows to avoid reparsing the JSON."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.functions.report_json import JsonField
from sitegauge.operators.copies import first_copies
from sitegauge.operators.joins import filter_by_key_range, join_by_id
from sitegauge.operators.reports import (
    QUARANTINE_SCHEMA,
    triage_reports,
    filter_unreadable,
)
from sitegauge.session import run_concurrently, temporarily
from sitegauge.stores.tables import StoredTable

# Keeps the last value of a duplicate JSON key. By default Spark rejects the whole object.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_AUDIT_KEY = ["report_id", "audit_id"]


class ReportDetails:
    """The `audits`, `items` and `quarantine` tables, plus a `loaded` table of processed report ids.

    Each table receives a report's rows in a single write, and only if it has none of them yet.
    Batches can therefore be replayed, overlap or be split differently after a crash without
    losing or duplicating rows.
    """

    AUDITS = """
        report_id bigint, audit_id string, scan_id bigint, mode string, requested_url string,
        score double, numeric_value double, numeric_unit string, display_value string,
        error_message string, lists_items boolean"""
    ITEMS = """
        report_id bigint, audit_id string, position int, url string, resource_type string,
        transfer_size double"""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.audits = StoredTable(spark, f"{path}/audits", self.AUDITS)
        self.items = StoredTable(spark, f"{path}/items", self.ITEMS)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self._loaded = StoredTable(spark, f"{path}/loaded", "report_id bigint")

    def merge(self, reports: DataFrame) -> None:
        """Flatten and store reports not yet loaded. Each is parsed once, without shuffling it."""
        loaded_ids = filter_by_key_range(self._loaded.read(), reports, "report_id")
        for new_reports in first_copies(reports, "report_id", loaded_ids):
            with temporarily(self.spark, _ALLOW_DUPLICATE_KEYS_SETTING, True):
                parsed = triage_reports(
                    new_reports, ["requested_url"], audits=_audits_field()
                )
                id_range_expr = F.struct(F.min("report_id"), F.max("report_id"))
                parsed, id_range = materialize_with_metric(parsed, id_range_expr)
            audits = explode_audits(parsed)
            tables = (self.audits, self.items, self.quarantine)
            dfs = (audits, explode_audit_items(audits), filter_unreadable(parsed))
            writes = (
                partial(self._add, *table_and_df, id_range)
                for table_and_df in zip(tables, dfs)
            )
            run_concurrently(self.spark, *writes)
            self._loaded.append(parsed)

    def _add(
        self, table: StoredTable, df: DataFrame, id_range: tuple[int, int]
    ) -> None:
        """Append `df` to `table`, skipping reports that an interrupted merge already wrote."""
        in_range = F.col("report_id").between(*id_range)
        existing_ids = table.read().filter(in_range).select("report_id").distinct()
        partially_loaded_ids = existing_ids.join(
            self._loaded.read().filter(in_range), "report_id", "left_anti"
        )
        table.append(join_by_id(df, partially_loaded_ids, "report_id", "left_anti"))

    def read(self) -> DataFrame:
        """Return each audit with its item count, distinct URL count and total transfer size.

        Only audits that have items are joined to the totals, so the others avoid the shuffle.
        """
        totals = self.items.read().groupBy(*_AUDIT_KEY)
        totals = totals.agg(
            F.count("*").alias("items"),
            F.count_distinct("url").alias("item_urls"),
            F.sum("transfer_size").alias("transfer_bytes"),
        )
        # Rows stored without the `lists_items` flag may also have items.
        audits = self.audits.read()
        has_no_items = F.col("lists_items").eqNullSafe(False)
        return (
            audits.filter(~has_no_items)
            .join(totals, _AUDIT_KEY, "left")
            .unionByName(audits.filter(has_no_items), allowMissingColumns=True)
            .drop("lists_items")
            .fillna(0, ["items", "item_urls"])
        )


def explode_audits(parsed: DataFrame) -> DataFrame:
    """Return one row per JSON object in `audits`. Fields of an unexpected type become null."""
    audit_entries = F.explode(_variant_to_map(F.col("audits"))).alias(
        "audit_id", "audit"
    )
    audits = parsed.select(
        "report_id", "scan_id", "mode", "requested_url", audit_entries
    )
    return audits.filter(_variant_to_map(F.col("audit")).isNotNull()).withColumns(
        {
            "score": _get_numeric_field("audit", "score"),
            "numeric_value": _get_numeric_field("audit", "numericValue"),
            "numeric_unit": _text("audit", "numericUnit"),
            "display_value": _text("audit", "displayValue"),
            "error_message": _text("audit", "errorMessage"),
            "lists_items": F.zeroifnull(F.array_size(_get_detail_items("audit"))) > 0,
        }
    )


def explode_audit_items(audits: DataFrame) -> DataFrame:
    """Return one row per object in an audit's `details.items`, with its 1-based `position`."""
    items = audits.select(
        *_AUDIT_KEY, F.posexplode(_get_detail_items("audit")).alias("place", "item")
    )
    return items.filter(_variant_to_map(F.col("item")).isNotNull()).withColumns(
        {
            "position": F.col("place") + 1,
            "url": _text("item", "url"),
            "resource_type": _text("item", "resourceType"),
            "transfer_size": _get_numeric_field("item", "transferSize"),
        }
    )


@cache
def _audits_field() -> JsonField:
    return JsonField(("audits",), json_type="variant")


def _variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_detail_items(audit_col: str) -> Column:
    return F.try_variant_get(audit_col, "$.details.items", "array<variant>")


def _get_numeric_field(variant_col: str, key: str) -> Column:
    value = F.try_variant_get(variant_col, f"$.{key}", "variant")
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _text(variant_col: str, key: str) -> Column:
    value = F.try_variant_get(variant_col, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
