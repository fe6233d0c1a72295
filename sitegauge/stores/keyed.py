"""Stored tables that support lookups and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.functions.urls import site
from sitegauge.operators.frames import get_latest_per_key
from sitegauge.operators.joins import semi_join
from sitegauge.stores import revisions
from sitegauge.stores.tables import StoredTable

# Set this before a table's first write, to about one bucket per gigabyte of expected data.
BUCKETS_SETTING = "spark.sitegauge.buckets"
DEFAULT_BUCKETS = 8

BUCKETS_PER_SITE = 16


def salted_site_key(url_col: str) -> Column:
    """Return a `bucket_by` key that limits a site to a few buckets, salted to avoid skew."""
    return F.struct(site(url_col), F.pmod(F.xxhash64(url_col), F.lit(BUCKETS_PER_SITE)))


class KeyedTable:
    """A merge-on-read table whose write cost depends only on the batch. Keys must not be null.

    Updates are appended, and readers keep the latest rows for each key, ordered by the `latest_by`
    columns and then by write number. An `append_only` table never replaces rows, so its readers
    skip that step.

    With `bucket_by`, which must be derived from the key, lookups scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Column | str | None = None,
        latest_by: Sequence[str] = (),
        append_only: bool = False,
    ):
        table_schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.columns = list(table_schema.names)
        self._latest_by = latest_by
        self._append_only = append_only
        if not append_only:
            table_schema = revisions.add_revision_fields(table_schema, key, latest_by)
        self._bucket: dict[str, Column] = {}
        if bucket_by is not None:
            num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            # The column name includes the bucket count, so opening with a different count fails.
            self._bucket = {
                f"bucket_of_{num_buckets}": F.pmod(
                    F.xxhash64(bucket_by), F.lit(num_buckets)
                )
            }
            table_schema = table_schema.add(*self._bucket, "integer")
        self._table = StoredTable(spark, path, table_schema, list(self._bucket))

    def read(self) -> DataFrame:
        """Return the current snapshot. Filters on key columns are pushed down to the file scan."""
        return self._current(self._table.read())

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that match `df` on whichever key columns `df` contains."""
        if self.is_new():
            return self.read()
        bucket_ids = [
            df.agg(F.collect_set(bucket_expr)).first()[0]
            for bucket_expr in self._bucket.values()
        ]
        join_keys = [name for name in self.key if name in df.columns]
        return self._current(semi_join(self._table.read(*bucket_ids), df, join_keys))

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._table.live_commits()

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._table.has_write(label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to an `append_only` table."""
        self._table.append(df.withColumns(self._bucket), label)

    def keep_latest(self, df: DataFrame) -> None:
        """Upsert `df` by key, keeping the stored row where it is newer by `latest_by`."""
        self.replace_keys(
            get_latest_per_key(df.select(*self.columns), self.key, self._latest_by)
        )

    def replace_keys(
        self, df: DataFrame, label: str = "", delete_keys: DataFrame | None = None
    ) -> None:
        """Replace all stored rows whose key appears in `df` or `delete_keys` with `df`."""
        if self._append_only:
            raise ValueError(f"{self._table.path} is append-only.")
        df = df.select(*self.columns).withColumn(revisions.IS_REMOVAL, F.lit(False))
        if delete_keys is not None:
            tombstones = delete_keys.select(*self.key).withColumn(
                revisions.IS_REMOVAL, F.lit(True)
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        write_no = {revisions.WRITE_NO: F.lit(self._table.last_number() + 1)}
        self._table.append(df.withColumns(write_no | self._bucket), label)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        if len(self._table.live_commits()) > 1:
            stored_df = revisions.drop_superseded_rows(stored_df)
        return revisions.drop_tombstones(stored_df).select(*self.columns)
