"""Versioned Parquet tables stored as immutable commit directories.

Every write goes to a new numbered directory, such as `commit=00000007`, and becomes visible only
once it contains a commit marker that references its parent commit. An interrupted write therefore
leaves the last committed state readable, and readers follow the parent chain from the latest
commit, skipping superseded ones. Nothing is ever deleted. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.folders import (
    list_dir,
    get_dir_size,
    ensure_dir,
    read_number,
    write_number,
)
from sitegauge.operators.frames import empty_dataframe
from sitegauge.stores.revisions import get_current_rows, drop_superseded_rows

# Once this many commits are live, the recent ones are compacted before the next write.
MAX_LIVE_COMMITS = 16

# Commit types: append rows, or overwrite some partitions.
_APPEND, _PARTITIONS = "append", "partitions"

_PREFIX = "commit="
_MARK = "_follows-"
_LAST_NUMBER = "_last_commit"


class _Commit(NamedTuple):
    number: int
    folder: str
    partitions: list[str]
    follows: int
    kind: str
    label: str


class StoredTable:
    """A table with a declared schema. Writes accept an idempotency key, `once`, to skip retries."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        # Completed commits are immutable, so cache them to avoid relisting in long-running jobs.
        self._complete: dict[int, _Commit] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table, inferring its schema and partition columns from its files."""
        for commit in cls(spark, path, StructType()).live_commits():
            folder, partition_columns = commit.folder, []
            while partitions := [
                name for name in list_dir(spark, folder) if "=" in name
            ]:
                folder = f"{folder}/{partitions[0]}"
                partition_columns.append(partitions[0].partition("=")[0])
            if any(name.endswith(".parquet") for name in list_dir(spark, folder)):
                sample_df = spark.read.option("basePath", commit.folder).parquet(folder)
                return cls(spark, path, sample_df.schema, partition_columns)
        raise FileNotFoundError(f"No table has been saved at {path}.")

    def read(self, partitions: Collection[int | date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by values of the first partition column."""
        folders = self._folders_of(self.live_commits())
        if partitions is not None:
            selected = {f"{self.partition_by[0]}={value}" for value in partitions}
            folders = [
                folder for folder in folders if folder.rpartition("/")[2] in selected
            ]
        return self._rows_in(folders)

    def append(self, df: DataFrame, once: str = "") -> None:
        """Append `df` to the table."""
        self._add(df, _APPEND, once)

    def replace_partitions(self, df: DataFrame, once: str = "") -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._add(df, _PARTITIONS, once)

    def replace(self, df: DataFrame, once: str = "") -> None:
        """Overwrite the entire table with `df`."""
        if not (once and self.has_write(once)):
            self._write(df, follows=0, label=once)

    def has_write(self, label: str) -> bool:
        """Check whether a live commit has this label. Compaction keeps only the latest label."""
        return any(commit.label == label for commit in self.live_commits())

    def compact(self) -> None:
        """Rewrite the table as one commit of evenly sized files."""
        if commits := self.live_commits():
            self._merge(commits)

    def unused_folders(self) -> list[str]:
        """List commit directories that new readers skip, for the owner to expire when idle."""
        names = [
            name for name in list_dir(self.spark, self.path) if name.startswith(_PREFIX)
        ]
        live_dirs = {commit.folder for commit in self.live_commits()}
        return [
            f"{self.path}/{name}"
            for name in names
            if f"{self.path}/{name}" not in live_dirs
        ]

    def last_number(self) -> int:
        """Return the last started commit's number. List directories only if its pointer is lost."""
        if recorded_number := read_number(self.spark, f"{self.path}/{_LAST_NUMBER}"):
            return recorded_number
        names = [
            name for name in list_dir(self.spark, self.path) if name.startswith(_PREFIX)
        ]
        return max((int(name.removeprefix(_PREFIX)) for name in names), default=0)

    def live_commits(self) -> list[_Commit]:
        """Return the commits in the current snapshot, newest first."""
        commits, number = [], self.last_number()
        while number:
            commit = self._complete.get(number) or self._commit(number)
            commits += [commit] if commit else []
            number = commit.follows if commit else number - 1
        self._complete = {commit.number: commit for commit in commits}
        return commits

    def _commit(self, number: int) -> _Commit | None:
        names = list_dir(self.spark, self._folder(number))
        for marker in (name for name in names if name.startswith(_MARK)):
            parent, kind, label = marker.removeprefix(_MARK).split("-", 2)
            partitions = [name for name in names if "=" in name]
            return _Commit(
                number, self._folder(number), partitions, int(parent), kind, label
            )
        return None

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_PREFIX}{number:08d}"

    def _folders_of(self, commits: list[_Commit]) -> list[str]:
        if not self.partition_by:
            return [commit.folder for commit in commits]
        folders, overwritten = [], set()
        for commit in commits:
            names = commit.partitions
            if names and not names[0].startswith(f"{self.partition_by[0]}="):
                raise ValueError(
                    f"{self.path} holds {names[0]}, not {self.partition_by[0]}."
                )
            folders += [
                f"{commit.folder}/{name}" for name in names if name not in overwritten
            ]
            if commit.kind == _PARTITIONS:
                overwritten.update(names)
        return folders

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _add(self, df: DataFrame, kind: str, label: str) -> None:
        if label and self.has_write(label):
            return
        commits = self.live_commits()
        if len(commits) >= MAX_LIVE_COMMITS:
            self._merge(self._worth_merging(commits))
            commits = self.live_commits()
        self._write(df, commits[0].number if commits else 0, kind, label)

    def _worth_merging(self, live: list[_Commit]) -> list[_Commit]:
        """Select the newest commits for compaction, by size tier to limit write amplification."""
        sizes, count = [
            get_dir_size(self.spark, commit.folder) for commit in live
        ], len(live) // 2
        while count < len(live) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return (
            live[:count]
            if all(commit.kind == _APPEND for commit in live[:count])
            else live
        )

    def _merge(self, commits: list[_Commit]) -> None:
        df = drop_superseded_rows(self._rows_in(self._folders_of(commits)))
        self._write(df.hint("rebalance"), commits[-1].follows, label=commits[0].label)

    def _write(
        self, df: DataFrame, follows: int, kind: str = _APPEND, label: str = ""
    ) -> None:
        cast_columns = [
            F.col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in self.schema
        ]
        df = df.select(*cast_columns)
        if self.partition_by:
            # Coalesce small partitions into few files and split large ones across tasks.
            df = df.hint("rebalance", *map(F.col, self.partition_by))
        number = self.last_number() + 1
        write_number(self.spark, f"{self.path}/{_LAST_NUMBER}", number)
        df.write.partitionBy(self.partition_by).parquet(
            self._folder(number), compression="zstd"
        )
        ensure_dir(
            self.spark, f"{self._folder(number)}/{_MARK}{follows}-{kind}-{label}"
        )


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored data."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table written by this library."""
    return get_current_rows(StoredTable.open(spark, path).read())
