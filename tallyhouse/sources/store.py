"""A versioned store of Parquet tables with a write-then-publish commit protocol.

Every write goes to a new directory. A small JSON manifest lists the directories that make up each table, and
publishing the next manifest updates all tables atomically. An interrupted job therefore leaves the previous version
intact, and a job can read the table it is overwriting. Files written by earlier runs are never deleted.

    STORE/_manifests/0000000007.json
    STORE/TABLE/write=ID/[PARTITION=VALUE/][month=YYYYMM/][bucket=N/]part-*.parquet
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from math import isqrt
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.moments import year_month
from tallyhouse.schema.spec import Field, Table
from tallyhouse.session import limit_scan_partition_size, run_concurrently
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.staging import (
    COMPACT_PARQUET_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    new_work_dir,
)
from tallyhouse.sources.times import TimeRanges, minute_slot

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MONTH = "month"
_BUCKET = "bucket"
_MINUTE = "_minute"
_LAYOUT_ATTRIBUTES = ("partition_by", "dated_by", "hashed_by", "buckets", "sort_by")
# Keep Parquet pages small so that lookups in sorted tables can skip more data.
_SORTED_PAGE_ROWS = 1000
_FEWEST_SLICE_ROWS = 2**13
_MOST_SLICE_ROWS = 2**22
# Up to this many buckets, it is acceptable for every task to write a file to each bucket.
_SMALL_BUCKET_COUNT = 16

# Session config key that overrides the declared bucket count when a bucketed table is created or fully overwritten.
BUCKETS_SETTING = "spark.tallyhouse.buckets"

_COMPACTED_SUFFIX = "-compacted"
COMPACTION_THRESHOLD = 64


class MissingTableError(LookupError):
    """Raised when a required table is missing from a directory."""


class TableReader(Protocol):
    """Interface for reading declared tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class _Write:
    """Base class for table writes. Set `dealt` to avoid reshuffling rows already partitioned for the file layout."""

    table: Table
    rows: DataFrame
    _: KW_ONLY
    dealt: bool = False


@dataclass(frozen=True, eq=False)
class Append(_Write):
    """Append `rows` to a table, creating it if needed."""


@dataclass(frozen=True, eq=False)
class Replace(_Write):
    """Overwrite a table, or only the given `partitions`, with `rows`.

    Rows outside the listed partitions are ignored, and a listed partition with no rows is emptied.
    """

    partitions: Collection[int | None] | None = None


@dataclass(frozen=True, eq=False)
class Rewrite(_Write):
    """Overwrite the leaf partitions in `cells` (see `Store.cells_of`) with `rows`, leaving other files untouched."""

    cells: Collection[str]


@dataclass(frozen=True, eq=False)
class CreateIfAbsent(_Write):
    """Create a table from `rows` if it does not already exist."""


Change = Append | Replace | Rewrite | CreateIfAbsent


class Store:
    """A snapshot of the tables under `path` at open time, plus any writes made through this instance.

    Without a path, the store uses a new directory in the shared working space. Reads of missing tables fall back
    to `base`. `notes` holds small JSON metadata values that are published together with the tables. Pass an earlier
    `version` to read that snapshot.

    A store supports one writer at a time: publishing fails if another writer has published since this one opened
    it. On filesystems where rename overwrites the target, such as local disks and most object stores, two
    simultaneous publishes can both succeed, so the scheduler must prevent concurrent writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        base: TableReader | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = str(path or new_work_dir(spark, "store")).rstrip("/")
        self.base = base
        self._files = FileSystem(spark, self.path)
        self._own_writes: list[str] = []
        self.version = self._latest_version() if version is None else version
        if version and not self._files.exists(self._manifest(version)):
            raise MissingTableError(f"{self.path} has no version {version}")
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, object] = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def tables(self) -> list[Table]:
        """Return minimal definitions of the stored tables, sufficient to read and rewrite them."""
        return [Table(name, **entry["layout"]) for name, entry in self._tables.items()]

    def folders(self, table: Table) -> list[str]:
        """Return the directories containing the table's current files."""
        return [
            f"{self.path}/{table.name}/{folder}"
            for folder in self._tables[table.name]["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded or unpublished directories for a retention policy to clean up."""
        unused = []
        for table in self.tables():
            referenced = set(self.folders(table))
            for write_dir in self._subfolders(f"{self.path}/{table.name}"):
                unused += [
                    folder
                    for folder in self._innermost(write_dir)
                    if folder not in referenced
                ]
        return unused

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            if self.base is None:
                raise MissingTableError(f"{self.path} holds no table {table.name}")
            return self.base.read(table)
        return self._read_folders(table, self._tables[table.name]["folders"])

    def read_months(self, table: Table, months: Collection[int]) -> DataFrame:
        """Read the given months of a date-partitioned table without listing other directories."""
        return self._read_folders(table, self._folders_of_months(table, months))

    def read_during(self, table: Table, time_ranges: TimeRanges) -> DataFrame:
        """Read the given time ranges from a date-partitioned table, which may not exist yet.

        Within the selected months, Parquet statistics are used to skip files and pages outside the ranges.
        """
        if not self.has(table):
            return self.read_or_empty(table)
        df = self._scan(
            table,
            self._folders_of_months(table, time_ranges.months),
            {_MINUTE: "bigint"},
        )
        # Files without the minute column are read in full.
        return df.filter(
            time_ranges.cover(F.col(_MINUTE)) | F.col(_MINUTE).isNull()
        ).drop(_MINUTE)

    def cells_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the leaf partition paths (cells) for the rows in `df`, such as 'edition_year=2023/bucket=5'."""
        columns = _partition_columns(self._laid_out(table))
        if not columns:
            return {""}
        if table.fields:
            df = _cast_to_schema(
                df, [field for field in table.fields if field.name in df.columns]
            )
        return {
            "/".join(
                f"{name}={_NULL_PARTITION if value is None else value}"
                for name, value in zip(columns, values)
            )
            for values in df.select(*columns.values()).distinct().collect()
        }

    def read_cells(self, table: Table, cells: Collection[str]) -> DataFrame:
        """Read the given leaf partitions without listing other directories. The table may not exist yet."""
        if not self.has(table):
            return self.read_or_empty(table)
        return self._read_folders(
            table,
            [
                folder
                for folder in self._tables[table.name]["folders"]
                if _cell_from_folder(folder) in cells
            ],
        )

    def read_buckets(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that `keys_df` hashes to, across all partitions. It only needs the bucketing column."""
        bucket_suffixes = tuple(
            self.cells_of(replace(table, partition_by=None, dated_by=None), keys_df)
        )
        folders = self._tables[table.name]["folders"]
        return self._read_folders(
            table, [folder for folder in folders if folder.endswith(bucket_suffixes)]
        )

    def writes(self, table: Table) -> list[str]:
        """Return the IDs of the writes that produced the table's current files. IDs are never reused."""
        return sorted(
            {folder.partition("/")[0] for folder in self._tables[table.name]["folders"]}
        )

    def read_writes(self, table: Table, write_ids: Collection[str]) -> DataFrame:
        """Read the current rows that were appended or rewritten by the given writes."""
        folders = self._tables[table.name]["folders"]
        return self._read_folders(
            table,
            [folder for folder in folders if folder.partition("/")[0] in write_ids],
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table from this store, or return an empty DataFrame if it does not exist yet."""
        column_types = {field.name: field.type for field in table.fields}
        return (
            self.read(table)
            if self.has(table)
            else _empty_dataframe(self.spark, column_types)
        )

    def write(self, *changes: Change) -> None:
        """Write the changes concurrently. They are visible to this instance at once and to others after `publish`."""
        changes = [
            replace(change, table=self._laid_out_for(change))
            for change in changes
            if self._is_needed(change)
        ]
        results = run_concurrently(
            self.spark, [partial(self._write_folder, change) for change in changes]
        )
        for change, (columns, folders) in zip(changes, results):
            retained_folders = self._kept(change)
            name = change.table.name
            if retained_folders:
                columns = self._tables[name]["columns"]
            layout = {
                option: getattr(change.table, option) for option in _LAYOUT_ATTRIBUTES
            }
            self._tables[name] = {
                "layout": layout,
                "columns": columns,
                "folders": retained_folders + folders,
            }

    def compact(self, after: int = COMPACTION_THRESHOLD) -> None:
        """Merge a partition's directories of one compaction level into one of the next, once it has `after` of them.

        This keeps both the directory count and write amplification logarithmic in the number of appends.
        """
        for table in self.tables():
            entry, folder_groups = self._tables[table.name], defaultdict(list)
            for folder in entry["folders"]:
                folder_groups[
                    _cell_from_folder(folder), folder.count(_COMPACTED_SUFFIX)
                ].append(folder)
            for (_, level), candidates in folder_groups.items():
                if len(candidates) >= max(after, 2):
                    change = Append(table, self._read_folders(table, candidates))
                    _, compacted = self._write_folder(
                        change, _COMPACTED_SUFFIX * (level + 1)
                    )
                    entry["folders"] = [
                        folder
                        for folder in entry["folders"]
                        if folder not in candidates
                    ] + compacted

    def add_columns(self, table: Table, *fields: Field) -> None:
        """Add columns to the schema without rewriting any files. They are null for existing rows."""
        for field in fields:
            self._tables[table.name]["columns"].setdefault(field.name, field.type)

    def drop(self, table: Table) -> None:
        """Drop a table from the next version, if it exists. Its files are not deleted."""
        self._tables.pop(table.name, None)

    def publish(self, **notes: object) -> None:
        """Atomically publish all pending writes as a new version."""
        self.notes.update(notes)
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        self._files.create_text(self._manifest(self.version + 1), manifest)
        self.version += 1
        log.info("published version %d of %s", self.version, self.path)

    def commit(self, *changes: Change, **notes: object) -> None:
        """Write the changes and publish them."""
        self.write(*changes)
        self.publish(**notes)

    def remove_own_leftovers(self) -> None:
        """Delete directories written by this instance that are no longer referenced. Call after publishing."""
        referenced = [
            folder for table in self.tables() for folder in self.folders(table)
        ]
        for write_dir in self._own_writes:
            if not any(folder.startswith(write_dir) for folder in referenced):
                self._files.remove(write_dir)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""
        latest, step = 0, 1
        while self._files.exists(self._manifest(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._manifest(latest + step)):
                latest += step
        return latest

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _subfolders(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._files.names(folder) if "=" in name]

    def _innermost(self, folder: str) -> list[str]:
        return [
            leaf
            for subfolder in self._subfolders(folder)
            for leaf in self._innermost(subfolder)
        ] or [folder]

    def _is_needed(self, change: Change) -> bool:
        skip_if_exists = isinstance(change, CreateIfAbsent) or (
            isinstance(change, Rewrite) and not change.cells
        )
        return not (skip_if_exists and self.has(change.table))

    def _laid_out_for(self, change: Change) -> Table:
        return self._laid_out(
            change.table, anew=isinstance(change, Replace) and change.partitions is None
        )

    def _laid_out(self, table: Table, anew: bool = False) -> Table:
        """Resolve the table's layout. An existing table keeps its bucketing unless it is fully overwritten (`anew`)."""
        if self.has(table) and not anew:
            stored = Table(table.name, **self._tables[table.name]["layout"])
            return replace(table, hashed_by=stored.hashed_by, buckets=stored.buckets)
        return (
            replace(table, buckets=get_bucket_count(self.spark, table))
            if table.hashed_by
            else table
        )

    def _folders_of_months(self, table: Table, months: Collection[int]) -> list[str]:
        month_dirs = {f"{_MONTH}={month}" for month in months}
        return [
            folder
            for folder in self._tables[table.name]["folders"]
            if month_dirs.intersection(folder.split("/"))
        ]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        return self._scan(table, folders, {})

    def _scan(
        self, table: Table, folders: list[str], hidden_columns: dict[str, str]
    ) -> DataFrame:
        root = f"{self.path}/{table.name}"
        columns = self._tables[table.name]["columns"] | hidden_columns
        if not folders:
            return _empty_dataframe(self.spark, columns)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        paths = [f"{root}/{folder}" for folder in folders]
        return self.spark.read.load(paths, "parquet", schema, basePath=root).select(
            *columns
        )

    def _write_folder(
        self, change: Change, suffix: str = ""
    ) -> tuple[dict[str, str], list[str]]:
        """Write the change's rows and return their column types and output directories."""
        table, df = change.table, change.rows
        if table.fields:
            df = _cast_to_schema(df, table.fields)
        if isinstance(change, Replace) and change.partitions is not None:
            df = df.filter(partition_filter(table, change.partitions))
        columns = dict(df.dtypes)
        partition_cols = list(_partition_columns(table))
        options = (
            {"parquet.page.row.count.limit": _SORTED_PAGE_ROWS}
            if table.sort_by or table.dated_by
            else {}
        )

        root = f"{self.path}/{table.name}/"
        write_dir = f"{root}write=v{self.version + 1}-{uuid4().hex}{suffix}"
        limit_scan_partition_size(self.spark)
        output_df = _apply_layout(df, table, change.dealt)
        output_df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **COMPACT_PARQUET_OPTIONS, **options
        ).parquet(write_dir, partitionBy=partition_cols)
        self._own_writes.append(write_dir)
        folders = [write_dir]
        for _ in partition_cols:
            folders = [
                subfolder
                for folder in folders
                for subfolder in self._subfolders(folder)
            ]
        return columns, [folder.removeprefix(root) for folder in folders]

    def _kept(self, change: Change) -> list[str]:
        """Return the table's current directories that remain referenced after the change."""
        current = (
            self._tables[change.table.name]["folders"] if self.has(change.table) else []
        )
        if isinstance(change, Rewrite):
            return [
                folder
                for folder in current
                if _cell_from_folder(folder) not in change.cells
            ]
        if not isinstance(change, Replace):
            return current
        if change.partitions is None:
            return []
        replaced = {
            _NULL_PARTITION if value is None else str(value)
            for value in change.partitions
        }
        return [
            folder
            for folder in current
            if folder.split("/")[1].partition("=")[2] not in replaced
        ]


def get_bucket_count(spark: SparkSession, table: Table) -> int:
    """Return the bucket count to use when a bucketed table is created or fully overwritten."""
    return int(spark.conf.get(BUCKETS_SETTING, str(table.buckets)))


def partition_filter(table: Table, values: Collection[int | None]) -> Column:
    """Build a predicate matching the given partitions of `table`. None matches the null partition."""
    column = F.col(table.partition_by)
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def get_partition_values(table: Table, df: DataFrame) -> list[int | None]:
    """Return the distinct values of the table's partition column in `df`."""
    return [row[0] for row in df.select(table.partition_by).distinct().collect()]


def _cell_from_folder(folder: str) -> str:
    return folder.partition("/")[2]


def _cast_to_schema(df: DataFrame, fields: Collection[Field]) -> DataFrame:
    return df.selectExpr(
        *(f"cast(`{field.name}` as {field.type}) `{field.name}`" for field in fields)
    )


def _partition_columns(table: Table) -> dict[str, Column]:
    """Return the table's partition column expressions by name, outermost directory first."""
    columns = (
        {table.partition_by: F.col(table.partition_by)} if table.partition_by else {}
    )
    if table.dated_by:
        columns[_MONTH] = year_month(F.col(table.dated_by))
    if table.hashed_by:
        columns[_BUCKET] = F.pmod(F.xxhash64(table.hashed_by), F.lit(table.buckets))
    return columns


def _apply_layout(df: DataFrame, table: Table, prepartitioned: bool) -> DataFrame:
    """Add the layout columns, then repartition and sort the rows to match the table's file layout."""
    partition_cols = _partition_columns(table)
    output_df = df.withColumns(
        partition_cols
        | ({_MINUTE: minute_slot(F.col(table.dated_by))} if table.dated_by else {})
    )
    if table.buckets > (_SMALL_BUCKET_COUNT if prepartitioned else 1):
        output_df = output_df.hint("rebalance", *partition_cols)
    elif table.sort_by and table.dated_by and not prepartitioned:
        output_df = output_df.repartitionByRange(
            _count_time_slices(df.count()), *partition_cols, _MINUTE, *table.sort_by
        )
    elif table.sort_by and not prepartitioned:
        output_df = output_df.repartitionByRange(*partition_cols, *table.sort_by)
    sort_cols = table.sort_by or ([_MINUTE] if table.dated_by else [])
    return (
        output_df.sortWithinPartitions(*partition_cols, *sort_cols)
        if sort_cols
        else output_df
    )


def _count_time_slices(row_count: int) -> int:
    """Return the number of files to split a write to a sorted, date-partitioned table into.

    A time lookup reads one file and a sort key lookup reads one page per file, so square-root sizing keeps both cheap.
    """
    rows_per_slice = min(
        max(isqrt(row_count * _SORTED_PAGE_ROWS) // 2, _FEWEST_SLICE_ROWS),
        _MOST_SLICE_ROWS,
    )
    return max(1, row_count // rows_per_slice)


def _empty_dataframe(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(null as {dtype}) `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )
