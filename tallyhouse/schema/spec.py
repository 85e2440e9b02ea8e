"""Dataclasses for declaring table schemas, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column and its Spark SQL type. `default` applies when the input omits the column; it never replaces nulls."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class Domain:
    """A constraint limiting a column's non-null values to `allowed`. `fault` is the error code for violations."""

    column: str
    allowed: Sequence[object]
    fault: str = "bad_value"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that a column's non-null values are keys of `parent`. `fault` is the error code for violations."""

    column: str
    parent: Table
    fault: str = "unknown_reference"


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and storage layout. Without `fields`, the schema comes from the data written.

    Files are partitioned by the value of `partition_by`, the calendar month of `dated_by` and the hash of
    `hashed_by` modulo `buckets`. A partition is the smallest unit that an update by key rewrites. Within it, rows
    are sorted by `sort_by`, or otherwise by time, so that Parquet statistics enable data skipping. If both
    `sort_by` and `dated_by` are set, each file covers one time range and is sorted by `sort_by`.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    domains: tuple[Domain, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    dated_by: str | None = None
    hashed_by: str | None = None
    buckets: int = 1
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, including the key columns."""
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def quarantine(self) -> Table:
        """The quarantine table for this table's rejected rows."""
        return Table(f"{self.name}_quarantine")

    @property
    def unreadable(self) -> Table:
        """The table that stores malformed lines from this table's extract."""
        return Table(
            f"{self.name}_unreadable",
            (Field("file", "string"), Field("line", "string")),
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def without(self, column: str) -> Table:
        """Return a copy of this table without `column` and its foreign key."""
        return replace(
            self.trusting(column),
            fields=tuple(field for field in self.fields if field.name != column),
        )

    def trusting(self, *columns: str) -> Table:
        """Return a copy of this table without the foreign keys on `columns`, for rows known to satisfy them."""
        return replace(
            self,
            foreign_keys=tuple(
                key for key in self.foreign_keys if key.column not in columns
            ),
        )
