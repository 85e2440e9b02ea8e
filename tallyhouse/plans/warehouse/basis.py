"""Snapshots of the source data that a warehouse's facts are computed from.

A warehouse stores vote tallies by viewer, participant, edition and mode, the keys of those votes, and snapshots of the
viewer, participant and lookup tables. The facts always equal the tallies aggregated against those snapshots. Every job
that changes the facts preserves this invariant, so any sequence of jobs gives the same result as a full rebuild, and
none of them needs to reread the source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.table_changes import version_order
from tallyhouse.plans.warehouse.dimensions import LOOKUP_TABLES
from tallyhouse.schema.source import PARTICIPANTS, VERSION_TABLE_BY_SOURCE, VIEWERS
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    COUNTED_PARTICIPANTS,
    COUNTED_VIEWERS,
    SOURCE_DIGEST_FIELD,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store

SNAPSHOT_TABLES = {PARTICIPANTS: COUNTED_PARTICIPANTS, VIEWERS: COUNTED_VIEWERS}


class SourceSnapshot:
    """Reader for source tables other than votes. Uses `source` if it has the table, otherwise the warehouse's snapshot."""

    def __init__(self, warehouse: Store, source: Source | None = None):
        self.spark = warehouse.spark
        self._warehouse, self._source = warehouse, source

    def read(self, table: Table) -> DataFrame:
        if self._source and self._source.has(table):
            return self._source.read(table)
        return (
            self._warehouse.read((LOOKUP_TABLES | SNAPSHOT_TABLES)[table])
            .drop(SOURCE_DIGEST_FIELD.name)
            .toDF(*table.columns)
        )


def with_source_digest(table: Table, df: DataFrame) -> DataFrame:
    """Add a row hash to source viewers or participants, matching the warehouse's snapshot schema."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
    return df.select(*table.columns, digest.alias(SOURCE_DIGEST_FIELD.name))


def filter_changed_in_source(
    source: Source, warehouse: Store, table: Table, df: DataFrame
) -> DataFrame:
    """Return the viewer or participant rows in `df` inserted or updated in the source since the warehouse's snapshot.

    Change feeds may reach the source and the warehouse in different orders. If the two have applied different change
    records for a key, the later record takes precedence, whether or not the source row has changed.
    """
    key_cols = list(table.key)
    version_table = VERSION_TABLE_BY_SOURCE[table]
    incoming = with_source_digest(table, df)
    snapshot = warehouse.read(SNAPSHOT_TABLES[table])
    changed = incoming.join(
        snapshot, [*key_cols, SOURCE_DIGEST_FIELD.name], "left_anti"
    )
    if not (source.store.has(version_table) and warehouse.has(version_table)):
        return changed

    source_versions = source.read(version_table).select(
        *key_cols, version_order(version_table).alias("theirs")
    )
    warehouse_versions = warehouse.read(version_table).select(
        *key_cols, version_order(version_table).alias("ours")
    )
    conflicts = (
        source_versions.join(warehouse_versions, key_cols)
        .filter("theirs != ours")
        .join(snapshot, key_cols, "left_semi")
    )
    newer_in_source = incoming.join(
        conflicts.filter("theirs > ours"), key_cols, "left_semi"
    )
    return changed.join(conflicts, key_cols, "left_anti").unionByName(newer_in_source)
