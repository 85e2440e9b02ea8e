"""Upserts, deletes and deduplication against stored tables. Each reads and rewrites only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.moments import time_slot_index
from tallyhouse.operators.merges import first_per_key, last_per_key, filter_new_keys
from tallyhouse.operators.relational import (
    join_null_safe,
    all_not_null,
    split_by_key_bitmap,
)
from tallyhouse.schema.spec import Table
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import CreateIfAbsent, Replace, Rewrite, Store
from tallyhouse.sources.times import TimeRanges

_MAX_BROADCAST_IDS = 2**19


class RowsByKey:
    """Look up, replace or delete the stored `rows` that match `keys_df` on the `on` columns (by default, all of them).

    `keys_df` must include the table's layout columns. It is read more than once, so it should be materialized.
    """

    def __init__(
        self, store: Store, table: Table, keys_df: DataFrame, on: Sequence[str] = ()
    ):
        self._store = store
        self._table = table
        self._keys = keys_df.select(*(on or keys_df.columns))
        self._cells = store.cells_of(table, keys_df)
        self._neighbours = store.read_cells(table, self._cells)
        self.rows = self._join(self._neighbours, "left_semi")

    def rows_now(self) -> DataFrame:
        """Reload the matching rows after the table has changed."""
        return self._join(self._store.read_cells(self._table, self._cells), "left_semi")

    def replaced_by(self, df: DataFrame) -> Rewrite:
        """Return a rewrite that replaces the matching rows with `df`, which must contain only these keys."""
        retained_df = self.deleted().rows
        return Rewrite(
            self._table,
            retained_df.unionByName(df.select(retained_df.columns)),
            self._cells,
        )

    def deleted(self) -> Rewrite:
        return Rewrite(
            self._table, self._join(self._neighbours, "left_anti"), self._cells
        )

    def _join(self, stored_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(stored_df, self._keys, self._keys.columns, how)


class LargeRowsByKey(RowsByKey):
    """`RowsByKey` for a large table. Matching `rows` are staged and shuffled once; most other rows skip the shuffle."""

    def __init__(self, store: Store, table: Table, keys_df: DataFrame):
        super().__init__(store, table, keys_df)
        candidates_df, unmatched_df = split_by_key_bitmap(self._neighbours, keys_df)
        flagged_df = stage(
            join_null_safe(
                candidates_df,
                keys_df.distinct().withColumn("_named", F.lit(True)),
                keys_df.columns,
                "left",
            )
        )
        self.rows = flagged_df.filter("_named").drop("_named")
        self._kept = unmatched_df.unionByName(
            flagged_df.filter("_named is null").drop("_named")
        )

    def deleted(self) -> Rewrite:
        return Rewrite(self._table, self._kept, self._cells)


def plan_delete_by_ids(
    store: Store, table: Table, partitions: Collection[str], ids_df: DataFrame
) -> Rewrite:
    """Return a rewrite that deletes the rows matching `ids_df`, a materialized numeric column, from `partitions`.

    If the ids are few enough to broadcast, the remaining rows are rewritten without a shuffle.
    """
    can_broadcast = ids_df.count() <= _MAX_BROADCAST_IDS
    stored_df = store.read_cells(table, partitions)
    retained_df = stored_df.join(
        F.broadcast(ids_df) if can_broadcast else ids_df, ids_df.columns, "left_anti"
    )
    return Rewrite(
        table, retained_df.select(stored_df.columns), partitions, dealt=can_broadcast
    )


def plan_copy_from_base(store: Store, *tables: Table) -> list[CreateIfAbsent]:
    """Return the changes that copy any missing tables from the store's base, using their declared layout."""
    return [
        CreateIfAbsent(table, store.read(table))
        for table in tables
        if not store.has(table)
    ]


def filter_new_rows(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in a table that has a `dated_by` column.

    All rows with the same key have the same date, so only the time ranges covered by `df` are scanned.
    """
    if not store.has(table):
        return df
    return filter_new_keys(
        df, store.read_during(table, TimeRanges.of(df, table.dated_by)), table.key
    )


def deduplicate_new_rows(
    store: Store, table: Table, df: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Like `filter_new_rows`, but keep one row per key: the first by `order` if given, otherwise an arbitrary one.

    Only a six-byte hash of each key is shuffled. Rows whose hash occurs more than once are then compared on the full
    key. `df` should be materialized.
    """
    key = list(table.key)
    key_hash = F.shiftrightunsigned(
        F.xxhash64(*(F.col(name).try_cast(table.field(name).type) for name in key)), 16
    )
    stored_df = store.read_during(table, TimeRanges.of(df, table.dated_by))
    incoming_df = df.withColumn("_digest", key_hash)
    stored_df = stored_df.withColumn("_digest", key_hash)
    hashes_df = incoming_df.select("_digest").union(stored_df.select("_digest"))
    collisions_df = stage(
        hashes_df.groupBy("_digest")
        .count()
        .filter(F.col("count") > 1)
        .select("_digest")
    )
    if collisions_df.isEmpty():
        return df
    (candidates_df, unique_df), (stored_candidates_df, _) = split_by_key_bitmap(
        incoming_df, collisions_df
    ), split_by_key_bitmap(stored_df, collisions_df)
    unmatched_df = candidates_df.select(df.columns).join(
        stored_candidates_df, key, "left_anti"
    )
    deduplicated_df = stage(
        (
            first_per_key(unmatched_df, key, order)
            if order
            else unmatched_df.dropDuplicates(key)
        ),
        compact=True,
    )
    return unique_df.select(df.columns).unionByName(deduplicated_df)


def filter_mismatched_hours(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows in those hours of `dated_by` where the keys in `df` differ from the keys in the table.

    Only a row count and a checksum per hour are shuffled. That makes this a cheap prefilter for `filter_new_rows` when
    most rows are already stored, such as in a fresh full extract of a table.
    """
    hour = time_slot_index(F.col(table.dated_by), 3600)

    def compute_hourly_checksums(keys_df: DataFrame) -> DataFrame:
        return keys_df.groupBy(hour.alias("_hour")).agg(
            F.count("*"), F.bit_xor(F.xxhash64(*table.key))
        )

    stored_df = store.read_during(table, TimeRanges.of(df, table.dated_by))
    mismatched_hours_df = stage(
        compute_hourly_checksums(df)
        .subtract(compute_hourly_checksums(stored_df))
        .select("_hour")
    )
    return df.join(mismatched_hours_df, hour == F.col("_hour"), "left_semi")


def plan_upsert(store: Store, table: Table, df: DataFrame) -> Replace | Rewrite:
    """Plan an upsert of one row per key that rewrites only the affected buckets. `df` is read more than once."""
    if not store.has(table):
        return Replace(table, df)
    return RowsByKey(store, table, df, table.key).replaced_by(df)


def version_order(version_table: Table) -> Column:
    """Return the sort key for versions of a record: a struct of the columns after the key in `version_table`."""
    return F.struct(*version_table.columns[len(version_table.key) :])


def filter_latest_versions(
    store: Store, version_table: Table, records_df: DataFrame
) -> tuple[DataFrame, Replace | Rewrite]:
    """Return the latest record per key, unless a newer version is stored, and the upsert that tracks their versions.

    Commit the upsert together with the changes derived from the records, so that late or replayed older records cannot
    overwrite them. Records with a null key are skipped.
    """
    key = list(version_table.key)
    version = version_order(version_table)
    latest_df = stage(
        last_per_key(records_df.filter(all_not_null(*key)), key, version_table.columns)
    )
    if store.has(version_table):
        stored_versions_df = RowsByKey(
            store, version_table, latest_df, key
        ).rows.select(*key, version.alias("_seen"))
        current_df = latest_df.join(stored_versions_df, key, "left").filter(
            F.col("_seen").isNull() | (version >= F.col("_seen"))
        )
        latest_df = stage(current_df.select(latest_df.columns))
    return latest_df, plan_upsert(store, version_table, latest_df)
