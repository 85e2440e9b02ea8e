"""Incremental reads: track which source files and writes a target store has already processed.

This is only an optimization. Rereading data is safe because its rows are still checked against the stored keys.
Nothing depends on file modification times, so the source may be rewritten, moved or deleted at any time.
"""

from pyspark.sql import DataFrame

from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Replace, Store


def mark_as_read(source: Source, target_store: Store, table: Table) -> list[Replace]:
    """Record that `target_store` is about to read a table in full, and return the changes to write with that load."""
    if source.store.has(table):
        _record_new_writes(source, target_store, table)
    elif table.dated_by and source.has(table):
        return [Replace(_files_read_table(table), source.files(table))]
    return []


def read_incremental(
    source: Source, target_store: Store, table: Table
) -> DataFrame | None:
    """Return the rows `target_store` has not read yet, or None, and record the progress. The caller must publish.

    For a stored table, this reads whatever later writes added or rewrote. For a dated extract, whose rows are
    immutable, it reads the files with a new path or size. Any other extract is read in full.
    """
    if source.store.has(table):
        unread = _record_new_writes(source, target_store, table)
        return source.store.read_writes(table, unread) if unread else None
    if not source.has(table):
        return None
    if not table.dated_by:
        return source.read(table)
    files_df = source.files(table)
    unread = [
        row.path
        for row in files_df.subtract(
            target_store.read_or_empty(_files_read_table(table))
        ).collect()
    ]
    if not unread:
        return None
    target_store.write(Replace(_files_read_table(table), files_df))
    return source.read_files(table, unread)


def reset_read_progress(target_store: Store, *tables: Table) -> None:
    """Clear the read progress of the given tables so that they are treated as unread."""
    for table in tables:
        target_store.drop(_files_read_table(table))
        target_store.notes.pop(_writes_read_key(table), None)


def _record_new_writes(source: Source, target_store: Store, table: Table) -> set[str]:
    """Record the table's current writes as read, and return those not previously recorded."""
    previous_writes = target_store.notes.get(_writes_read_key(table), [])
    target_store.notes[_writes_read_key(table)] = source.store.writes(table)
    return set(source.store.writes(table)).difference(previous_writes)


def _writes_read_key(table: Table) -> str:
    return f"{table.name}_writes_read"


def _files_read_table(table: Table) -> Table:
    return Table(
        f"{table.name}_files_read", (Field("path", "string"), Field("length", "bigint"))
    )
