"""Bulk loads of the source extracts, and row inserts into any declared table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import rtrimmed_length
from tallyhouse.operators.constraints import (
    apply_defaults,
    cast_to_schema,
    find_orphans,
    find_duplicate_keys,
    assert_no_violations,
    validate_bulk_load,
    split_by_fault,
    with_fault,
)
from tallyhouse.operators.merges import find_existing_keys
from tallyhouse.operators.relational import union_all
from tallyhouse.operators.table_changes import plan_copy_from_base
from tallyhouse.schema.source import (
    LOAD_TIERS,
    PARTICIPANTS,
    SOURCE_TABLES,
    VERSION_TABLES,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Append, Replace, Store


def source_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a full load of the seven source tables and return the loaded and rejected row counts per table.

    Parent tables load first and child tables are validated against the loaded rows, so rejections cascade.
    Rejected rows are quarantined with the first constraint they violated. CSV or JSON lines that do not match
    the schema are also rejected, and stored as raw text in TABLE_unreadable. Tables without an extract are
    read from a relational database using the JDBC options in `connection`.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir)
    for table in (*VERSION_TABLES, *(table.unreadable for table in SOURCE_TABLES)):
        store.drop(table)

    def extract_table(table: Table) -> DataFrame:
        if connection and not source.has(table):
            return stage(Database(spark, connection).read(table))
        parsed_df, corrupt_df = source.read_leniently(table)
        if corrupt_df is not None:
            store.write(Replace(table.unreadable, corrupt_df))
        return parsed_df

    extracts = {table: extract_table(table) for table in SOURCE_TABLES}

    def plan_table_load(table: Table) -> list[Replace]:
        accepted_df, rejected_df = validate_bulk_load(
            extracts[table], table, parents=store
        )
        return [Replace(table, accepted_df), Replace(table.quarantine, rejected_df)]

    for tier in LOAD_TIERS:
        tier_changes = run_concurrently(
            spark, [partial(plan_table_load, table) for table in tier]
        )
        store.write(*(change for changes in tier_changes for change in changes))
    store.publish()
    return union_all(
        _summarize_table_load(table, extracts[table], store) for table in SOURCE_TABLES
    )


def placeholder_parents(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert placeholder rows for missing viewers and participants that votes reference, and return the added keys.

    Tables are extracted one at a time, so votes can arrive before their parent rows. A placeholder contains only
    the key, and prevents its votes from being rejected until a feed supplies the attributes. Names that exceed
    the maximum participant name length are skipped.
    """
    store = Store(spark, store_dir, base=Source(spark, source_dir))
    foreign_keys = [
        fk for fk in VOTES.foreign_keys if fk.parent in (VIEWERS, PARTICIPANTS)
    ]
    is_valid_length = (
        rtrimmed_length(F.col("missing_value"))
        <= PARTICIPANTS.field("partname").max_length
    )
    orphans_df = stage(
        find_orphans(store.read(VOTES), foreign_keys, store).filter(is_valid_length)
    )
    for fk in foreign_keys:
        # Set non-key columns to null explicitly, because the default category would put an unknown viewer on the jury.
        null_cols = [F.lit(None).cast(field.type) for field in fk.parent.fields[1:]]
        placeholders_df = orphans_df.filter(F.col("column_name") == fk.column).select(
            "missing_value", *null_cols
        )
        insert_select(store, fk.parent, fk.parent.columns, placeholders_df)
    return orphans_df.toDF("key_column", "added_key", "vote_rows")


def insert_select(
    store: Store, table: Table, columns: Sequence[str], df: DataFrame
) -> None:
    """Atomically append `df` to `table`, mapping its columns to `columns` by position.

    Unlisted columns get their defaults, and values are cast to the declared types. If any row violates
    a constraint, this raises `ConstraintViolation` and leaves the table unchanged.
    """
    if unknown := set(columns) - set(table.columns):
        raise ValueError(f"{table.name} has no columns {sorted(unknown)}")
    valid_df, invalid_df = split_by_fault(
        stage(with_fault(apply_defaults(df.toDF(*columns), table), table, store))
    )
    assert_no_violations(invalid_df, f"rows break a rule of {table.name}")
    new_df = cast_to_schema(valid_df, table)
    existing_df = store.read(table) if store.base else store.read_or_empty(table)
    if table.key:
        assert_no_violations(
            find_duplicate_keys(new_df, table.key),
            f"rows for {table.name} repeat a key",
        )
        assert_no_violations(
            find_existing_keys(existing_df, new_df, table.key),
            f"{table.name} already holds a key",
        )
    copy_changes = plan_copy_from_base(store, table) if store.base else []
    store.commit(*copy_changes, Append(table, new_df))


def insert_values(
    store: Store,
    table: Table,
    columns: Sequence[str],
    values: Iterable[Sequence[object]],
) -> None:
    """Append literal rows via `insert_select`. Values are cast from their string form, so dates may be strings."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in values
    ]
    schema = ", ".join(f"`{column}` string" for column in columns)
    insert_select(
        store, table, columns, store.spark.createDataFrame(string_rows, schema)
    )


def _summarize_table_load(
    table: Table, extract_df: DataFrame, store: Store
) -> DataFrame:
    dfs = {
        "rows_read": extract_df,
        "rows_loaded": store.read(table),
        "rows_rejected": store.read(table.quarantine),
    }
    labels_df = union_all(
        df.select(F.lit(name).alias("part")) for name, df in dfs.items()
    )
    corrupt_df = store.read_or_empty(table.unreadable).select(
        F.explode(F.lit(["rows_read", "rows_rejected"]))
    )
    counts = [F.count_if(F.col("part") == name).alias(name) for name in dfs]
    return labels_df.union(corrupt_df).agg(
        F.lit(table.name).alias("table_name"), *counts
    )
