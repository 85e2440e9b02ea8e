"""Inserts and upserts into the stored viewers table from the viewer feed, whose records have a JSON body."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_records import (
    get_integer_field,
    is_integer_or_null,
    parse_json_object,
)
from tallyhouse.operators.constraints import FAULT_COLUMN, split_by_fault, with_fault
from tallyhouse.operators.relational import all_of
from tallyhouse.operators.table_changes import (
    plan_copy_from_base,
    filter_latest_versions,
    plan_upsert,
)
from tallyhouse.plans.loading.feeds import (
    first_new_rows,
    quarantine_feed_rows,
    with_outcome,
    write_feed,
)
from tallyhouse.schema.source import VIEWER_FEED, VIEWER_VERSIONS, VIEWERS
from tallyhouse.schema.spec import Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Change, Store, TableReader

_BODY_FIELDS = [field for field in VIEWERS.fields if field.name not in VIEWERS.key]
_BODY_COLUMNS = [field.name for field in _BODY_FIELDS]


def viewers_insert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new viewers from the feed, and return every record's fields and outcome.

    An omitted field gets its declared default, while an explicit null stays null. The store tracks the version of each
    inserted record, so a later upsert cannot overwrite it with an older one.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)
    validated_df = _validate_records(source.read(VIEWER_FEED), VIEWERS, store)
    accepted_df = stage(first_new_rows(validated_df, VIEWERS, store.read(VIEWERS)))
    outcomes_df = with_outcome(validated_df, accepted_df)
    write_feed(
        store,
        VIEWERS,
        VIEWER_FEED,
        accepted_df,
        outcomes_df.filter(F.col("outcome") != "accepted"),
    )
    store.commit(plan_upsert(store, VIEWER_VERSIONS, accepted_df))
    return outcomes_df.select("feed_id", *VIEWERS.columns, "outcome")


def viewers_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each viewer, and return all viewers with their outcome.

    Foreign keys are not validated. Records with no viewer id or a malformed body are quarantined. The store
    tracks each viewer's latest `feed_id`, so older records are ignored regardless of arrival order.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)
    before_df = store.read(VIEWERS)
    latest_df, metadata_changes = get_latest_viewer_details(
        store, source.read(VIEWER_FEED)
    )
    store.write(*plan_copy_from_base(store, VIEWERS))
    store.commit(plan_upsert(store, VIEWERS, latest_df), *metadata_changes)
    details = F.struct(*_BODY_COLUMNS)
    outcome = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != details, "updated"
    )
    joined_df = store.read(VIEWERS).join(
        before_df.select("viewerid", details.alias("before")), "viewerid", "left"
    )
    return joined_df.select(
        *VIEWERS.columns, outcome.otherwise("unchanged").alias("outcome")
    )


def get_latest_viewer_details(
    store: Store, feed_df: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return the latest valid record for each viewer, unless the store already has a newer version.

    Also returns the changes that update the version table and quarantine the invalid records.
    """
    valid_df, invalid_df = split_by_fault(
        _validate_records(feed_df, VIEWERS.trusting(*_BODY_COLUMNS), store)
    )
    df, version_change = filter_latest_versions(
        store, VIEWER_VERSIONS, valid_df.select("feed_id", *VIEWERS.columns)
    )
    quarantine_change = quarantine_feed_rows(
        store, VIEWER_FEED, invalid_df.withColumnRenamed(FAULT_COLUMN, "outcome")
    )
    return df.drop("feed_id"), [version_change, quarantine_change]


def _validate_records(
    feed_df: DataFrame, table: Table, parents: TableReader
) -> DataFrame:
    """Deduplicate the feed, parse each JSON body into columns, and add the `fault` column."""
    record = F.col("record")
    is_well_formed = record.isNotNull() & all_of(
        is_integer_or_null(record, name) for name in _BODY_COLUMNS
    )
    field_exprs: dict[str, Column] = {
        field.name: F.when(
            F.col("well_formed"), get_integer_field(record, field.name, field.default)
        )
        for field in _BODY_FIELDS
    }
    parsed_df = feed_df.distinct().withColumn(
        "record", parse_json_object(F.col("body"), _BODY_COLUMNS)
    )
    flagged_df = parsed_df.withColumn("well_formed", is_well_formed)
    validated_df = with_fault(
        flagged_df.withColumns(field_exprs).drop("record"), table, parents
    )
    fault = F.when(F.col("well_formed"), F.col(FAULT_COLUMN)).otherwise("malformed")
    return stage(validated_df.withColumn(FAULT_COLUMN, fault).drop("well_formed"))
