"""Participant county corrections, applied by overwriting (SCD Type 1) or by keeping history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merges import last_per_key, reconcile_column, update_from
from tallyhouse.operators.periods import join_as_of, build_validity_periods
from tallyhouse.operators.relational import union_all
from tallyhouse.operators.table_changes import filter_latest_versions
from tallyhouse.schema.source import (
    PARTICIPANT_FEED,
    PARTICIPANT_VERSIONS,
    PARTICIPANTS,
    VOTES,
)
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Replace, Store, TableReader

COUNTY_HISTORY = Table(
    "participant_county_history",
    (
        Field("partname", "string"),
        Field("period_no", "int"),
        Field("countyid", "bigint"),
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz"),
    ),
    key=("partname", "period_no"),
)


def participant_county_backfill(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set each participant's county from their latest correction, even if null, and return the old and new values.

    The latest correction is the one received last, with ties broken by highest id. The store tracks its version, so
    stale corrections from an older feed match no rows.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)
    corrections_df, version_change = filter_latest_versions(
        store, PARTICIPANT_VERSIONS, source.read(PARTICIPANT_FEED)
    )
    updated_df = update_from(
        store.read(PARTICIPANTS), corrections_df, ["partname"], ["countyid"]
    )
    store.commit(Replace(PARTICIPANTS, updated_df), version_change)
    return updated_df.select("partname", "old_countyid", "countyid", "was_matched")


def participant_county_reconcile(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite counties that differ from the latest correction, and return the changed rows.

    A null on either side does not count as a mismatch. Corrections older than the stored version are ignored.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)
    corrections_df, version_change = filter_latest_versions(
        store, PARTICIPANT_VERSIONS, source.read(PARTICIPANT_FEED)
    )
    updated_df = reconcile_column(
        store.read(PARTICIPANTS), corrections_df, ["partname"], "countyid"
    )
    store.commit(Replace(PARTICIPANTS, updated_df), version_change)
    return updated_df.filter("was_changed").select(
        "partname", "old_countyid", F.col("countyid").alias("new_countyid")
    )


def participant_county_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return each participant's counties as contiguous validity periods, the first and last open-ended."""
    store = Store(spark, store_dir)
    store.commit(
        Replace(COUNTY_HISTORY, _build_county_periods(Source(spark, source_dir)))
    )
    return store.read(COUNTY_HISTORY)


def votes_by_county_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count scored votes by edition and by the participant's county as of the vote date.

    `moved_votes` counts the votes where that county differs from the participant's original county.
    """
    source = Source(spark, source_dir)
    original_df = source.read(PARTICIPANTS).withColumnRenamed("countyid", "original")
    has_moved = ~F.col("countyid").eqNullSafe(F.col("original"))
    periods_df = stage(
        _build_county_periods(source)
        .join(original_df, "partname")
        .withColumn("moved", has_moved)
    )
    return (
        join_as_of(source.read(VOTES), periods_df, "partname", "votedate")
        .groupBy("edition_year", "countyid")
        .agg(
            F.count("vote").alias("total_votes"),
            F.count(F.when(F.col("moved"), F.col("vote"))).alias("moved_votes"),
        )
    )


def _build_county_periods(source: TableReader) -> DataFrame:
    participants_df = source.read(PARTICIPANTS)
    corrections_df = last_per_key(
        source.read(PARTICIPANT_FEED), ["partname", "received_at"], ["feed_id"]
    )
    changes_df = union_all(
        [participants_df, corrections_df.join(participants_df, "partname", "left_semi")]
    )
    return build_validity_periods(changes_df, "partname", "received_at", "countyid")
