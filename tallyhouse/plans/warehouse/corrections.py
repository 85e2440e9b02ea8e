"""Apply corrections to participant counties, viewer details and prices without rebuilding the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    TARIFF_BY_PERIOD,
    TARIFF_BY_YEAR,
    Tariff,
    total_cost,
    tariff_to_json,
)
from tallyhouse.operators.merges import sum_by_key, reconcile_column, update_from
from tallyhouse.operators.relational import join_null_safe
from tallyhouse.operators.table_changes import RowsByKey, filter_latest_versions
from tallyhouse.plans.loading.viewers import get_latest_viewer_details
from tallyhouse.plans.warehouse.build import (
    open_for_changes,
    rebuild_warehouse,
    with_county_name,
)
from tallyhouse.plans.warehouse.facts import (
    join_on_fact_key,
    with_vote_income,
    get_quarantine_table,
)
from tallyhouse.plans.warehouse.revision import Revision
from tallyhouse.schema.source import (
    PARTICIPANT_FEED,
    PARTICIPANT_VERSIONS,
    VIEWER_FEED,
    VIEWERS,
)
from tallyhouse.schema.warehouse import (
    COUNTED_PARTICIPANTS,
    COUNTED_VIEWERS,
    DIM_COUNTY,
    DIM_PARTICIPANT,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    FACTS,
    SOURCE_DIGEST_FIELD,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Replace, Store, get_partition_values


def apply_corrections(
    revision: Revision, corrections: DataFrame, nulls_count: bool = False
) -> DataFrame:
    """Update each participant's county from their latest correction, and return the participants that changed.

    Corrections older than one already processed are ignored. If the current or corrected county is null, the
    participant is left unchanged unless `nulls_count` is set.
    """
    participants = revision.warehouse.read(COUNTED_PARTICIPANTS)
    latest, version_change = filter_latest_versions(
        revision.warehouse, PARTICIPANT_VERSIONS, corrections
    )
    if nulls_count:
        moved = update_from(participants, latest, ["partname"], ["countyid"]).filter(
            "not countyid <=> old_countyid"
        )
    else:
        moved = reconcile_column(participants, latest, ["partname"], "countyid").filter(
            "was_changed"
        )
    moved = stage(moved.select(participants.columns))
    revision.warehouse.write(version_change)
    if not moved.isEmpty():
        revision.move_participants(moved)
    return moved


def apply_viewer_records(revision: Revision, records: DataFrame) -> None:
    """Upsert each viewer's latest valid record and restate all their votes, unless a newer one was already processed.

    Foreign keys are not validated. Records with no viewer ID or no parseable body are quarantined.
    """
    latest, state_changes = get_latest_viewer_details(revision.warehouse, records)
    viewers = stage(
        RowsByKey(revision.warehouse, COUNTED_VIEWERS, latest, VIEWERS.key).rows
    )
    new_or_updated = join_null_safe(
        latest, viewers.select(VIEWERS.columns), VIEWERS.columns, "left_anti"
    )
    changed = stage(
        new_or_updated.join(
            viewers.select("viewerid", SOURCE_DIGEST_FIELD.name), "viewerid", "left"
        )
    )
    revision.warehouse.write(*state_changes)
    if not changed.isEmpty():
        revision.restate_viewers(changed)


def correct_counties(warehouse: Store, corrections: DataFrame) -> DataFrame:
    """Run `apply_corrections`, publish all tables atomically, and return the participants whose county changed."""
    revision = Revision(warehouse)
    moved = apply_corrections(revision, corrections)
    revision.publish()
    return moved


def restate_viewers(warehouse: Store, records: DataFrame) -> None:
    """Run `apply_viewer_records` and publish all facts atomically."""
    revision = Revision(warehouse)
    apply_viewer_records(revision, records)
    revision.publish()


def apply_tariff(warehouse: Store, tariff: Tariff) -> None:
    """Apply `tariff`, rewriting the edition partitions in which a price changes. Later merges use it too."""
    warehouse.notes["tariff"] = tariff_to_json(tariff)
    repriced = with_vote_income(
        warehouse.read(FACT_VOTES).withColumn("old_voteincome", F.col("voteincome")),
        warehouse,
    )
    changed_years = get_partition_values(
        FACT_VOTES, repriced.filter(F.col("voteincome") != F.col("old_voteincome"))
    )
    quarantined = with_vote_income(warehouse.read(FACT_VOTES.quarantine), warehouse)
    warehouse.commit(
        Replace(FACT_VOTES, repriced, changed_years),
        Replace(get_quarantine_table(FACT_VOTES), quarantined),
    )


def get_totals_by_county(warehouse: Store) -> DataFrame:
    """Return each participant's `countyname` and their `fact_votes`, `summary_votes` and `home_votes` in that county.

    Only rows under the participant's current county are counted, so stale rows under another show up as a shortfall.
    """
    key = ["participantname", "countyname"]
    fact_dfs = {
        "fact_votes": with_county_name(warehouse, FACT_VOTES),
        "summary_votes": warehouse.read(FACT_VOTES_SUMMARY),
        "home_votes": warehouse.read(FACT_COUNTY_VOTES).join(
            warehouse.read(DIM_COUNTY), "countyid"
        ),
    }
    totals = sum_by_key(
        [
            df.select(*key, F.col("totalvotes").alias(name))
            for name, df in fact_dfs.items()
        ],
        key,
    )
    participants = with_county_name(warehouse, DIM_PARTICIPANT).select(key)
    return join_null_safe(participants, totals, key, "left").fillna(0, list(fact_dfs))


def warehouse_county_correction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the participant feed to the dimensions and facts, and return each fact's vote total per participant."""
    warehouse = open_for_changes(spark, source_dir, warehouse_dir, *FACTS)
    moved = correct_counties(
        warehouse, Source(spark, source_dir).read(PARTICIPANT_FEED)
    )
    totals = get_totals_by_county(warehouse)
    joined = totals.join(
        moved.select("partname"), F.col("participantname") == F.col("partname"), "left"
    )
    return joined.select(
        "participantname",
        F.col("partname").isNotNull().alias("moved"),
        *totals.columns[1:]
    )


def warehouse_viewer_restatement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the viewer feed to all facts, and return the main fact's totals before and after.

    A total is null if the group had no votes at that point, and 0 if all of its votes have a null score.
    """
    warehouse = open_for_changes(spark, source_dir, warehouse_dir, *FACTS)
    key = list(FACT_VOTES.key)
    old_totals = warehouse.read(FACT_VOTES).select(
        *key, F.col("totalvotes").alias("old_totalvotes")
    )
    restate_viewers(warehouse, Source(spark, source_dir).read(VIEWER_FEED))
    return join_on_fact_key(
        old_totals, warehouse.read(FACT_VOTES).select(*key, "totalvotes"), "full"
    )


def fact_votes_reprice(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tariff: Tariff = TARIFF_BY_PERIOD,
    first_tariff: Tariff = TARIFF_BY_YEAR,
) -> DataFrame:
    """Reprice the stored main fact with `tariff`, and return each row's old price, new price and income change.

    If the warehouse does not exist yet, it is first built with `first_tariff`.
    """
    if any(map(Store(spark, warehouse_dir).has, FACTS)):
        warehouse = open_for_changes(spark, source_dir, warehouse_dir, FACT_VOTES)
    else:
        warehouse = rebuild_warehouse(
            Source(spark, source_dir), warehouse_dir, [FACT_VOTES], first_tariff
        )
    key = list(FACT_VOTES.key)
    old_prices = warehouse.read(FACT_VOTES).select(
        *key, F.col("voteincome").alias("old_voteincome")
    )
    apply_tariff(warehouse, tariff)
    income_change = total_cost(
        F.col("voteincome") - F.col("old_voteincome"), F.col("totalvotes")
    ).alias("income_change")
    joined = join_on_fact_key(warehouse.read(FACT_VOTES), old_prices)
    return joined.select(
        *key, "totalvotes", "old_voteincome", "voteincome", income_change
    )
