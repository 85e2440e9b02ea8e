"""Reload the county and participant dimensions of an existing warehouse without reloading its facts.

No votes are read. The facts are re-keyed through a county key mapping, and all data merged into them is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merges import sum_by_key
from tallyhouse.operators.relational import join_null_safe, all_not_null
from tallyhouse.plans.warehouse.basis import filter_changed_in_source
from tallyhouse.plans.warehouse.build import open_for_changes, with_county_name
from tallyhouse.plans.warehouse.corrections import get_totals_by_county
from tallyhouse.plans.warehouse.dimensions import (
    build_long_names_change,
    write_participant_dimensions,
)
from tallyhouse.plans.warehouse.revision import Revision
from tallyhouse.schema.source import COUNTY, PARTICIPANT_VERSIONS, PARTICIPANTS
from tallyhouse.schema.warehouse import (
    COUNTED_PARTICIPANTS,
    DIM_COUNTY,
    DIM_PARTICIPANT,
    FACTS,
    SOURCE_COUNTY,
    SOURCE_DIGEST_FIELD,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage_all
from tallyhouse.sources.store import CreateIfAbsent, Store


def rekey_counties(warehouse: Store, county: DataFrame) -> DataFrame:
    """Regenerate surrogate keys from the names in `county`, re-key the participants and facts, and return a report.

    Counties that now share a name are merged. All tables are updated atomically, and the old-to-new key mapping is
    stored in `county_key_map`. The report has one row per mapping entry, with the number of `participants` in the
    old county and each fact's total of scored votes for them under their new county.
    """
    old_participants = warehouse.read(DIM_PARTICIPANT).withColumnRenamed(
        "countyid", "old_countyid"
    )
    revision = Revision(warehouse)
    warehouse.write(CreateIfAbsent(SOURCE_COUNTY, revision.basis.read(COUNTY)))
    key_map = revision.rename_counties(county, renumber=True)
    revision.publish()

    join_key = ["old_countyid", "countyname"]
    totals = (
        get_totals_by_county(warehouse)
        .join(old_participants, "participantname")
        .drop("participantname")
    )
    counts = sum_by_key([totals.select(F.lit(1).alias("participants"), "*")], join_key)
    return join_null_safe(
        key_map.select("old_countyname", *join_key, "countyid"), counts, join_key
    )


def reload_dimensions(source: Source, warehouse_dir: str | None) -> Store:
    """Reload the county and participant dimensions from the source, and keep any stored facts in sync.

    Participants inserted, updated or deleted in the source since the last load are propagated to the facts. A
    correction made in the warehouse is preserved until that participant changes in the source.
    """
    warehouse = Store(source.spark, warehouse_dir)
    participants = source.read(PARTICIPANTS)
    county = source.read(COUNTY)
    if not any(map(warehouse.has, FACTS)):
        warehouse.drop(DIM_COUNTY)
        write_participant_dimensions(warehouse, participants, county)
        warehouse.commit(build_long_names_change(warehouse))
        return warehouse

    previously_in_source = warehouse.read(COUNTED_PARTICIPANTS).filter(
        all_not_null(SOURCE_DIGEST_FIELD.name)
    )
    changed = filter_changed_in_source(source, warehouse, PARTICIPANTS, participants)
    changed, deleted = stage_all(
        [changed, previously_in_source.join(participants, "partname", "left_anti")]
    )
    revision = Revision(warehouse)
    if source.store.has(PARTICIPANT_VERSIONS):
        revision.note_versions(PARTICIPANT_VERSIONS, source.read(PARTICIPANT_VERSIONS))
    if not changed.isEmpty():
        revision.move_participants(changed)
    if not deleted.isEmpty():
        revision.withdraw_participants(deleted)
    revision.rename_counties(county, renumber=True)
    warehouse.drop(SOURCE_COUNTY)
    revision.publish()
    return warehouse


def warehouse_county_rekey(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the county dimension after counties were renamed or merged, and re-key the participants and facts.

    If the warehouse exists, only the county table is read from the source. Returns the `rekey_counties` report.
    """
    warehouse = open_for_changes(spark, source_dir, warehouse_dir, *FACTS)
    return rekey_counties(warehouse, Source(spark, source_dir).read(COUNTY))


def dim_county(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the dimensions, and return each county's surrogate key, name and participant count."""
    warehouse = reload_dimensions(Source(spark, source_dir), warehouse_dir)
    participant_counts = (
        warehouse.read(DIM_PARTICIPANT)
        .groupBy("countyid")
        .agg(F.count("*").alias("participants"))
    )
    return warehouse.read(DIM_COUNTY).join(participant_counts, "countyid")


def dim_participant_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the dimensions, and return each participant with their county's surrogate key and name."""
    warehouse = reload_dimensions(Source(spark, source_dir), warehouse_dir)
    return with_county_name(warehouse, DIM_PARTICIPANT).select(
        "participantname", "countyid", "countyname"
    )
