"""Build the five dimension tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import find_type_violations
from tallyhouse.operators.merges import upsert
from tallyhouse.operators.relational import union_all
from tallyhouse.operators.table_changes import RowsByKey
from tallyhouse.schema.source import AGEGROUP, COUNTY, EDITION, VIEWERCATEGORY
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    COUNTED_COUNTY,
    DIM_AGE,
    DIM_CATEGORY,
    DIM_COUNTY,
    DIM_EDITION,
    DIM_PARTICIPANT,
    DIMENSIONS,
    LONG_NAMES,
)
from tallyhouse.sources.store import Replace, Store

# Maps each source lookup table to its copy in the warehouse.
LOOKUP_TABLES = {
    EDITION: DIM_EDITION,
    AGEGROUP: DIM_AGE,
    VIEWERCATEGORY: DIM_CATEGORY,
    COUNTY: COUNTED_COUNTY,
}


def build_county_dimension(
    participants: DataFrame, county: DataFrame, first_key: int = 1
) -> DataFrame:
    """Assign surrogate keys to counties that have a participant, deduplicating them by name.

    The number of counties does not grow with the contest, so it is safe to collect the names into a single array.
    """
    referenced_counties = county.join(
        participants.select("countyid").distinct(), "countyid", "left_semi"
    )
    names = referenced_counties.agg(
        F.sort_array(F.collect_set("countyname")).alias("names")
    )
    indexed_names = names.select(F.posexplode("names").alias("position", "countyname"))
    return indexed_names.select(
        (F.col("position") + first_key).alias("countyid"), "countyname"
    )


def build_participant_dimension(
    participants: DataFrame, county: DataFrame, dim_county: DataFrame
) -> DataFrame:
    """Replace each participant's `countyid` with the surrogate key, or null if the county is unknown or has no name."""
    with_county_names = participants.join(county, "countyid", "left").drop("countyid")
    return with_county_names.join(dim_county, "countyname", "left").select(
        participants.columns
    )


def build_lookup_upsert(
    warehouse: Store, source_table: Table, updates: DataFrame
) -> Replace:
    """Return the change that upserts `updates` into the warehouse copy of one of the `LOOKUP_TABLES`."""
    target = LOOKUP_TABLES[source_table]
    updates = updates.select(source_table.columns).toDF(*target.columns)
    return Replace(
        target,
        (
            upsert(warehouse.read(target), updates, target.key)
            if warehouse.has(target)
            else updates
        ),
    )


def write_participant_dimensions(
    warehouse: Store,
    participants: DataFrame,
    county: DataFrame,
    changed: DataFrame | None = None,
) -> None:
    """Write the county and participant dimensions for all `participants`. Existing county names keep their keys.

    If `changed` lists the inserted, updated and deleted participants, only their buckets are rewritten.
    """
    counties = build_county_dimension(participants, county)
    if warehouse.has(DIM_COUNTY):
        existing_counties = warehouse.read(DIM_COUNTY)
        next_key = (existing_counties.agg(F.max("countyid")).first()[0] or 0) + 1
        new_counties = build_county_dimension(
            participants,
            county.join(existing_counties, "countyname", "left_anti"),
            next_key,
        )
        counties = existing_counties.join(
            counties, "countyname", "left_semi"
        ).unionByName(new_counties)
    warehouse.write(Replace(DIM_COUNTY, counties))
    dim_participant = build_participant_dimension(
        participants.toDF(*DIM_PARTICIPANT.columns), county, warehouse.read(DIM_COUNTY)
    )
    if changed is None:
        warehouse.write(Replace(DIM_PARTICIPANT, dim_participant))
    else:
        changed_keys = changed.select(F.col("partname").alias("participantname"))
        changed_rows = dim_participant.join(
            changed_keys, "participantname", "left_semi"
        )
        warehouse.write(
            RowsByKey(warehouse, DIM_PARTICIPANT, changed_keys).replaced_by(
                changed_rows
            )
        )


def build_long_names_change(warehouse: Store) -> Replace:
    """Return the change that records dimension values exceeding their declared maximum length."""
    violations = [
        find_type_violations(warehouse.read(table), table.fields, []).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in filter(warehouse.has, DIMENSIONS)
    ]
    return Replace(LONG_NAMES, union_all(violations))
