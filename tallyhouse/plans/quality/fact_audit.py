"""Audit a warehouse's fact tables against its own vote tallies.

Once votes have been merged into a warehouse or corrections applied to it, the source no longer determines the expected
facts. They can still be recomputed from the tallies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merges import sum_by_key
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.warehouse.basis import SourceSnapshot
from tallyhouse.plans.warehouse.build import open_for_changes
from tallyhouse.plans.warehouse.facts import (
    aggregate_tallies,
    build_valid_fact_rows,
    build_summary_fact,
)
from tallyhouse.schema.source import PARTICIPANTS, VIEWERS
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    DIM_COUNTY,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    FACTS,
    VOTE_TALLIES,
)
from tallyhouse.sources.staging import stage


def fact_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute all three fact tables from the warehouse's tallies and compare them with the stored ones row by row.

    For each `fact` and `editionyear`, return the row and scored vote counts on both sides, and the number of rows
    `missing` from the stored fact, `extra` in it (including duplicate keys) or `different` in a count, price or county.
    An existing warehouse can be audited without the source. Run `warehouse_build` with `from_tallies` to fix mismatches.
    """
    warehouse = open_for_changes(spark, source_dir, warehouse_dir, *FACTS)
    counts = stage(
        aggregate_tallies(
            warehouse.read(VOTE_TALLIES),
            *map(SourceSnapshot(warehouse).read, (VIEWERS, PARTICIPANTS)),
        )
    )
    main_fact = stage(build_valid_fact_rows(counts, FACT_VOTES, warehouse))
    expected_facts = {
        FACT_VOTES: main_fact,
        FACT_VOTES_SUMMARY: build_summary_fact(main_fact, warehouse.read(DIM_COUNTY)),
        FACT_COUNTY_VOTES: build_valid_fact_rows(counts, FACT_COUNTY_VOTES, warehouse),
    }
    comparisons = (
        _compare_fact_measures(fact, warehouse.read(fact), df)
        for fact, df in expected_facts.items()
    )
    return sum_by_key(comparisons, ["fact", "editionyear"])


def _compare_fact_measures(
    fact: Table, stored_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Compute the `fact_audit` metrics for each key present on either side."""
    value_fields = [field for field in fact.fields if field.name not in fact.key]
    value_struct = F.struct(
        *(
            F.col(field.name).cast(field.type).alias(field.name)
            for field in value_fields
        )
    )

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*fact.key, value_struct.alias(side))

    def build_aggregates(side: str) -> list[Column]:
        votes = F.zeroifnull(F.sum(f"{side}.totalvotes"))
        return [
            F.count(side).alias(f"{side}_rows"),
            votes.alias(f"{side}_votes"),
            F.max(side).alias(side),
        ]

    metric_cols = ["stored_rows", "stored_votes", "counted_rows", "counted_votes"]
    # Each participant has few rows, so partition by name to colocate them. The full key would scatter copies of the name.
    combined = union_all(
        [pack_values(stored_df, "stored"), pack_values(expected_df, "counted")]
    ).repartition("participantname")
    by_key = combined.groupBy(*fact.key).agg(
        *build_aggregates("stored"), *build_aggregates("counted")
    )
    row_count_diff = F.col("stored_rows") - F.col("counted_rows")
    return by_key.select(
        F.lit(fact.name).alias("fact"),
        "editionyear",
        *metric_cols,
        F.greatest(-row_count_diff, F.lit(0)).alias("missing"),
        F.greatest(row_count_diff, F.lit(0)).alias("extra"),
        (F.col("stored") != F.col("counted")).cast("int").alias("different"),
    )
