"""Reports computed from the stored fact tables, without reading individual votes.

Each takes the directory of an existing warehouse. If there is none, it first builds the required tables from the source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import AMOUNT_TYPE
from tallyhouse.operators.relational import sort_ascending
from tallyhouse.plans.selections import lookup_category_id
from tallyhouse.plans.warehouse.build import open_warehouse
from tallyhouse.plans.warehouse.facts import build_summary_fact
from tallyhouse.schema.source import AUDIENCE, REPORT_YEARS
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    DIM_CATEGORY,
    DIM_COUNTY,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
)
from tallyhouse.sources.store import TableReader


def vote_breakdown_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Count votes per edition and participant by mode and age group, largest groups first."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    summary = build_summary_fact(
        _read_editions(warehouse, FACT_VOTES, years), warehouse.read(DIM_COUNTY)
    )
    return summary.orderBy(
        "editionyear",
        "participantname",
        F.desc("totalvotes"),
        "votemode",
        "vieweragegrp",
    )


def home_county_votes_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
    category: str = AUDIENCE,
) -> DataFrame:
    """List each participant's home-county votes from viewers of `category`, with one row per edition."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_COUNTY_VOTES, years=years
    )
    with_county_name = (
        _read_editions(warehouse, FACT_COUNTY_VOTES, years)
        .filter(
            F.col("viewercategory")
            == lookup_category_id(warehouse.read(DIM_CATEGORY), category)
        )
        .join(warehouse.read(DIM_COUNTY), "countyid")
    )
    return sort_ascending(
        with_county_name, "countyname", "participantname", "editionyear"
    ).select("countyname", "participantname", "totalvotes")


def income_by_participant_county(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Sum the income from scored votes, including jury votes, by edition, participant county and mode."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    group_cols = ["editionyear", "countyname", "votemode"]
    income = _aggregate_income_by_county(
        _read_editions(warehouse, FACT_VOTES, years)
    ).join(warehouse.read(DIM_COUNTY), "countyid")
    return sort_ascending(income.select(*group_cols, "totalincome"), *group_cols)


def income_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate votes and income by edition, participant county and mode, with all subtotals.

    `grouping_level` is a bitmask of the rolled-up columns: 4 for the edition, 2 for the county
    and 1 for the mode. It distinguishes subtotal rows from rows for participants with a null county.
    """
    warehouse = open_warehouse(spark, source_dir, warehouse_dir, FACT_VOTES)
    group_cols = ["editionyear", "countyname", "votemode"]
    income = _aggregate_income_by_county(warehouse.read(FACT_VOTES)).join(
        warehouse.read(DIM_COUNTY), "countyid", "left"
    )
    cube = income.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("total_votes").alias("total_votes"),
        F.sum("totalincome").alias("totalincome"),
    )
    return cube.select("grouping_level", *group_cols, "total_votes", "totalincome")


def mode_share_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each mode's share of an age group's votes per edition, alongside the previous year's share."""
    warehouse = open_warehouse(spark, source_dir, warehouse_dir, FACT_VOTES)
    edition_age_window = Window.partitionBy("editionyear", "vieweragegrp")
    previous_year_window = (
        Window.partitionBy("vieweragegrp", "votemode")
        .orderBy("editionyear")
        .rangeBetween(-1, -1)
    )
    return (
        warehouse.read(FACT_VOTES)
        .filter(F.col("totalvotes") > 0)
        .groupBy("editionyear", "vieweragegrp", "votemode")
        .agg(F.sum("totalvotes").alias("total_votes"))
        .withColumn(
            "vote_share",
            F.col("total_votes") / F.sum("total_votes").over(edition_age_window),
        )
        .withColumns(
            {
                "previous_votes": F.max("total_votes").over(previous_year_window),
                "previous_share": F.max("vote_share").over(previous_year_window),
            }
        )
    )


def fact_listing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """List the main fact's rows for the given editions, to inspect a load. Rows may appear to be duplicates."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    return _read_editions(warehouse, FACT_VOTES, years).select(
        "editionyear", "participantname", "votemode", "totalvotes"
    )


def mode_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Sum votes by edition, participant and mode. Both serving stores are built from these totals."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    return get_totals_by_mode(warehouse, years).toDF(
        "editionyear", "participantname", "votemode", "total_votes"
    )


def get_totals_by_mode(warehouse: TableReader, years: Sequence[int]) -> DataFrame:
    """Return vote totals per edition, participant and mode, using the serving stores' column names."""
    return aggregate_by_mode(_read_editions(warehouse, FACT_VOTES, years))


def aggregate_by_mode(fact_votes: DataFrame) -> DataFrame:
    return (
        fact_votes.groupBy("editionyear", "participantname", "votemode")
        .agg(F.sum("totalvotes"))
        .toDF("edition_year", "participant_name", "vote_mode", "total_votes")
    )


def _read_editions(
    warehouse: TableReader, fact: Table, years: Sequence[int]
) -> DataFrame:
    return warehouse.read(fact).filter(F.col("editionyear").isin(list(years)))


def _aggregate_income_by_county(fact_votes: DataFrame) -> DataFrame:
    return fact_votes.groupBy("editionyear", "countyid", "votemode").agg(
        F.sum("totalvotes").alias("total_votes"),
        F.sum(F.col("voteincome") * F.col("totalvotes"))
        .cast(AMOUNT_TYPE)
        .alias("totalincome"),
    )
