"""Reports computed from individual votes in the source tables.

The only large join is between votes and viewers. If `bucketed_dir` is given, both tables are read from the bucketed
copy that `votes_bucketed_write` maintains there (created if missing), so the join needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    TARIFF_BY_PERIOD,
    TARIFF_BY_YEAR,
    Tariff,
    total_cost,
    unit_price,
)
from tallyhouse.operators.relational import sort_ascending, union_all
from tallyhouse.plans.selections import (
    lookup_category_id,
    filter_known_participants,
    count_votes_by_payer_county,
)
from tallyhouse.schema.source import (
    AGEGROUP,
    AUDIENCE,
    COUNTY,
    EDITION,
    PARTICIPANTS,
    REPORT_YEARS,
    VIEWERCATEGORY,
    VIEWERS,
    VOTES,
)
from tallyhouse.sources.bucketed import BucketedCopy
from tallyhouse.sources.extracts import Source


def vote_breakdown(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    bucketed_dir: str | None = None,
) -> DataFrame:
    """Count each participant's scored votes per edition by age group, viewer category and mode.

    Rows are grouped by label, so ids with the same label are combined. A null label or mode forms its own group.
    """
    source = Source(spark, source_dir)
    counts_by_id = (
        union_all(
            votes.join(viewers, "viewerid")
            for votes, viewers in _parts(source, years, bucketed_dir)
        )
        .groupBy(
            "partname",
            F.col("edition_year").alias("edyear"),
            "age_group",
            "category",
            "votemode",
        )
        .agg(F.count("vote").alias("total_votes"))
    )
    group_cols = ["partname", "edyear", "age_group_desc", "catname", "votemode"]
    counts_by_label = (
        filter_known_participants(counts_by_id, source)
        .join(source.read(EDITION), "edyear", "left_semi")
        .join(source.read(AGEGROUP), F.col("age_group") == F.col("age_groupid"))
        .join(source.read(VIEWERCATEGORY), F.col("category") == F.col("catid"))
        .groupBy(*group_cols)
        .agg(F.sum("total_votes").alias("total_votes"))
    )
    return sort_ascending(counts_by_label, *group_cols)


def home_county_votes(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    category: str = AUDIENCE,
    bucketed_dir: str | None = None,
) -> DataFrame:
    """Count the scored votes each participant received from viewers of `category` in the participant's home county.

    There is one row per edition, in edition order. The edition column is dropped, so rows may appear to be duplicates.
    """
    source = Source(spark, source_dir)
    counts_by_county = (
        union_all(
            votes.join(viewers, "viewerid")
            for votes, viewers in _parts(source, years, bucketed_dir, category)
        )
        .groupBy("partname", F.col("county").alias("countyid"), "edition_year")
        .agg(F.count("vote").alias("total_votes"))
    )
    home_county_counts = counts_by_county.join(
        source.read(PARTICIPANTS), ["partname", "countyid"], "left_semi"
    )
    with_county_name = home_county_counts.join(source.read(COUNTY), "countyid")
    return sort_ascending(
        with_county_name, "countyname", "partname", "edition_year"
    ).select("countyname", "partname", "total_votes")


def income_by_viewer_county(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    category: str = AUDIENCE,
    tariff: Tariff = TARIFF_BY_YEAR,
    bucketed_dir: str | None = None,
) -> DataFrame:
    """Sum the income from viewers of `category` by viewer county, edition and mode.

    Every vote is charged, even one without a score or for an unknown participant.
    """
    source = Source(spark, source_dir)
    group_cols = ["countyname", "edition_year", "votemode"]
    income = (
        union_all(
            count_votes_by_payer_county(*pair)
            for pair in _parts(source, years, bucketed_dir, category)
        )
        .join(source.read(COUNTY), "countyid")
        .groupBy(*group_cols)
        .agg(
            total_cost(
                unit_price("edition_year", "votemode", tariff), F.sum("vote_rows")
            ).alias("totalincome")
        )
    )
    return sort_ascending(income, *group_cols)


def tariff_comparison(
    spark: SparkSession,
    source_dir: str,
    tariff: Tariff = TARIFF_BY_PERIOD,
    other_tariff: Tariff = TARIFF_BY_YEAR,
) -> DataFrame:
    """Price all votes of each edition and mode under two tariffs to show the impact of a price change."""
    votes = Source(spark, source_dir).read(VOTES)
    counts = votes.groupBy("edition_year", "votemode").agg(
        F.count("*").alias("vote_rows")
    )
    price, other_price = (
        unit_price("edition_year", "votemode", t) for t in (tariff, other_tariff)
    )
    comparison = counts.withColumns(
        {
            "price": price,
            "other_price": other_price,
            "income": total_cost(price, F.col("vote_rows")),
            "income_change": total_cost(other_price - price, F.col("vote_rows")),
        }
    )
    return sort_ascending(comparison, "edition_year", "votemode")


def _parts(
    source: Source,
    years: Sequence[int],
    bucketed_dir: str | None,
    category: str | None = None,
) -> list[tuple[DataFrame, DataFrame]]:
    """Return one or more (votes, viewers) pairs to join, filtered to `years` and, if given, the viewer `category`."""
    if bucketed_dir:
        bucketed_copy = BucketedCopy(source.spark, bucketed_dir)
        if not bucketed_copy.exists():
            bucketed_copy.write(source.read(VOTES), source.read(VIEWERS))
        pairs = bucketed_copy.parts()
    else:
        pairs = [(source.read(VOTES), source.read(VIEWERS))]
    viewer_filter = F.lit(True)
    if category is not None:
        viewer_filter = F.col("category") == lookup_category_id(
            source.read(VIEWERCATEGORY), category
        )
    return [
        (
            votes.filter(F.col("edition_year").isin(list(years))),
            viewers.filter(viewer_filter),
        )
        for votes, viewers in pairs
    ]
