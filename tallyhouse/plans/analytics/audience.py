"""Viewer charges, turnout and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    AMOUNT_TYPE,
    TARIFF_BY_PERIOD,
    Tariff,
    unit_price,
)
from tallyhouse.operators.relational import all_not_null, union_all
from tallyhouse.plans.selections import read_viewers_in_category
from tallyhouse.schema.source import AUDIENCE, EDITION, VIEWERS, VOTES
from tallyhouse.sources.extracts import Source


def viewer_charges(
    spark: SparkSession,
    source_dir: str,
    category: str = AUDIENCE,
    tariff: Tariff = TARIFF_BY_PERIOD,
) -> DataFrame:
    """Sum each paying viewer's charges per edition, with a running total across editions. Every vote is billed."""
    source = Source(spark, source_dir)
    return (
        source.read(VOTES)
        .filter(all_not_null("edition_year"))
        .groupBy("viewerid", "edition_year")
        .agg(
            F.count("*").alias("vote_rows"),
            F.sum(unit_price("edition_year", "votemode", tariff))
            .cast(AMOUNT_TYPE)
            .alias("charges"),
        )
        .join(read_viewers_in_category(source, category), "viewerid", "left_semi")
        .withColumn(
            "charges_to_date",
            F.sum("charges").over(
                Window.partitionBy("viewerid").orderBy("edition_year")
            ),
        )
    )


def viewer_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of registered viewers who voted, per edition, county and age group."""
    source = Source(spark, source_dir)
    viewers_df = source.read(VIEWERS)
    edition_years = source.read(EDITION).agg(F.collect_list("edyear")).scalar()
    registered_df = (
        viewers_df.groupBy("county", "age_group")
        .agg(F.count("*").alias("registered"))
        .withColumn("editions", edition_years)
        .select(
            F.explode("editions").alias("edyear"), "county", "age_group", "registered"
        )
    )
    voters_df = (
        _distinct_viewer_editions(source)
        .join(viewers_df, "viewerid")
        .withColumnRenamed("edition_year", "edyear")
    )
    return (
        union_all([registered_df, voters_df])
        .groupBy("edyear", "county", "age_group")
        .agg(
            F.max("registered").alias("registered"), F.count("viewerid").alias("voters")
        )
        .filter(all_not_null("registered"))
        .withColumn("turnout", F.col("voters") / F.col("registered"))
    )


def viewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention per edition for each cohort of first-time voters, including unregistered ones."""
    cohort_window = Window.partitionBy("cohort_year").orderBy("edition_year")
    return (
        _distinct_viewer_editions(Source(spark, source_dir))
        .withColumn(
            "cohort_year", F.min("edition_year").over(Window.partitionBy("viewerid"))
        )
        .groupBy("cohort_year", "edition_year")
        .agg(F.count("*").alias("voters"))
        .withColumn("cohort_size", F.first("voters").over(cohort_window))
        .withColumn("retention", F.col("voters") / F.col("cohort_size"))
    )


def _distinct_viewer_editions(source: Source) -> DataFrame:
    """Return the distinct (viewer id, edition) pairs with a vote. Deduplicating removes skew from heavy voters."""
    return (
        source.read(VOTES)
        .filter(all_not_null("edition_year"))
        .select("viewerid", "edition_year")
        .distinct()
    )
