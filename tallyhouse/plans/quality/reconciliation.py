"""Reconcile the source with the fact tables, and the two income reports with each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    TARIFF_BY_PERIOD,
    Tariff,
    total_cost,
    unit_price,
)
from tallyhouse.operators.merges import sum_by_key
from tallyhouse.operators.relational import all_not_null
from tallyhouse.plans.warehouse.build import open_warehouse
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
from tallyhouse.schema.warehouse import FACT_VOTES, FACT_VOTES_SUMMARY
from tallyhouse.sources.extracts import Source


def warehouse_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each edition's scored vote count across the source, quarantine, main fact and summary tables.

    The first two counts come from the source and the others from the stored tables, so the warehouse is
    complete exactly when `source_votes` is the sum of the unmatched, quarantined and fact votes.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, FACT_VOTES_SUMMARY
    )
    source_counts = (
        source.read(VOTES)
        .join(
            source.read(VIEWERS).select("viewerid", F.lit(True).alias("registered")),
            "viewerid",
            "left",
        )
        .groupBy("edition_year", "partname", "registered")
        .agg(F.count("vote").alias("source_votes"))
        .join(
            source.read(PARTICIPANTS).select(
                "partname", F.lit(True).alias("competing")
            ),
            "partname",
            "left",
        )
        .withColumn(
            "unmatched_votes",
            F.when(~all_not_null("registered", "competing"), F.col("source_votes")),
        )
        .select("edition_year", "source_votes", "unmatched_votes")
    )
    table_by_metric = {
        "quarantined_votes": FACT_VOTES.quarantine,
        "fact_votes": FACT_VOTES,
        "summary_votes": FACT_VOTES_SUMMARY,
    }
    warehouse_counts = [
        warehouse.read(table).select(
            F.col("editionyear").alias("edition_year"), F.col("totalvotes").alias(name)
        )
        for name, table in table_by_metric.items()
    ]
    return sum_by_key([source_counts, *warehouse_counts], ["edition_year"])


def income_reconciliation(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    tariff: Tariff = TARIFF_BY_PERIOD,
) -> DataFrame:
    """Split income per edition and mode into the amount both income reports include and the amounts unique to each.

    The report by viewer county includes audience votes, scored or not. The report by participant county
    includes scored votes of any category that are loaded into the main fact and have a non-null county name.
    """
    source = Source(spark, source_dir)
    viewers = (
        source.read(VIEWERS)
        .join(source.read(COUNTY), F.col("county") == F.col("countyid"), "left")
        .join(source.read(AGEGROUP), F.col("age_group") == F.col("age_groupid"), "left")
        .join(source.read(VIEWERCATEGORY), F.col("category") == F.col("catid"))
        .select(
            "viewerid",
            (all_not_null("countyid") & (F.col("catname") == AUDIENCE)).alias("pays"),
            all_not_null("age_groupid").alias("described"),
        )
    )
    is_fact_eligible = F.col("described") & all_not_null("vote", "votemode")
    counts_by_participant = (
        source.read(VOTES)
        .filter(F.col("edition_year").isin(list(years)))
        .join(viewers, "viewerid", "left")
        .groupBy("edition_year", "votemode", "partname")
        .agg(
            F.count_if("pays").alias("paid"),
            F.count_if(is_fact_eligible).alias("counted"),
            F.count_if(F.col("pays") & is_fact_eligible).alias("both"),
        )
    )
    enriched = counts_by_participant.join(
        source.read(PARTICIPANTS).join(source.read(COUNTY), "countyid"),
        "partname",
        "left",
    ).join(source.read(EDITION), F.col("edition_year") == F.col("edyear"), "left")

    has_county_and_edition = all_not_null("countyname", "edyear")
    viewer_votes = F.sum("paid")
    participant_votes = _sum_or_zero(F.when(has_county_and_edition, F.col("counted")))
    shared_votes = _sum_or_zero(F.when(has_county_and_edition, F.col("both")))
    vote_counts = {
        "viewer_income": viewer_votes,
        "participant_income": participant_votes,
        "shared_income": shared_votes,
        "viewer_only": viewer_votes - shared_votes,
        "participant_only": participant_votes - shared_votes,
    }
    price = unit_price("edition_year", "votemode", tariff)
    return enriched.groupBy("edition_year", "votemode").agg(
        *(total_cost(price, n).alias(name) for name, n in vote_counts.items())
    )


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
