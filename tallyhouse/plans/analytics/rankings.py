"""Participant rankings. `points` is the sum of the scores a participant received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import rank_by_total, top_per_group
from tallyhouse.plans.selections import filter_known_participants, read_scored_votes
from tallyhouse.schema.source import COUNTY, VIEWERS
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage


def edition_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all participants of each edition by points, with their vote count, mean score and distinct voters."""
    source = Source(spark, source_dir)
    totals_df = (
        read_scored_votes(source)
        .groupBy("edition_year", "partname")
        .agg(
            F.count("*").alias("total_votes"),
            F.sum("vote").alias("points"),
            (F.sum("vote") / F.count("*")).alias("mean_score"),
            F.count_distinct("viewerid").alias("voters"),
        )
    )
    return rank_by_total(
        stage(filter_known_participants(totals_df, source)),
        ["edition_year"],
        "points",
        "place",
    )


def one_vote_each_recount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each edition using all votes, and again using only each viewer's latest score per participant.

    Participants who rank lower in the recount benefited from repeat voting.
    """
    source = Source(spark, source_dir)
    totals_df = (
        read_scored_votes(source)
        .groupBy("edition_year", "partname", "viewerid")
        .agg(
            F.sum("vote").alias("points"),
            F.max_by("vote", "votedate").alias("kept"),
            F.count("*").alias("votes"),
        )
        .groupBy("edition_year", "partname")
        .agg(
            F.sum("points").alias("points"),
            F.sum("kept").alias("recount_points"),
            F.sum(F.col("votes") - 1).alias("dropped_votes"),
        )
    )
    ranked_df = rank_by_total(
        stage(filter_known_participants(totals_df, source)),
        ["edition_year"],
        "points",
        "place",
    )
    return rank_by_total(ranked_df, ["edition_year"], "recount_points", "recount_place")


def county_favourites(
    spark: SparkSession, source_dir: str, places: int = 3
) -> DataFrame:
    """Return the top `places` participants by points for each edition and viewer county.

    Ties are broken by participant name, ascending.
    """
    source = Source(spark, source_dir)
    points_df = (
        read_scored_votes(source)
        .join(source.read(VIEWERS), "viewerid")
        .groupBy("edition_year", F.col("county").alias("countyid"), "partname")
        .agg(F.sum("vote").alias("points"))
    )
    favourites_df = top_per_group(
        filter_known_participants(points_df, source),
        ["edition_year", "countyid"],
        [F.desc("points"), "partname"],
        places,
    )
    enriched_df = favourites_df.join(source.read(COUNTY), "countyid")
    return enriched_df.select(
        "edition_year", "countyid", "place", "countyname", "partname", "points"
    )
