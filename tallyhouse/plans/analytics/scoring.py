"""Scores and vote counts broken down by viewer category and county."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import all_not_null
from tallyhouse.plans.selections import filter_known_participants, read_scored_votes
from tallyhouse.schema.source import (
    AUDIENCE,
    JURY,
    PARTICIPANTS,
    VIEWERCATEGORY,
    VIEWERS,
)
from tallyhouse.sources.extracts import Source


def jury_audience_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the jury's and the audience's mean score for each participant and edition."""
    source = Source(spark, source_dir)
    categories_df = source.read(VIEWERCATEGORY).filter(
        F.col("catname").isin(JURY, AUDIENCE)
    )
    is_jury = F.col("catname") == JURY
    totals_df = (
        read_scored_votes(source)
        .join(source.read(VIEWERS), "viewerid")
        .groupBy("edition_year", "partname", F.col("category").alias("catid"))
        .agg(F.count("*").alias("votes"), F.sum("vote").alias("points"))
        .join(categories_df, "catid")
        .groupBy("edition_year", "partname")
        .agg(
            *_side_aggregates("jury", is_jury), *_side_aggregates("audience", ~is_jury)
        )
    )
    # Cross-multiply as decimals to compare the means exactly; doubles could round close means to the same value.
    jury_lead = F.expr(
        "cast(jury_points as decimal(19)) * audience_votes - cast(audience_points as decimal(19)) * jury_votes"
    )
    favoured_by = (
        F.when(jury_lead > 0, JURY)
        .when(jury_lead < 0, AUDIENCE)
        .when(jury_lead == 0, "Equal")
    )
    return filter_known_participants(totals_df, source).select(
        "edition_year",
        "partname",
        "jury_votes",
        "audience_votes",
        _mean_score("jury").alias("jury_mean"),
        _mean_score("audience").alias("audience_mean"),
        favoured_by.alias("favoured_by"),
    )


def home_county_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the scores each participant received from their home county with those from other counties."""
    is_home_county = F.col("from_county") == F.col("to_county")
    totals_df = (
        _aggregate_by_county_pair(Source(spark, source_dir))
        .groupBy("edition_year", "partname")
        .agg(
            *_side_aggregates("home", is_home_county),
            *_side_aggregates("away", ~is_home_county),
        )
    )
    return totals_df.select(
        "edition_year",
        "partname",
        "home_votes",
        "away_votes",
        _mean_score("home").alias("home_mean"),
        _mean_score("away").alias("away_mean"),
        F.try_divide(_mean_score("home"), _mean_score("away")).alias("score_ratio"),
        (F.col("home_votes") / (F.col("home_votes") + F.col("away_votes"))).alias(
            "home_share"
        ),
    )


def county_vote_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count votes per edition, viewer county and participant county.

    `vote_share` is the flow's fraction of the votes cast from `from_county`. A `lift` above 1 means that this
    exceeds the share of all the edition's votes that `to_county` received.
    """
    flows_df = (
        _aggregate_by_county_pair(Source(spark, source_dir))
        .groupBy("edition_year", "from_county", "to_county")
        .agg(F.sum("votes").alias("total_votes"))
    )

    def sum_votes_by(*county_columns: str) -> Column:
        return F.sum("total_votes").over(
            Window.partitionBy("edition_year", *county_columns)
        )

    vote_share = F.col("total_votes") / sum_votes_by("from_county")
    return flows_df.withColumns(
        {
            "vote_share": vote_share,
            "lift": vote_share / (sum_votes_by("to_county") / sum_votes_by()),
        }
    )


def _aggregate_by_county_pair(source: Source) -> DataFrame:
    """Aggregate scored `votes` and `points` per edition, participant and viewer county.

    Rows where either the viewer or the participant has no county are dropped.
    """
    viewers_df = source.read(VIEWERS).select(
        "viewerid", F.col("county").alias("from_county")
    )
    return (
        read_scored_votes(source)
        .join(viewers_df, "viewerid")
        .groupBy("edition_year", "partname", "from_county")
        .agg(F.count("*").alias("votes"), F.sum("vote").alias("points"))
        .join(
            source.read(PARTICIPANTS).withColumnRenamed("countyid", "to_county"),
            "partname",
        )
        .filter(all_not_null("from_county", "to_county"))
    )


def _side_aggregates(prefix: str, condition: Column) -> list[Column]:
    """Return sums of the votes and points matching `condition`. With no matches, votes are 0 and points are null."""
    return [
        F.sum(F.when(condition, F.col("votes")).otherwise(0)).alias(f"{prefix}_votes"),
        F.sum(F.when(condition, F.col("points"))).alias(f"{prefix}_points"),
    ]


def _mean_score(prefix: str) -> Column:
    return F.try_divide(F.col(f"{prefix}_points"), F.col(f"{prefix}_votes"))
