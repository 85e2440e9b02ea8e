"""Vote and viewer queries shared by several jobs."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import SkewAwareShuffle
from tallyhouse.operators.relational import all_not_null
from tallyhouse.schema.source import (
    BALLOT_KEY,
    PARTICIPANTS,
    VIEWERCATEGORY,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Table
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import TableReader


class EditionFilteredSource:
    """Source table reader that filters the votes to the editions in `years`."""

    def __init__(self, source: TableReader, years: Collection[int]):
        self.spark = source.spark
        self._source = source
        self._years = list(years)

    def read(self, table: Table) -> DataFrame:
        df = self._source.read(table)
        return (
            df.filter(F.col("edition_year").isin(self._years)) if table is VOTES else df
        )


def lookup_category_id(categories: DataFrame, name: str) -> Column:
    """Return the id of category `name`, or null if not found, as a literal to allow predicate pushdown.

    Names have no uniqueness constraint, so an ambiguous name raises `ValueError` instead of matching several categories.
    """
    ids = [row.catid for row in categories.filter(F.col("catname") == name).take(2)]
    if len(ids) > 1:
        raise ValueError(f"several viewer categories are called {name!r}")
    return F.lit(ids[0] if ids else None).cast("bigint")


def read_viewers_in_category(source: TableReader, name: str) -> DataFrame:
    return source.read(VIEWERS).filter(
        F.col("category") == lookup_category_id(source.read(VIEWERCATEGORY), name)
    )


def count_votes_by_payer_county(votes: DataFrame, payers: DataFrame) -> DataFrame:
    """Count the payers' votes as `vote_rows`, grouped by payer `countyid`, edition and mode.

    The price does not depend on the participant, so votes are pre-aggregated per viewer before the join.
    """
    return (
        votes.groupBy("viewerid", "edition_year", "votemode")
        .count()
        .join(payers, "viewerid")
        .groupBy(F.col("county").alias("countyid"), "edition_year", "votemode")
        .agg(F.sum("count").alias("vote_rows"))
    )


def read_scored_votes(source: TableReader) -> DataFrame:
    """Read the votes that have a non-null score and edition."""
    return source.read(VOTES).filter(all_not_null("vote", "edition_year"))


def filter_known_participants(df: DataFrame, source: TableReader) -> DataFrame:
    """Keep the rows whose `partname` is a known participant. Aggregate first, as this is the most skewed join key."""
    return df.join(source.read(PARTICIPANTS), "partname", "left_semi").select(
        df.columns
    )


def split_latest_ballots(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the votes into those before each viewer's latest ballot and those on it.

    The earlier votes are partitioned by viewer, so aggregating them by viewer and participant usually needs no shuffle.
    """
    latest_dates = stage(
        votes.groupBy("viewerid").agg(F.max("votedate").alias("votedate"))
    )
    viewer_shuffle = SkewAwareShuffle(votes, "viewerid")
    is_latest = F.col("votedate") >= F.col("_latest")
    earlier_votes = viewer_shuffle.join(
        viewer_shuffle.deal(votes, "partname"),
        latest_dates.toDF("viewerid", "_latest"),
        "anti",
        is_latest,
    )
    return earlier_votes.select(votes.columns), votes.join(
        latest_dates, list(BALLOT_KEY), "left_semi"
    )


def mark_latest_ballots(votes: DataFrame) -> DataFrame:
    """Return all votes, partitioned by viewer, with an `is_latest` flag: a single-shuffle `split_latest_ballots`."""
    latest_dates = stage(
        votes.groupBy("viewerid").agg(F.max("votedate").alias("_latest"))
    )
    viewer_shuffle = SkewAwareShuffle(votes, "viewerid")
    is_latest = F.col("votedate") == F.col("_latest")
    with_latest_date = viewer_shuffle.join(
        viewer_shuffle.deal(votes, "partname"), latest_dates, "left"
    )
    return with_latest_date.select(
        *votes.columns, F.coalesce(is_latest, F.lit(False)).alias("is_latest")
    )
