"""Lookups by participant name in the stored votes table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.loading.votes import insert_votes
from tallyhouse.schema.source import VOTE_FEED, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store, TableReader


def lookup_votes_by_name(reader: TableReader, names: Sequence[str]) -> DataFrame:
    """Return all votes for `names`. Every load sorts votes by name, so the scan can skip other files and pages."""
    return reader.read(VOTES).filter(F.col("partname").isin(list(names)))


def participant_votes_lookup(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Insert the vote feed, then return all stored votes for `names`, flagging those `inserted` by this load.

    `names` defaults to the participants with the most and the fewest new votes. Ties go to the name that sorts first.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)
    accepted_df, _ = insert_votes(store, source.read(VOTE_FEED))
    store.publish()

    names = list(names) or _get_most_and_least_voted(accepted_df)
    inserted_df = accepted_df.filter(F.col("partname").isin(names)).select(
        *VOTES.key, F.lit(True).alias("inserted")
    )
    df = lookup_votes_by_name(store, names).join(inserted_df, list(VOTES.key), "left")
    return df.select(
        *VOTES.key,
        "votemode",
        "vote",
        "edition_year",
        F.col("inserted").isNotNull().alias("inserted")
    )


def _get_most_and_least_voted(votes_df: DataFrame) -> list[str]:
    agg_exprs = [
        F.min_by("partname", F.struct(sign * F.col("count"), "partname"))
        for sign in (-1, 1)
    ]
    return [
        name
        for name in votes_df.groupBy("partname").count().agg(*agg_exprs).first()
        if name is not None
    ]
