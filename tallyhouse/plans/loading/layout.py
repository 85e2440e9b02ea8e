"""Alternative storage layouts and schemas for the votes: partitioned, bucketed, nested and aggregated."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    PRICE_TYPE,
    TARIFF_BY_PERIOD,
    Tariff,
    unit_price,
)
from tallyhouse.operators.merges import update_from
from tallyhouse.operators.nesting import sorted_map_agg
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import all_not_null, union_all
from tallyhouse.operators.table_changes import plan_copy_from_base
from tallyhouse.schema.source import (
    BALLOT_KEY,
    PARTICIPANTS,
    REPORT_YEARS,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.bucketed import BucketedCopy
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import CreateIfAbsent, Replace, Store

log = logging.getLogger(__name__)

_ADDED_FIELDS = (Field("countyid", "bigint"), Field("voteincome", PRICE_TYPE))

# The votes table after `votes_schema_change`. It has no primary key because `viewerid` is dropped.
ANONYMOUS_VOTES = replace(
    VOTES.trusting("viewerid"),
    fields=(*VOTES.without("viewerid").fields, *_ADDED_FIELDS),
    key=(),
    sort_by=("partname", "votedate"),
)

BALLOTS = Table(
    "ballots",
    (
        Field("ballot_no", "bigint"),
        Field("viewerid", "bigint"),
        Field("votedate", "timestamp_ntz"),
        Field("scores", "map<string, int>"),
    ),
    key=("ballot_no",),
)

EDITION_TOTALS = Table(
    "edition_totals",
    (
        Field("edition_year", "bigint"),
        Field("partname", "string"),
        Field("votemode", "string"),
        Field("total_votes", "bigint"),
    ),
    key=("edition_year", "partname", "votemode"),
    partition_by="edition_year",
)


def votes_partitioned_write(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write votes partitioned by edition and month, sorted by participant. Return stats per edition and participant."""
    store = Store(spark, store_dir)
    store.commit(Replace(VOTES, Source(spark, source_dir).read(VOTES)))
    return (
        store.read(VOTES)
        .groupBy("edition_year", "partname")
        .agg(
            F.count("*").alias("vote_rows"),
            F.count("vote").alias("scored_rows"),
            F.min("votedate").alias("first_vote"),
            F.max("votedate").alias("last_vote"),
        )
    )


def votes_bucketed_write(
    spark: SparkSession,
    source_dir: str,
    bucketed_dir: str | None = None,
    buckets: int = 0,
    viewers_only: bool = False,
) -> DataFrame:
    """Write the votes and viewers bucketed by `viewerid`, so the source reports can join them without a shuffle.

    Returns the bucketed copy's vote count per edition, and how many of those votes match a viewer. With `viewers_only`,
    the votes from a previous run are kept. By default, the number of `buckets` is derived from the vote count.
    """
    source = Source(spark, source_dir)
    bucketed = BucketedCopy(spark, bucketed_dir)
    if viewers_only:
        bucketed.write_viewers(source.read(VIEWERS))
    else:
        bucketed.write(source.read(VOTES), source.read(VIEWERS), buckets)
    flag = F.lit(True).alias("known")
    joined = union_all(
        votes.join(viewers.select("*", flag), "viewerid", "left")
        for votes, viewers in bucketed.parts()
    )
    counts = [
        F.count("*").alias("vote_rows"),
        F.count("known").alias("known_viewer_rows"),
    ]
    return joined.groupBy("edition_year").agg(*counts)


def votes_schema_change(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    tariff: Tariff = TARIFF_BY_PERIOD,
) -> DataFrame:
    """Add the participant's county and a unit price to the stored votes, drop `viewerid`, and return the table.

    The new columns are published immediately as nulls. A single rewrite then backfills them and drops `viewerid`.
    If this job first had to copy the votes into the store, it deletes that copy afterwards. Files from earlier runs,
    which a warehouse may have been built from, remain in the store as unused folders, and a warning is logged.
    """
    store = Store(spark, store_dir, base=Source(spark, source_dir))
    store.write(*plan_copy_from_base(store, replace(VOTES, sort_by=())))
    store.add_columns(VOTES, *_ADDED_FIELDS)
    store.publish()

    with_county_df = update_from(
        store.read(VOTES), store.read(PARTICIPANTS), ["partname"], ["countyid"]
    )
    with_price_df = with_county_df.withColumn(
        "voteincome", unit_price("edition_year", "votemode", tariff)
    )
    store.commit(Replace(ANONYMOUS_VOTES, with_price_df))
    store.remove_own_leftovers()
    if unused := [
        folder
        for folder in store.unused_folders()
        if folder.startswith(f"{store.path}/{VOTES.name}/")
    ]:
        log.warning(
            "%d unused folders may name viewers until they are cleared, such as %s",
            len(unused),
            unused[0],
        )
    return store.read(ANONYMOUS_VOTES)


def ballot_surrogate_keys(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign ballots gapless surrogate keys in time order, and store each with its full participant-to-score map."""
    metrics = [
        F.count("*").alias("vote_rows"),
        F.zeroifnull(F.sum("vote")).alias("points"),
    ]
    votes_df = Source(spark, source_dir).read(VOTES)
    grouped_df = votes_df.groupBy(*BALLOT_KEY).agg(
        *metrics, sorted_map_agg("partname", "vote").alias("scores")
    )
    ballots_df = number_rows(grouped_df, ["votedate", "viewerid"], "ballot_no")
    Store(spark, store_dir).commit(Replace(BALLOTS, ballots_df))
    return ballots_df.select("ballot_no", *BALLOT_KEY, "vote_rows", "points")


def edition_totals(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Refresh the totals for `years`, or create them for all editions if the table is missing, and return the table."""
    votes_df = Source(spark, source_dir).read(VOTES)
    store = Store(spark, store_dir)
    if store.has(EDITION_TOTALS):
        reload_edition_totals(store, votes_df, years)
    else:
        create_edition_totals(store, votes_df)
    return store.read(EDITION_TOTALS)


def create_edition_totals(store: Store, votes_df: DataFrame) -> None:
    """Create the table of scored vote counts per edition, participant and mode, if it does not exist."""
    store.commit(CreateIfAbsent(EDITION_TOTALS, _compute_edition_totals(votes_df)))


def reload_edition_totals(
    store: Store, votes_df: DataFrame, years: Sequence[int] | None = None
) -> None:
    """Recompute the totals for `years`, or for all editions. Other partitions are neither read nor rewritten."""
    store.commit(Replace(EDITION_TOTALS, _compute_edition_totals(votes_df), years))


def _compute_edition_totals(votes_df: DataFrame) -> DataFrame:
    valid_df = votes_df.filter(all_not_null(*EDITION_TOTALS.key))
    return valid_df.groupBy(*EDITION_TOTALS.key).agg(
        F.count("vote").alias("total_votes")
    )
