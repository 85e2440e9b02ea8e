"""Detection of voting rings: groups of viewers who cast identical ballots with the same timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import (
    aggregate_by_skewed_key,
    all_not_null,
    union_all,
)
from tallyhouse.schema.source import BALLOT_KEY, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage

# Ballots with fewer scores than this can match by chance.
MIN_SCORES = 3


def voting_rings(
    spark: SparkSession, source_dir: str, min_scores: int = MIN_SCORES
) -> DataFrame:
    """Find the connected components of viewers linked by identical ballots with the same timestamp.

    A ring's id is its lowest viewer id. Viewers with identical ballots are linked only to the lowest id among
    them, which yields the same components as linking every pair.
    """
    members_df = connected_components(
        find_copied_ballots(Source(spark, source_dir).read(VOTES), min_scores)
    )
    ring_sizes_df = aggregate_by_skewed_key(
        members_df, ["root"], F.count("*").alias("size")
    )
    return (
        members_df.join(ring_sizes_df, "root")
        .select("node", "root", "size")
        .toDF("viewerid", "ring_id", "ring_size")
    )


def find_copied_ballots(votes_df: DataFrame, min_scores: int = MIN_SCORES) -> DataFrame:
    """Return the `viewerid` of each ballot that another viewer cast at the same time, and the group's `lowest` id.

    Ballots with the same fingerprint are candidates, and each is verified vote by vote against the ballot of the
    lowest viewer id. Mismatches (hash collisions) are compared with each other in the next iteration. No ballot is
    ever collected into a single row.
    """
    ballot_key = list(BALLOT_KEY)
    match_key = ["votedate", "scores", "fingerprint"]
    scores_df = votes_df.filter(all_not_null("vote", *ballot_key)).select(
        *ballot_key, "partname", "vote"
    )
    fingerprints_df = scores_df.groupBy(ballot_key).agg(
        F.count("*").alias("scores"), _ballot_fingerprint().alias("fingerprint")
    )
    pending_df = fingerprints_df.filter(F.col("scores") >= min_scores)
    verified_dfs = []
    while True:
        groups_df = aggregate_by_skewed_key(
            pending_df,
            match_key,
            F.min("viewerid").alias("lowest"),
            F.count("*").alias("casters"),
        )
        candidates_df = stage(
            pending_df.join(groups_df.filter(F.col("casters") > 1), match_key)
        )
        candidate_scores_df = stage(scores_df.join(candidates_df, ballot_key))
        reference_df = candidate_scores_df.filter(
            F.col("viewerid") == F.col("lowest")
        ).select("lowest", "votedate", "partname", "vote")
        match_counts_df = aggregate_by_skewed_key(
            candidate_scores_df.join(reference_df, reference_df.columns, "left_semi"),
            ballot_key,
            F.count("*").alias("scores"),
        )
        verified_dfs.append(
            stage(candidates_df.join(match_counts_df, [*ballot_key, "scores"]))
        )
        pending_df = candidates_df.join(
            verified_dfs[-1], ballot_key, "left_anti"
        ).select(fingerprints_df.columns)
        if pending_df.isEmpty():
            break
    all_verified_df = union_all(verified_dfs)
    duplicate_groups_df = (
        all_verified_df.filter(F.col("viewerid") != F.col("lowest"))
        .select("lowest", "votedate")
        .distinct()
    )
    return all_verified_df.join(
        duplicate_groups_df, duplicate_groups_df.columns
    ).select("viewerid", "lowest")


def _ballot_fingerprint() -> Column:
    return F.bit_xor(F.xxhash64("partname", "vote"))
