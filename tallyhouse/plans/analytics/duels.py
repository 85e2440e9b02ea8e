"""Pairwise comparisons of participants scored on the same ballot.

Ballot size is unbounded, so no task holds more than about `tile` scores of a ballot in memory at once.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.fixed_point import solve_fixed_point
from tallyhouse.operators.link_blocks import Arrays, LinkBlocks
from tallyhouse.operators.nesting import pairs_in_list
from tallyhouse.operators.relational import (
    aggregate_by_skewed_key,
    all_not_null,
    union_all,
)
from tallyhouse.schema.source import BALLOT_KEY, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage

_BALLOT_COLUMNS = list(BALLOT_KEY)
_BALLOT_SCORE_COLUMNS = [*BALLOT_KEY, "vote"]


def participant_head_to_head(
    spark: SparkSession, source_dir: str, tile: int = 32
) -> DataFrame:
    """Count the shared ballots, wins and draws for each pair of participants scored on the same ballot.

    Large ballots are split into tiles, and each pair of tiles is compared in a separate task.
    """
    small_ballots_df, large_ballots_df = _split_by_ballot_size(
        Source(spark, source_dir).read(VOTES), tile
    )
    pairs_df = pairs_in_list(
        aggregate_by_skewed_key(
            small_ballots_df, _BALLOT_COLUMNS, _collect_sorted_entries()
        ),
        "entries",
    )
    if large_ballots_df is not None:
        tiled_scores_df = large_ballots_df.withColumn(
            "tile", F.pmod(F.xxhash64("partname"), F.col("tiles"))
        )
        tiles_df = stage(
            tiled_scores_df.groupBy(*_BALLOT_COLUMNS, "tiles", "tile").agg(
                _collect_sorted_entries()
            )
        )
        pairs_df = union_all(
            [pairs_df, pairs_in_list(tiles_df, "entries"), _cross_tile_pairs(tiles_df)]
        )
    return pairs_df.groupBy(
        F.col("a.partname").alias("partname_a"), F.col("b.partname").alias("partname_b")
    ).agg(
        F.count("*").alias("ballots"),
        F.count_if(F.col("a.vote") > F.col("b.vote")).alias("wins_a"),
        F.count_if(F.col("a.vote") < F.col("b.vote")).alias("wins_b"),
        F.count_if(F.col("a.vote") == F.col("b.vote")).alias("draws"),
    )


def participant_preference_rank(
    spark: SparkSession,
    source_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    tile: int = 32,
) -> DataFrame:
    """Rank participants by PageRank, with edges from each participant to those who outscore them on a ballot.

    Small ballots are aggregated into weighted edges once. Large ballots would produce too many edges, so their
    contributions are computed as a cumulative sum over scores, which gives the same result at linear cost.
    """
    votes_df = Source(spark, source_dir).read(VOTES)
    small_ballots_df, large_ballots_df = _split_by_ballot_size(votes_df, tile)
    edges = stage(_build_defeat_edges(small_ballots_df))
    defeat_dfs = [
        votes_df.filter(all_not_null("vote")).select("partname"),
        edges.select("partname", "weight"),
    ]
    if large_ballots_df is not None:
        defeat_dfs.append(
            _sum_preceding_weights(
                large_ballots_df.withColumn("weight", F.lit(1)),
                large_ballots_df,
                F.desc("vote"),
            )
        )
    nodes_df = stage(
        union_all(defeat_dfs).groupBy("partname").agg(F.sum("weight").alias("defeats"))
    )

    # Teleportation and the rank of dangling (undefeated) nodes are both distributed uniformly, so they only scale
    # the solution of value = 1 + damping * inflow. Normalizing by the total at the end accounts for both.
    def update_ranks(ranks_df: DataFrame) -> DataFrame:
        shares_df = ranks_df.select(
            "partname", F.try_divide("value", "defeats").alias("share")
        )
        contribution_dfs = [
            blocks.to_owners(shares_df, _compute_inflow, "weight double").toDF(
                "partname", "weight"
            )
        ]
        if large_ballots_df is not None:
            weighted_df = large_ballots_df.join(
                shares_df.withColumnRenamed("share", "weight"), "partname"
            )
            contribution_dfs.append(
                _sum_preceding_weights(weighted_df, large_ballots_df, F.asc("vote"))
            )
        inflow_df = (
            union_all(contribution_dfs)
            .groupBy("partname")
            .agg(F.sum("weight").alias("inflow"))
        )
        return ranks_df.join(inflow_df, "partname", "left").withColumn(
            "next", 1 + damping * F.zeroifnull("inflow")
        )

    with LinkBlocks(edges.select("winner", "partname", "weight")) as blocks:
        converged_df = solve_fixed_point(
            nodes_df.withColumn("value", F.lit(1.0)), update_ranks, tolerance
        )
    return converged_df.select(
        "partname",
        (F.col("value") / converged_df.agg(F.sum("value")).scalar()).alias("strength"),
    )


def _split_by_ballot_size(
    votes_df: DataFrame, tile: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split scored votes into those from ballots that fit in one tile and those from larger ballots.

    The second DataFrame includes each ballot's tile count as `tiles`, and is None if there are no large ballots.
    """
    scores_df = votes_df.filter(all_not_null("vote")).select(
        *_BALLOT_COLUMNS, "partname", "vote"
    )
    tile_counts_df = scores_df.groupBy(*_BALLOT_COLUMNS).agg(
        F.ceil(F.count("*") / tile).alias("tiles")
    )
    large_ballots_df = stage(tile_counts_df.filter(F.col("tiles") > 1))
    if large_ballots_df.isEmpty():
        return scores_df, None
    return scores_df.join(large_ballots_df, _BALLOT_COLUMNS, "left_anti"), stage(
        scores_df.join(large_ballots_df, _BALLOT_COLUMNS)
    )


def _collect_sorted_entries() -> Column:
    """Collect a group's participant names and scores into an array sorted by name."""
    return F.sort_array(F.collect_list(F.struct("partname", "vote"))).alias("entries")


def _cross_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Return all pairs of entries `a` and `b` from different tiles of a ballot, where `a` sorts first by name."""
    replicated_df = tiles_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    lower_df = replicated_df.filter("tile < partner").selectExpr(
        *_BALLOT_COLUMNS, "tile low", "partner high", "entries ones"
    )
    upper_df = replicated_df.filter("tile > partner").selectExpr(
        *_BALLOT_COLUMNS, "partner low", "tile high", "entries others"
    )
    pairs_df = lower_df.join(upper_df, [*_BALLOT_COLUMNS, "low", "high"]).select(
        F.explode("ones").alias("one"), "others"
    )
    pairs_df = pairs_df.select("one", F.explode("others").alias("other"))
    return pairs_df.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )


def _build_defeat_edges(scores_df: DataFrame) -> DataFrame:
    """Build edges from `partname` to `winner`, where `weight` counts how often the winner scored higher."""
    untied_pairs_df = pairs_in_list(
        aggregate_by_skewed_key(scores_df, _BALLOT_COLUMNS, _collect_sorted_entries()),
        "entries",
    ).filter("a.vote != b.vote")
    defeats_df = untied_pairs_df.selectExpr(
        "if(a.vote < b.vote, a.partname, b.partname) partname",
        "if(a.vote < b.vote, b.partname, a.partname) winner",
    )
    return defeats_df.groupBy("partname", "winner").agg(F.count("*").alias("weight"))


def _compute_inflow(edges: Arrays) -> Arrays:
    """Sum the weighted rank contributions on each winner's incoming edges, returned as `weight`."""
    inflow = np.bincount(edges["node"], edges["weight"] * edges["share"])
    return {"node": np.arange(len(inflow)), "weight": inflow}


def _sum_preceding_weights(
    weighted_df: DataFrame, scores_df: DataFrame, order: Column
) -> DataFrame:
    """For each row of `scores_df`, sum the `weight` of the scores on its ballot that strictly precede it in `order`."""
    preceding_window = (
        Window.partitionBy(*_BALLOT_COLUMNS)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_weights_df = aggregate_by_skewed_key(
        weighted_df, _BALLOT_SCORE_COLUMNS, F.sum("weight").alias("weight")
    )
    return scores_df.join(
        score_weights_df.withColumn("weight", F.sum("weight").over(preceding_window)),
        _BALLOT_SCORE_COLUMNS,
    ).select("partname", "weight")
