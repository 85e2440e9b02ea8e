"""Community detection over participants with shared voters, and recommendations based on those communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.communities import merge_split_communities, propagate_labels
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.operators.ranking import number_rows, top_per_group
from tallyhouse.plans.selections import split_latest_ballots
from tallyhouse.schema.source import PARTICIPANTS, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage

_RANKS_PER_CHUNK = 4096
# Every fan joins on the top ranks, so these skewed keys are salted to spread them across tasks.
_SKEWED_RANKS = 256
_NUM_SALTS = 64
# Number of top ranks that fit in a 64-bit mask, at one bit per rank.
_HEAD_RANKS = 64


def fan_communities(
    spark: SparkSession, source_dir: str, min_gain: float = 0.01, max_passes: int = 100
) -> DataFrame:
    """Assign each participant name with votes to a single community, based on shared voters.

    The number of communities is inferred from the votes. They are numbered from 1, largest first. `voters`
    is the number of distinct voters for each participant name.
    """
    # Sort so that each participant's links are adjacent and the repeated name is stored only once.
    links = stage(
        _links(Source(spark, source_dir).read(VOTES)).sortWithinPartitions("act")
    )
    act_labels = merge_split_communities(
        links, propagate_labels(links, min_gain, max_passes)
    )
    members = stage(
        links.groupBy("partname", "act")
        .agg(F.count("*").alias("voters"))
        .join(act_labels, "act")
    )
    community_sizes = members.groupBy("label").agg(F.count("*").alias("community_size"))
    communities = number_rows(
        community_sizes, [F.desc("community_size"), "label"], "community"
    )
    return members.join(communities, "label").select(
        "partname", "community", "community_size", "voters"
    )


def participant_recommendations(
    spark: SparkSession,
    source_dir: str,
    picks: int = 5,
    all_ballots: bool = False,
    min_gain: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Recommend the most popular participants in each viewer's community that the viewer has not voted for.

    By default, each viewer's latest ballot is held out for evaluation. Set `all_ballots` when generating
    recommendations to show to viewers. If a community yields too few candidates, the list is backfilled
    with the participants that have the most voters overall.
    """
    source = Source(spark, source_dir)
    votes = source.read(VOTES)
    unknown_names = stage(
        votes.select("partname")
        .distinct()
        .join(source.read(PARTICIPANTS), "partname", "left_anti")
    )
    history = votes.join(unknown_names, "partname", "left_anti")
    if not all_ballots:
        history, _ = split_latest_ballots(history)
    links = stage(_links(history))
    fans = propagate_labels(links, min_gain, max_passes).fans
    links = stage(links.join(fans, "fan").select("fan", "label", "partname"))

    # Rows with a null label form the global ranking across all voters.
    voter_counts = links.groupingSets(
        [["label", "partname"], ["partname"]], "label", "partname"
    ).count()
    rankings = number_rows(
        voter_counts, [F.desc("count"), "partname"], "rank", within=["label"]
    ).drop("count")
    is_global = F.col("label").isNull()

    community_recs = stage(
        _top_unseen_by_label(fans, rankings.filter(~is_global), links, picks)
    )
    backfill_fans = stage(
        fans.join(community_recs.filter(F.col("place") == picks), "fan", "left_anti")
    )
    global_recs = _top_unseen(
        backfill_fans,
        rankings.filter(is_global).drop("label"),
        ["rank"],
        links,
        picks,
        _NUM_SALTS,
    )
    candidates = (
        community_recs.join(backfill_fans, "fan", "left_semi")
        .unionByName(global_recs.withColumn("place", F.col("place") + picks))
        .groupBy("fan", "partname")
        .agg(F.min("place").alias("order"))
    )
    backfilled_recs = top_per_group(candidates, ["fan"], ["order"], picks).drop("order")
    final_recs = community_recs.join(backfill_fans, "fan", "left_anti").unionByName(
        backfilled_recs
    )
    return final_recs.select(
        F.col("fan").alias("viewerid"), F.col("place").alias("pick_no"), "partname"
    )


def _links(votes: DataFrame) -> DataFrame:
    pairs = votes.select(F.col("viewerid").alias("fan"), "partname").distinct()
    return pairs.withColumn("act", F.xxhash64("partname"))


def _top_unseen_by_label(
    fans: DataFrame, rankings: DataFrame, links: DataFrame, picks: int
) -> DataFrame:
    """Return the same result as `_top_unseen`, using the ranking for each fan's community label.

    Most fans have enough unseen participants within the top `_HEAD_RANKS` ranks. A bitmask identifies those
    ranks, so only they need to be joined. The remaining fans fall back to `_top_unseen`.
    """
    top_ranked = stage(rankings.filter(F.col("rank") <= _HEAD_RANKS))
    seen_mask_expr = F.expr("bit_or(shiftleft(1L, int(rank) - 1))").alias("seen")
    seen_masks = (
        links.join(top_ranked, ["label", "partname"]).groupBy("fan").agg(seen_mask_expr)
    )
    fans = stage(
        fans.join(seen_masks, "fan", "left").withColumn("seen", F.zeroifnull("seen"))
    )
    has_enough_unseen = F.bit_count("seen") + picks <= _HEAD_RANKS

    ranks = F.sequence(F.lit(1), F.greatest(F.bit_count("seen") + picks, F.lit(1)))
    unseen_ranks = F.slice(
        F.filter(ranks, lambda rank: F.bit_get("seen", rank - 1) == 0), 1, picks
    )
    lookups = fans.filter(has_enough_unseen).select(
        "fan", "label", F.posexplode(unseen_ranks).alias("before", "rank")
    )
    recs = lookups.join(top_ranked, ["label", "rank"]).select(
        "fan", "partname", (F.col("before") + 1).alias("place")
    )
    fallback_fans = stage(fans.filter(~has_enough_unseen))
    if fallback_fans.isEmpty():
        return recs
    fallback_rankings = rankings.join(fallback_fans, "label", "left_semi")
    return recs.unionByName(
        _top_unseen(
            fallback_fans, fallback_rankings, ["label", "rank"], links, picks, salts=1
        )
    )


def _top_unseen(
    fans: DataFrame,
    ranking: DataFrame,
    join_keys: list[str],
    links: DataFrame,
    picks: int,
    salts: int,
) -> DataFrame:
    """Return each fan's top `picks` participants in `ranking`, excluding those the fan is already linked to.

    The output columns are `fan`, `partname` and `place`. For a fan with n links, the results must lie within
    the first n + `picks` ranks, so only those ranks are joined. They are generated in chunks and repartitioned
    so that a fan who has voted for every participant does not skew a single task.
    """
    max_rank_sql = f"degree + {picks:d}"
    chunks = fans.withColumn(
        "start", F.expr(f"explode(sequence(1, {max_rank_sql}, {_RANKS_PER_CHUNK}))")
    )
    lookups = chunks.repartition("fan", "start").withColumn(
        "rank",
        F.expr(
            f"explode(sequence(start, least(start + {_RANKS_PER_CHUNK - 1}, {max_rank_sql})))"
        ),
    )
    candidates = salted_join(
        lookups, ranking, join_keys, F.col("rank") <= _SKEWED_RANKS, "fan", salts
    )
    unseen = candidates.join(
        links.join(fans, "fan", "left_semi"), ["fan", "partname"], "left_anti"
    )
    return top_per_group(
        unseen.select("fan", "partname", "rank"), ["fan"], ["rank"], picks
    ).drop("rank")
