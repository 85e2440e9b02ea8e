"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of votes."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.moments import parse_timestamp, seconds_between
from tallyhouse.operators.nesting import pairs_in_list
from tallyhouse.operators.relational import all_not_null, union_all
from tallyhouse.schema.source import VOTE_FEED, VOTES
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Replace, Store

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14

VOTER_SKETCHES = Table(
    "voter_sketches",
    (
        Field("partname", "string"),
        Field("edition_year", "bigint"),
        Field("vote_rows", "bigint"),
        Field("sketch", "binary"),
    ),
    key=("partname", "edition_year"),
)


def approx_distinct_voters(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each participant's distinct voters per edition, plus an overall row with a null edition.

    The per-edition sketches are persisted and merged for the overall estimate. Any subset of editions can be
    merged the same way.
    """
    sketches_df = (
        _read_votes_with_edition(spark, source_dir)
        .groupBy(*VOTER_SKETCHES.key)
        .agg(
            F.count("*").alias("vote_rows"),
            F.hll_sketch_agg("viewerid", _SKETCH_BITS).alias("sketch"),
        )
    )
    store = Store(spark, store_dir)
    store.commit(Replace(VOTER_SKETCHES, sketches_df))
    stored_df = store.read(VOTER_SKETCHES)
    overall_df = stored_df.groupBy("partname").agg(
        F.sum("vote_rows").alias("vote_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        union_all([stored_df, overall_df])
        .withColumn("voters", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the size of the union and intersection of the voters for each pair of editions.

    A single pass builds one sketch per edition, and only those few sketches are combined pairwise.
    """
    edition_pairs_df = (
        _read_votes_with_edition(spark, source_dir)
        .groupBy("edition_year")
        .agg(F.hll_sketch_agg("viewerid", _SKETCH_BITS).alias("sketch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("edition_year", "sketch"))).alias(
                "editions"
            )
        )
        .transform(pairs_in_list, "editions")
    )
    union_size = F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
    intersection_size = (
        F.hll_sketch_estimate("a.sketch")
        + F.hll_sketch_estimate("b.sketch")
        - union_size
    )
    return edition_pairs_df.select(
        F.col("a.edition_year").alias("year_a"),
        F.col("b.edition_year").alias("year_b"),
        union_size.alias("either_voters"),
        F.least(F.greatest(intersection_size, F.lit(0)), union_size).alias(
            "shared_voters"
        ),
    )


def approx_delay_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of vote arrival delay in seconds, per vote mode.

    Each quantile is an observed delay, with a relative rank error of at most about 1 / `accuracy`.
    """
    delay = seconds_between(parse_timestamp(F.col("votedate")), F.col("received_at"))
    delays_df = (
        Source(spark, source_dir)
        .read(VOTE_FEED)
        .select("feed_id", "votemode", delay.alias("delay"))
        .distinct()
    )
    summary_df = delays_df.groupBy("votemode").agg(
        F.count("delay").alias("vote_rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("found"),
    )
    quantiles = [
        F.col("found")[index].alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return summary_df.filter(F.col("vote_rows") > 0).select(
        "votemode", "vote_rows", *quantiles
    )


def approx_top_participants(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters with at least `share` of an edition's votes, using a fixed number of counters.

    There are no false negatives, and no participant below `share` / 2 is reported. Counts are off by at most
    `share` / 4 of the edition's votes.
    """
    # The sketch may undercount or overcount by up to 3.5 / num_counters of the rows.
    max_error = share / 4
    num_counters = ceil(3.5 / max_error)
    return (
        _read_votes_with_edition(spark, source_dir)
        .groupBy("edition_year")
        .agg(
            F.count("*").alias("edition_rows"),
            F.expr(f"approx_top_k(partname, {num_counters}, {num_counters})").alias(
                "top"
            ),
        )
        .select(
            "edition_year",
            "edition_rows",
            F.inline("top").alias("partname", "vote_rows"),
        )
        .filter(F.col("vote_rows") >= (share - max_error) * F.col("edition_rows"))
        .select("edition_year", "partname", "edition_rows", "vote_rows")
    )


def _read_votes_with_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    return Source(spark, source_dir).read(VOTES).filter(all_not_null("edition_year"))
