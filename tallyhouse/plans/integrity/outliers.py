"""Anomaly scores that rank voters by how far their behaviour deviates from the population."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.moments import time_slot_index
from tallyhouse.operators.relational import (
    aggregate_by_skewed_key,
    all_not_null,
    union_all,
)
from tallyhouse.plans.integrity.rings import find_copied_ballots
from tallyhouse.schema.source import VIEWERS, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage

# Per-voter anomaly signals. Higher values are more suspicious in all of them.
SIGNALS = ("volume", "haste", "off_hours", "lockstep", "repetition", "dissent")

# Pseudocount that shrinks means towards zero, so a single anomalous vote has little effect.
_DAMPING_VOTES = 5


def unusual_voter_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the `unusual_score`, `main_signal` and individual signals for every viewer id that voted.

    The timing signals are `volume` (ballot count), `haste` (peak ballots per minute), `off_hours` (ballots in
    low-traffic hours) and `lockstep` (ballots duplicated by other viewers). The rating signals are `repetition`
    (repeat votes for the same participants) and `dissent` (deviation from those participants' mean ratings).

    Each signal is returned as a z-score across voters. The overall score is the L2 norm of the positive
    z-scores, so it captures one extreme signal as well as several moderate ones.
    """
    source = Source(spark, source_dir)
    votes_df = source.read(VOTES)
    copy_counts_df = (
        find_copied_ballots(votes_df)
        .groupBy("viewerid")
        .agg(F.count("*").alias("copied"))
    )
    registered_df = source.read(VIEWERS).select(
        "viewerid", F.lit(True).alias("registered")
    )
    features_df = union_all(
        [
            _compute_timing_features(votes_df),
            _compute_rating_features(votes_df),
            copy_counts_df,
            registered_df,
        ]
    )
    voters_df = features_df.groupBy("viewerid").agg(
        *(F.max(name).alias(name) for name in features_df.columns[1:])
    )
    signals_df = stage(
        voters_df.filter(all_not_null("ballots")).select(
            "viewerid",
            all_not_null("registered").alias("registered"),
            "vote_rows",
            "ballots",
            F.log("ballots").alias("volume"),
            F.log("busiest_minute").alias("haste"),
            _damped_mean(F.col("loneliness"), "ballots").alias("off_hours"),
            _damped_mean(F.zeroifnull("copied"), "ballots").alias("lockstep"),
            _damped_mean(F.col("vote_rows") - F.col("names"), "vote_rows").alias(
                "repetition"
            ),
            _damped_mean(F.col("disagreement"), "names").alias("dissent"),
        )
    )

    signal_stats = signals_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in SIGNALS)
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in signal_stats.asDict().items()
    }
    anomaly_score = F.sqrt(sum(F.greatest(name, F.lit(0.0)) ** 2 for name in SIGNALS))
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    return signals_df.withColumns(z_scores).select(
        "viewerid",
        anomaly_score.alias("unusual_score"),
        top_signal.signal.alias("main_signal"),
        "registered",
        "vote_rows",
        "ballots",
        *SIGNALS,
    )


def _compute_timing_features(votes_df: DataFrame) -> DataFrame:
    viewer_minutes_df = stage(
        votes_df.groupBy(
            "viewerid", time_slot_index(F.col("votedate"), 60).alias("minute")
        )
        .agg(F.count_distinct("votedate").alias("ballots"))
        .withColumn("hour", F.floor(F.col("minute") / 60))
    )
    hourly_traffic_df = aggregate_by_skewed_key(
        viewer_minutes_df, ["hour"], F.count("*").alias("crowd")
    )
    mean_log_traffic = hourly_traffic_df.agg(
        F.try_divide(F.sum(F.col("crowd") * F.log("crowd")), F.sum("crowd"))
    ).scalar()
    return (
        viewer_minutes_df.join(
            hourly_traffic_df.withColumn("quiet", mean_log_traffic - F.log("crowd")),
            "hour",
        )
        .groupBy("viewerid")
        .agg(
            F.sum("ballots").alias("ballots"),
            F.max("ballots").alias("busiest_minute"),
            F.sum(F.col("ballots") * F.col("quiet")).alias("loneliness"),
        )
    )


def _compute_rating_features(votes_df: DataFrame) -> DataFrame:
    ratings_df = stage(
        votes_df.groupBy("viewerid", "partname").agg(
            F.count("*").alias("votes"), F.avg("vote").alias("rating")
        )
    )
    rating_stats_df = aggregate_by_skewed_key(
        ratings_df,
        ["partname"],
        F.avg("rating").alias("usual"),
        F.var_pop("rating").alias("spread"),
    )
    excess_squared_deviation = (F.col("rating") - F.col("usual")) ** 2 - F.col("spread")
    return (
        ratings_df.join(rating_stats_df, "partname")
        .groupBy("viewerid")
        .agg(
            F.sum("votes").alias("vote_rows"),
            F.count("*").alias("names"),
            F.sum(F.zeroifnull(excess_squared_deviation)).alias("disagreement"),
        )
    )


def _damped_mean(total: Column, count_column: str) -> Column:
    return total / (F.col(count_column) + _DAMPING_VOTES)
