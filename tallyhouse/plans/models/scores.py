"""Additive score model: baseline + viewer bias (generosity) + participant bias (quality).

A rating is one viewer's mean score for one participant, so repeat votes carry no extra weight.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.fixed_point import solve_fixed_point
from tallyhouse.operators.link_blocks import Arrays, LinkBlocks
from tallyhouse.operators.numbering import TEXT_COLUMN, SurrogateKeyMapping
from tallyhouse.operators.relational import all_not_null
from tallyhouse.plans.selections import mark_latest_ballots
from tallyhouse.schema.source import PARTICIPANTS, SCORES, VIEWERS, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage


def leniency_adjusted_scores(
    spark: SparkSession, source_dir: str, penalty: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate each participant's score, adjusted for the bias of the viewers who rated them.

    Viewer and participant biases minimise the squared error over all ratings, with L2 regularisation of
    strength `penalty`.
    """
    ratings = stage(_compute_mean_ratings(Source(spark, source_dir).read(VOTES)))
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    _, item_bias = _fit_effects(
        ratings.withColumn("residual", F.col("rating") - mean), penalty, tolerance
    )
    stats = ratings.groupBy("partname").agg(
        F.count("*").alias("raters"), F.avg("rating").alias("mean_rating")
    )
    return stats.join(item_bias, "partname").select(
        *stats.columns, (mean + F.col("effect")).alias("adjusted_score")
    )


def score_prediction(
    spark: SparkSession, source_dir: str, penalty: float = 2.0, tolerance: float = 1e-3
) -> DataFrame:
    """Predict the scores on each viewer's latest ballot from all earlier ballots. Return actual and predicted scores.

    The baseline depends on whether the viewer and participant share a county. Viewers and participants that
    are missing from the training data get zero bias.
    """
    source = Source(spark, source_dir)
    key_mapping = SurrogateKeyMapping(source.read(VOTES), "partname")
    train_df, test_df = _split_train_test(source, key_mapping)
    away, home, overall = train_df.agg(
        F.avg(F.when(~F.col("home"), F.col("rating"))),
        F.avg(F.when(F.col("home"), F.col("rating"))),
        F.avg("rating"),
    ).first()
    lowest, highest = min(SCORES), max(SCORES)
    baseline = F.coalesce(
        F.when(F.col("home"), home).otherwise(away),
        F.lit(overall),
        F.lit((lowest + highest) / 2),
    )

    user_bias, item_bias = _fit_effects(
        train_df.withColumn("residual", F.col("rating") - baseline), penalty, tolerance
    )
    raw_prediction = baseline + F.zeroifnull("generosity") + F.zeroifnull("quality")
    prediction = F.least(F.greatest(raw_prediction, F.lit(lowest)), F.lit(highest))
    return (
        test_df.join(user_bias.toDF("viewerid", "generosity"), "viewerid", "left")
        .join(item_bias.toDF("partname", "quality"), "partname", "left")
        .join(key_mapping.texts, "partname", "left")
        .select(
            "viewerid",
            F.col(TEXT_COLUMN).alias("partname"),
            "vote",
            prediction.alias("predicted_score"),
        )
    )


def _compute_mean_ratings(votes: DataFrame) -> DataFrame:
    return (
        votes.filter(all_not_null("vote"))
        .groupBy("viewerid", "partname")
        .agg(F.avg("vote").alias("rating"))
    )


def _split_train_test(
    source: Source, key_mapping: SurrogateKeyMapping
) -> tuple[DataFrame, DataFrame]:
    """Return training ratings and each viewer's held-out latest ballot, both with `home` and surrogate-keyed names."""
    votes = mark_latest_ballots(key_mapping.numbered(source.read(VOTES)))
    is_latest = F.col("is_latest")
    pairs = votes.groupBy(
        "viewerid",
        "partname",
        is_latest,
        F.when(is_latest, F.col("vote")).alias("held_out"),
    ).agg(
        F.avg(F.when(~is_latest, F.col("vote"))).alias("rating"),
        F.count_if(is_latest).cast("int").alias("copies"),
    )
    pairs = stage(
        _with_home_flag(pairs.drop("is_latest"), source, key_mapping), compact=True
    )
    test_scores = F.explode(F.array_repeat("held_out", "copies")).alias("vote")
    columns = ["viewerid", "partname", "home"]
    return pairs.filter(all_not_null("rating")).select(
        *columns, "rating"
    ), pairs.select(*columns, test_scores)


def _fit_effects(
    residuals: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit viewer (user) and participant (item) biases to the `residual` column, and return each as `effect`.

    Uses alternating least squares: given one side's biases, one aggregation solves for the other's, and this repeats
    to a fixed point. Each viewer's ratings are co-located in one block, so an iteration shuffles only item biases.
    """

    def compute_user_bias(edges: Arrays) -> Arrays:
        error_sums = np.bincount(edges["node"], edges["weight"] - edges["value"])
        return {
            "node": np.arange(len(error_sums)),
            "effect": error_sums / (np.bincount(edges["node"]) + penalty),
        }

    def subtract_user_bias(edges: Arrays) -> np.ndarray:
        return edges["weight"] - compute_user_bias(edges)["effect"][edges["node"]]

    def update_item_bias(items: DataFrame) -> DataFrame:
        totals = blocks.there_and_back(
            items.select("partname", "value"), subtract_user_bias
        )
        return items.join(totals, "partname").withColumn("next", item_bias)

    residuals = residuals.filter(all_not_null("viewerid", "partname")).select(
        "viewerid", "partname", "residual"
    )
    item_bias = F.col("total") / (F.col("raters") + penalty)
    stats = residuals.groupBy("partname").agg(
        F.count("*").alias("raters"), F.sum("residual").alias("total")
    )
    with LinkBlocks(residuals) as blocks:
        solution = solve_fixed_point(
            stage(stats.select("partname", "raters", item_bias.alias("value"))),
            update_item_bias,
            tolerance,
        )
        items = solution.select("partname", "value")
        return stage(
            blocks.to_owners(items, compute_user_bias, "effect double")
        ), items.toDF("partname", "effect")


def _with_home_flag(
    df: DataFrame, source: Source, key_mapping: SurrogateKeyMapping
) -> DataFrame:
    participants = key_mapping.matched(source.read(PARTICIPANTS))
    joined = df.join(source.read(VIEWERS), "viewerid", "left").join(
        participants, "partname", "left"
    )
    return joined.select(
        *df.columns,
        F.coalesce(F.col("county") == F.col("countyid"), F.lit(False)).alias("home")
    )
