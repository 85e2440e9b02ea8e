"""Viewer segmentation and prediction models, using features from a single aggregation of each viewer's votes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.nesting import collect_map
from tallyhouse.operators.relational import join_null_safe, all_not_null
from tallyhouse.schema.source import AGEGROUP, VIEWERS, VOTE_MODES, VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage

_MODES = [mode.lower() for mode in VOTE_MODES]
_HIGH_SCORE_THRESHOLD = 4

# A viewer's votes are correlated, so each extra vote carries less information about their age. The effective
# vote count saturates below _EVIDENCE_VOTES, and its log-likelihood is scaled by _EVIDENCE_WEIGHT.
_EVIDENCE_VOTES = 24
_EVIDENCE_WEIGHT = 1 / 3
# Pseudo-count for smoothing the age distribution of each county and category toward the global distribution.
_PRIOR_VIEWERS = 200


def viewer_segments(
    spark: SparkSession, source_dir: str, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster voters with k-means on their share of votes in each mode and their share of high scores."""
    indicators = {
        **_mode_indicators(),
        "generous": F.col("vote") >= _HIGH_SCORE_THRESHOLD,
    }
    shares = stage(
        Source(spark, source_dir)
        .read(VOTES)
        .groupBy("viewerid")
        .agg(
            *(
                (F.count_if(indicator) / F.count("*")).alias(name)
                for name, indicator in indicators.items()
            )
        )
    )
    if len(shares.select(*indicators).distinct().take(2)) < 2:
        return shares.withColumn("segment", F.lit(1))
    features_df = shares.withColumn("features", array_to_vector(F.array(*indicators)))
    model = KMeans(k=segments, seed=seed, tol=1e-3).fit(features_df)
    return model.transform(features_df).select(
        *shares.columns, (F.col("prediction") + 1).alias("segment")
    )


def age_group_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each voter's age group from their vote modes, county and category.

    Uses a count-based naive Bayes model. Each viewer's own counts are subtracted before scoring, so predictions
    for viewers of known age are leave-one-out estimates with no label leakage.
    """
    source = Source(spark, source_dir)
    damping = _EVIDENCE_VOTES / (_EVIDENCE_VOTES + F.count("*"))
    # Decimal sums are exact, so subtracting a viewer's own counts leaves no rounding error.
    counts = [
        (F.count_if(flag) * damping).cast("decimal(18,15)").alias(mode)
        for mode, flag in _mode_indicators().items()
    ]
    voters = stage(
        source.read(VOTES)
        .groupBy("viewerid")
        .agg(*counts)
        .join(source.read(VIEWERS), "viewerid")
        .join(
            source.read(AGEGROUP).selectExpr("age_groupid label"),
            F.col("age_group") == F.col("label"),
            "left",
        )
    )
    labelled = voters.filter(all_not_null("label")).withColumnRenamed(
        "label", "candidate"
    )
    class_stats = labelled.groupBy("candidate").agg(
        F.count("*").alias("members"),
        *(F.sum(mode).alias(f"group_{mode}") for mode in _MODES),
    )
    cohort_counts = labelled.groupBy("county", "category", "candidate").count()
    cohort_histograms = collect_map(
        cohort_counts, ["county", "category"], "candidate", "count", "neighbours"
    )

    candidates = (
        join_null_safe(voters, stage(cohort_histograms), ["county", "category"], "left")
        .withColumn(
            "others",
            labelled.agg(F.count("*")).scalar() - all_not_null("label").cast("int"),
        )
        .withColumn(
            "groups",
            class_stats.agg(F.collect_list(F.struct(*class_stats.columns))).scalar(),
        )
        .select("*", F.inline_outer("groups"))
    )
    argmax = F.max(
        F.when(all_not_null("likelihood"), F.struct("likelihood", "candidate"))
    ).candidate
    return (
        _with_log_likelihood(candidates)
        .groupBy("viewerid", "age_group")
        .agg(argmax.alias("predicted_age_group"))
    )


def viewer_return_prediction(
    spark: SparkSession, source_dir: str, year: int = 2023
) -> DataFrame:
    """Predict the probability that each voter in `year` votes in the next edition, alongside the actual outcome.

    A logistic regression is trained on the previous edition's voters and applied to those of `year`.
    If the training set is empty or has only one class, every voter gets the same smoothed base rate.
    """
    source = Source(spark, source_dir)
    by_edition = (
        source.read(VOTES)
        .filter(all_not_null("edition_year"))
        .groupBy("viewerid", "edition_year")
        .count()
    )
    registered = source.read(VIEWERS).select(
        "viewerid", F.lit(True).alias("registered")
    )
    histories = collect_map(by_edition, ["viewerid"], "edition_year", "count", "votes")
    voters = stage(histories.join(registered, "viewerid", "left"))
    train_df = _build_edition_features(voters, year - 1)
    test_df = _build_edition_features(voters, year)
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.001).fit(
            train_df.withColumn("label", F.col("returned").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return test_df.select(
        "viewerid", "returned", probability.alias("return_probability")
    )


def _mode_indicators() -> dict[str, Column]:
    """Return a boolean indicator for each vote mode, keyed by its feature column name."""
    return {name: F.col("votemode") == mode for name, mode in zip(_MODES, VOTE_MODES)}


def _with_log_likelihood(candidates: DataFrame) -> DataFrame:
    """Add the log-likelihood of each viewer's candidate age group, or null if the group has no other members."""
    is_own_class = F.col("candidate").eqNullSafe(F.col("label")).cast("int")

    def leave_one_out_count(mode: str) -> Column:
        return (
            F.col(f"group_{mode}") - F.when(is_own_class == 1, F.col(mode)).otherwise(0)
        ).cast("double")

    adjusted_counts = {
        "members": F.col("members") - is_own_class,
        "nearby": F.zeroifnull(F.col("neighbours")[F.col("candidate")]) - is_own_class,
        **{f"group_{mode}": leave_one_out_count(mode) + 1 for mode in _MODES},
    }
    log_prior = F.log(
        F.col("nearby") + _PRIOR_VIEWERS * F.try_divide("members", "others")
    )
    log_likelihood = sum(
        F.col(mode) * F.log(F.col(f"group_{mode}") / F.col("group_votes"))
        for mode in _MODES
    )
    return (
        candidates.withColumns(adjusted_counts)
        .withColumn("group_votes", sum(F.col(f"group_{mode}") for mode in _MODES))
        .withColumn(
            "likelihood",
            F.when(F.col("members") > 0, log_prior + _EVIDENCE_WEIGHT * log_likelihood),
        )
    )


def _build_edition_features(voters: DataFrame, year: int) -> DataFrame:
    """Return the voters of `year`, with `features` from editions up to that year and `returned` as the label."""
    lag_counts = [F.zeroifnull(F.col("votes")[year - lag]) for lag in range(4)]
    history = F.map_filter("votes", lambda edition, _: edition <= year)
    # Exponential decay with a half-life of one edition keeps these features comparable for any history length.
    decayed_votes = F.map_values(
        F.transform_values(
            history, lambda edition, votes: votes * F.pow(0.5, year - edition)
        )
    )
    decayed_activity = F.transform(
        F.map_keys(history), lambda edition: F.pow(0.5, year - edition)
    )
    totals = [
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        for values in (decayed_votes, decayed_activity)
    ]
    flags = [all_not_null("registered"), *(votes > 0 for votes in lag_counts[1:])]
    features = F.array(
        *map(F.log1p, lag_counts + totals), *(flag.cast("double") for flag in flags)
    )
    return voters.filter(lag_counts[0] > 0).select(
        "viewerid",
        F.col("votes")[year + 1].isNotNull().alias("returned"),
        array_to_vector(features).alias("features"),
    )
