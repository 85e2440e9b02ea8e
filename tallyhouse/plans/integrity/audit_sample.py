"""Reproducible random sampling of whole ballots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import all_not_null
from tallyhouse.schema.source import BALLOT_KEY, VOTES
from tallyhouse.schema.spec import Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Replace, Store

AUDIT_VOTES = Table("audit_votes", VOTES.fields, key=VOTES.key)

_EDITION_BALLOT_KEY = ["edition_year", *BALLOT_KEY]
_BUCKET_BITS = 14


def ballot_audit_sample(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    seed: int = 0,
    one_in: int = 100,
) -> DataFrame:
    """Sample ceil(n / `one_in`) of each edition's n ballots, store their votes and return the sampled ballots.

    Each ballot key is hashed with the seed, and the lowest hashes are selected. A histogram of the hashes'
    leading bits identifies the buckets that contain them, so only those buckets are sorted, each independently.
    """
    votes_df = (
        Source(spark, source_dir).read(VOTES).filter(all_not_null("edition_year"))
    )
    ballots_df = (
        stage(
            votes_df.groupBy(*_EDITION_BALLOT_KEY).agg(F.count("*").alias("vote_rows"))
        )
        .withColumn("lot", F.xxhash64(F.lit(seed).cast("bigint"), *_EDITION_BALLOT_KEY))
        .withColumn("bucket", F.shiftright("lot", 64 - _BUCKET_BITS))
    )

    edition_window = Window.partitionBy("edition_year")
    buckets_df = (
        ballots_df.groupBy("edition_year", "bucket")
        .count()
        .withColumn("edition_ballots", F.sum("count").over(edition_window))
        .withColumn(
            "lower_lots",
            F.sum("count").over(edition_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn(
            "wanted",
            F.expr(f"(edition_ballots + {one_in - 1:d}) div {one_in:d} - lower_lots"),
        )
        .filter(F.col("wanted") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("edition_year", "bucket").orderBy("lot", *BALLOT_KEY)
    )
    sample_df = stage(
        ballots_df.join(stage(buckets_df), ["edition_year", "bucket"])
        .withColumn("turn", rank_in_bucket)
        .filter(F.col("turn") <= F.col("wanted"))
        .select(*_EDITION_BALLOT_KEY, "vote_rows", "edition_ballots")
    )
    Store(spark, store_dir).commit(
        Replace(AUDIT_VOTES, votes_df.join(sample_df, _EDITION_BALLOT_KEY, "left_semi"))
    )
    return sample_df
