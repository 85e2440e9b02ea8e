"""Streaming sessionization of viewers' votes, with support for arbitrarily late data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.moments import interval_seconds, time_slot_index
from tallyhouse.operators.merges import find_existing_keys
from tallyhouse.schema.source import BALLOT_KEY, VOTES
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Append, Store
from tallyhouse.sources.times import TimeRanges
from tallyhouse.streaming.runner import CATCH_UP_TRIGGER, StreamTrigger, run_stream

# Partial sessions from each micro-batch. A viewer's overlapping or adjacent spans are merged on read.
SESSION_SPANS = Table(
    "session_stretches",
    (
        Field("viewerid", "bigint"),
        Field("first_vote", "timestamp_ntz"),
        Field("last_vote", "timestamp_ntz"),
        Field("vote_rows", "bigint"),
        Field("ballots", "bigint"),
    ),
)

# Ballots already counted, tracked because a ballot's rows can arrive in different micro-batches.
SEEN_BALLOTS = Table(
    "seen_ballots",
    tuple(map(VOTES.field, BALLOT_KEY)),
    key=BALLOT_KEY,
    dated_by="votedate",
)


def stream_viewer_sessions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    gap_seconds: int = 600,
) -> DataFrame:
    """Maintain and return each viewer's sessions, which end after more than `gap_seconds` of inactivity.

    Sessions are never final, since a late vote can extend one or merge two. Each micro-batch therefore only appends
    its own spans and rewrites nothing. Stored spans cannot be split, so `gap_seconds` can be increased for an
    existing store but not decreased.
    """
    store = Store(spark, store_dir)
    if gap_seconds < (stored_gap := store.notes.get("gap_seconds", gap_seconds)):
        raise ValueError(
            f"{store.path} holds sessions with pauses of up to {stored_gap} seconds; use a new store"
        )
    store.notes["gap_seconds"] = gap_seconds

    def write_batch(batch_df: DataFrame) -> None:
        seen_df = find_existing_keys(
            store.read_during(SEEN_BALLOTS, TimeRanges.of(batch_df, "votedate")),
            batch_df,
            BALLOT_KEY,
        )
        ballots_df = batch_df.join(
            stage(seen_df).withColumn("seen", F.lit(True)), list(BALLOT_KEY), "left"
        )
        spans_df = ballots_df.selectExpr(
            "viewerid",
            "votedate first_vote",
            "votedate last_vote",
            "count vote_rows",
            "bigint(seen is null) ballots",
        )
        store.write(
            Append(SEEN_BALLOTS, ballots_df.filter(F.col("seen").isNull())),
            Append(SESSION_SPANS, _merge_spans(spans_df, gap_seconds)),
        )

    votes_df = (
        Source(spark, source_dir).stream(VOTES, pace.batch_bytes).select(*BALLOT_KEY)
    )
    run_stream(
        SESSION_SPANS.name,
        votes_df,
        store,
        write_batch,
        pace,
        lambda batch_df: batch_df.groupBy(*BALLOT_KEY).count(),
    )
    return _merge_spans(store.read_or_empty(SESSION_SPANS), gap_seconds)


def _merge_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each viewer's spans that overlap or are within `gap_seconds` of each other.

    Spans starting in the same gap-sized time slot belong to one session, so they are pre-aggregated map-side. This
    limits skew: even a bot has at most one row per slot to sort, regardless of the number of micro-batches.
    """
    slot_spans_df = _aggregate_spans(
        spans_df, time_slot_index(F.col("first_vote"), gap_seconds)
    )
    viewer_window = Window.partitionBy("viewerid").orderBy("first_vote")
    previous_end = F.max("last_vote").over(
        viewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = slot_spans_df.withColumn(
        "after_pause",
        F.col("first_vote") - previous_end > interval_seconds(gap_seconds),
    )
    return _aggregate_spans(flagged_df, F.count_if("after_pause").over(viewer_window))


def _aggregate_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate spans into one row per viewer and `group_key`."""
    return (
        spans_df.withColumn("group", group_key)
        .groupBy("viewerid", "group")
        .agg(
            F.min("first_vote").alias("first_vote"),
            F.max("last_vote").alias("last_vote"),
            F.sum("vote_rows").alias("vote_rows"),
            F.sum("ballots").alias("ballots"),
        )
        .drop("group")
    )
