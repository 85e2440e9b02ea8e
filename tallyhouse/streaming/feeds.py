"""Streaming jobs over the raw feeds: ingest votes, classify them by arrival delay and join them to sign-ups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.moments import (
    parse_timestamp,
    interval_seconds,
    seconds_between,
    time_slot_index,
    time_slot_start,
)
from tallyhouse.operators.constraints import FAULT_COLUMN, split_by_fault
from tallyhouse.operators.merges import sum_by_key, find_existing_keys
from tallyhouse.operators.relational import all_not_null, union_all
from tallyhouse.operators.table_changes import filter_new_rows, plan_copy_from_base
from tallyhouse.plans.loading.feeds import quarantine_feed_rows
from tallyhouse.plans.loading.votes import judge_vote_feed, new_votes
from tallyhouse.schema.source import INGESTED_VOTES, VIEWER_FEED, VOTE_FEED, VOTES
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Append, Store, TableReader
from tallyhouse.sources.times import TimeRanges
from tallyhouse.streaming.runner import CATCH_UP_TRIGGER, StreamTrigger, run_stream

_SECONDS_PER_HOUR = 3600
_DELAY_COUNT_COLUMNS = ("early_rows", "on_time_rows", "late_rows", "undated_rows")

LATE_VOTES = Table("late_votes", VOTE_FEED.fields, key=VOTE_FEED.key)

# Each micro-batch appends partial counts, so readers must sum the rows for each hour.
ARRIVALS_BY_HOUR = Table(
    "arrivals_by_hour",
    (
        Field("received_hour", "timestamp_ntz"),
        *(Field(name, "bigint") for name in _DELAY_COUNT_COLUMNS),
    ),
)

VOTES_AFTER_SIGNUP = Table(
    "votes_after_signup",
    (
        Field("record_id", "bigint"),
        Field("vote_id", "bigint"),
        Field("viewerid", "bigint"),
        Field("delay_seconds", "bigint"),
    ),
    key=("record_id", "vote_id"),
)

# Messages that a stream has already processed, used for deduplication across micro-batches.
SEEN_ARRIVALS = Table(
    "seen_arrivals",
    (VOTE_FEED.field("feed_id"), VOTE_FEED.field("received_at")),
    key=("feed_id",),
    dated_by="received_at",
)
SEEN_MESSAGES = Table(
    "seen_messages",
    (Field("feed", "string"), *SEEN_ARRIVALS.fields, Field("viewerid", "bigint")),
    key=("feed", "feed_id"),
    dated_by="received_at",
)


class _BatchParentKeys:
    """A table reader that returns only the parent table keys referenced by one micro-batch of votes.

    Validating a small batch against these keys only scans the viewers table, whereas a full join would shuffle it.
    """

    def __init__(self, parents: TableReader, feed_df: DataFrame):
        self.spark = parents.spark
        self._parents = parents
        self._named = {
            fk.parent: feed_df.select(fk.column).toDF(*fk.parent.key)
            for fk in VOTES.foreign_keys
        }

    def read(self, table: Table) -> DataFrame:
        return find_existing_keys(
            self._parents.read(table), self._named[table], table.key
        )


def stream_vote_ingest(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append valid votes with new keys to the votes table as they arrive, and return all ingested votes.

    Existing votes are never overwritten. Invalid rows are quarantined along with the rule they violate. If the
    store has no votes table, it is initialized from the source.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir, base=source)

    def write_batch(batch_df: DataFrame) -> None:
        validated_df = judge_vote_feed(batch_df, _BatchParentKeys(store, batch_df))
        _, invalid_df = split_by_fault(validated_df)
        accepted_df = new_votes(validated_df, store)
        store.write(
            *plan_copy_from_base(store, VOTES),
            Append(VOTES, accepted_df),
            Append(INGESTED_VOTES, accepted_df),
            quarantine_feed_rows(
                store, VOTE_FEED, invalid_df.withColumnRenamed(FAULT_COLUMN, "outcome")
            ),
        )

    run_stream(
        INGESTED_VOTES.name,
        source.stream(VOTE_FEED, pace.batch_bytes),
        store,
        write_batch,
        pace,
    )
    return store.read_or_empty(INGESTED_VOTES).select(
        *VOTES.key, "feed_id", "votemode", "vote", "edition_year"
    )


def stream_late_votes(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    grace_seconds: int = 600,
) -> DataFrame:
    """Record votes that arrive more than `grace_seconds` late, and count all arrivals by hour and delay category.

    A vote is early if its arrival time precedes its vote time, and undated if its date cannot be parsed.
    """
    store = Store(spark, store_dir)
    delay = F.col("received_at") - parse_timestamp(F.col("votedate"))
    delay_category = (
        F.when(delay > interval_seconds(grace_seconds), "late_rows")
        .when(delay >= interval_seconds(0), "on_time_rows")
        .when(delay.isNotNull(), "early_rows")
        .otherwise("undated_rows")
    )

    def write_batch(batch_df: DataFrame) -> None:
        new_df = _deduplicate_messages(batch_df, store, SEEN_ARRIVALS)
        hour = time_slot_start(
            time_slot_index(F.col("received_at"), _SECONDS_PER_HOUR), _SECONDS_PER_HOUR
        ).alias("received_hour")
        counts_df = new_df.select(
            hour,
            *(
                (F.col("counted_as") == name).cast("int").alias(name)
                for name in _DELAY_COUNT_COLUMNS
            ),
        )
        store.write(
            Append(SEEN_ARRIVALS, new_df),
            Append(LATE_VOTES, new_df.filter(F.col("counted_as") == "late_rows")),
            Append(ARRIVALS_BY_HOUR, sum_by_key([counts_df], ["received_hour"])),
        )

    feed_df = (
        Source(spark, source_dir)
        .stream(VOTE_FEED, pace.batch_bytes)
        .withColumn("counted_as", delay_category)
    )
    run_stream(LATE_VOTES.name, feed_df, store, write_batch, pace)
    return sum_by_key([store.read_or_empty(ARRIVALS_BY_HOUR)], ["received_hour"])


def stream_votes_after_signup(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    within_seconds: int = _SECONDS_PER_HOUR,
) -> DataFrame:
    """Join viewer records to that viewer's votes received up to `within_seconds` later, and return all matches.

    A match is written once both of its messages have been read, regardless of which feed is ahead.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir)
    messages_df = union_all(
        source.stream(feed, pace.batch_bytes)
        .withColumn("feed", F.lit(feed.name))
        .select(SEEN_MESSAGES.columns)
        for feed in (VIEWER_FEED, VOTE_FEED)
    )

    def write_batch(batch_df: DataFrame) -> None:
        new_df = _deduplicate_messages(batch_df, store, SEEN_MESSAGES)
        seen_df = store.read_during(
            SEEN_MESSAGES, TimeRanges.of(new_df, "received_at", within_seconds)
        )
        new_signup_matches_df = _join_within_window(
            new_df, new_df.unionByName(seen_df), within_seconds
        )
        seen_signup_matches_df = _join_within_window(seen_df, new_df, within_seconds)
        store.write(
            Append(SEEN_MESSAGES, new_df),
            Append(
                VOTES_AFTER_SIGNUP, new_signup_matches_df.union(seen_signup_matches_df)
            ),
        )

    run_stream(
        VOTES_AFTER_SIGNUP.name,
        messages_df.filter(all_not_null("viewerid")),
        store,
        write_batch,
        pace,
    )
    return store.read_or_empty(VOTES_AFTER_SIGNUP)


def _deduplicate_messages(
    messages_df: DataFrame, store: Store, seen_table: Table
) -> DataFrame:
    """Return the distinct messages that are not already in `seen_table`."""
    return stage(filter_new_rows(store, seen_table, messages_df.distinct()))


def _join_within_window(
    left_df: DataFrame, right_df: DataFrame, within_seconds: int
) -> DataFrame:
    """Range join the sign-ups in `left_df` to the votes in `right_df`.

    The join key is the viewer and a time slot, so a sign-up is only compared with votes in its own slot and the next.
    """
    slot = time_slot_index(F.col("received_at"), within_seconds)
    signups_df = left_df.filter(F.col("feed") == VIEWER_FEED.name).select(
        "viewerid",
        F.col("feed_id").alias("record_id"),
        F.col("received_at").alias("signed_up"),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
    )
    votes_df = right_df.filter(F.col("feed") == VOTE_FEED.name).withColumn("slot", slot)
    signup_time = F.col("signed_up")
    vote_time = F.col("received_at")
    return (
        signups_df.join(votes_df, ["viewerid", "slot"])
        .filter(
            vote_time.between(
                signup_time, signup_time + interval_seconds(within_seconds)
            )
        )
        .select(
            "record_id",
            F.col("feed_id").alias("vote_id"),
            "viewerid",
            seconds_between(signup_time, vote_time).alias("delay_seconds"),
        )
    )
