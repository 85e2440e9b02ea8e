"""Test that table changes cost in proportion to their size and do not depend on arrival order."""

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.jobs import JOBS
from tallyhouse.operators.merges import classify_inserts
from tallyhouse.operators.relational import filter_by_values
from tallyhouse.operators.table_changes import (
    RowsByKey,
    filter_mismatched_hours,
    filter_new_rows,
    filter_latest_versions,
    plan_upsert,
)
from tallyhouse.plans.warehouse.facts import build_tallies
from tallyhouse.schema.serving import WIDE_ROWS
from tallyhouse.schema.source import (
    PARTICIPANT_FEED,
    PARTICIPANT_VERSIONS,
    PARTICIPANTS,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.warehouse import COUNTED_KEYS, VOTE_TALLIES
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import BUCKETS_SETTING, Replace, Store
from tallyhouse.sources.times import TimeRanges
from tallyhouse.streaming.totals import STANDINGS
from tests.support.samples import parse_ts, make_small_contest
from tests.support.tables import (
    add_file,
    assert_rows_equal,
    count_scanned_rows,
    settings,
    count_shuffled_rows,
)
from tests.support.warehouses import corrupt_parquet_files, restore_files

SHOW_TIME = parse_ts("2023-12-02 20:00:00")


def make_votedates_df(spark, *timestamps):
    timestamp_array = F.lit([str(ts) for ts in timestamps]).cast("array<timestamp_ntz>")
    return spark.range(1).select(F.explode_outer(timestamp_array).alias("votedate"))


@pytest.fixture(scope="module")
def busy_month(spark):
    """Return a store of unsorted votes from three four-hour shows, at five votes per second."""
    offset_seconds = F.col("id") % 14_400 + F.floor(F.col("id") / 72_000) * 7 * 86_400
    votes_df = spark.range(216_000).select(
        F.col("id").alias("viewerid"),
        (
            F.lit(str(SHOW_TIME)).cast("timestamp_ntz")
            + offset_seconds.cast("interval second")
        ).alias("votedate"),
        F.expr(
            "inline(array(('Web' as votemode, 1 as vote, 2023 as edition_year, false as merged)))"
        ),
        F.concat(F.lit("act "), F.col("id") % 997).alias("partname"),
    )
    store = Store(spark)
    store.commit(
        *(Replace(table, votes_df.repartition(4)) for table in (VOTES, COUNTED_KEYS))
    )
    return store


@pytest.mark.parametrize(
    "table, share", [(VOTES, 0.16), (COUNTED_KEYS, 0.08)], ids=["votes", "keys"]
)
def test_one_minute_batch_with_late_vote_scans_small_fraction_of_month(
    spark, busy_month, table, share
):
    batch_df = make_votedates_df(
        spark, SHOW_TIME + timedelta(days=14, hours=2), SHOW_TIME + timedelta(hours=1)
    )
    result_df = busy_month.read_during(table, TimeRanges.of(batch_df, "votedate"))
    assert result_df.count() == 600
    assert count_scanned_rows(result_df) < share * 216_000


@pytest.mark.parametrize("count", [0, 2, 100])
def test_filtering_tallies_by_few_participants_avoids_full_scan(
    spark, busy_month, count
):
    store = Store(spark)
    store.write(
        Replace(
            VOTE_TALLIES,
            build_tallies(busy_month.read(VOTES).withColumn("merged", F.lit(False))),
        )
    )
    names_df = spark.range(count).selectExpr("concat('act ', id) partname")
    matched_df = filter_by_values(store.read(VOTE_TALLIES), "partname", names_df)
    assert matched_df.count() == 217 * count
    assert count != 2 or count_scanned_rows(matched_df) < 0.1 * 216_000


def test_data_skipping_does_not_miss_existing_keys(busy_month):
    existing_df = busy_month.read(VOTES).filter("viewerid % 211 = 0")
    new_df = existing_df.withColumn(
        "votedate", F.expr("votedate + interval '0.000001' second")
    )
    assert_rows_equal(
        filter_new_rows(busy_month, VOTES, stage(existing_df.union(new_df))),
        new_df.collect(),
    )


def test_only_mismatched_hours_are_selected_for_key_comparison(busy_month):
    modified_df = busy_month.read(VOTES).withColumn(
        "viewerid", F.expr("if(viewerid = 5, -5, viewerid)")
    )
    mismatched_df = filter_mismatched_hours(busy_month, COUNTED_KEYS, modified_df)
    assert_rows_equal(
        mismatched_df.agg(F.count("*"), F.min("viewerid")), [(18_000, -5)]
    )


@examples(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(-(10**7), 10**7), max_size=80), st.sampled_from([0, 61]))
def test_time_ranges_cover_all_timestamps_and_margins_with_bounded_span_count(
    spark, seconds, margin
):
    epoch = parse_ts("1970-01-01")
    time_ranges = TimeRanges.of(
        make_votedates_df(spark, *(epoch + timedelta(0, second) for second in seconds)),
        "votedate",
        margin,
    )
    assert len(time_ranges.spans) <= 24
    for second in (
        second + offset for second in seconds for offset in (-margin, 0, margin)
    ):
        assert any(start <= second // 60 <= end for start, end in time_ranges.spans)
        assert int(f"{epoch + timedelta(0, second):%Y%m}") in time_ranges.months


def make_wide_rows(spark, num_rows, total):
    return (
        spark.range(num_rows)
        .selectExpr("2023L", "string(id)", f"map('Web', {total}L)")
        .toDF(*WIDE_ROWS.columns)
    )


def test_upsert_and_delete_by_key_do_not_read_or_rewrite_other_buckets(
    spark, store_dir
):
    store = Store(spark, store_dir)
    with settings(spark, {BUCKETS_SETTING: "16"}):
        store.commit(plan_upsert(store, WIDE_ROWS, make_wide_rows(spark, 500, 1)))
    store, single_row_df = Store(spark, store_dir), make_wide_rows(spark, 1, 7)
    (target_partition,) = store.cells_of(WIDE_ROWS, single_row_df)
    other_folders = {
        folder
        for folder in store.folders(WIDE_ROWS)
        if not folder.endswith(target_partition)
    }

    backups = corrupt_parquet_files(*other_folders)
    store.commit(plan_upsert(store, WIDE_ROWS, single_row_df))
    store.commit(RowsByKey(store, WIDE_ROWS, single_row_df, WIDE_ROWS.key).deleted())
    restore_files(backups)
    assert len(other_folders) == 15 and other_folders < set(store.folders(WIDE_ROWS))
    for version, expected in ((2, (500, 506)), (3, (499, 499))):
        snapshot_df = Store(spark, store_dir, version=version).read(WIDE_ROWS)
        assert_rows_equal(snapshot_df.agg(F.count("*"), F.sum("votes.Web")), [expected])


@pytest.mark.parametrize(
    "name, table",
    [("stream_wide_row_totals", WIDE_ROWS), ("stream_leaderboard", STANDINGS)],
)
def test_single_vote_micro_batch_replaces_one_bucket(
    spark, make_source, store_dir, name, table
):
    participant_names = [f"act {i}" for i in range(40)]
    votes = [(1, SHOW_TIME, "Web", 1, 2023, partname) for partname in participant_names]
    source = make_source(
        **make_small_contest(
            participants=[(partname, 1) for partname in participant_names], votes=votes
        )
    )
    JOBS[name](spark, source, store_dir)
    folders_before = set(Store(spark, store_dir).folders(table))
    add_file(source, "votes", [(2, SHOW_TIME, "Web", 1, 2023, "act 7")])
    JOBS[name](spark, source, store_dir)
    assert (
        len(folders_before & set(Store(spark, store_dir).folders(table)))
        == len(folders_before) - 1
        == 3
    )


def test_upserting_one_viewer_replaces_one_bucket(spark, make_source, store_dir):
    source = make_source(
        viewers=[(viewer_id, 1, 1, 1) for viewer_id in range(40)],
        viewer_feed=[(1, SHOW_TIME, 7, "{}")],
    )
    assert JOBS["viewers_upsert"](spark, source, store_dir).count() == 40
    assert len(Store(spark, store_dir).folders(VIEWERS)) == 4
    assert (
        len(
            [
                folder
                for folder in Store(spark, store_dir).unused_folders()
                if "/viewers/" in folder
            ]
        )
        == 1
    )


def test_small_batch_is_classified_without_shuffling_existing_keys(spark):
    existing_df, batch_df = (
        stage(spark.range(num_rows).selectExpr("md5(hex(id)) name", "id"))
        for num_rows in (100_000, 3)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            count_shuffled_rows(
                classify_inserts(existing_df, batch_df, ["name"], ["id"])
            )
            < 100
        )


def test_filter_latest_versions_drops_superseded_records(spark, store_dir):
    def process_batch(*records):
        store = Store(spark, store_dir)
        feed_df = spark.createDataFrame(list(records), PARTICIPANT_FEED.ddl)
        latest_df, versions_change = filter_latest_versions(
            store, PARTICIPANT_VERSIONS, feed_df
        )
        store.commit(versions_change)
        return latest_df.select("feed_id")

    next_day = SHOW_TIME + timedelta(1)
    assert_rows_equal(
        process_batch(
            (5, SHOW_TIME, "a", 1),
            (1, next_day, "a", 2),
            (6, SHOW_TIME, "b", 1),
            (7, SHOW_TIME, None, 1),
        ),
        [(1,), (6,)],
    )
    assert_rows_equal(
        process_batch(
            (9, SHOW_TIME, "a", 3), (8, SHOW_TIME, "b", None), (2, SHOW_TIME, "c", 1)
        ),
        [(8,), (2,)],
    )
    assert_rows_equal(
        process_batch((1, next_day, "a", 2), (6, SHOW_TIME, "b", 1)), [(1,)]
    )


@pytest.mark.parametrize(
    "name, table, row",
    [
        ("participant_county_backfill", PARTICIPANTS, ("Ann", 20)),
        ("participant_county_reconcile", PARTICIPANTS, ("Ann", 20)),
        ("viewers_upsert", VIEWERS, (1, None, 20, 1)),
    ],
)
def test_stale_feed_does_not_overwrite_newer_data(
    spark, make_source, store_dir, name, table, row
):
    def make_feed_source(feed_id, county):
        participant_records = [(feed_id, SHOW_TIME, "Ann", county)]
        viewer_records = [(feed_id, SHOW_TIME, 1, f'{{"county": {county}}}')]
        return make_source(
            **make_small_contest(
                participant_feed=participant_records, viewer_feed=viewer_records
            )
        )

    older_source = make_feed_source(1, 10)
    newer_source = make_feed_source(2, 20)
    for source in (older_source, newer_source, older_source):
        JOBS[name](spark, source, store_dir)
    assert_rows_equal(
        Store(spark, store_dir).read(table),
        [row, *make_small_contest()[table.name][1:]],
    )


def test_stale_upsert_does_not_overwrite_inserted_viewer(spark, make_source, store_dir):
    for job_name, feed_id in (("viewers_insert", 2), ("viewers_upsert", 1)):
        record = (feed_id, SHOW_TIME, 9, f'{{"county": {feed_id}}}')
        JOBS[job_name](
            spark, make_source(**make_small_contest(viewer_feed=[record])), store_dir
        )
    assert_rows_equal(
        Store(spark, store_dir).read(VIEWERS),
        [*make_small_contest()["viewers"], (9, None, 2, 1)],
    )
