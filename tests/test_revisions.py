"""Test that incremental updates to a stored warehouse match a full rebuild from the updated tables."""

import os
from decimal import Decimal
from inspect import signature
from pathlib import Path

from pyspark.sql import functions as F
from tallyhouse.functions.pricing import Rate
from tallyhouse.plans.warehouse.basis import (
    filter_changed_in_source,
    with_source_digest,
)
from tallyhouse.plans.warehouse.build import fact_votes_build, rebuild_warehouse
from tallyhouse.plans.warehouse.corrections import (
    fact_votes_reprice,
    warehouse_county_correction,
    warehouse_viewer_restatement,
)
from tallyhouse.schema.source import VIEWER_VERSIONS, VIEWERS
from tallyhouse.schema.warehouse import (
    COUNTED_KEYS,
    COUNTED_VIEWERS,
    FACT_VOTES,
    FACTS,
    VOTE_TALLIES,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import BUCKETS_SETTING, Replace, Store
from tests.support.samples import parse_ts, make_edge_case_contest, make_small_contest
from tests.support.tables import assert_rows_equal, settings
from tests.support.warehouses import (
    read_warehouse_contents,
    corrupt_parquet_files,
    restore_files,
)

SMALL_CONTEST = make_small_contest()
FEED_VOTE = (2, parse_ts("2023-05-27 22:00:00"), "Web", 4, 2023, "Bo")
TARIFF = [Rate(("Web",), Decimal("0.07"), first_year=2022)]


def test_correction_to_unknown_county_removes_all_home_votes(
    spark, make_source, store_dir, rebuilt
):
    source = make_source(
        **make_small_contest(participant_feed=[(1, FEED_VOTE[1], "Ann", 77)])
    )
    assert ("Ann", True, None, 5, 0, 0) in warehouse_county_correction(
        spark, source, store_dir
    ).collect()
    assert read_warehouse_contents(spark, store_dir) == rebuilt(
        make_small_contest(participants=[("Ann", 77), ("Bo", 2)])
    )


def test_repricing_matches_rebuild_without_reading_votes(
    spark, make_source, store_dir, rebuilt
):
    source = make_source(**make_edge_case_contest())
    rebuild_warehouse(Source(spark, source), store_dir)
    # Deliberately corrupt the votes file so that the job fails if it reads any votes.
    Path(source, "votes.parquet", "part-0.parquet").write_bytes(b"not Parquet")
    fact_votes_reprice(spark, source, store_dir, TARIFF)
    assert read_warehouse_contents(spark, store_dir) == rebuilt(
        make_edge_case_contest(), TARIFF
    )
    folders = Store(spark, store_dir).folders(FACT_VOTES)
    assert (
        fact_votes_reprice(spark, source, store_dir, TARIFF)
        .filter("income_change != 0")
        .isEmpty()
    )
    assert Store(spark, store_dir).folders(FACT_VOTES) == folders


def test_replaying_older_feed_does_not_overwrite_newer_feed(
    spark, make_source, store_dir, rebuilt
):
    def make_feed_source(feed_id, received_at, county):
        record = (feed_id, FEED_VOTE[1], 1, f'{{"age_group": 2, "county": {county}}}')
        correction = (-feed_id, received_at, "Ann", county)
        return make_source(
            **make_small_contest(participant_feed=[correction], viewer_feed=[record])
        )

    older_source = make_feed_source(1, parse_ts("2023-01-01"), 2)
    newer_source = make_feed_source(2, parse_ts("2023-01-02"), 3)
    for source in (older_source, newer_source, older_source):
        warehouse_county_correction(spark, source, store_dir)
        warehouse_viewer_restatement(spark, source, store_dir)
    expected_contest = make_small_contest(
        participants=[("Ann", 3), ("Bo", 2)],
        viewers=[(1, 2, 3, 1), *SMALL_CONTEST["viewers"][1:]],
    )
    assert read_warehouse_contents(spark, store_dir) == rebuilt(expected_contest)


def test_latest_version_wins_when_source_and_warehouse_differ(spark):
    # Each case is (viewer ID, current county in the source, last feed ID in the source, last feed ID in the warehouse).
    unchanged = (1, 1, None, 5)
    source_behind = (2, 2, 4, 5)
    same_version = (3, 1, 5, 5)
    changed = (4, 2, None, 5)
    source_ahead = (5, 2, 6, 5)
    reverted = (6, 1, 6, 5)
    new_viewer = (7, 2, 4, 5)
    rows = [
        unchanged,
        source_behind,
        same_version,
        changed,
        source_ahead,
        reverted,
        new_viewer,
    ]
    cases_df = spark.createDataFrame(
        rows, "viewerid long, county long, theirs long, ours long"
    )
    viewers_df = cases_df.withColumns(
        dict.fromkeys(["age_group", "category"], F.lit(1).cast("long"))
    )

    def replace_versions(column):
        return Replace(
            VIEWER_VERSIONS,
            cases_df.select("viewerid", F.col(column).alias("feed_id")).dropna(),
        )

    source, warehouse = Store(spark), Store(spark)
    source.commit(replace_versions("theirs"))
    snapshot_df = viewers_df.filter("viewerid < 7").withColumn(
        "county", F.lit(1).cast("long")
    )
    warehouse.commit(
        Replace(COUNTED_VIEWERS, with_source_digest(VIEWERS, snapshot_df)),
        replace_versions("ours"),
    )
    result_df = filter_changed_in_source(
        Source(spark, source.path), warehouse, VIEWERS, viewers_df
    )
    assert_rows_equal(
        result_df.select("viewerid", "county"),
        [row[:2] for row in (changed, source_ahead, reverted, new_viewer)],
    )


def test_restating_one_viewer_reads_and_rewrites_only_affected_buckets(
    spark, make_source, store_dir, rebuilt
):
    contest = make_small_contest(
        participants=[(f"act {n}", 1) for n in range(40)],
        viewers=[(n, 1, 1, 2) for n in range(40)],
        votes=[(n, FEED_VOTE[1], "Web", 1, 2023, f"act {n}") for n in range(40)],
        viewer_feed=[(1, FEED_VOTE[1], 7, '{"age_group": 2, "county": 1}')],
    )
    source = make_source(**contest)
    with settings(spark, {BUCKETS_SETTING: "5"}):
        warehouse = rebuild_warehouse(Source(spark, source), store_dir)
    affected_keys_df = spark.sql(
        "select 7L viewerid, 2023L editionyear, 'act 7' participantname"
    )
    unaffected_folders = warehouse.folders(COUNTED_KEYS)
    for table in (*FACTS, VOTE_TALLIES):
        (bucket_path,) = warehouse.cells_of(table, affected_keys_df)
        unaffected_folders += [
            folder
            for folder in warehouse.folders(table)
            if not folder.endswith(bucket_path)
        ]
    assert len(unaffected_folders) == 17

    backups = corrupt_parquet_files(*unaffected_folders)
    warehouse_viewer_restatement(spark, source, store_dir)
    restore_files(backups)
    contest["viewers"][7] = (7, 2, 1, 1)
    assert read_warehouse_contents(spark, store_dir) == rebuilt(contest)
