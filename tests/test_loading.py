"""Tests for the tables written by the load jobs, including their contents after a rerun."""

from dataclasses import replace

import pytest
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.loading.bulk import (
    insert_select,
    insert_values,
    placeholder_parents,
    source_load,
)
from tallyhouse.plans.loading.layout import (
    BALLOTS,
    EDITION_TOTALS,
    ballot_surrogate_keys,
    edition_totals,
    votes_schema_change,
)
from tallyhouse.plans.loading.participants import (
    participant_county_backfill,
    participant_county_reconcile,
)
from tallyhouse.plans.loading.viewers import viewers_insert, viewers_upsert
from tallyhouse.plans.quality.checks import check_foreign_keys
from tallyhouse.schema.source import (
    PARTICIPANTS,
    VIEWER_FEED,
    VIEWERCATEGORY,
    VIEWERS,
    VOTES,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store
from tests.support.samples import parse_ts, make_small_contest
from tests.support.tables import assert_rows_equal, collect_rows

NOON = parse_ts("2023-05-27 12:00:00")
FEED_TIME = parse_ts("2023-05-27 22:00:00")
SMALL_CONTEST = make_small_contest()


@pytest.fixture
def stored(spark, store_dir):
    return lambda table: Store(spark, store_dir).read(table)


def test_rejected_parent_rows_cascade_to_child_quarantine_tables(
    spark, make_source, store_dir, stored
):
    source = make_source(
        **make_small_contest(viewercategory=[(1, "Guest"), (2, "Audience")])
    )
    for _ in range(2):
        source_load(spark, source, store_dir)
    assert_rows_equal(stored(VIEWERCATEGORY.quarantine), [(1, "Guest", "bad_category")])
    assert_rows_equal(stored(VIEWERS.quarantine), [(3, 1, 1, 1, "unknown_reference")])
    assert_rows_equal(
        stored(VOTES.quarantine),
        [(*vote, "unknown_viewer") for vote in SMALL_CONTEST["votes"] if vote[0] == 3],
    )
    assert_rows_equal(
        stored(VOTES), [vote for vote in SMALL_CONTEST["votes"] if vote[0] != 3]
    )
    assert_rows_equal(check_foreign_keys(spark, store_dir), [])


def test_placeholder_rows_contain_only_key_and_are_inserted_once(
    spark, make_source, store_dir, stored
):
    votes = [*SMALL_CONTEST["votes"], (2, NOON, None, None, None, "n" * 256)]
    source = make_source(
        **make_small_contest(
            votes=votes, viewers=SMALL_CONTEST["viewers"][1:], participants=[("Ann", 1)]
        )
    )
    assert_rows_equal(
        placeholder_parents(spark, source, store_dir),
        [("viewerid", "1", 3), ("partname", "Bo", 3)],
    )
    assert_rows_equal(placeholder_parents(spark, source, store_dir), [])
    assert_rows_equal(
        stored(VIEWERS), [(1, None, None, None), *SMALL_CONTEST["viewers"][1:]]
    )
    assert_rows_equal(stored(PARTICIPANTS), [("Ann", 1), ("Bo", None)])


def test_viewers_upsert_is_idempotent(spark, make_source, store_dir, stored):
    records = [
        (2, NOON, 1, '{"category": null}'),
        (1, NOON, 1, '{"county": 3}'),
        (3, NOON, 1, None),
        (4, NOON, 9, "{}"),
    ]
    source = make_source(**make_small_contest(viewer_feed=records))
    viewers_upsert(spark, source, store_dir)
    assert_rows_equal(
        viewers_upsert(spark, source, store_dir).select("outcome"), [("unchanged",)] * 6
    )
    assert_rows_equal(
        stored(VIEWERS),
        [(1, None, None, None), *SMALL_CONTEST["viewers"][1:], (9, None, None, 1)],
    )
    assert_rows_equal(stored(VIEWER_FEED.quarantine), [(*records[2], "malformed")])


@pytest.mark.parametrize(
    "job, ann", [(participant_county_backfill, None), (participant_county_reconcile, 1)]
)
def test_county_corrections_are_idempotent(
    spark, make_source, store_dir, stored, job, ann
):
    corrections = [
        (1, NOON, "Ann", 3),
        (2, NOON, "Ann", None),
        (3, NOON, "Bo", 7),
        (4, NOON, "Cy", 1),
    ]
    source = make_source(**make_small_contest(participant_feed=corrections))
    for _ in range(2):
        job(spark, source, store_dir)
        assert_rows_equal(stored(PARTICIPANTS), [("Ann", ann), ("Bo", 7)])


def test_dropped_column_is_removed_from_parquet_files(spark, small_source, store_dir):
    first_run_rows = collect_rows(votes_schema_change(spark, small_source, store_dir))
    assert spark.read.parquet(f"{store_dir}/votes").count() == len(
        SMALL_CONTEST["votes"]
    )
    rerun_df = votes_schema_change(spark, small_source, store_dir)
    assert_rows_equal(rerun_df, first_run_rows)
    assert (
        "viewerid"
        not in spark.read.option("mergeSchema", True)
        .parquet(f"{store_dir}/votes")
        .columns
    )


def test_dropping_viewerid_retains_earlier_versions_and_logs_warning(
    spark, small_source, store_dir, caplog
):
    source_load(spark, small_source, store_dir)
    votes_schema_change(spark, small_source, store_dir)
    assert_rows_equal(
        Store(spark, store_dir, version=1).read(VOTES), SMALL_CONTEST["votes"]
    )
    assert "may name viewers" in caplog.text


def test_ballots_are_stored_with_their_scores(spark, small_source, store_dir, stored):
    ballot_surrogate_keys(spark, small_source, store_dir)
    scores = dict(collect_rows(stored(BALLOTS).select("ballot_no", "scores")))
    assert (len(scores), scores[1], scores[3]) == (7, {"Ann": 5, "Bo": 2}, {"Bo": None})


def test_large_ballot_is_stored_as_single_map(spark, make_source, store_dir, stored):
    scores = {f"act {i}": i % 5 + 1 for i in range(10_001)}
    votes = [(1, NOON, "Web", score, 2023, name) for name, score in scores.items()]
    ballot_surrogate_keys(spark, make_source(votes=votes), store_dir)
    assert collect_rows(stored(BALLOTS)) == [(1, 1, NOON, scores)]


def test_reload_overwrites_only_selected_edition_partitions(
    spark, small_source, make_source, store_dir
):
    edition_totals(spark, small_source, store_dir)
    (unchanged_partition,) = [
        path
        for path in Store(spark, store_dir).folders(EDITION_TOTALS)
        if path.endswith("2022")
    ]
    updated_source = make_source(
        votes=[(1, NOON, "Web", 1, 2021, "Cy"), (2, NOON, "Web", 1, 2022, "Cy")]
    )
    assert_rows_equal(
        edition_totals(spark, updated_source, store_dir),
        [(2021, "Cy", "Web", 1), (2022, "Ann", "Web", 1)],
    )
    assert unchanged_partition in Store(spark, store_dir).folders(EDITION_TOTALS)


@pytest.fixture
def store(spark, small_source, store_dir):
    return Store(spark, store_dir, base=Source(spark, small_source))


def test_insert_values_casts_types_and_applies_defaults(store, stored):
    insert_values(store, VIEWERS, ["viewerid"], [(9,)])
    insert_values(
        store,
        VOTES,
        ["partname", "viewerid", "votedate", "vote"],
        [("Bo", 9, "2023-05-27 12:00:00", 3)],
    )
    assert_rows_equal(stored(VIEWERS), [*SMALL_CONTEST["viewers"], (9, None, None, 1)])
    assert_rows_equal(
        stored(VOTES), [*SMALL_CONTEST["votes"], (9, NOON, None, 3, None, "Bo")]
    )


def test_insert_select_matches_columns_by_position(
    spark, small_source, store_dir, stored
):
    table = replace(PARTICIPANTS.trusting("countyid"), name="finalists")
    vote_counts_df = (
        Source(spark, small_source)
        .read(VOTES)
        .groupBy("partname")
        .count()
        .select("count", "partname")
    )
    insert_select(
        Store(spark, store_dir), table, ["countyid", "partname"], vote_counts_df
    )
    assert_rows_equal(stored(table), [("Ann", 5), ("Bo", 3)])


@pytest.mark.parametrize(
    "bad_row", [(9, 1), (1, 1), (10, 99), (None, 1), ("ten", 1), (10, "one")]
)
def test_single_invalid_row_aborts_entire_insert(spark, store, bad_row):
    with pytest.raises(ConstraintViolation):
        insert_values(store, VIEWERS, ["viewerid", "county"], [(9, 1), bad_row])
    assert Store(spark, store.path).version == 0
