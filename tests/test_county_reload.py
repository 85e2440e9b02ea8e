"""Tests that reloading the county and participant dimensions re-keys the stored facts without losing merged data."""

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.warehouse.build import rebuild_warehouse
from tallyhouse.plans.warehouse.county_reload import (
    dim_county,
    dim_participant_build,
    warehouse_county_rekey,
)
from tallyhouse.schema.warehouse import (
    COUNTED_KEYS,
    COUNTED_PARTICIPANTS,
    COUNTY_KEY_MAP,
    DIM_COUNTY,
    DIM_PARTICIPANT,
    FACT_VOTES,
    FACTS,
    LONG_NAMES,
    VOTE_TALLIES,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import BUCKETS_SETTING, Store
from tests.support.samples import parse_ts, make_edge_case_contest, make_small_contest
from tests.support.tables import add_file, assert_rows_equal, settings
from tests.support.warehouses import (
    read_warehouse_contents,
    corrupt_parquet_files,
    run_until_publish,
)

SMALL_CONTEST = make_small_contest()
NOON = parse_ts("2023-05-27 12:00:00")


def test_initial_dimension_load_needs_only_county_and_participant_tables(
    spark, tmp_path, small_source, store_dir
):
    add_file(tmp_path, "county", SMALL_CONTEST["county"])
    add_file(tmp_path, "participants", [("Ann", 1), ("n" * 101, None)])
    assert_rows_equal(
        dim_participant_build(spark, str(tmp_path), store_dir),
        [("Ann", 1, "Dublin"), ("n" * 101, None, None)],
    )
    assert_rows_equal(
        Store(spark, store_dir).read(LONG_NAMES),
        [("dim_participant", "participantname", "n" * 101)],
    )
    assert JOBS["fact_listing"](spark, small_source, store_dir).count() == 7


def test_facts_reflect_participant_inserts_updates_and_deletes(
    spark, make_source, store_dir, rebuilt
):
    votes = [
        *SMALL_CONTEST["votes"],
        (4, NOON, "Web", 1, 2023, "Cy"),
        (4, NOON, None, 1, 2023, "Bo"),
    ]
    original_source = make_source(**make_small_contest(votes=votes))
    original_contents = read_warehouse_contents(
        spark, rebuild_warehouse(Source(spark, original_source), store_dir).path
    )
    updated_contest = make_small_contest(
        votes=votes, participants=[("Ann", 3), ("Cy", 3)], county=[(3, "Antrim")]
    )
    assert_rows_equal(
        dim_county(spark, make_source(**updated_contest), store_dir), [(1, "Antrim", 2)]
    )
    assert read_warehouse_contents(spark, store_dir) == rebuilt(updated_contest)
    dim_county(spark, original_source, store_dir)
    assert read_warehouse_contents(spark, store_dir) == original_contents


def test_single_county_correction_rewrites_one_bucket_per_table(
    spark, make_source, store_dir
):
    names = [f"act {i}" for i in range(40)]
    overrides = {
        "participants": [(name, 1) for name in names],
        "votes": [(1, NOON, "Web", 1, 2023, name) for name in names],
        "participant_feed": [(1, NOON, "act 7", 2)],
    }
    source = make_source(**make_small_contest(**overrides))
    with settings(spark, {BUCKETS_SETTING: "5"}):
        before = rebuild_warehouse(Source(spark, source), store_dir)
    JOBS["warehouse_county_correction"](spark, source, store_dir)
    after = Store(spark, store_dir)
    for table in (COUNTED_PARTICIPANTS, DIM_PARTICIPANT, *FACTS):
        assert len(set(before.folders(table)) & set(after.folders(table))) == 4
    assert_rows_equal(after.read(DIM_COUNTY), [(1, "Dublin"), (2, "Cork")])
    assert_rows_equal(
        after.read(DIM_PARTICIPANT),
        [(name, 2 if name == "act 7" else 1) for name in names],
    )


def test_merged_counties_share_surrogate_key_and_key_map_is_retained(
    spark, make_source, tmp_path, store_dir, monkeypatch
):
    warehouse = rebuild_warehouse(
        Source(spark, make_source(**SMALL_CONTEST)), store_dir
    )
    original_contents = read_warehouse_contents(spark, store_dir)
    corrupt_parquet_files(
        *warehouse.folders(VOTE_TALLIES), *warehouse.folders(COUNTED_KEYS)
    )
    add_file(tmp_path, "county", [(1, "South"), (2, "South")])

    def run_rekey():
        return warehouse_county_rekey(spark, str(tmp_path), store_dir)

    run_until_publish(monkeypatch, run_rekey)
    assert read_warehouse_contents(spark, store_dir) == original_contents
    assert_rows_equal(
        run_rekey(),
        [("Cork", 1, "South", 1, 1, 2, 2, 0), ("Dublin", 2, "South", 1, 1, 5, 5, 3)],
    )

    rekeyed_store = Store(spark, store_dir)
    assert_rows_equal(run_rekey(), [("South", 1, "South", 1, 2, 7, 7, 3)])
    rerun_store = Store(spark, store_dir)
    assert [rerun_store.folders(fact) for fact in FACTS] == [
        rekeyed_store.folders(fact) for fact in FACTS
    ]
    assert_rows_equal(
        rerun_store.read(COUNTY_KEY_MAP),
        [(2, 1, "Cork", 1, "South"), (2, 2, "Dublin", 1, "South")],
    )


def test_county_rename_with_unchanged_key_does_not_rewrite_fact_votes(
    spark, make_source, store_dir, rebuilt
):
    original_dirs = rebuild_warehouse(
        Source(spark, make_source(**SMALL_CONTEST)), store_dir
    ).folders(FACT_VOTES)
    updated_contest = make_small_contest(county=[(1, "Dublin"), (2, "Corcaigh")])
    warehouse_county_rekey(spark, make_source(**updated_contest), store_dir)
    assert Store(spark, store_dir).folders(FACT_VOTES) == original_dirs
    assert read_warehouse_contents(spark, store_dir) == rebuilt(updated_contest)


@pytest.mark.parametrize(
    "names",
    [
        pytest.param(["Árd", "Árd", "c" * 51, None, "Vale", "VALE"], id="swapped"),
        pytest.param(
            ["North", "South", None, "Found", "South", None, None, None, "Ninth"],
            id="split, named, unnamed",
        ),
    ],
)
def test_rekey_after_county_renames_matches_full_rebuild(
    spark, odd_source, make_source, store_dir, rebuilt, names
):
    updated_contest = make_edge_case_contest() | {"county": list(enumerate(names, 1))}
    rebuild_warehouse(Source(spark, odd_source), store_dir)
    warehouse_county_rekey(
        spark, make_source(county=updated_contest["county"]), store_dir
    )
    assert read_warehouse_contents(spark, store_dir) == rebuilt(updated_contest)
