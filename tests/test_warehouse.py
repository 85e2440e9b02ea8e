from decimal import Decimal
from pathlib import Path

import pytest
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.loading.bulk import source_load
from tallyhouse.plans.loading.viewers import viewers_insert
from tallyhouse.plans.quality.overview import constraint_report
from tallyhouse.plans.warehouse import facts
from tallyhouse.plans.warehouse.build import fact_votes_build, warehouse_build
from tallyhouse.schema.warehouse import (
    DIM_COUNTY,
    DIM_EDITION,
    DIM_PARTICIPANT,
    DIMENSIONS,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    FACTS,
    LONG_NAMES,
)
from tallyhouse.sources.store import Store
from tests.support.samples import parse_ts, make_small_contest
from tests.support.tables import assert_rows_equal, collect_multiset, collect_rows

SMALL_CONTEST = make_small_contest()


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def read_table_contents(spark, path, tables=DIMENSIONS + FACTS):
    warehouse = Store(spark, path)
    return {table.name: collect_multiset(warehouse.read(table)) for table in tables}


def test_all_tables_use_county_surrogate_key(spark, small_warehouse):
    read_table = Store(spark, small_warehouse).read
    assert_rows_equal(read_table(DIM_EDITION), SMALL_CONTEST["edition"])
    assert_rows_equal(read_table(DIM_COUNTY), [(1, "Cork"), (2, "Dublin")])
    assert_rows_equal(read_table(DIM_PARTICIPANT), [("Ann", 2), ("Bo", 1)])
    assert_rows_equal(
        read_table(FACT_COUNTY_VOTES).drop("voterows"),
        [
            (2021, 1, "Bo", 2, 0),
            (2021, 2, "Ann", 1, 1),
            (2021, 2, "Ann", 2, 1),
            (2023, 2, "Ann", 2, 1),
        ],
    )
    assert (2022, "Ann", "Web", 2, 2, 1, 2, Decimal("1.00"), 1) in collect_rows(
        read_table(FACT_VOTES)
    )
    assert (2021, "Ann", "Dublin", "Phone", 1, 2) in collect_rows(
        read_table(FACT_VOTES_SUMMARY)
    )


def test_invalid_groups_are_quarantined_and_long_names_reported(
    spark, make_source, store_dir
):
    vote_ts = parse_ts("2023-05-27 21:00:00")
    long_name = "n" * 101
    source = make_source(
        **make_small_contest(
            county=[(1, "Dublin"), (2, None)],
            edition=[(2023, "p" * 101)],
            participants=[("Ann", 1), ("Bo", 2), (long_name, None)],
            viewers=[(1, 1, 1, 2), (2, 9, 2, 2)],
            votes=[
                (1, vote_ts, None, 5, 2023, "Bo"),
                (1, vote_ts, "Web", 5, 1999, "Ann"),
                (2, vote_ts, "Web", 5, 2023, "Bo"),
            ],
        )
    )
    with pytest.raises(ConstraintViolation, match="votemode"):
        warehouse_build(spark, source, store_dir, strict=True)
    assert not Path(store_dir).exists()

    warehouse_build(spark, source, store_dir)
    read_table = Store(spark, store_dir).read
    expected_faults = ["missing_key", "unknown_edition", "unknown_age_group"]
    assert_rows_equal(
        read_table(FACT_VOTES.quarantine).select("fault", "totalvotes"),
        [(fault, 1) for fault in expected_faults],
    )
    assert_rows_equal(
        read_table(FACT_COUNTY_VOTES.quarantine).select("participantname", "fault"),
        [("Bo", "missing_key")],
    )
    assert_rows_equal(read_table(FACT_COUNTY_VOTES), [(1999, 1, "Ann", 2, 1, 1)])
    assert_rows_equal(
        read_table(LONG_NAMES),
        [
            ("dim_edition", "presentername", "p" * 101),
            ("dim_participant", "participantname", long_name),
        ],
    )
    assert_rows_equal(
        constraint_report(spark, source, store_dir),
        [
            ("viewers", "age_group", "unknown_reference", 1),
            ("votes", "edition_year", "unknown_edition", 1),
            ("dim_edition", "presentername", "too_long", 1),
            ("dim_participant", "participantname", "too_long", 1),
        ],
    )


def test_strict_build_rejects_duplicate_keys(spark, make_source):
    with pytest.raises(ConstraintViolation, match="participants repeats a key"):
        warehouse_build(
            spark,
            make_source(**make_small_contest(participants=[("Ann", 1), ("Ann", 2)])),
            strict=True,
        )


def test_failed_rebuild_leaves_warehouse_unchanged_and_keys_consistent(
    spark, small_source, make_source, store_dir, monkeypatch
):
    warehouse_build(spark, small_source, store_dir)
    contents_before = read_table_contents(spark, store_dir)
    renamed_county_source = make_source(
        **make_small_contest(county=[(1, "Antrim"), (2, "Cork")])
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(facts, "summary_change", stop)
        warehouse_build(spark, renamed_county_source, store_dir)
    assert read_table_contents(spark, store_dir) == contents_before

    fact_votes_build(spark, renamed_county_source, store_dir)
    county_keys_df = (
        Store(spark, store_dir)
        .read(FACT_COUNTY_VOTES)
        .select("participantname", "countyid")
        .distinct()
    )
    assert_rows_equal(county_keys_df, [("Ann", 1), ("Bo", 2)])
