"""Test the reports on a contest dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from tallyhouse.functions.pricing import Rate
from tallyhouse.jobs import JOBS
from tallyhouse.plans.quality.checks import (
    check_domains,
    check_required,
    check_unique_keys,
)
from tallyhouse.plans.reports.from_source import (
    home_county_votes,
    income_by_viewer_county,
    vote_breakdown,
)
from tallyhouse.plans.reports.from_warehouse import (
    fact_listing,
    home_county_votes_star,
    income_by_participant_county,
    vote_breakdown_star,
)
from tallyhouse.schema.source import VIEWERS
from tallyhouse.schema.spec import Domain
from tests.support.samples import make_vote_feed_row, make_small_contest
from tests.support.tables import assert_rows_equal, collect_multiset, collect_rows


def collect_with_money_as_str(df):
    return [(*row[:-1], str(row[-1])) for row in df.collect()]


def test_group_without_scores_is_reported_as_zero(spark, small_source):
    breakdown = collect_rows(vote_breakdown(spark, small_source))
    assert len(breakdown) == 7
    assert ("Bo", 2021, "25-34", "Audience", "Facebook", 0) in breakdown


def test_both_home_county_reports_preserve_duplicate_rows(
    spark, small_source, small_warehouse
):
    expected = [("Cork", "Bo", 0), ("Dublin", "Ann", 1), ("Dublin", "Ann", 1)]
    assert collect_rows(home_county_votes(spark, small_source)) == expected
    assert (
        collect_rows(home_county_votes_star(spark, small_source, small_warehouse))
        == expected
    )


def test_income_reports_charge_different_sets_of_votes(
    spark, small_source, small_warehouse
):
    assert collect_with_money_as_str(income_by_viewer_county(spark, small_source)) == [
        ("Cork", 2021, "Facebook", "0.20"),
        ("Dublin", 2021, "Phone", "1.00"),
        ("Dublin", 2023, "Instagram", "0.50"),
        ("Galway", 2023, "Web", "1.00"),
    ]
    assert collect_with_money_as_str(
        income_by_participant_county(spark, small_source, small_warehouse)
    ) == [
        (2021, "Cork", "Facebook", "0.00"),
        (2021, "Cork", "Phone", "0.50"),
        (2021, "Dublin", "Phone", "1.00"),
        (2023, "Cork", "Web", "1.00"),
        (2023, "Dublin", "Instagram", "0.50"),
        (2023, "Dublin", "Web", "1.00"),
    ]


def test_warehouse_reports_do_not_require_source(spark, small_warehouse, tmp_path):
    missing_dir = str(tmp_path / "absent")
    assert collect_rows(vote_breakdown_star(spark, missing_dir, small_warehouse))[
        0
    ] == (2021, "Ann", "Dublin", "Phone", 1, 2)
    assert (
        collect_multiset(fact_listing(spark, missing_dir, small_warehouse))[
            2021, "Ann", "Phone", 1
        ]
        == 2
    )


def test_years_category_and_tariff_are_configurable(
    spark, small_source, small_warehouse
):
    assert collect_rows(vote_breakdown(spark, small_source, [2022])) == [
        ("Ann", 2022, "25-34", "Audience", "Web", 1)
    ]
    assert collect_rows(fact_listing(spark, small_source, small_warehouse, [2022])) == [
        (2022, "Ann", "Web", 1)
    ]
    assert collect_rows(home_county_votes(spark, small_source, category="Jury")) == [
        ("Dublin", "Ann", 1)
    ]
    jury_income_df = income_by_viewer_county(
        spark, small_source, [2021], "Jury", [Rate(("Phone",), Decimal("2.25"))]
    )
    assert collect_with_money_as_str(jury_income_df) == [
        ("Dublin", 2021, "Phone", "2.25")
    ]


def test_quality_checks_accept_custom_rules(spark, make_source):
    source = make_source(
        **make_small_contest(
            vote_feed=[
                make_vote_feed_row(1),
                make_vote_feed_row(1),
                make_vote_feed_row(2, partname="Ann", vote=None),
            ]
        )
    )
    assert_rows_equal(
        check_required(spark, source, ["county"]).select("viewerid", "column_name"),
        [(5, "county")],
    )
    assert_rows_equal(
        check_domains(spark, source, {VIEWERS: [Domain("county", (1, 2))]}),
        [("viewers", 4, "county", "3")],
    )
    assert_rows_equal(check_unique_keys(spark, source, ["viewerid"]), [(2, 3, 2, 2)])


AUDIENCE_JOBS = [
    "home_county_votes",
    "home_county_votes_star",
    "income_by_viewer_county",
    "viewer_charges",
    "stream_county_income",
]


@pytest.mark.parametrize("name", AUDIENCE_JOBS)
def test_missing_audience_category_returns_empty_result(spark, make_source, name):
    assert_rows_equal(
        JOBS[name](
            spark,
            make_source(**make_small_contest(viewercategory=[(1, "Jury"), (2, None)])),
        ),
        [],
    )


@pytest.mark.parametrize("name", AUDIENCE_JOBS)
def test_duplicate_audience_category_raises(spark, make_source, name):
    source = make_source(
        **make_small_contest(viewercategory=[(1, "Audience"), (2, "Audience")])
    )
    with pytest.raises(ValueError, match="several viewer categories"):
        JOBS[name](spark, source).collect()
