import pytest

from tallyhouse.operators.constraints import (
    apply_defaults,
    count_violations,
    validate_bulk_load,
    with_fault,
)
from tallyhouse.schema.source import EDITION, VIEWERS, VOTE_FEED, VOTES
from tallyhouse.sources.extracts import Source
from tests.support.samples import make_vote_feed_row
from tests.support.tables import assert_rows_equal


@pytest.fixture
def parents(spark, small_source):
    return Source(spark, small_source)


def test_row_is_flagged_with_first_violated_constraint(spark, parents):
    cases = [
        ({}, None),
        ({"votemode": None, "vote": None, "edition_year": None}, None),
        ({"partname": None, "votedate": "soon"}, "missing_key"),
        ({"votedate": "soon", "partname": "x" * 51}, "bad_date"),
        ({"votemode": "Carrier pigeon"}, "too_long"),
        ({"votemode": "Instagram   ", "vote": 0}, "bad_mode"),
        ({"vote": 6, "viewerid": 99}, "bad_score"),
        ({"viewerid": 99, "edition_year": 1999}, "unknown_viewer"),
        ({"edition_year": 1999, "partname": "bo"}, "unknown_edition"),
        ({"partname": "Bo "}, "unknown_participant"),
    ]
    rows = [
        make_vote_feed_row(vote_id, **overrides)
        for vote_id, (overrides, _) in enumerate(cases)
    ]
    validated_df = with_fault(
        spark.createDataFrame(rows, VOTE_FEED.ddl), VOTES, parents
    )
    assert_rows_equal(
        validated_df, [(*row, violation) for row, (_, violation) in zip(rows, cases)]
    )


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    omitted_df = spark.createDataFrame([(7,)], "viewerid bigint")
    explicit_null_df = spark.createDataFrame(
        [(7, None)], "viewerid bigint, category bigint"
    )
    assert_rows_equal(
        apply_defaults(omitted_df, VIEWERS).select(VIEWERS.columns),
        [(7, None, None, 1)],
    )
    assert_rows_equal(
        apply_defaults(explicit_null_df, VIEWERS).select(VIEWERS.columns),
        [(7, None, None, None)],
    )


VIEWER_ROWS = [
    (1, 1, None, 2),
    (2, 2, 1, 2),
    (2, 1, 1, 2),
    (2, 1, 1, 2),
    (3, 1, 9, 2),
    (3, 2, 1, 2),
    (None, 9, 1, 1),
]


def test_bulk_load_accepts_one_valid_row_per_key_and_rejects_the_rest(spark, parents):
    accepted_df, rejected_df = validate_bulk_load(
        spark.createDataFrame(VIEWER_ROWS, VIEWERS.ddl), VIEWERS, parents
    )
    assert_rows_equal(accepted_df, [(1, 1, None, 2), (2, 1, 1, 2), (3, 2, 1, 2)])
    assert_rows_equal(
        rejected_df,
        [
            (2, 1, 1, 2, "duplicate"),
            (2, 2, 1, 2, "duplicate"),
            (3, 1, 9, 2, "unknown_reference"),
            (None, 9, 1, 1, "missing_key"),
        ],
    )


def test_bulk_load_rejects_nulls_in_required_columns(spark, parents):
    _, rejected_df = validate_bulk_load(
        spark.createDataFrame([(2020, None), (2021, "")], EDITION.ddl), EDITION, parents
    )
    assert_rows_equal(rejected_df, [(2020, None, "missing_value")])


def test_violations_are_counted_for_every_constraint(spark, parents):
    assert_rows_equal(
        count_violations(
            spark.createDataFrame(VIEWER_ROWS, VIEWERS.ddl), VIEWERS, parents
        ),
        [
            ("viewerid", "missing_key", 1),
            ("viewerid", "duplicate", 5),
            ("county", "unknown_reference", 1),
            ("age_group", "unknown_reference", 1),
        ],
    )
