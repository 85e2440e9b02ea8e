"""Tests against expected results calculated by hand from each job's specification, mostly for the worked example."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallyhouse.jobs import JOBS
from tests.support.samples import (
    FINAL,
    MINUTE_LATER,
    NEW_YEAR,
    SECOND_FINAL,
    THIRD_FINAL,
    parse_ts,
    make_vote_feed_row,
)

MONEY, PRICE = "decimal(38,2)", "decimal(10,2)"
EDITION_PARTICIPANT_SCHEMA = "edition_year bigint, partname string"
FACT_KEY_SCHEMA = "editionyear bigint, participantname string, votemode string, viewercat bigint, vieweragegrp bigint"

# Keys of the 2021 fact_votes rows that each hold one vote from a viewer in age group 1.
FIRST_AGE_GROUP = [
    *((2021, name, "Phone", 2, 1) for name in ("Ann", "Bo", "Cy")),
    *((2021, name, "Phone", 1, 1) for name in ("Ann", "Bo", "ann")),
    (2021, "Ann", "Web", 2, 1),
]

EXPECTED_RESULTS = {
    "edition_leaderboard": (
        f"{EDITION_PARTICIPANT_SCHEMA}, total_votes bigint, points bigint, mean_score double, voters bigint, place bigint",
        (2021, "Ann", 3, 9, 3.0, 2, 1),
        (2021, "Bo", 3, 9, 3.0, 3, 1),
        (2021, "Cy", 1, 3, 3.0, 1, 3),
        (2021, "ann", 1, 3, 3.0, 1, 3),
        (2022, "Ann", 2, 9, 4.5, 2, 1),
        (2022, "Bo", 1, 2, 2.0, 1, 2),
    ),
    "one_vote_each_recount": (
        f"{EDITION_PARTICIPANT_SCHEMA}, points bigint, recount_points bigint, dropped_votes bigint, place bigint, recount_place bigint",
        (2021, "Ann", 9, 4, 1, 1, 2),
        (2021, "Bo", 9, 9, 0, 1, 1),
        (2021, "Cy", 3, 3, 0, 3, 3),
        (2021, "ann", 3, 3, 0, 3, 3),
        (2022, "Ann", 9, 9, 0, 1, 1),
        (2022, "Bo", 2, 2, 0, 2, 2),
    ),
    "county_favourites": (
        "edition_year bigint, countyid bigint, place int, countyname string, partname string, points bigint",
        (2021, 1, 1, "Dublin", "Ann", 9),
        (2021, 1, 2, "Dublin", "Bo", 7),
        (2021, 1, 3, "Dublin", "Cy", 3),
        (2021, 2, 1, "Cork", "Bo", 2),
        (2022, 1, 1, "Dublin", "Ann", 4),
    ),
    "jury_audience_gap": (
        f"{EDITION_PARTICIPANT_SCHEMA}, jury_votes long, audience_votes long, jury_mean double, audience_mean double, favoured_by string",
        (2021, "Ann", 1, 2, 3.0, 3.0, "Equal"),
        (2021, "Bo", 1, 2, 4.0, 2.5, "Jury"),
        (2021, "Cy", 0, 1, None, 3.0, None),
        (2021, "ann", 1, 0, 3.0, None, None),
        (2022, "Ann", 0, 1, None, 4.0, None),
        (2022, "Bo", 0, 1, None, 2.0, None),
    ),
    "home_county_bias": (
        f"{EDITION_PARTICIPANT_SCHEMA}, home_votes bigint, away_votes bigint, home_mean double, away_mean double, score_ratio double, "
        "home_share double",
        (2021, "Ann", 3, 0, 3.0, None, None, 1.0),
        (2021, "Bo", 1, 2, 2.0, 3.5, 4 / 7, 1 / 3),
        (2021, "ann", 0, 1, None, 3.0, None, 0.0),
        (2022, "Ann", 1, 0, 4.0, None, None, 1.0),
    ),
    "county_vote_flows": (
        "edition_year bigint, from_county bigint, to_county bigint, total_votes bigint, vote_share double, lift double",
        (2021, 1, 1, 3, 1 / 2, 7 / 6),
        (2021, 1, 2, 2, 1 / 3, 7 / 9),
        (2021, 1, 3, 1, 1 / 6, 7 / 6),
        (2021, 2, 2, 1, 1.0, 7 / 3),
        (2022, 1, 1, 1, 1.0, 1.0),
    ),
    "participant_head_to_head": (
        "partname_a string, partname_b string, ballots bigint, wins_a bigint, wins_b bigint, draws bigint",
        ("Ann", "Bo", 2, 1, 1, 0),
        ("Ann", "Cy", 1, 1, 0, 0),
        ("Ann", "ann", 1, 0, 0, 1),
        ("Bo", "Cy", 1, 0, 0, 1),
        ("Bo", "Nobody", 1, 0, 0, 1),
        ("Bo", "ann", 1, 1, 0, 0),
    ),
    "viewer_turnout": (
        "edyear bigint, county bigint, age_group bigint, registered bigint, voters bigint, turnout double",
        *(
            (year, 1, 1, 2, voters, voters / 2)
            for year, voters in ((2021, 2), (2022, 1), (2023, 0))
        ),
        *(
            (year, 2, 2, 1, voters, voters)
            for year, voters in ((2021, 1), (2022, 0), (2023, 1))
        ),
        *(
            (year, None, None, 1, voters, voters)
            for year, voters in ((2021, 0), (2022, 1), (2023, 0))
        ),
    ),
    "viewer_retention": (
        "cohort_year bigint, edition_year bigint, voters bigint, cohort_size bigint, retention double",
        (2021, 2021, 3, 3, 1.0),
        (2021, 2022, 1, 3, 1 / 3),
        (2021, 2023, 1, 3, 1 / 3),
        (2022, 2022, 2, 2, 1.0),
    ),
    "viewer_charges": (
        f"viewerid bigint, edition_year bigint, vote_rows bigint, charges {MONEY}, charges_to_date {MONEY}",
        (1, 2021, 4, 2.0, 2.0),
        (1, 2022, 1, 1.0, 3.0),
        (3, 2021, 2, 0.4, 0.4),
        (3, 2023, 1, 1.0, 1.4),
        (4, 2022, 1, 0.0, 0.0),
    ),
    "stream_county_income": (
        f"edition_year bigint, countyid bigint, vote_rows bigint, totalincome {MONEY}",
        (2021, 1, 4, 2.0),
        (2021, 2, 2, 0.4),
        (2022, 1, 1, 1.0),
        (2022, None, 1, 0.0),
        (2023, 2, 1, 1.0),
    ),
    "check_foreign_keys": (
        "table_name string, column_name string, missing_value string, orphan_rows bigint",
        ("votes", "viewerid", "9", 1),
        ("votes", "partname", "Nobody", 1),
    ),
    "warehouse_reconciliation": (
        "edition_year bigint, source_votes bigint, unmatched_votes bigint, quarantined_votes bigint, "
        "fact_votes bigint, summary_votes bigint",
        (2021, 8, 0, 0, 8, 6),
        (2022, 3, 1, 1, 1, 1),
        (2023, 1, 1, 0, 0, 0),
        (None, 1, 0, 1, 0, 0),
    ),
    "income_reconciliation": (
        f"edition_year bigint, votemode string, viewer_income {MONEY}, participant_income {MONEY}, "
        f"shared_income {MONEY}, viewer_only {MONEY}, participant_only {MONEY}",
        (2021, "Facebook", 0.4, 0.2, 0.2, 0.2, 0.0),
        (2021, "Phone", 1.5, 2.0, 1.0, 0.5, 1.0),
        (2021, "Web", 0.5, 0.5, 0.5, 0.0, 0.0),
        (2023, "Web", 1.0, 0.0, 0.0, 1.0, 0.0),
    ),
    "income_cube": (
        "grouping_level int, editionyear long, countyname string, votemode string, total_votes long, "
        f"totalincome {MONEY}",
        (0, 2021, "Cork", "Facebook", 1, 0.2),
        (0, 2021, "Cork", "Phone", 2, 1.0),
        (0, 2021, "Dublin", "Facebook", 0, 0.0),
        (0, 2021, "Dublin", "Phone", 2, 1.0),
        (0, 2021, "Dublin", "Web", 1, 0.5),
        (0, 2021, None, "Phone", 2, 1.0),
        (0, 2022, "Dublin", "Phone", 1, 1.0),
        (1, 2021, "Cork", None, 3, 1.2),
        (1, 2021, "Dublin", None, 3, 1.5),
        (1, 2021, None, None, 2, 1.0),
        (1, 2022, "Dublin", None, 1, 1.0),
        (2, 2021, None, "Facebook", 1, 0.2),
        (2, 2021, None, "Phone", 6, 3.0),
        (2, 2021, None, "Web", 1, 0.5),
        (2, 2022, None, "Phone", 1, 1.0),
        (3, 2021, None, None, 8, 3.7),
        (3, 2022, None, None, 1, 1.0),
        (4, None, "Cork", "Facebook", 1, 0.2),
        (4, None, "Cork", "Phone", 2, 1.0),
        (4, None, "Dublin", "Facebook", 0, 0.0),
        (4, None, "Dublin", "Phone", 3, 2.0),
        (4, None, "Dublin", "Web", 1, 0.5),
        (4, None, None, "Phone", 2, 1.0),
        (5, None, "Cork", None, 3, 1.2),
        (5, None, "Dublin", None, 4, 2.5),
        (5, None, None, None, 2, 1.0),
        (6, None, None, "Facebook", 1, 0.2),
        (6, None, None, "Phone", 7, 4.0),
        (6, None, None, "Web", 1, 0.5),
        (7, None, None, None, 9, 4.7),
    ),
    "mode_share_trend": (
        "editionyear bigint, vieweragegrp bigint, votemode string, total_votes bigint, vote_share double, "
        "previous_votes bigint, previous_share double",
        (2021, 1, "Phone", 6, 6 / 7, None, None),
        (2021, 1, "Web", 1, 1 / 7, None, None),
        (2021, 2, "Facebook", 1, 1.0, None, None),
        (2022, 1, "Phone", 1, 1.0, 6, 6 / 7),
    ),
    "tariff_comparison": (
        f"edition_year bigint, votemode string, vote_rows bigint, price {PRICE}, other_price {PRICE}, "
        f"income {MONEY}, income_change {MONEY}",
        (2021, "Facebook", 2, 0.2, 0.2, 0.4, 0.0),
        (2021, "Phone", 6, 0.5, 0.5, 3.0, 0.0),
        (2021, "Web", 1, 0.5, 0.5, 0.5, 0.0),
        (2022, "Phone", 1, 1.0, 0.0, 1.0, -1.0),
        (2022, "Web", 1, 1.0, 0.0, 1.0, -1.0),
        (2022, None, 1, 0.0, 0.0, 0.0, 0.0),
        (2023, "Web", 1, 1.0, 1.0, 1.0, 0.0),
        (None, "Web", 1, 0.0, 0.0, 0.0, 0.0),
    ),
    "votes_partitioned_write": (
        f"{EDITION_PARTICIPANT_SCHEMA}, vote_rows bigint, scored_rows bigint, first_vote timestamp_ntz, last_vote timestamp_ntz",
        (2021, "Ann", 4, 3, FINAL, NEW_YEAR),
        (2021, "Bo", 3, 3, FINAL, NEW_YEAR),
        (2021, "Cy", 1, 1, FINAL, FINAL),
        (2021, "ann", 1, 1, FINAL, FINAL),
        (2022, "Ann", 2, 2, SECOND_FINAL, THIRD_FINAL),
        (2022, "Bo", 1, 1, THIRD_FINAL, THIRD_FINAL),
        (2023, "Nobody", 1, 1, THIRD_FINAL, THIRD_FINAL),
        (None, "Bo", 1, 1, THIRD_FINAL, THIRD_FINAL),
    ),
    "participant_county_history": (
        "partname string, period_no int, countyid bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ("Ann", 1, 1, None, MINUTE_LATER),
        ("Ann", 2, 2, MINUTE_LATER, SECOND_FINAL),
        ("Ann", 3, None, SECOND_FINAL, None),
        ("Bo", 1, 2, None, THIRD_FINAL),
        ("Bo", 2, 1, THIRD_FINAL, None),
        ("Cy", 1, None, None, None),
        ("ann", 1, 3, None, None),
    ),
    "votes_by_county_as_of": (
        "edition_year bigint, countyid bigint, total_votes bigint, moved_votes bigint",
        (2021, 1, 2, 0),
        (2021, 2, 4, 1),
        (2021, 3, 1, 0),
        (2021, None, 1, 0),
        (2022, 1, 1, 1),
        (2022, None, 2, 2),
        (None, 1, 1, 1),
    ),
    "warehouse_county_correction": (
        "participantname string, moved boolean, countyname string, fact_votes bigint, summary_votes bigint, "
        "home_votes bigint",
        ("Ann", False, "Dublin", 4, 4, 4),
        ("Bo", True, "Dublin", 3, 3, 2),
        ("Cy", False, None, 1, 0, 0),
        ("ann", False, None, 1, 0, 0),
    ),
    "warehouse_viewer_restatement": (
        f"{FACT_KEY_SCHEMA}, old_totalvotes bigint, totalvotes bigint",
        *((*group, 1, 1) for group in FIRST_AGE_GROUP),
        (2021, "Ann", "Facebook", 2, 2, 0, None),
        (2021, "Ann", "Facebook", 2, 1, None, 0),
        (2021, "Bo", "Facebook", 2, 2, 1, None),
        (2021, "Bo", "Facebook", 2, 1, None, 1),
        (2022, "Ann", "Phone", 2, 1, 1, 1),
        (2022, "Ann", "Web", 1, 2, None, 1),
    ),
    "fact_votes_reprice": (
        f"{FACT_KEY_SCHEMA}, totalvotes bigint, old_voteincome {PRICE}, voteincome {PRICE}, income_change {MONEY}",
        *((*group, 1, 0.5, 0.5, 0.0) for group in FIRST_AGE_GROUP),
        (2021, "Ann", "Facebook", 2, 2, 0, 0.2, 0.2, 0.0),
        (2021, "Bo", "Facebook", 2, 2, 1, 0.2, 0.2, 0.0),
        (2022, "Ann", "Phone", 2, 1, 1, 0.0, 1.0, 1.0),
    ),
    "participant_votes_lookup": (
        "viewerid long, votedate timestamp_ntz, partname string, votemode string, vote int, edition_year long, "
        "inserted boolean",
        (1, FINAL, "Ann", "Phone", 5, 2021, False),
        (1, MINUTE_LATER, "Ann", "Web", 1, 2021, False),
        (2, FINAL, "Ann", "Phone", 3, 2021, False),
        (3, NEW_YEAR, "Ann", "Facebook", None, 2021, False),
        (1, SECOND_FINAL, "Ann", "Phone", 4, 2022, False),
        (9, THIRD_FINAL, "Ann", "Web", 5, 2022, False),
        (2, parse_ts("2023-05-27 22:00:00"), "Ann", "Web", 4, 2023, True),
        (3, parse_ts("2023-05-27 22:00:00"), "Ann", "Web", None, 2023, True),
        (1, FINAL, "Cy", "Phone", 3, 2021, False),
        (2, parse_ts("2023-05-27 22:00:00"), "Cy", "Web", 4, None, True),
    ),
}


def assert_result(df, expected_ddl, *expected_rows):
    def round_row(row):
        return tuple(
            round(float(value), 12) if isinstance(value, float | Decimal) else value
            for value in row
        )

    assert df.schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    assert Counter(map(round_row, df.collect())) == Counter(
        map(round_row, expected_rows)
    )


def after_final(seconds):
    return FINAL + timedelta(seconds=seconds)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_calculated_result(spark, worked_source, name):
    assert_result(JOBS[name](spark, worked_source), *EXPECTED_RESULTS[name])


def test_length_check_counts_code_points_and_ignores_trailing_spaces(
    spark, make_source
):
    feed = [
        make_vote_feed_row(
            1, partname="🎤" * 50 + "  ", votemode="x" * 10, votedate=None
        ),
        *[
            make_vote_feed_row(
                2,
                partname="é" * 51,
                votemode=" " + "x" * 10,
                votedate="2023-02-29 10:00:00 ",
            )
        ]
        * 2,
    ]
    source = make_source(
        vote_feed=feed,
        participants=[("n" * 100, 1), ("n" * 101, 1)],
        edition=[(2023, "p" * 102)],
    )
    assert_result(
        JOBS["check_types"](spark, source),
        "table_name string, row_key string, column_name string, value_length int",
        ("vote_feed", "2", "partname", 51),
        ("vote_feed", "2", "votemode", 11),
        ("vote_feed", "2", "votedate", 19),
        ("participants", "n" * 101, "partname", 101),
        ("edition", "2023", "edpresenter", 102),
    )


def test_voting_rings_require_three_matching_scores_at_same_timestamp_and_are_transitive(
    spark, make_source
):
    ballots = [
        *[
            (7, 0, [5, 4, 3]),
            (3, 0, [5, 4, 3, None]),
            (7, 1, [1, 1, 1]),
            (9, 1, [1, 1, 1]),
        ],
        *[
            (10, 0, [5, 4, 3, 2]),
            (11, 0.000001, [5, 4, 3]),
            (12, 2, [5, 5, None]),
            (13, 2, [5, 5, None]),
        ],
    ]
    votes = [
        (viewer_id, after_final(offset), None, score, None, name)
        for viewer_id, offset, scores in ballots
        for name, score in zip("ABCD", scores)
    ]
    rings_df = JOBS["voting_rings"](spark, make_source(votes=votes))
    assert_result(
        rings_df,
        "viewerid bigint, ring_id bigint, ring_size bigint",
        (3, 3, 3),
        (7, 3, 3),
        (9, 3, 3),
    )


def test_traffic_window_includes_start_and_excludes_end(spark, make_source):
    events = [(0, "Web", 4), (299.999999, "Web", None), (300, None, 2)]
    source = make_source(
        votes=[
            (1, after_final(offset), mode, score, None, "Ann")
            for offset, mode, score in events
        ]
    )
    assert_result(
        JOBS["stream_vote_traffic"](spark, source),
        "window_start timestamp_ntz, votemode string, vote_rows bigint, scored_rows bigint, points bigint",
        *((after_final(60 * minute), "Web", 1, 1, 4) for minute in (-4, -3, -2, -1)),
        (FINAL, "Web", 2, 1, 4),
        *((after_final(60 * minute), "Web", 1, 0, 0) for minute in (1, 2, 3, 4)),
        *((after_final(60 * minute), None, 1, 1, 2) for minute in (1, 2, 3, 4, 5)),
    )


def test_one_hour_signup_window_includes_both_bounds(spark, make_source):
    delays = [-0.000001, 0, 3599.9, 3600, 3600.000001]
    feed = [
        make_vote_feed_row(vote_id, received_at=after_final(delay))
        for vote_id, delay in enumerate(delays)
    ] * 2
    signups = [(7, FINAL, 2, None), (7, FINAL, 2, None), (8, FINAL, None, "{}")]
    source = make_source(
        viewer_feed=signups,
        vote_feed=[*feed, make_vote_feed_row(9, received_at=FINAL, viewerid=None)],
    )
    assert_result(
        JOBS["stream_votes_after_signup"](spark, source),
        "record_id bigint, vote_id bigint, viewerid bigint, delay_seconds bigint",
        (7, 1, 2, 0),
        (7, 2, 2, 3599),
        (7, 3, 2, 3600),
    )


def test_link_audit_reports_first_matching_problem_per_document(spark, make_source):
    documents = [
        (
            "f1",
            "fact",
            {"votes": ["sound", "twice", "twice", "both", "both", "lost", None]},
        ),
        ("f2", "fact", {"votes": ["both", "lost", "untyped"]}),
        ("f3", "Fact", {"votes": ["forgotten"]}),
        ("untyped", None, None),
        *((doc_id, "vote", None) for doc_id in ("sound", "twice", "both", "forgotten")),
    ]
    assert_result(
        JOBS["document_link_audit"](spark, make_source(doc_store=documents)),
        "doc_id string, problem string, links bigint, facts bigint",
        ("lost", "dangling", 2, 2),
        ("untyped", "wrong_type", 1, 1),
        ("forgotten", "unlisted", 0, 0),
        ("both", "shared", 3, 2),
        ("twice", "repeated", 2, 1),
    )
