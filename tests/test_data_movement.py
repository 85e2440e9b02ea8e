"""Tests for the shuffle volume and storage footprint of jobs that process all votes."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import fixed_point
from tallyhouse.plans.analytics.duels import participant_preference_rank
from tallyhouse.plans.models import following
from tallyhouse.plans.models.scores import leniency_adjusted_scores
from tallyhouse.plans.warehouse.build import rebuild_warehouse
from tallyhouse.plans.warehouse.facts import (
    count_votes,
    build_tallies,
    build_tallies_and_counts,
)
from tallyhouse.schema import source as schema
from tallyhouse.session import SCAN_BYTES_SETTING
from tallyhouse.sources import store
from tallyhouse.sources.staging import stage
from tests.support.failures import FORCE_SHUFFLE_SETTINGS
from tests.support.samples import parse_ts
from tests.support.tables import (
    assert_rows_equal,
    collect_rows,
    settings,
    count_shuffled_rows,
)


@pytest.fixture
def lopsided(spark):
    """Yield skewed votes (a third from one viewer, half for one participant), plus viewers and participants."""
    votes_df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 100) viewerid",
        "if(id % 2 = 0, '0', hex(id % 51)) partname",
        "id edition_year",
    )
    viewers_df = spark.range(90).selectExpr(
        "id viewerid", "id % 5 age_group", "id % 2 county", "1L category"
    )
    participants_df = spark.range(50).selectExpr("hex(id) partname", "id % 2 countyid")
    constant_cols = {"votemode": F.lit("Web"), "vote": F.lit(1), "merged": F.lit(False)}
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield votes_df.withColumns(constant_cols), viewers_df, participants_df


def test_count_votes_shuffles_each_vote_at_most_twice(lopsided):
    assert count_shuffled_rows(count_votes(*lopsided)) < 2.1 * 6000


def test_votes_from_unknown_and_duplicate_viewers_are_tallied_once(lopsided):
    votes_df, viewers_df, participants_df = lopsided
    tallies_df, counts_df = build_tallies_and_counts(
        votes_df, viewers_df.union(viewers_df.filter("viewerid < 2")), participants_df
    )
    assert_rows_equal(tallies_df, collect_rows(build_tallies(votes_df)))
    expected = []
    for viewer_id, name, year, *_ in votes_df.filter("viewerid < 90").collect():
        fanout = 1 + (viewer_id < 2)
        is_home = int(name, 16) < 50 and int(name, 16) % 2 == viewer_id % 2
        expected.append(
            (
                year,
                name,
                "Web",
                1,
                viewer_id % 5,
                fanout,
                fanout,
                fanout * is_home,
                fanout * is_home,
            )
        )
    assert_rows_equal(counts_df, expected)


@pytest.fixture(scope="module")
def dense_source(make_source):
    """Return a source in which 300 viewers each score 20 of the same 61 participants."""
    ballots = [
        (viewer_id, position, viewer_id + position * (1 + viewer_id % 60))
        for viewer_id in range(300)
        for position in range(20)
    ]
    vote_ts = parse_ts("2023-05-27")
    return make_source(
        votes=[
            (viewer_id, vote_ts, "Web", 1 + position % 5, 2023, str(act % 61))
            for viewer_id, position, act in ballots
        ]
    )


def test_edges_are_clustered_by_participant_within_files(
    spark, dense_source, monkeypatch
):
    original_propagate = following.propagate_labels
    file_acts = []

    def spy_propagate(edges_df, *args):
        file_acts.extend(collect_rows(edges_df.select(F.input_file_name(), "act")))
        return original_propagate(edges_df, *args)

    monkeypatch.setattr(following, "propagate_labels", spy_propagate)
    following.fan_communities(spark, dense_source, min_gain=0.5)
    assert (
        sum(prev != curr for prev, curr in zip(file_acts, file_acts[1:]))
        == len(set(file_acts)) - 1
    )


@pytest.fixture
def shuffled_by_pass(monkeypatch):
    shuffle_counts = []
    original_stage = fixed_point.stage

    def spy_stage(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_stage(df)

    monkeypatch.setattr(fixed_point, "stage", spy_stage)
    return shuffle_counts


def test_preference_rank_iteration_shuffles_few_rows_per_participant(
    spark, dense_source, shuffled_by_pass
):
    participant_preference_rank(spark, dense_source, tolerance=0.01)
    assert 0 < max(shuffled_by_pass) < 5 * 61


def test_adjusted_scores_iteration_shuffles_few_rows_per_participant(
    spark, dense_source, shuffled_by_pass
):
    leniency_adjusted_scores(spark, dense_source, tolerance=0.01)
    assert 0 < max(shuffled_by_pass) < 5 * 61


@pytest.mark.parametrize("named, expected", [(None, "16m"), ("1g", "1g")])
def test_scan_partition_size_is_capped_unless_explicitly_configured(
    spark, named, expected
):
    session = spark.newSession()
    if named:
        session.conf.set(SCAN_BYTES_SETTING, named)
    stage(session.range(1))
    assert session.conf.get(SCAN_BYTES_SETTING) == expected
