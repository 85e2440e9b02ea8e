"""Test that results stay correct when shuffle output is lost and recomputed, as happens on executor loss."""

import pytest

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS
from tests.support.failures import FORCE_SHUFFLE_SETTINGS, losing_shuffle_output
from tests.support.tables import assert_matches_sql, settings


@pytest.mark.parametrize(
    "name", ["ballot_surrogate_keys", "fact_votes_build", "stream_leaderboard"]
)
def test_stage_recomputation_preserves_results(spark, sample_source, name):
    with settings(spark, FORCE_SHUFFLE_SETTINGS), losing_shuffle_output(spark):
        assert_matches_sql(
            JOBS[name](spark, sample_source),
            sample_source,
            load_sql_definitions()[name],
        )
