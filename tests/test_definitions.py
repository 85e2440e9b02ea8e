"""Tests that every job with a SQL definition returns the same result as that query."""

import pytest

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS
from tallyhouse.session import run_concurrently
from tests.support.tables import assert_matches_sql

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(
    spark, sample_source, odd_source, empty_source, name
):
    def check(source_dir):
        assert_matches_sql(JOBS[name](spark, source_dir), source_dir, DEFINITIONS[name])

    run_concurrently(
        spark,
        [
            lambda: check(sample_source),
            lambda: check(odd_source),
            lambda: check(empty_source),
        ],
    )


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - DEFINITIONS.keys() - {"full_refresh", "sql"})
)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_source, name
):
    assert JOBS[name](spark, empty_source).collect() == []
