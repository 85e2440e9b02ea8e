"""Tests for auditing and rebuilding the fact tables from the tallies, even when the source is unavailable."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.quality.fact_audit import fact_audit
from tallyhouse.plans.warehouse.build import rebuild_warehouse, warehouse_build
from tallyhouse.schema.warehouse import (
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    FACTS,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Append, MissingTableError, Replace, Store
from tests.support.samples import parse_ts
from tests.support.tables import assert_rows_equal


def test_audit_distinguishes_missing_extra_and_mismatched_rows(
    spark, small_source, tmp_path, store_dir
):
    warehouse = rebuild_warehouse(Source(spark, small_source), store_dir)
    fact_votes_df, summary_df, county_votes_df = map(warehouse.read, FACTS)
    # Deliberately corrupt the fact tables for this test.
    warehouse.commit(
        Replace(
            FACT_VOTES,
            fact_votes_df.withColumn(
                "voteincome", F.expr("if(editionyear = 2022, null, voteincome)")
            ),
        ),
        Replace(FACT_VOTES_SUMMARY, summary_df.filter("votemode != 'Facebook'")),
        Append(FACT_COUNTY_VOTES, county_votes_df.filter("editionyear = 2023")),
    )
    assert_rows_equal(
        fact_audit(spark, str(tmp_path), store_dir).filter(
            "missing + extra + different > 0"
        ),
        [
            ("fact_votes", 2022, 1, 1, 1, 1, 0, 0, 1),
            ("fact_votes_summary", 2021, 2, 3, 3, 3, 1, 0, 0),
            ("fact_county_votes", 2023, 2, 2, 1, 1, 0, 1, 0),
        ],
    )
    assert Store(spark, store_dir).version == warehouse.version


def test_build_from_missing_tallies_raises_instead_of_falling_back_to_source(
    spark, small_source, store_dir
):
    with pytest.raises(MissingTableError, match="vote_tallies"):
        warehouse_build(spark, small_source, store_dir, from_tallies=True)
    assert Store(spark, store_dir).version == 0
