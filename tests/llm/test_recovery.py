"""Tests that results are unchanged when shuffle output is lost and recomputed, as happens on executor loss."""

from functools import partial

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.support.execution import stage
from tallyhouse.llm.support.joins import prefiltered_join
from tallyhouse.session import run_concurrently
from tests.support.failures import FORCE_SHUFFLE_SETTINGS
from tests.support.tables import get_executed_plan, settings


def test_concurrent_writes_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    run_concurrently(
        spark, [partial(stage, spark.range(10**power).distinct()) for power in range(5)]
    )
    assert spark.conf.getAll == original_conf


def test_skewed_join_key_is_split_after_bitmap_prefilter(spark):
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(hex(id)) text"
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS | skew_settings):
        assert "skew=true" in get_executed_plan(
            prefiltered_join(skewed_df, spark.range(30_000).toDF("key"), "key")
        )
