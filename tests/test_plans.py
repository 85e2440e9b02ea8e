"""Test the physical plan properties that jobs need in order to scale to large, skewed data."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import JOBS
from tallyhouse.operators.hot_keys import PrepartitionedJoinSide, salted_join
from tallyhouse.operators.merges import update_from
from tallyhouse.operators.relational import aggregate_by_skewed_key
from tallyhouse.plans.warehouse.facts import count_votes
from tallyhouse.schema.source import PARTICIPANTS, VIEWERS, VOTES
from tallyhouse.sources.bucketed import BucketedCopy
from tallyhouse.sources.extracts import Source
from tests.support.samples import parse_ts, make_small_contest
from tests.support.tables import get_executed_plan, settings, count_shuffled_rows

# Make small tables behave like large ones: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and re.search(rf"/{table}[./]", line)
    ]


@pytest.mark.parametrize(
    "name", ["vote_breakdown", "home_county_votes", "income_by_viewer_county"]
)
def test_source_reports_scan_votes_once_with_year_filter_pushdown(
    spark, sample_source, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_source))
    (scan,) = find_table_scans(plan, "votes")
    assert "In(edition_year, [2021,2023])" in scan
    assert "votedate" not in scan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name, fact",
    [
        ("vote_breakdown_star", "fact_votes"),
        ("home_county_votes_star", "fact_county_votes"),
        ("income_by_participant_county", "fact_votes"),
        ("mode_totals", "fact_votes"),
    ],
)
def test_warehouse_reports_prune_partitions_by_year(
    spark, small_source, small_warehouse, name, fact
):
    plan = get_executed_plan(JOBS[name](spark, small_source, small_warehouse))
    (scan,) = find_table_scans(plan, fact)
    assert re.search(r"PartitionFilters: \[editionyear#\w+ IN \(2021,2023\)", scan)
    assert not find_table_scans(plan, "votes")


def test_all_facts_share_one_votes_scan(spark, sample_source):
    source = Source(spark, sample_source)
    assert (
        len(
            find_table_scans(
                get_executed_plan(
                    count_votes(*map(source.read, (VOTES, VIEWERS, PARTICIPANTS)))
                ),
                "votes",
            )
        )
        == 1
    )


def test_document_search_prunes_unused_nested_fields(spark, sample_source):
    (scan,) = find_table_scans(
        get_executed_plan(JOBS["fact_document_search"](spark, sample_source)),
        "doc_store",
    )
    assert "EqualTo(doc_type,fact)" in scan
    assert "total_votes" not in scan


def test_county_favourites_applies_window_group_limit_before_shuffle(
    spark, sample_source
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["county_favourites"](spark, sample_source)),
    )


@pytest.fixture
def lopsided_votes(spark):
    """Yield skewed votes, a third of which come from one viewer."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield spark.range(0, 30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) viewerid",
            "md5(hex(id)) partname",
            "2023 edition_year",
            "'Web' votemode",
            "1 vote",
        )


def test_count_votes_uses_skew_join_for_hot_viewer(spark, lopsided_votes):
    viewers_df = spark.range(30_000).selectExpr(
        "id viewerid", "id % 5 age_group", "id % 7 county", "id % 2 category"
    )
    participants_df = spark.range(100).selectExpr(
        "md5(hex(id)) partname", "id % 7 countyid"
    )
    assert "skew=true" in get_executed_plan(
        count_votes(lopsided_votes, viewers_df, participants_df)
    )


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_salted_join_distributes_hot_key_without_aqe(spark, lopsided_votes):
    viewers_df = spark.range(30_000).toDF("viewerid")
    is_hot = F.col("viewerid") == 0
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = count_rows_per_partition(
            salted_join(
                lopsided_votes, viewers_df, ["viewerid"], is_hot, "partname", 64
            )
        )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_prepartitioned_join_shuffles_only_iteration_state_and_avoids_skew(
    spark, lopsided_votes
):
    with PrepartitionedJoinSide(lopsided_votes, "viewerid", "partname") as static_side:
        joined_df = static_side.join(spark.range(30_000).toDF("viewerid"))
        partition_sizes = count_rows_per_partition(joined_df)
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIREMENTS")
            == 1
        )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4000


def test_recommendations_use_salted_join_on_rank(spark, small_source):
    plan = get_executed_plan(JOBS["participant_recommendations"](spark, small_source))
    assert re.search(r"Join \[rank#\w+, _salt#", plan)


def test_join_with_own_aggregate_uses_skew_join(lopsided_votes):
    counts_df = aggregate_by_skewed_key(
        lopsided_votes, ["viewerid"], F.count("*").alias("votes")
    )
    assert "skew=true" in get_executed_plan(lopsided_votes.join(counts_df, "viewerid"))


def test_update_from_uses_skew_join(spark, lopsided_votes):
    scores_df = spark.range(30_000).selectExpr("id viewerid", "5 vote")
    assert "skew=true" in get_executed_plan(
        update_from(lopsided_votes, scores_df, ["viewerid"], ["vote"])
    )


@pytest.fixture(scope="module")
def bucketed(spark, make_source, tmp_path_factory):
    """Return a source in which one viewer cast a third of the votes, and the directory of its bucketed copy."""
    timestamps = [
        parse_ts("2023-05-01") + timedelta(0, second) for second in range(30_000)
    ]
    votes = [
        (n % 3 and n % 5000, ts, "Web", 1, 2021 + n % 4, "Ann")
        for n, ts in enumerate(timestamps)
    ]
    source = make_source(
        **make_small_contest(
            viewers=[(n, 1, n % 2 + 1, 2) for n in range(5000)], votes=votes
        )
    )
    bucketed_dir = str(tmp_path_factory.mktemp("bucketed copy's"))
    JOBS["votes_bucketed_write"](spark, source, bucketed_dir, buckets=8)
    return source, bucketed_dir


@pytest.mark.parametrize(
    "name", ["vote_breakdown", "home_county_votes", "income_by_viewer_county"]
)
def test_reports_join_bucketed_votes_and_viewers_without_exchange(
    spark, bucketed, name
):
    source, bucketed_dir = bucketed
    with settings(spark, LARGE_INPUT_SETTINGS):
        baseline_df = JOBS[name](spark, source)
        bucketed_df = JOBS[name](spark, source, bucketed_dir=bucketed_dir)
        assert (
            count_shuffled_rows(bucketed_df) < 500
            and count_shuffled_rows(baseline_df) > 5000
        )
        assert bucketed_df.collect() == baseline_df.collect() != []
        plan_lines = get_executed_plan(bucketed_df).splitlines()
    (join_index,) = [
        i for i, line in enumerate(plan_lines) if "SortMergeJoin [viewerid" in line
    ]
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "Bucketed: true" in line and i > join_index
    ]
    assert "Exchange" not in "".join(plan_lines[join_index : scan_indices[1]])
    assert not spark.sql("show tables like 'tallyhouse*'").collect()


def test_hot_viewer_does_not_skew_buckets(spark, bucketed):
    with settings(spark, LARGE_INPUT_SETTINGS):
        (votes_df, viewers_df), (hot_votes_df, hot_viewers_df) = BucketedCopy(
            spark, bucketed[1]
        ).parts()
        partition_sizes = [
            count_rows_per_partition(votes_df.join(viewers_df, "viewerid")),
            count_rows_per_partition(hot_votes_df.join(hot_viewers_df, "viewerid")),
        ]
    assert (
        sum(map(sum, partition_sizes)) == 30_000
        and max(map(max, partition_sizes)) < 4000
    )


def test_bucketed_viewers_can_be_replaced_independently(
    spark, small_source, make_source, store_dir
):
    JOBS["vote_breakdown"](spark, small_source, bucketed_dir=store_dir)
    updated_source = make_source(viewers=[(4, 1, 1, 1)])
    result_df = JOBS["votes_bucketed_write"](
        spark, updated_source, store_dir, viewers_only=True
    )
    assert sorted(result_df.collect()) == [(2021, 4, 0), (2022, 1, 1), (2023, 3, 1)]
