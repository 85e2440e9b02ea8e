import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.merges import (
    classify_inserts,
    reconcile_column,
    update_from,
    upsert,
)
from tests.support.tables import assert_rows_equal


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "name string, n bigint")


def test_upsert_replaces_entire_map_and_last_write_wins(spark):
    schema = "name string, votes map<string, int>"
    existing_df = spark.createDataFrame(
        [("a", {"Phone": 2}), ("b", {"Phone": 1}), (None, {})], schema
    )
    batch_df = spark.createDataFrame(
        [("a", {"Web": 3}, 2), ("a", {"Web": 9}, 1), (None, None, 1)],
        f"{schema}, turn int",
    )
    merged_df = upsert(existing_df, batch_df, ["name"], order=["turn"]).orderBy("name")
    assert merged_df.collect() == [(None, None), ("a", {"Web": 3}), ("b", {"Phone": 1})]


def test_first_insert_per_key_wins(pairs):
    classified_df = classify_inserts(
        pairs(("a", 0)),
        pairs(("a", 1), ("a", 2), ("b", 2), ("b", None)),
        ["name"],
        ["n"],
    )
    assert_rows_equal(
        classified_df,
        [
            ("a", 1, "exists"),
            ("a", 2, "exists"),
            ("b", None, "inserted"),
            ("b", 2, "collision"),
        ],
    )


def test_update_writes_matched_nulls_and_preserves_unmatched_rows(pairs):
    source_df = pairs(
        ("a", None), ("b", 5), ("elsewhere", 1), ("elsewhere", 2), (None, 9)
    )
    updated_df = update_from(
        pairs(("a", 1), ("b", None), ("c", 3), (None, 4)), source_df, ["name"], ["n"]
    )
    assert_rows_equal(
        updated_df,
        [
            ("a", None, 1, True),
            ("b", 5, None, True),
            ("c", 3, 3, False),
            (None, 4, 4, False),
        ],
    )


def test_update_raises_when_multiple_source_rows_match(pairs):
    with pytest.raises(PySparkException, match="several source rows match"):
        update_from(pairs(("a", 1)), pairs(("a", 2), ("a", 3)), ["name"], ["n"]).select(
            "n"
        ).collect()


def test_reconcile_updates_only_when_both_values_are_non_null_and_differ(pairs):
    target_df = pairs(("a", 1), ("b", None), ("c", 3), ("d", 4), ("e", 5))
    reconciled_df = reconcile_column(
        target_df, pairs(("a", None), ("b", 2), ("c", 3), ("d", 0)), ["name"], "n"
    )
    assert_rows_equal(
        reconciled_df.select("name", "n"),
        [("a", 1), ("b", None), ("c", 3), ("d", 0), ("e", 5)],
    )
    assert_rows_equal(
        reconciled_df.filter("was_changed").select("name", "old_n"), [("d", 4)]
    )
