"""Test the distributed operators against brute-force reference implementations."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.claims import refused_claimants
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.fixed_point import solve_fixed_point
from tallyhouse.operators.periods import join_as_of, build_validity_periods
from tallyhouse.operators.ranking import number_rows, rank_by_total
from tests.support import tables
from tests.support.tables import assert_rows_equal

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
small_pairs = st.lists(
    st.tuples(st.integers(-3, 25), st.integers(-3, 25)),
    min_size=15,
    max_size=50,
    unique=True,
)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span several partitions even on small inputs."""
    with tables.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_across_range_partitions(spark, many_ranges, partitions):
    groups = {"hot": range(300), "small": range(3), None: range(40)}
    rows = [
        (group, 3 * position)
        for group, positions in groups.items()
        for position in positions
    ]
    df = spark.createDataFrame(rows, "grp string, x int").repartition(partitions)
    assert_rows_equal(
        number_rows(df, ["x"], "n", within=["grp"]),
        [(group, x, x // 3 + 1) for group, x in rows],
    )


def test_number_rows_globally_in_descending_order(spark, many_ranges):
    assert_rows_equal(
        number_rows(spark.range(200), [F.desc("id")], "n"),
        [(x, 200 - x) for x in range(200)],
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 4, 3), ("a", -1, 4), (None, 4, 1)]
    df = spark.createDataFrame([row[:2] for row in expected], "grp string, total int")
    assert_rows_equal(rank_by_total(df, ["grp"], "total", "place"), expected)


def reference_refused_claims(claims):
    keys_by_claimant = defaultdict(set)
    claimed_keys = set()
    refused = []
    for claimant, key in claims:
        keys_by_claimant[claimant].add(key)
    for claimant in sorted(keys_by_claimant):
        if claimed_keys & keys_by_claimant[claimant]:
            refused.append((claimant,))
        else:
            claimed_keys |= keys_by_claimant[claimant]
    return refused


@few_examples
@given(claims=small_pairs)
def test_refused_claimants_match_sequential_reference(spark, claims):
    df = spark.createDataFrame(claims, "who bigint, what int")
    assert_rows_equal(
        refused_claimants(df, "who", ["what"]), reference_refused_claims(claims)
    )


def test_conflict_chains_and_hot_key_claims_are_resolved_in_parallel(
    spark, many_ranges
):
    claims = [
        (claimant, claimant + 50 * step) for claimant in range(5000) for step in (0, 1)
    ]
    claims += [(claimant, 0) for claimant in range(5000, 8000)]
    refused_df = refused_claimants(
        spark.createDataFrame(claims, "who bigint, what int"), "who", ["what"]
    )
    assert_rows_equal(refused_df, reference_refused_claims(claims))
    assert "SinglePartition" not in tables.get_executed_plan(refused_df)


@few_examples
@given(links=small_pairs)
def test_connected_components_match_set_union_reference(spark, links):
    components = []
    for endpoints in (set(link) for link in links if link[0] != link[1]):
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if component not in overlapping
        ] + [endpoints.union(*overlapping)]
    result_df = connected_components(spark.createDataFrame(links, "a int, b int"))
    assert_rows_equal(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_long_path_is_one_component(spark):
    nodes = Random(1).sample(range(1000), 1000)
    result_df = connected_components(
        spark.createDataFrame(list(zip(nodes, nodes[1:])), "a int, b int")
    )
    assert_rows_equal(result_df, [(node, 0) for node in nodes])


@pytest.mark.parametrize("fan_out", [3, 64])
def test_as_of_join_returns_value_valid_at_event_time(spark, many_ranges, fan_out):
    rng = Random(2)
    changes = [("busy", None, 0), ("still", None, None)]
    changes += [("busy", ts, rng.choice([None, 1, 2])) for ts in range(0, 150, 3)]
    events = [
        (key, ts) for key in ("busy", "still", "unknown") for ts in range(-2, 152)
    ]
    periods_df = build_validity_periods(
        spark.createDataFrame(changes, "key string, since int, value int"),
        "key",
        "since",
        "value",
    )
    joined_df = join_as_of(
        spark.createDataFrame(events, "key string, at int"),
        periods_df,
        "key",
        "at",
        fan_out,
    )

    def get_value_as_of(key, ts):
        return [
            value
            for change_key, since, value in changes
            if change_key == key and (since is None or since <= ts)
        ][-1]

    expected = [
        (*event, get_value_as_of(*event)) for event in events if event[0] != "unknown"
    ]
    assert_rows_equal(joined_df.select("key", "at", "value"), expected)


def test_slow_contraction_converges_in_few_iterations(spark):
    initial_df = spark.createDataFrame(
        [(0.999, 0.0), (0.9, 0.0), (-0.5, 0.0)], "rate double, value double"
    )
    solved_df = solve_fixed_point(
        initial_df,
        lambda df: df.withColumn("next", F.expr("1 + rate * value")),
        1e-10,
        12,
    )
    rates, values = np.array(solved_df.collect()).T
    np.testing.assert_allclose(values, 1 / (1 - rates), rtol=1e-6)


def test_non_convergence_raises(spark):
    initial_df = spark.createDataFrame([(0.0,)], "value double")
    with pytest.raises(RuntimeError, match="no fixed point"):
        solve_fixed_point(
            initial_df,
            lambda df: df.withColumn("next", F.col("value") + 1),
            1e-9,
            max_passes=3,
        )
