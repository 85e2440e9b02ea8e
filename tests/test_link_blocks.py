"""Tests for message passing over edges split into multiple blocks, checked against brute-force results."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.operators import communities, link_blocks
from tallyhouse.operators.link_blocks import LinkBlocks
from tallyhouse.plans.models.following import _top_unseen_by_label
from tests.support.tables import assert_rows_equal, count_shuffled_rows

LINKS = Random(1).sample(
    [(fan, act) for fan in range(90) for act in range(-20, 20)], 1500
)


@pytest.fixture(autouse=True)
def three_blocks(monkeypatch):
    monkeypatch.setattr(link_blocks, "_FEWEST_LINKS", 501)


def test_message_passing_covers_all_edges_without_shuffling_them(spark):
    def sum_by_owner(edges):
        sums = np.bincount(edges["node"], edges["weight"] * edges["value"])
        return {"node": np.arange(len(sums)), "total": sums}

    expected_fan_totals = Counter()
    expected_act_totals = Counter()
    for fan, act in LINKS:
        expected_fan_totals[fan] += 2 * act
    for fan, act in LINKS:
        expected_act_totals[str(act)] += expected_fan_totals[fan]
    rows = [(fan, str(act), 2) for fan, act in LINKS] + [(None, "1", 2), (1, None, 2)]
    values_df = spark.range(-30, 30).selectExpr("string(id) act", "id value")
    with LinkBlocks(
        spark.createDataFrame(rows, "fan int, act string, weight int")
    ) as blocks:
        assert_rows_equal(
            blocks.to_owners(values_df, sum_by_owner, "total double"),
            expected_fan_totals.items(),
        )
        round_trip_df = blocks.there_and_back(
            values_df, lambda edges: sum_by_owner(edges)["total"][edges["node"]]
        )
        assert_rows_equal(round_trip_df, expected_act_totals.items())
        assert count_shuffled_rows(round_trip_df) <= 60 + 2 * 3 * 3


def reference_best_labels(edges, labels):
    degrees = Counter(node for node, _ in edges)
    volumes = Counter(labels[neighbour] for _, neighbour in edges)
    counts = Counter((node, labels[neighbour]) for node, neighbour in edges)
    modularity_gains = {
        pair: count - degrees[pair[0]] * (volumes[pair[1]] / len(edges))
        for pair, count in counts.items()
    }
    return dict(
        sorted(modularity_gains, key=lambda pair: (modularity_gains[pair], pair[1]))
    )


@pytest.mark.parametrize("most_links", [37, link_blocks.MOST_LINKS])
def test_label_propagation_matches_reference_regardless_of_skew_threshold(
    spark, monkeypatch, most_links
):
    monkeypatch.setattr(communities, "MOST_LINKS", most_links)
    result = communities.propagate_labels(
        spark.createDataFrame(LINKS, "fan int, act int"), min_gain=0.5, max_passes=2
    )
    act_labels = {act: act for _, act in LINKS}
    for _ in range(2):
        fan_labels = reference_best_labels(LINKS, act_labels)
        act_labels = reference_best_labels([edge[::-1] for edge in LINKS], fan_labels)
    assert_rows_equal(result.fans.select("fan", "label"), fan_labels.items())
    assert_rows_equal(result.acts.select("act", "label"), act_labels.items())


def test_recommendations_skip_top_ranked_participants_already_voted_for(spark):
    ranking_df = spark.range(1, 71).selectExpr(
        "7 label", "string(id) partname", "id rank"
    )
    fans_df = (
        spark.range(1)
        .selectExpr("explode(array(1L, 62L, 63L, 69L)) fan")
        .selectExpr("*", "7 label", "fan degree")
    )
    edges_df = (
        fans_df.join(ranking_df, "label")
        .filter("rank <= degree")
        .select("fan", "label", "partname")
    )
    expected = [
        (fan, str(fan + rank), rank)
        for fan in (1, 62, 63, 69)
        for rank in (1, 2)
        if fan + rank <= 70
    ]
    assert_rows_equal(_top_unseen_by_label(fans_df, ranking_df, edges_df, 2), expected)
