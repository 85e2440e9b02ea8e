"""Community detection in a bipartite graph of fans and the acts they support, by alternating label propagation.

Each node adopts the label whose link count most exceeds the count expected by chance. This increases bipartite
modularity at every step (Barber, Phys. Rev. E 76, 2007) and prevents a universally popular act from collapsing the
graph into one community. The cost is linear in the number of links because acts are never compared pairwise.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.link_blocks import MOST_LINKS, Arrays, LinkBlocks
from tallyhouse.operators.relational import aggregate_by_skewed_key
from tallyhouse.sources.staging import IterationStager, stage


@dataclass(frozen=True)
class Communities:
    """Community assignments: the `label` and `degree` of each `fan` and each `act`."""

    fans: DataFrame
    acts: DataFrame


def propagate_labels(links: DataFrame, min_gain: float, max_passes: int) -> Communities:
    """Start each act in its own community and propagate labels until a pass gains at most `min_gain` modularity.

    `links` holds distinct rows of `fan` and a numeric `act`, and is read more than once. Raises
    `RuntimeError` if the labels have not converged after `max_passes`.
    """
    acts = stage(
        links.groupBy("act").agg(
            F.count("*").alias("degree"), F.count("fan").alias("known_fans")
        )
    )
    total = acts.agg(F.sum("degree")).first()[0] or 1
    # Acts with too many links for one task, or with null-fan links (not in any block), are relabelled by aggregation.
    hot_acts = stage(
        acts.where(f"degree > {MOST_LINKS} or degree > known_fans").select(
            "act", "degree"
        )
    )
    flagged_links = links.select("fan", "act").join(hot_acts, "act", "left")
    hot_links = (
        None
        if hot_acts.isEmpty()
        else stage(flagged_links.where(F.col("degree").isNotNull()))
    )

    acts = acts.withColumn("label", F.col("act"))
    output_ddl = f"degree bigint, surplus double, label {dict(links.dtypes)['act']}"
    modularity = -1.0
    stager = IterationStager(links.sparkSession)
    with LinkBlocks(
        flagged_links.select("fan", "act", F.col("degree").isNull().alias("in_blocks"))
    ) as blocks:
        for _ in range(max_passes):
            with stager.next():
                fans = stage(
                    blocks.to_owners(
                        _label_shares(acts, "act", total), _best_labels, output_ddl
                    ).drop("surplus")
                )
                fan_labels = _label_shares(fans, "fan", total)
                acts = blocks.to_others(
                    fan_labels, _count_block_label_links, _best_labels, output_ddl
                )
                acts = stage(
                    acts
                    if hot_links is None
                    else acts.unionByName(
                        _best_labels_for_hot_nodes(hot_links, fan_labels)
                    )
                )
            previous_modularity, modularity = (
                modularity,
                (acts.agg(F.sum("surplus")).first()[0] or 0) / total,
            )
            if modularity - previous_modularity <= min_gain:
                return Communities(fans, acts.drop("surplus"))
    raise RuntimeError(
        f"the communities still improve by more than {min_gain} after {max_passes} passes"
    )


def merge_split_communities(
    links: DataFrame, communities: Communities, min_crossing_ratio: float = 0.25
) -> DataFrame:
    """Return the acts relabelled to merge communities that grew from different seeds in the same cluster.

    Two are merged if their crossing links exceed both chance and `min_crossing_ratio` times their internal links.
    """
    link_counts = stage(
        links.join(communities.fans.select("fan", F.col("label").alias("one")), "fan")
        .join(communities.acts.select("act", F.col("label").alias("other")), "act")
        .groupBy("one", "other")
        .count()
    )
    endpoints = link_counts.selectExpr(
        "one label", "count fan_ends", "0 act_ends", "if(one = other, count, 0) inside"
    ).union(link_counts.selectExpr("other", "0", "count", "0"))
    size_metrics = F.struct(
        *(F.sum(name).cast("double").alias(name) for name in endpoints.columns[1:])
    )
    sizes = aggregate_by_skewed_key(endpoints, ["label"], size_metrics.alias("size"))
    pairs = (
        link_counts.groupBy(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        .agg(F.sum("count").alias("crossing"))
        .join(sizes.toDF("low", "a"), "low")
        .join(sizes.toDF("high", "b"), "high")
    )
    expected_crossing = (
        F.expr("a.fan_ends * b.act_ends + b.fan_ends * a.act_ends")
        / link_counts.agg(F.sum("count")).scalar()
    )
    pairs_to_merge = pairs.where(
        F.col("crossing")
        > F.greatest(
            expected_crossing, min_crossing_ratio * F.expr("a.inside + b.inside")
        )
    )
    roots = connected_components(pairs_to_merge.select("low", "high")).toDF(
        "label", "root"
    )
    return communities.acts.join(roots, "label", "left").select(
        "act", F.coalesce("root", "label").alias("label"), "degree"
    )


def _label_shares(nodes: DataFrame, node_col: str, total: int) -> DataFrame:
    """Return each node's `label` and that label's `share` of all links on this side of the graph."""
    shares = aggregate_by_skewed_key(
        nodes, ["label"], (F.sum("degree") / total).alias("share")
    )
    return nodes.join(shares, "label").select(node_col, "label", "share")


def _count_label_links(links: Arrays) -> Arrays:
    """Return the link `count` per (label, node), sorted by label then node. The input may be partially aggregated."""
    label_ranks, _ = pd.factorize(links["label"], sort=True)
    pair_keys = label_ranks * (int(links["node"].max(initial=0)) + 1) + links["node"]
    sort_indices = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[sort_indices], prepend=-1))
    counts = (
        np.add.reduceat(links["count"][sort_indices], starts)
        if "count" in links
        else np.diff(starts, append=len(sort_indices))
    )
    first_indices = sort_indices[starts]
    return {name: links[name][first_indices] for name in ("node", "label", "share")} | {
        "count": counts.astype(np.int32)
    }


def _count_block_label_links(links: Arrays) -> Arrays:
    return _count_label_links(
        {name: column[links["weight"]] for name, column in links.items()}
    )


def _best_labels(links: Arrays) -> Arrays:
    """Return each node's `degree` and the `label` with the highest `surplus`, breaking ties by the greatest label."""
    candidates = _count_label_links(links)
    nodes = candidates["node"]
    degrees = np.bincount(nodes, candidates["count"]).astype(np.int64)
    surplus = candidates["count"] - degrees[nodes] * candidates["share"]
    max_surplus = np.full(len(degrees), -np.inf)
    best_indices = np.full(len(degrees), -1)
    np.maximum.at(max_surplus, nodes, surplus)
    tied_indices = np.flatnonzero(surplus == max_surplus[nodes])
    np.maximum.at(best_indices, nodes[tied_indices], tied_indices)
    best_indices = best_indices[best_indices >= 0]
    assignments = {
        "node": nodes[best_indices],
        "surplus": surplus[best_indices],
        "label": candidates["label"][best_indices],
    }
    return assignments | {"degree": degrees[assignments["node"]]}


def _best_labels_for_hot_nodes(links: DataFrame, fan_labels: DataFrame) -> DataFrame:
    """Compute `_best_labels` with DataFrame aggregations, so an act's `links` are never collected into one task."""
    label_counts = (
        links.join(fan_labels, "fan").groupBy("act", "degree", "label", "share").count()
    )
    surplus = F.col("count") - F.col("degree") * F.col("share")
    best_labels = label_counts.groupBy("act", "degree").agg(
        F.max(F.struct(surplus.alias("surplus"), "label")).alias("best")
    )
    return best_labels.select("act", "degree", "best.*")
