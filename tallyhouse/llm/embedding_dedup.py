"""Near-duplicate embedding detection using a forest of random-projection spill trees.

See Dasgupta and Freund, "Random Projection Trees and Low Dimensional Manifolds" (STOC 2008), and Liu et al., "An
Investigation of Practical Approximate Nearest Neighbor Algorithms" (NIPS 2004). Each node is split by a random
hyperplane near its centroid, and vectors close to the hyperplane go to both children. Vectors that share a leaf in any
tree are compared exactly, and the verified links are merged into connected components.

A dense cluster is a node for which splitting would replicate more vectors than a tiled brute-force comparison. All
trees tend to find the same cluster, so each vector is assigned one primary cluster (`home`), and vectors with the same
primary cluster are compared only there. A cluster's core consists of the vectors within half the threshold angle of its
centroid. These are all linked by the triangle inequality, so their links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.arrays import to_padded_matrix, mix64
from tallyhouse.llm.support.columns import is_finite
from tallyhouse.llm.support.execution import configure_workers, stage, stage_coalesced
from tallyhouse.llm.support.tiles import compare_cells, replicate_to_cells
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import aggregate_by_skewed_key, union_all

# Maximum number of tree levels to descend in one pass before recomputing node sizes and centroids.
_LEVELS_PER_PASS = 8


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random-projection forest.

    `spill` is the overlap on each side of a hyperplane, in standard deviations of the projected distance of a pair at
    the threshold. With the default, a split separates about 1 in 70 such pairs, so eight trees of twenty levels miss
    about 1 in 70,000. Leaves with more than `tile_rows` vectors are compared across multiple tasks.
    """

    trees: int = 8
    leaf_rows: int = 256
    spill: float = 0.5
    tile_rows: int = 512
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.98, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Link rows with the same `label` whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its own). Similarity is
    computed in double precision, and no link is below the threshold. A row has no links if its label is null or its
    vector is null, zero or contains a non-finite value. Vectors of different dimensions are not compared. Duplicate
    rows count as separate vectors, null ids are skipped when choosing `component_id`, other columns are ignored, and
    empty input returns no rows.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    configure_workers(vectors.sparkSession)
    embedding = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull() & is_finite(embedding) & (_norm(embedding) > 0)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    hashed = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )

    # Collapse each group of exact duplicates into a single point, regardless of its size.
    value = F.first(
        F.struct("label", "embedding", _norm(embedding).alias("norm"))
    ).alias("value")
    aggregates = [F.min("vec_id").alias("first_id"), F.count("*").alias("copies")]
    deduplicated = hashed.filter(is_valid).groupBy("digest").agg(value, *aggregates)
    points = stage(
        deduplicated.select(
            F.monotonically_increasing_id().alias("member"), "*", "value.*"
        ).drop("value")
    )

    leaves, clusters = _build_forest(points, sqrt(2 - 2 * threshold), forest)
    assignments = stage_coalesced(_homes(leaves, clusters, points, threshold))
    links = stage_coalesced(
        _compare_in_leaves(points, leaves, assignments, threshold, forest).union(
            _count_core_links(assignments)
        )
    )
    roots = connected_components(links.select("member", "joined_to")).toDF(
        "member", "root"
    )
    degrees = links.groupBy("member").agg(F.sum("links").alias("links"))
    linked = points.join(degrees, "member", "left").join(roots, "member", "left")
    linked = linked.withColumn("root", F.coalesce("root", "member"))
    components = linked.join(
        aggregate_by_skewed_key(
            linked, ["root"], F.min("first_id").alias("smallest_id")
        ),
        "root",
    )

    component_id = F.coalesce("smallest_id", "vec_id")
    return (
        hashed.select("vec_id", "digest")
        .join(components, "digest", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _build_forest(
    points: DataFrame, radius: float, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Build all trees together and return the leaf memberships (`member`, `node`) and the dense cluster centroids.

    The trees share one root per label, so its statistics are computed once, and it is compared once if it stays a leaf.
    """
    vectors = points.select("member", "embedding", "norm")
    route = partial(_route_to_descendants, radius=radius, forest=forest)
    root = F.xxhash64(F.lit(forest.seed), "label", F.size("embedding"))
    members = points.select("member", root.alias("node"), F.lit(False).alias("cut"))
    leaves = []
    clusters = []
    start_nodes = F.array(
        [F.xxhash64("node", F.lit(tree)) for tree in range(forest.trees)]
    )
    is_dense = F.col("variance") <= 2 * radius**2
    is_cluster = is_dense & _is_brute_force_cheaper(radius, forest)
    while True:
        sizes = aggregate_by_skewed_key(
            members, ["node", "cut"], F.count("*").alias("size")
        ).filter(F.col("size") > forest.leaf_rows)
        oversized = stage_coalesced(
            _compute_centroids(
                members.drop("cut").join(sizes, "node").join(vectors, "member")
            )
        )
        clusters.append(oversized.filter(is_cluster))
        nodes_to_split = oversized.filter(~is_cluster).withColumn(
            "cut", F.col("cut") | is_dense
        )
        if nodes_to_split.isEmpty():
            return stage(union_all([*leaves, members]).drop("cut")), union_all(clusters)
        leaves.append(members.join(nodes_to_split, "node", "left_anti"))
        to_route = (
            members.drop("cut")
            .join(nodes_to_split, "node", "left_semi")
            .join(vectors, "member")
        )
        to_route = to_route.join(nodes_to_split, "node").withColumn(
            "node", F.explode(start_nodes)
        )
        members = stage(
            to_route.mapInArrow(route, "member long, node long, cut boolean")
        )
        start_nodes = F.array("node")


def _is_brute_force_cheaper(radius: float, forest: ForestConfig) -> Column:
    """Return whether a tiled comparison of a node replicates its vectors less than splitting it down to leaves.

    A dense node is compared once for all trees, unless it was split from a larger dense node (`cut`) and so differs per
    tree. Replication grows linearly with node size for tiling but sublinearly for splitting, so a large enough node is
    split unless nearly all of its vectors spill.
    """
    stddev = F.sqrt(F.greatest("variance", F.lit(1e-12)))
    # The fraction of a normal distribution within x standard deviations of the mean is approximately tanh(0.8 x).
    growth_factor = 1 + F.least(
        F.tanh(0.8 * forest.spill * radius / stddev), F.lit(0.99)
    )
    levels = F.log(F.col("size") / forest.leaf_rows) / F.log(2 / growth_factor)
    num_trees = F.when(F.col("cut"), 1).otherwise(forest.trees)
    return F.col("size") / forest.tile_rows <= num_trees * F.pow(growth_factor, levels)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the centroid (`centre`) of each node's unit vectors and their mean squared distance to it (`variance`)."""
    unit_vector = array_to_vector(F.transform("embedding", lambda x: x / F.col("norm")))
    centroids = members.groupBy("node", "size", "cut").agg(
        vector_to_array(Summarizer.mean(unit_vector)).alias("centre")
    )
    return centroids.withColumn("variance", 1 - _norm(F.col("centre")) ** 2)


def _route_to_descendants(
    batches: Iterator[pa.RecordBatch], radius: float, forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Route each vector down the number of levels expected to reduce its node to leaf size.

    A node's hyperplane and child ids are hashed from its id, so all tasks agree on them without storing the tree.
    """
    for batch in batches:
        unit_vectors = (
            to_padded_matrix(batch["embedding"], np.float64)
            / batch["norm"].to_numpy()[:, None]
        )
        centred = unit_vectors - to_padded_matrix(batch["centre"], np.float64)
        stddev = np.sqrt(batch["variance"].to_numpy())
        levels = np.minimum(
            np.ceil(np.log2(batch["size"].to_numpy() / forest.leaf_rows)) + 1,
            _LEVELS_PER_PASS,
        )
        dimension_hashes = mix64(np.arange(centred.shape[1]))
        rows = np.arange(batch.num_rows)
        nodes = batch["node"].to_numpy().view(np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
            signs = np.where(
                mix64(unique_nodes[:, None] ^ dimension_hashes) & 1, 1.0, -1.0
            )
            # Offset the hyperplane from the centroid so that it does not always split a dense cluster.
            offsets = 0.75 * mix64(unique_nodes).view(np.int64) / 2.0**63
            projections = (
                np.einsum("ij,ij->i", centred[rows], signs[node_idx])
                - offsets[node_idx] * stddev[rows]
            )
            below = projections < forest.spill * radius
            above = projections >= -forest.spill * radius
            rows = np.concatenate([rows[below], rows[above]])
            nodes = mix64(np.concatenate([nodes[below] + 1, nodes[above] + 2]))
            is_done = levels[rows] == level
            members = batch.select(["member", "cut"]).take(rows[is_done])
            yield members.add_column(1, "node", pa.array(nodes[is_done].view(np.int64)))
            rows, nodes = rows[~is_done], nodes[~is_done]


def _homes(
    leaves: DataFrame, clusters: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Assign each clustered point to its largest cluster, returning `member`, `copies`, `home` and `in_core`."""
    largest_cluster = F.max(F.struct("size", "node"))["node"].alias("node")
    assignments = (
        leaves.join(clusters.select("node", "size"), "node")
        .groupBy("member")
        .agg(largest_cluster)
    )
    products = F.zip_with("embedding", "centre", lambda x, y: x * y)
    unit_dot_product = F.aggregate(
        products, F.lit(0.0), lambda acc, x: acc + x
    ) / F.col("norm")
    # The tolerance covers rounding error. Vectors that it excludes from the core are compared normally.
    in_core = (
        F.zeroifnull(F.try_divide(unit_dot_product, _norm(F.col("centre"))))
        >= sqrt((1 + threshold) / 2) + 1e-9
    )
    enriched = assignments.join(points, "member").join(clusters, "node")
    return enriched.select(
        "member", "copies", F.col("node").alias("home"), in_core.alias("in_core")
    )


def _count_core_links(assignments: DataFrame) -> DataFrame:
    core_members = assignments.filter("in_core")
    sizes = aggregate_by_skewed_key(
        core_members,
        ["home"],
        F.sum("copies").alias("rows"),
        F.min("member").alias("joined_to"),
    )
    return core_members.join(sizes, "home").select(
        "member", (F.col("rows") - F.col("copies")).alias("links"), "joined_to"
    )


def _compare_in_leaves(
    points: DataFrame,
    leaves: DataFrame,
    assignments: DataFrame,
    threshold: float,
    forest: ForestConfig,
) -> DataFrame:
    """Find all links except those within a core, as `member`, a partial count of `links` and a connected `joined_to`.

    Within a leaf, pairs in the same exclusion group (`circle`) are skipped: they share a primary cluster, and either
    that cluster is a different leaf or both are in its core.
    """
    exclusion_group = F.when(
        (F.col("home") != F.col("node")) | F.col("in_core"), F.col("home")
    ).alias("circle")
    leaf_members = leaves.join(assignments, "member", "left").select(
        F.col("node").alias("group"), "member", "home", exclusion_group
    )
    group_sizes = (
        leaf_members.dropna(subset="circle").groupBy("group", "circle").count()
    )
    largest = aggregate_by_skewed_key(
        group_sizes,
        ["group"],
        F.max(F.struct("count", "circle"))["circle"].alias("largest_circle"),
    )
    is_probe = F.coalesce(
        F.col("circle") != F.col("largest_circle"), F.lit(True)
    ).alias("probe")
    members = leaf_members.join(largest, "group", "left").select(
        *leaf_members.columns, is_probe, F.lit(1).alias("weight")
    )
    point_details = points.select("member", "embedding", "norm", "copies").join(
        leaves.groupBy("member").agg(F.collect_list("node").alias("leaves")), "member"
    )
    cells = replicate_to_cells(stage(members), forest.tile_rows).join(
        point_details, "member"
    )
    return compare_cells(
        cells,
        partial(_find_links_in_cell, threshold=threshold),
        "member long, links long, joined_to long",
    )


def _find_links_in_cell(
    cell: pa.Table, first: np.ndarray, second: np.ndarray, threshold: float
) -> pa.Table:
    vectors = to_padded_matrix(cell["embedding"], np.float64)
    norms = cell["norm"].to_numpy()
    left, right = np.nonzero(
        vectors[first] @ vectors[second].T / np.outer(norms[first], norms[second])
        >= threshold
    )
    adjacency = np.zeros((cell.num_rows, cell.num_rows), bool)
    exclusion_groups = pc.coalesce(cell["circle"], cell["member"]).to_numpy()
    left, right = first[left], second[right]
    adjacency[left, right] = adjacency[right, left] = (
        exclusion_groups[left] != exclusion_groups[right]
    )

    has_link = adjacency.any(axis=1)
    cell = cell.filter(has_link)
    cluster_ids = pc.coalesce(cell["home"], cell["member"]).to_numpy()
    adjacency = adjacency[np.ix_(has_link, has_link)] & (
        (cluster_ids[:, None] == cluster_ids) | ~_shares_earlier_leaf(cell)
    )
    members = cell["member"].to_numpy()
    copies = cell["copies"].to_numpy()
    columns = {
        "member": members,
        "links": adjacency @ copies,
        "joined_to": _min_reachable_member(adjacency, members),
    }
    return pa.table(columns).filter(adjacency.any(axis=1))


def _shares_earlier_leaf(cell: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a lower id, and are counted there instead."""
    leaf_lists = cell["leaves"].combine_chunks()
    rows = pc.list_parent_indices(leaf_lists).to_numpy()
    leaves = leaf_lists.flatten().to_numpy()
    is_earlier = leaves < cell["group"].to_numpy()[rows]
    unique_leaves, columns = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((cell.num_rows, len(unique_leaves)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership @ membership.T > 0


def _min_reachable_member(adjacency: np.ndarray, members: np.ndarray) -> np.ndarray:
    min_members = members.copy()
    unvisited = np.ones(len(members), bool)
    for start in np.argsort(members):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_members[frontier], unvisited[frontier] = members[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_members
