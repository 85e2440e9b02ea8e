"""Near-duplicate document detection with b-bit MinHash LSH, verified by exact Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed first. Documents that match in an LSH band share a bucket, whose
best-connected member is its hub. Each member is first compared with its hubs, which resolves a cluster of duplicates in
linear time. Members still not connected to a hub are then compared with that hub's other members, in tiles. Every pair
that shares a bucket is therefore either compared or already connected, and only matching pairs are materialised.
"""

from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash_signatures import MinHash
from tallyhouse.llm.support.columns import document_key, sanitize_text
from tallyhouse.llm.support.execution import (
    stage_and_clean_up,
    stage,
    stage_coalesced,
    with_batch_columns,
)
from tallyhouse.llm.support.joins import prefiltered_join, filter_duplicate_keys
from tallyhouse.llm.support.tiles import compare_cells, replicate_to_cells
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import aggregate_by_skewed_key

# Per-document overhead added to the text size when sizing tiles. Also caps the number of tiny documents per tile.
_ROW_BYTES = 1024
_TILE_BYTES = 2**20
_SKETCH_SCHEMA = "n_shingles long, member binary, signature binary, bands array<long>"


def find_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_bytes: int = _TILE_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the scheme's threshold. A
    `text` that is null or has no words is never linked. Duplicate rows get the same result, null ids are skipped when
    choosing `component_id`, other columns are ignored, and empty input produces empty output. Texts are never
    truncated, and each task compares about twice `tile_bytes` of text at a time.
    """
    return _assign_components(docs, scheme, tile_bytes).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_bytes: int = _TILE_BYTES
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    is_canonical = F.col("document") == F.col("keeper")
    canonical_keys = stage_and_clean_up(
        docs.sparkSession,
        lambda: _assign_components(docs, scheme, tile_bytes)
        .filter(is_canonical)
        .select("document"),
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("given")
    ).dropDuplicates(["document"])
    return keyed_docs.join(canonical_keys, "document", "left_semi").select("given.*")


def drop_near_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Among `docs` whose `originals` share a `find_near_duplicates` component, keep the rows with the smallest id.

    This catches near duplicates that are no longer similar after line removal. A document matches an original that has
    the same `doc_id` and contains the longest line of its `text`. Unmatched documents are kept, as are all columns.
    """
    lines = F.split(sanitize_text(), "\n")
    longest_line = F.array_max(
        F.transform(
            lines, lambda line: F.struct(F.octet_length(line), line.alias("line"))
        )
    )["line"]

    def find_duplicate_docs() -> DataFrame:
        components = stage_coalesced(
            _assign_components(originals, scheme, _TILE_BYTES).select(
                "document", "keeper"
            )
        )
        duplicate_components = stage_coalesced(
            filter_duplicate_keys(components, "keeper").drop("sharers").distinct()
        )
        duplicate_originals = prefiltered_join(
            originals.select(document_key().alias("document"), "text"),
            duplicate_components,
            "document",
        )
        original_lines = duplicate_originals.select(
            "document.doc_id",
            "keeper",
            F.explode(F.transform(lines, _line_hash)).alias("line"),
        )
        doc_lines = docs.select(
            document_key().alias("document"),
            "doc_id",
            _line_hash(longest_line).alias("line"),
        )
        matched_docs = stage_coalesced(
            doc_lines.distinct().join(original_lines.distinct(), ["doc_id", "line"])
        )
        min_ids = aggregate_by_skewed_key(
            matched_docs, ["keeper"], F.min("doc_id").alias("smallest")
        )
        return (
            matched_docs.join(min_ids, "keeper")
            .filter(F.col("doc_id") != F.col("smallest"))
            .select("document")
        )

    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("given")
    )
    return keyed_docs.join(
        stage_and_clean_up(docs.sparkSession, find_duplicate_docs),
        "document",
        "left_anti",
    ).select("given.*")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _assign_components(docs: DataFrame, scheme: MinHash, tile_bytes: int) -> DataFrame:
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    sketched = with_batch_columns(texts, F.col("text"), scheme.sketch, _SKETCH_SCHEMA)
    sketches = stage(
        sketched.withColumn("weight", F.octet_length("text") + _ROW_BYTES).drop("text")
    )

    # Keep one row per distinct shingle set, keyed by its digest and represented by its first document.
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    first_doc = F.min_by(
        F.struct("document", "signature", "bands", "weight"), sort_key
    ).alias("first")
    shingle_sets = stage(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("member")
        .agg(first_doc)
        .select("member", "first.*")
    )

    roots = connected_components(
        _find_verified_links(shingle_sets, texts, scheme, tile_bytes)
    ).toDF("member", "root")
    sets_with_root = shingle_sets.join(roots, "member", "left").withColumn(
        "root", F.coalesce("root", "member")
    )
    sets_with_canonical = sets_with_root.join(
        aggregate_by_skewed_key(
            sets_with_root, ["root"], F.min_by("document", sort_key).alias("keeper")
        ),
        "root",
    )
    canonical_key = F.coalesce("keeper", "document")
    return sketches.join(
        sets_with_canonical.select("member", "keeper"), "member", "left"
    ).select(
        "document",
        "n_shingles",
        canonical_key.alias("keeper"),
        canonical_key["doc_id"].alias("component_id"),
        F.col("document.doc_id").eqNullSafe(canonical_key["doc_id"]).alias("kept"),
    )


def _find_verified_links(
    shingle_sets: DataFrame, texts: DataFrame, scheme: MinHash, tile_bytes: int
) -> DataFrame:
    """Return verified links that give the same connected components as comparing all pairs within each bucket."""
    hub_groups = stage_coalesced(_group_by_hub(shingle_sets))
    signatures = shingle_sets.select("document", "member", "signature")
    candidates = stage_coalesced(
        prefiltered_join(signatures, hub_groups.select("member"), "member", "left_semi")
    )
    candidate_texts = stage_coalesced(
        prefiltered_join(texts, candidates, "document")
        .dropDuplicates(["member"])
        .drop("document")
    )

    def verify_candidates(members: DataFrame, tile_size: int) -> DataFrame:
        cells = replicate_to_cells(
            members.select("group", "member", "weight", "probe", "family"), tile_size
        )
        find_links = partial(_find_links_in_cell, scheme=scheme)
        return stage_coalesced(
            compare_cells(
                cells.join(candidate_texts, "member"),
                find_links,
                "group binary, member binary",
            )
        )

    # The hub is the only probe, so smaller tiles balance the load better without replicating any other text.
    is_hub = F.col("member") == F.col("group")
    hub_links = verify_candidates(
        hub_groups.withColumns({"probe": is_hub, "family": F.col("member")}),
        tile_bytes // 4,
    )

    # `family` is the highest-ranked hub a set is linked to. Sets with the same `family` are already connected.
    link_results = hub_groups.join(
        hub_links.withColumn("linked", F.lit(True)), ["group", "member"], "left"
    )
    best_hub = F.max(F.when(F.col("linked"), F.struct("hub_reach", "group")))["group"]
    clusters = stage_coalesced(
        link_results.groupBy("member").agg(
            F.coalesce(best_hub, "member").alias("family")
        )
    )
    non_hub_members = (
        link_results.filter(~is_hub)
        .join(clusters, "member")
        .join(clusters.toDF("group", "hub_family"), "group")
    )
    is_unmatched = F.col("linked").isNull() & (F.col("family") != F.col("hub_family"))
    return hub_links.union(
        verify_candidates(
            stage_coalesced(non_hub_members.withColumn("probe", is_unmatched)),
            tile_bytes,
        )
    )


def _group_by_hub(shingle_sets: DataFrame) -> DataFrame:
    """Pair each hub (`group`) with every `member` of the buckets it is the hub of, including itself.

    A bucket's hub is the member with the largest total size across its shared buckets. In a cluster of duplicates, this
    is the member closest to the original. It is the same in most bands, so each member is compared with few hubs.
    """
    bands = shingle_sets.select("member", "weight", F.explode("bands").alias("bucket"))
    buckets = stage_coalesced(filter_duplicate_keys(bands, "bucket"))
    total_bucket_sizes = buckets.groupBy("member").agg(F.sum("sharers").alias("reach"))
    hubs = aggregate_by_skewed_key(
        buckets.join(total_bucket_sizes, "member"),
        ["bucket"],
        F.max(F.struct("reach", "member")).alias("hub"),
    )
    hub_columns = [
        F.col("hub.member").alias("group"),
        F.col("hub.reach").alias("hub_reach"),
    ]
    return (
        buckets.join(hubs, "bucket").select(*hub_columns, "member", "weight").distinct()
    )


def _find_links_in_cell(
    cell: pa.Table, probes: np.ndarray, partners: np.ndarray, scheme: MinHash
) -> pa.Table:
    """Link each probe to similar, not yet connected partners. Only pairs whose estimate meets the cutoff are verified."""
    members = cell["member"].to_pylist()
    texts = cell["text"].cast(pa.large_binary())
    signatures = np.frombuffer(
        b"".join(cell["signature"].to_pylist()), np.uint64
    ).reshape(cell.num_rows, -1)
    cluster_ids = (
        cell["family"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    get_shingles = cache(lambda row: scheme.shingles(texts[row].as_py()))
    threshold = Fraction(str(scheme.threshold))
    links = []
    for probe in probes:
        partners = partners[partners != probe]
        candidates = partners[cluster_ids[partners] != cluster_ids[probe]]
        estimates = scheme.estimate(signatures[probe], signatures[candidates])
        ranked_indices = np.argsort(-estimates)[
            : np.count_nonzero(estimates >= scheme.cutoff)
        ]
        for partner in candidates[ranked_indices]:
            if cluster_ids[partner] == cluster_ids[probe]:
                continue
            intersection_size = len(get_shingles(probe) & get_shingles(partner))
            union_size = (
                len(get_shingles(probe))
                + len(get_shingles(partner))
                - intersection_size
            )
            if (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            ):
                links.append({"group": members[probe], "member": members[partner]})
                cluster_ids[cluster_ids == cluster_ids[partner]] = cluster_ids[probe]
    return pa.Table.from_pylist(
        links, pa.schema({"group": pa.binary(), "member": pa.binary()})
    )
