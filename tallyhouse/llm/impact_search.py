"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (SIGIR 2006). Vectors are hash-partitioned into
shards. Within a shard, postings with the same dimension and quantised impact form a segment. Each batch of queries
processes the segments in descending order of absolute impact. The remaining contribution to a score from unprocessed
postings and quantisation error is bounded by the query norm times the norm of the vector's residual. A query terminates
early once this bound prunes all but a few top-k candidates, which are then rescored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.support.arrays import to_padded_matrix
from tallyhouse.llm.support.columns import is_finite
from tallyhouse.llm.support.execution import in_own_tasks, configure_workers, stage
from tallyhouse.operators.relational import union_all

# `components` and `postings` are stored as raw array bytes, using the narrowest integer type that fits.
_SHARD_SCHEMA = (
    "shard int, ids array<long>, components binary, component_type string, "
    "dimensions array<long>, impacts array<long>, bounds array<long>, postings binary"
)
_HIT_COLUMNS = ("query_no", "query_id", "vec_id", "score")
_QUERY_BATCH_SIZE = 512
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class ImpactIndex:
    """A materialised index with one row per non-empty shard. Shard ids are less than `shard_count`."""

    shards: DataFrame
    shard_count: int


def quantize_vector(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) for each component x, or null if the vector is null or contains a non-finite value.

    The query fails if a result does not fit in 64 bits.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error("a component overflows")
        )

    return F.when(is_finite(vector), F.transform(vector, quantize_component))


def build_index(
    vectors: DataFrame, shard_rows: int = 4096, impact_levels: int = 127
) -> ImpactIndex:
    """Build an index from `vec_id` and `vector`, an integer array of any magnitude. Other columns are ignored.

    Rows with a null id, vector or vector component are skipped. Shorter vectors are treated as zero-padded. Duplicate
    rows are indexed once per occurrence, and empty input produces an index that returns no hits.
    """
    configure_workers(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    shard_count = max(1, ceil(valid_vectors.count() / shard_rows))
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shard_count))
    )
    shards = in_own_tasks(sharded, "shard", shard_count)
    return ImpactIndex(
        stage(
            shards.applyInArrow(
                lambda table: _index_shard(table, impact_levels), _SHARD_SCHEMA
            )
        ),
        shard_count,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return each query's top `k` hits as query_id, rank (1-based), vec_id and score, breaking ties by smaller id.

    `queries` has `query_id` and `vector`, validated as in `build_index`. A query returns fewer than `k` rows if there
    are too few vectors, and duplicate queries each get their own results. `skip_own_id` excludes vectors whose id
    matches the query's. The job fails if a returned score would not fit in 64 bits.

    The shards stay in storage, and neither shards nor queries are shuffled. Queries are broadcast in blocks of about
    `block_bytes`, including space for their top hits, and the index is scanned once per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_workers(queries.sparkSession)
    valid_queries = stage(
        _filter_valid_vectors(queries, "query_id").withColumn(
            "query_no", F.monotonically_increasing_id()
        )
    )
    value_count = (
        valid_queries.agg(F.sum(F.size("vector") + len(_HIT_COLUMNS) * k)).first()[0]
        or 1
    )
    block_count = ceil(8 * value_count / block_bytes)
    results = []

    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    )
    in_range = F.col("score").between(_INT64_INFO.min + 1, _INT64_INFO.max - 1)
    score = (
        F.when(in_range, F.col("score"))
        .otherwise(F.raise_error("a score overflows"))
        .alias("score")
    )
    for block_id in range(block_count):
        block = valid_queries.filter(
            F.pmod(F.xxhash64("query_no"), F.lit(block_count)) == block_id
        ).toArrow()
        block_broadcast = queries.sparkSession.sparkContext.broadcast(
            block.combine_chunks()
        )
        scan = partial(
            _search_shards, queries=block_broadcast, k=k, skip_own_id=skip_own_id
        )
        hits = index.shards.mapInArrow(
            scan, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        top_hits = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
        results.append(stage(top_hits.select("query_id", "rank", "vec_id", score)))
        block_broadcast.destroy()
    return union_all(results)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    valid_df = df.filter(F.col(id_column).isNotNull() & F.forall("vector", F.isnotnull))
    return valid_df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )


def _index_shard(table: pa.Table, impact_levels: int) -> pa.Table:
    """Build a shard's index row, with vectors sorted by id and posting segments by descending absolute impact."""
    table = table.sort_by("vec_id")
    vectors = to_padded_matrix(table["vector"], np.int64)
    max_abs = min(int(np.abs(vectors.astype(np.float64)).max(initial=0)), 2**62)
    step = max(1, ceil(max_abs / impact_levels))
    component_dtype = np.min_scalar_type(-max_abs - 1)
    quantised = np.rint(vectors.clip(-max_abs, max_abs) / step).astype(np.int64) * step
    dimensions, postings = np.nonzero(quantised.T)
    impacts = quantised[postings, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    dimensions = dimensions[order]
    postings = postings[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
    )
    return pa.table(
        {
            "shard": table["shard"][:1],
            "ids": [table["vec_id"].to_numpy()],
            "components": [vectors.astype(component_dtype).tobytes()],
            "component_type": [component_dtype.name],
            "dimensions": [dimensions[segment_starts]],
            "impacts": [impacts[segment_starts]],
            "bounds": [np.append(segment_starts, len(postings))],
            "postings": [postings.astype(np.min_scalar_type(len(vectors))).tobytes()],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k hits across all shards in the partition."""
    query_batches = [
        query_batch
        for query_batch in queries.value.to_batches(_QUERY_BATCH_SIZE)
        if query_batch.num_rows
    ]
    top_hits = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)] * len(query_batches)
    for shard in (
        _Shard(batch.slice(row, 1))
        for batch in batches
        for row in range(batch.num_rows)
    ):
        for i, query_batch in enumerate(query_batches):
            top_hits[i] = _top_k_hits(
                np.hstack(
                    [top_hits[i], _search_shard(shard, query_batch, k, skip_own_id)]
                ),
                k,
            )
    for hits in top_hits:
        yield pa.record_batch(list(hits), _HIT_COLUMNS)


def _search_shard(
    shard: "_Shard", queries: pa.RecordBatch, k: int, skip_own_id: bool
) -> np.ndarray:
    query_nos = queries["query_no"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    weights = to_padded_matrix(queries["vector"], np.int64)[:, : shard.width]
    weights = np.pad(weights, ((0, 0), (0, shard.width - weights.shape[1])))
    candidates = shard.possible_members(
        weights, (query_ids[:, None] != shard.ids) | (not skip_own_id), k
    )
    top_hits = list(map(partial(shard.rescore, k=k), weights, candidates))
    query_idx = np.repeat(
        np.arange(len(top_hits)), [hits.shape[1] for hits in top_hits]
    )
    return np.vstack([query_nos[query_idx], query_ids[query_idx], np.hstack(top_hits)])


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    query_nos, _, vec_ids, scores = hits
    order = np.lexsort((vec_ids, ~scores, query_nos))
    ranks = np.arange(len(order)) - np.searchsorted(query_nos[order], query_nos[order])
    return hits[:, order[ranks < k]]


class _Shard:
    """A single index shard, deserialised for searching."""

    def __init__(self, shard_row: pa.Table | pa.RecordBatch):
        self.ids, dimensions, impacts, bounds = (
            shard_row[name][0].values.to_numpy()
            for name in ("ids", "dimensions", "impacts", "bounds")
        )
        components = np.frombuffer(
            shard_row["components"][0].as_buffer(),
            shard_row["component_type"][0].as_py(),
        )
        postings = np.frombuffer(
            shard_row["postings"][0].as_buffer(), np.min_scalar_type(len(self.ids))
        )
        self.width = len(components) // len(self.ids)
        self._vectors = components.reshape(len(self.ids), self.width)

        # Group segments into runs and record the residual norms after each. A run ends where the impact halves, but
        # only once the total norm has dropped by 80%: until then the bound is too loose to be worth checking.
        residuals = self._vectors.astype(np.float64)
        log2_impacts = np.log2(np.abs(impacts)).astype(int)
        norms = np.linalg.norm(residuals, axis=1)
        self._longest = norms.max()
        self._runs = []
        segments = []
        for log2_impact in np.unique(log2_impacts)[::-1]:
            for i in np.flatnonzero(log2_impacts == log2_impact):
                rows = postings[bounds[i] : bounds[i + 1]].astype(np.intp)
                residuals[rows, dimensions[i]] -= impacts[i]
                segments.append((dimensions[i], impacts[i], rows))
            residual_norms = np.linalg.norm(residuals, axis=1)
            if (
                residual_norms.sum() <= norms.sum() / 5
                or log2_impact == log2_impacts[-1]
            ):
                self._runs.append((segments, residual_norms))
                segments = []

    def possible_members(
        self, weights: np.ndarray, allowed: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a per-query mask of the `allowed` vectors that remain top-k candidates after pruning."""
        candidates = allowed.copy()
        query_norms = np.linalg.norm(weights, axis=1)
        # Quantisation at most doubles a component, so this bounds every partial sum.
        score_bound = 2 * self._longest * query_norms.max()
        acc_dtype = (
            np.int16
            if score_bound < 2**14
            else np.int32 if score_bound < 2**30 else np.float64
        )
        active = np.arange(len(weights))
        accumulators = np.zeros((len(self.ids), len(weights)), acc_dtype)
        for segments, residual_norms in self._runs:
            needs_pruning = candidates[active].sum(axis=1) > 4 * k
            active = active[needs_pruning]
            accumulators = np.ascontiguousarray(accumulators[:, needs_pruning])
            if not len(active):
                break
            weights_by_dim = np.ascontiguousarray(
                weights[active].T, np.result_type(acc_dtype, np.int64)
            )
            for dimension, impact, rows in segments:
                accumulators[rows] += (impact * weights_by_dim[dimension]).astype(
                    acc_dtype
                )

            partial_scores = np.where(candidates[active], accumulators.T, -np.inf)
            top_k_idx = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
            score_threshold = np.einsum(
                "qkd,qd->qk", self._vectors[top_k_idx], weights_by_dim.T
            ).min(axis=1)
            # The tolerance covers floating-point rounding error and can only retain extra candidates.
            upper_bounds = (
                partial_scores
                + np.outer(query_norms[active], residual_norms)
                + score_bound * 1e-9
            )
            candidates[active] = upper_bounds >= score_threshold[:, None]
        return candidates

    def rescore(
        self, weights: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the ids (row 0) and exact scores (row 1) of the top k candidates. Scores saturate on overflow."""
        fits_int64 = self._longest * np.linalg.norm(weights) < 2**62
        scores = self._vectors[candidates] @ (
            weights if fits_int64 else weights.astype(object)
        )
        top_k_idx = np.argsort(-scores, kind="stable")[:k]
        scores = (
            scores[top_k_idx]
            if fits_int64
            else scores[top_k_idx]
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        return np.stack([self.ids[candidates][top_k_idx], scores])
