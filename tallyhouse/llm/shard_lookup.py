"""Score texts against a Bloom filter of any size by shuffling lookup requests to its shards.

Consecutive rows are grouped into runs. Each run sends every shard the distinct n-grams that belong to it, as sorted
4-byte fingerprints, and receives one byte per fingerprint. Scoring recomputes the same sort order from the texts, so
responses carry no keys and the texts are shuffled only once. Each n-gram is requested once per run, however frequent.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.log_bloom import get_addresses, levels_to_counts, probe_shard
from tallyhouse.llm.ngram_counts import NGramCounts, NGrams, extract_ngrams
from tallyhouse.llm.support.columns import (
    restore_columns,
    prefix_columns,
    sanitize_text,
)
from tallyhouse.llm.support.execution import (
    repartition_for_compute,
    stage,
    with_batch_columns,
)
from tallyhouse.llm.support.packets import pack, run_length_encode, unpack
from tallyhouse.llm.support.relay import BundledShuffle

# Takes the n-grams of a batch of texts and a matrix of their counts from the filter, with one row per n-gram order.
Scorer = Callable[[NGrams, np.ndarray], list[pa.Array]]

_REQUEST_SCHEMA = pa.schema(
    {
        "lane": pa.int64(),
        "block": pa.int64(),
        "run": pa.int64(),
        "fingerprints": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "run": pa.int64(), "shard": pa.int32(), "levels": pa.binary()}
)
_FINGERPRINT = np.dtype(np.uint32)
_LEVEL = np.dtype(np.uint8)


def score_with_shard_lookup(
    docs: DataFrame,
    counts: NGramCounts,
    scorer: Scorer,
    output_ddl: str,
    lane_text_bytes: int = 2**23,
) -> DataFrame:
    """Add the columns in `output_ddl`, computed by `scorer` from the n-grams of each `text` and their counts.

    Each shard's requests are salted into lanes that each cover about `lane_text_bytes` of text, so the load per task
    stays bounded even when the scored corpus is much larger than the training corpus.
    """
    order = counts.order
    shard_count = counts.shard_count
    output_cols = StructType.fromDDL(output_ddl).names
    staged_docs = stage(_assign_blocks(docs))
    texts = staged_docs.select(
        "block", "row_no", sanitize_text("given_text").alias("text")
    )
    text_bytes, block_count = staged_docs.agg(
        F.sum("size"), F.count_if(F.col("row_no") == F.col("block"))
    ).first()
    lanes_per_shard = ceil((text_bytes or 1) / (shard_count * lane_text_bytes))
    request_shuffle = BundledShuffle(
        _REQUEST_SCHEMA, "lane", shard_count * lanes_per_shard
    )
    response_shuffle = BundledShuffle(_RESPONSE_SCHEMA, "block", block_count)

    def build_request_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            request_shuffle.bundled, _build_requests(batches, order, shard_count)
        )

    def build_response_bundles(request_bundles: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            response_shuffle.bundled(
                _probe_requests(request_shuffle.unbundled(request_bundles), shard)
            )
        )

    def score_block(block: pa.Table, response_bundles: pa.Table) -> pa.Table:
        run_scores = [
            pa.table(
                [run["row_no"], *_score_run(run, levels, scorer, order, shard_count)],
                ["row_no", *output_cols],
            )
            for run, levels in _match_responses_to_runs(
                block, response_shuffle.unbundled(response_bundles)
            )
        ]
        return pa.concat_tables(run_scores)

    # Each lane maps to shard `lane % shard_count`.
    first_lane = F.pmod(F.xxhash64("block"), F.lit(lanes_per_shard)) * shard_count
    lanes = F.sequence(
        F.col("shard").cast("long"),
        F.lit(shard_count * lanes_per_shard - 1),
        F.lit(shard_count),
    )
    requests = request_shuffle.forwarded(
        texts.withColumn("first_lane", first_lane).mapInArrow(
            build_request_bundles, request_shuffle.bundle_type
        )
    )
    shards = counts.shards.select("shard", "bits", F.explode(lanes).alias("route"))
    responses = stage(
        response_shuffle.forwarded(
            _apply_cogrouped(
                requests, shards, build_response_bundles, response_shuffle.bundle_type
            )
        )
    )
    scores = _apply_cogrouped(
        texts.withColumnRenamed("block", "route"),
        responses,
        score_block,
        f"row_no long, {output_ddl}",
    )
    return staged_docs.join(scores, "row_no").select(
        *restore_columns(docs.drop(*output_cols)), *output_cols
    )


def _assign_blocks(docs: DataFrame) -> DataFrame:
    """Prefix the input columns and add `row_no`, the text `size` and `block` (the first `row_no` in the batch)."""

    def compute_block_ids(batch: pa.StructArray) -> list[pa.Array]:
        return [batch.field("row_no").take(np.zeros(len(batch), np.int32))]

    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    numbered_docs = docs.select(
        *prefix_columns(docs),
        F.monotonically_increasing_id().alias("row_no"),
        size.alias("size"),
    )
    # Pass the text to the UDF so that it counts towards the Arrow batch size limit.
    return with_batch_columns(
        numbered_docs,
        F.struct("row_no", sanitize_text("given_text").alias("text")),
        compute_block_ids,
        "block long",
    )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    left, right = (
        repartition_for_compute(side, "route").groupBy("route")
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _build_requests(
    batches: Iterator[pa.RecordBatch], order: int, shard_count: int
) -> Iterator[pa.Table]:
    """Yield requests for each run: consecutive rows of one block in one batch, identified by their first `row_no`."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        row_numbers = batch["row_no"].to_numpy()
        run_starts = np.flatnonzero(
            (row_numbers == block_ids) | (np.diff(row_numbers, prepend=-2) != 1)
        )
        for start, end in pairwise([*run_starts, batch.num_rows]):
            keys = np.concatenate(extract_ngrams(batch["text"][start:end], order).keys)
            unique_addresses, _ = run_length_encode(
                np.sort(get_addresses(keys, shard_count))
            )
            shard_ids, lengths = run_length_encode(unique_addresses >> 32)
            lanes = shard_ids.astype(np.int64) + batch["first_lane"][start].as_py()
            source_ids = block_ids[start].repeat(len(shard_ids)), row_numbers[
                start
            ].repeat(len(shard_ids))
            yield pa.table(
                [
                    lanes,
                    *source_ids,
                    pack(unique_addresses.astype(_FINGERPRINT), lengths),
                ],
                schema=_REQUEST_SCHEMA,
            )


def _probe_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    fingerprints, lengths = unpack(requests["fingerprints"], _FINGERPRINT)
    levels = probe_shard(shard["bits"][0].as_py(), fingerprints)
    response_arrays = pa.repeat(shard["shard"][0], len(lengths)), pack(levels, lengths)
    return pa.table(
        [requests["block"], requests["run"], *response_arrays], schema=_RESPONSE_SCHEMA
    )


def _match_responses_to_runs(
    block: pa.Table, responses: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows of each run in a block, with the levels of its addresses in request order."""
    block = block.sort_by("row_no")
    responses = responses.sort_by([("run", "ascending"), ("shard", "ascending")])
    run_ids, response_starts = np.unique(responses["run"].to_numpy(), return_index=True)
    row_spans = pairwise(
        [*np.searchsorted(block["row_no"].to_numpy(), run_ids), block.num_rows]
    )
    for (row_start, row_end), (response_start, response_end) in zip(
        row_spans, pairwise([*response_starts, responses.num_rows])
    ):
        yield block[row_start:row_end], unpack(
            responses["levels"][response_start:response_end], _LEVEL
        )[0]


def _score_run(
    run: pa.Table, levels: np.ndarray, scorer: Scorer, order: int, shard_count: int
) -> list[pa.Array]:
    ngrams = extract_ngrams(run["text"].combine_chunks(), order)
    addresses = get_addresses(np.concatenate(ngrams.keys), shard_count)
    sort_indices = np.argsort(addresses)
    unique_addresses, repeats = run_length_encode(addresses[sort_indices])
    if len(unique_addresses) != len(levels):
        raise RuntimeError(
            f"{len(unique_addresses)} n-grams were asked for, but {len(levels)} were answered"
        )
    ngram_levels = np.empty(len(addresses), _LEVEL)
    ngram_levels[sort_indices] = levels.repeat(repeats)
    return scorer(ngrams, levels_to_counts(ngram_levels).reshape(order, -1))
