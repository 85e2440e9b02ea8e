"""Corpus n-gram counts, stored in a sharded log-frequency Bloom filter.

Each text is ASCII-lowercased, split into words on ASCII whitespace and terminated with an end token. Tokens and n-grams
are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.log_bloom import get_addresses, build_shard, get_shard_ids
from tallyhouse.llm.support.arrays import mix64, split_words
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.execution import in_own_tasks, configure_workers, stage
from tallyhouse.llm.support.packets import pack, run_length_encode, unpack
from tallyhouse.llm.support.relay import BundledShuffle

# Words never contain spaces, so the leading space keeps these sentinels distinct from real tokens.
_START = np.uint64(xxh3_64_intdigest(b" start"))
_END = np.uint64(xxh3_64_intdigest(b" end"))
# Per-batch n-gram counts. Unigrams keep the full key for exact counting; higher orders only need a fingerprint.
_UNIGRAM_DTYPE = np.dtype([("key", np.uint64), ("count", np.uint32)])
_HIGHER_ORDER_DTYPE = np.dtype([("key", np.uint32), ("count", np.uint32)])
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "single": pa.bool_(), "packed": pa.binary()}
)
_SHARD_SCHEMA = "shard int, bits binary, tokens array<long>, counts array<long>"


class NGrams(NamedTuple):
    """N-gram hashes for a batch. `keys[n - 1]` has the n-gram ending at each token; text i starts at `offsets[i]`."""

    keys: list[np.ndarray]
    offsets: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class NGramCounts:
    """N-gram counts and summary statistics for a corpus.

    `shards` is a materialised table with one row per `shard` id below `shard_count`. Each row holds the Bloom filter
    `bits` and the shard's unigram `tokens` with their exact `counts`.
    """

    shards: DataFrame
    shard_count: int
    order: int
    texts: int
    tokens: int
    distinct_tokens: int

    def vocabulary(self) -> DataFrame:
        """Return each `token` with its exact `count`."""
        return self.shards.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract n-grams up to `order` from non-null texts. N-grams are truncated at the start of each text."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes(), words.offsets[1:], _END)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [tokens]
    for length in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _START
        keys.append(mix64(contexts + np.uint64(length)) + tokens)
    return NGrams(keys, offsets)


def count_ngrams(
    docs: DataFrame, order: int = 3, shard_text_bytes: int = 2**22
) -> NGramCounts:
    """Count all n-grams up to `order` in the full `text` of each row, using one shard per `shard_text_bytes` of text.

    A null text is treated as empty and contributes only its end token. Duplicate rows are counted each time, and other
    columns are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    configure_workers(spark)
    texts = docs.select(sanitize_text().alias("text"))
    text_count, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    shard_count = max(1, ceil((text_bytes or 0) / shard_text_bytes))

    # Pre-aggregate on the map side, so even the most frequent n-gram is shuffled only once per batch.
    shuffle = BundledShuffle(_PARTIAL_COUNTS_SCHEMA, "shard", shard_count)
    count_batch = partial(_count_batch, order=order, shard_count=shard_count)
    partial_counts = texts.mapInArrow(
        lambda batches: (shuffle.bundled(count_batch(batch)) for batch in batches),
        shuffle.bundle_type,
    )
    placeholder_columns = map(
        F.array, (F.col("id").cast("int"), F.lit(True), F.lit(b""))
    )
    shard_placeholders = spark.range(shard_count).select("id", *placeholder_columns)
    grouped_by_shard = in_own_tasks(
        shuffle.forwarded(partial_counts).union(shard_placeholders),
        "route",
        shard_count,
    )
    shards = stage(
        grouped_by_shard.applyInArrow(
            lambda bundles: _merge_into_shard(shuffle.unbundled(bundles)), _SHARD_SCHEMA
        )
    )
    shard_token_count = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    totals = shards.agg(F.sum(shard_token_count), F.sum(F.size("tokens"))).first()
    return NGramCounts(shards, shard_count, order, text_count, *totals)


def _count_batch(batch: pa.RecordBatch, order: int, shard_count: int) -> pa.Table:
    def pack_by_shard(
        shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, dtype: np.dtype
    ) -> pa.RecordBatch:
        distinct_shard_ids, run_lengths = run_length_encode(shard_ids)
        packed = pack(
            np.asarray(np.rec.fromarrays([keys.astype(dtype["key"]), counts], dtype)),
            run_lengths,
        )
        is_unigram = np.full(len(distinct_shard_ids), dtype == _UNIGRAM_DTYPE)
        return pa.record_batch(
            {
                "shard": distinct_shard_ids.astype(np.int32),
                "single": is_unigram,
                "packed": packed,
            }
        )

    tokens, *higher_order_keys = extract_ngrams(batch["text"], order).keys
    keys, counts = np.unique(tokens, return_counts=True)
    packed_batches = [
        pack_by_shard(get_shard_ids(keys, shard_count), keys, counts, _UNIGRAM_DTYPE)
    ]
    if higher_order_keys:
        addresses, counts = np.unique(
            get_addresses(np.concatenate(higher_order_keys), shard_count),
            return_counts=True,
        )
        packed_batches.append(
            pack_by_shard(addresses >> 32, addresses, counts, _HIGHER_ORDER_DTYPE)
        )
    return pa.Table.from_batches(packed_batches)


def _merge_into_shard(partial_counts: pa.Table) -> pa.Table:
    packed = partial_counts["packed"]
    is_unigram = partial_counts["single"]
    tokens, token_counts = _sum_packed_counts(packed.filter(is_unigram), _UNIGRAM_DTYPE)
    higher_order_keys, higher_order_counts = _sum_packed_counts(
        packed.filter(pc.invert(is_unigram)), _HIGHER_ORDER_DTYPE
    )
    bits = build_shard(
        np.concatenate([tokens, higher_order_keys]),
        np.concatenate([token_counts, higher_order_counts]),
    )
    shard_id = partial_counts["shard"][:1]
    return pa.table(
        {
            "shard": shard_id,
            "bits": [bits],
            "tokens": [tokens.view(np.int64)],
            "counts": [token_counts],
        }
    )


def _sum_packed_counts(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    entries, _ = unpack(packed, dtype)
    distinct_keys, inverse_indices = np.unique(entries["key"], return_inverse=True)
    return distinct_keys, np.bincount(
        inverse_indices, entries["count"], len(distinct_keys)
    ).astype(np.int64)
