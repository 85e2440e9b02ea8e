"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A token's probability starts as its add-one smoothed unigram estimate and is interpolated with its relative frequency
after each longer context found in the filter (Jelinek-Mercer smoothing). Counts are read through repeated membership
probes. Each n-gram's count is capped by the counts of its prefix and suffix, which corrects most false positives.

The filter grows with the corpus, so it is never broadcast in full. Regardless of size, each shard is sent to the tasks
that probe it, and the probes are routed to the same tasks.
"""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ngram_counts import NGramCounts, NGrams
from tallyhouse.llm.shard_lookup import Scorer, score_with_shard_lookup
from tallyhouse.llm.support.arrays import to_list_array
from tallyhouse.llm.support.columns import restore_columns, prefix_columns
from tallyhouse.llm.support.execution import stage

_SCORE_SCHEMA = "n_tokens long, score double"
_TOKEN_SPLIT_SCHEMA = "known long, log_counts double, rare array<long>"


def score_texts(
    docs: DataFrame, counts: NGramCounts, context_weight: float = 0.2
) -> DataFrame:
    """Add `n_tokens` and `score`, the log10 probability of each full `text`, replacing any columns with those names.

    `context_weight` is the interpolation weight of a known context against the shorter ones. A null text is treated as
    empty and scored on its end token alone. A model trained on no texts scores every row as 0. Rows are scored
    independently, so duplicates are allowed, and empty input returns no rows.
    """
    return score_with_shard_lookup(
        docs, counts, _make_scorer(counts, context_weight), _SCORE_SCHEMA
    )


def score_against_baseline(
    docs: DataFrame,
    counts: NGramCounts,
    context_weight: float = 0.2,
    broadcast_tokens: int = 2**22,
) -> DataFrame:
    """Replace `text` with the `score_texts` columns and an exact-count baseline, `n_known` and `base_score`.

    `n_known` is the number of tokens seen in training, and `base_score` is the log10 probability under an add-one
    smoothed unigram model. Edge cases are handled as in `score_texts`. Tokens with more than 1 / `broadcast_tokens` of
    all occurrences are broadcast, since there are fewer than `broadcast_tokens` of them. Only rare tokens are joined,
    which avoids skewed join keys.
    """
    vocabulary = counts.vocabulary()
    is_common = F.col("count") > counts.tokens // broadcast_tokens
    common_vocab = [
        column.to_numpy() for column in vocabulary.filter(is_common).toArrow().columns
    ]
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(common_vocab)
    scorer = _make_scorer(counts, context_weight)

    def score_and_split_tokens(grams: NGrams, found: np.ndarray) -> list[pa.Array]:
        return scorer(grams, found) + _split_common_and_rare(
            grams, *vocab_broadcast.value
        )

    passthrough = docs.drop("text", "n_tokens", "score", "n_known", "base_score")
    texts = docs.select(*prefix_columns(passthrough), "text")
    scored = score_with_shard_lookup(
        texts, counts, score_and_split_tokens, f"{_SCORE_SCHEMA}, {_TOKEN_SPLIT_SCHEMA}"
    )
    scored = stage(
        scored.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    )

    rare_tokens = scored.select("row_no", F.explode("rare").alias("token")).join(
        vocabulary.filter(~is_common), "token"
    )
    rare_stats = rare_tokens.groupBy("row_no").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return scored.join(rare_stats, "row_no", "left").select(
        *restore_columns(passthrough),
        "n_tokens",
        "score",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log10(_smoothed_total(counts))).alias(
            "base_score"
        ),
    )


def _smoothed_total(counts: NGramCounts) -> int:
    """Return the add-one smoothing denominator: token count plus vocabulary size, plus one for the unknown token."""
    return counts.tokens + counts.distinct_tokens + 1


def _make_scorer(counts: NGramCounts, context_weight: float) -> Scorer:
    if not 0 <= context_weight < 1:
        raise ValueError("context_weight must be at least 0 and below 1")
    return partial(
        _score,
        starts=counts.texts,
        total=_smoothed_total(counts),
        context_weight=context_weight,
    )


def _score(
    grams: NGrams, found: np.ndarray, starts: int, total: int, context_weight: float
) -> list[pa.Array]:
    counts = found[0]
    probabilities = np.minimum((counts + 1) / total, 1)
    for higher_order_counts in found[1:]:
        context_counts = np.roll(counts, 1)
        context_counts[grams.offsets[:-1]] = starts
        counts = np.minimum(np.minimum(counts, context_counts), higher_order_counts)
        known = context_counts > 0
        probabilities[known] += context_weight * (
            counts[known] / context_counts[known] - probabilities[known]
        )
    return [
        pa.array(np.diff(grams.offsets)),
        pa.array(grams.sum_by_text(np.log10(probabilities))),
    ]


def _split_common_and_rare(
    grams: NGrams, common_tokens: np.ndarray, common_counts: np.ndarray
) -> list[pa.Array]:
    """Return each text's number of common tokens, their sum of log10(count + 1), and a list of its remaining tokens."""
    tokens = grams.keys[0].view(np.int64)
    lengths = np.diff(grams.offsets)
    vocab_idx = (
        pc.index_in(pa.array(tokens), pa.array(common_tokens))
        .fill_null(len(common_tokens))
        .to_numpy()
    )
    counts = np.append(common_counts, 0)[vocab_idx]
    num_common = grams.sum_by_text((counts > 0).astype(np.int64))
    rare_tokens = to_list_array(tokens[counts == 0], lengths - num_common)
    return [
        pa.array(num_common),
        pa.array(grams.sum_by_text(np.log10(counts + 1))),
        rare_tokens,
    ]
