from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_model import score_against_baseline, score_texts
from tallyhouse.llm.log_bloom import (
    build_shard,
    levels_to_counts,
    probe_shard,
    get_shard_ids,
)
from tallyhouse.llm.ngram_counts import count_ngrams, extract_ngrams
from tallyhouse.llm.queries import language_model_scores
from tallyhouse.llm.shard_lookup import score_with_shard_lookup
from tallyhouse.llm.support import relay
from tests.llm.samples import (
    random_text,
    table,
    make_documents_df,
    small_arrow_batches,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, collect_rows, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b",
    "KA\x0cka É\xa0é\x1cka",
    "twice",
    "twice",
    "ka ki " * 100_000,
]


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_ngrams(text):
    """Yield each token's (n-gram, context) pairs for orders 1 to 3."""
    padded = ["start", *reference_tokens(text)]
    for end in range(2, len(padded) + 1):
        spans = [(order, padded[max(0, end - order) : end]) for order in (1, 2, 3)]
        yield [((order, *ngram), (order - 1, *ngram[:-1])) for order, ngram in spans]


def quantise_count(count):
    return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0


def lookup_filter_counts(shard_bits, keys):
    """Return the estimated count of each key from the Bloom filter shards in `shard_bits`."""
    levels = np.array([probe_shard(bits, keys) for bits in shard_bits])
    return levels_to_counts(
        levels[get_shard_ids(keys, len(shard_bits)), np.arange(len(keys))]
    )


class BruteForceModel:
    def __init__(self, texts):
        self.texts = len(texts)
        self.unigrams = Counter(
            token for text in texts for token in reference_tokens(text)
        )
        self.grams = Counter(
            ngram
            for text in texts
            for token_ngrams in reference_ngrams(text)
            for ngram, _ in token_ngrams
        )
        self.total = self.unigrams.total() + len(self.unigrams) + 1

    def baseline(self, text):
        counts = [self.unigrams[token] for token in reference_tokens(text)]
        return sum(map(bool, counts)), sum(
            log10((count + 1) / self.total) for count in counts
        )

    def score(self, text):
        score = 0
        for (unigram, _), *higher_order_ngrams in reference_ngrams(text):
            probability = min(1, (quantise_count(self.grams[unigram]) + 1) / self.total)
            for ngram, context in higher_order_ngrams:
                if context_count := (
                    self.texts
                    if context[1:] == ("start",)
                    else quantise_count(self.grams[context])
                ):
                    probability = 0.8 * probability + 0.2 * min(
                        1, quantise_count(self.grams[ngram]) / context_count
                    )
            score += log10(probability)
        return score


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    phrases = [random_text(rng, 6) for _ in range(100)]
    return [" ".join(rng.choices(phrases, k=10)) for _ in range(200)] + EDGE_CASE_TEXTS[
        :-1
    ]


@pytest.fixture(scope="module")
def counts(spark, training):
    with small_arrow_batches(spark):
        return count_ngrams(
            with_conflicting_columns(make_documents_df(spark, training), "shard"),
            shard_text_bytes=10_000,
        )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    shard_ids = get_shard_ids(keys, 3)
    shard_bits = [
        build_shard(keys[shard_ids == shard_id], counts[shard_ids == shard_id])
        for shard_id in range(3)
    ]
    errors = lookup_filter_counts(shard_bits, keys) - [
        quantise_count(count) for count in counts.tolist()
    ]
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.03
        and np.mean(lookup_filter_counts(shard_bits, absent_keys) > 0) < 0.03
    )


def test_scores_match_brute_force_within_false_positive_tolerance(
    spark, training, counts
):
    texts = [*training[:50], random_text(Random(2), 300)]
    reference_model = BruteForceModel(training)
    actual = [
        row.score
        for row in score_texts(make_documents_df(spark, texts), counts)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        [reference_model.score(text) for text in texts], rel=0.05
    )
    assert sum(actual) == pytest.approx(
        sum(map(reference_model.score, texts)), rel=0.01
    )


def test_reversed_word_order_scores_lower(spark, training, counts):
    reversed_text = " ".join(reversed(training[0].split()))
    original_row, reversed_row = sorted(
        score_texts(
            make_documents_df(spark, [training[0], reversed_text]), counts
        ).collect()
    )
    assert reversed_row.score < 2 * original_row.score < 0


def test_edge_case_and_duplicate_rows_preserve_columns_and_score_consistently(
    spark, training, counts
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, training[:20] + EDGE_CASE_TEXTS),
        "score",
        "row_no",
        "block",
    )
    scored_df = score_texts(docs_df, counts)
    scored_duplicates_df = score_texts(docs_df.union(docs_df), counts)
    assert scored_duplicates_df.columns == [
        *docs_df.drop("score").columns,
        "n_tokens",
        "score",
    ]
    assert_rows_equal(scored_duplicates_df, collect_rows(scored_df) * 2)
    assert all(
        row.n_tokens == len(reference_tokens(row.text)) and row.score < 0
        for row in scored_df.collect()
    )


def test_multi_stage_shuffle_builds_identical_shards(
    spark, training, counts, monkeypatch
):
    monkeypatch.setattr(relay, "FAN_OUT", 3)
    multi_stage_counts = count_ngrams(
        make_documents_df(spark, training), shard_text_bytes=10_000
    )
    assert multi_stage_counts.shard_count > 3 and sorted(
        multi_stage_counts.shards.collect()
    ) == sorted(counts.shards.collect())


@pytest.mark.parametrize("fan_out", [relay.FAN_OUT, 12])
def test_shard_lookup_results_align_with_texts_across_batches_and_partitions(
    spark, training, counts, monkeypatch, fan_out
):
    def sum_counts(ngrams, counts_by_order):
        return [pa.array(ngrams.sum_by_text(sum(counts_by_order)))]

    monkeypatch.setattr(relay, "FAN_OUT", fan_out)
    shard_bits = [
        bits for _, bits in sorted(counts.shards.select("shard", "bits").collect())
    ]
    texts = training + training[:1] * 100
    all_ngrams = extract_ngrams(pa.array([text or "" for text in texts]), counts.order)
    (expected,) = sum_counts(
        all_ngrams, [lookup_filter_counts(shard_bits, keys) for keys in all_ngrams.keys]
    )
    # With multiple files per task, batch boundaries on read differ from those on write.
    with small_arrow_batches(spark), settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ):
        docs_df = make_documents_df(spark, texts).repartition(5)
        result_df = score_with_shard_lookup(
            docs_df, counts, sum_counts, "total double", lane_text_bytes=2000
        )
        assert_rows_equal(
            result_df.select("doc_id", "total"), list(enumerate(expected.to_pylist()))
        )


@pytest.mark.parametrize("broadcast_tokens", [1, 300, 10**6])
def test_baseline_is_exact_for_any_broadcast_limit(
    spark, training, counts, broadcast_tokens
):
    texts = [*training[:20], *EDGE_CASE_TEXTS, "never seen"]
    reference_model = BruteForceModel(training)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "rare", "n_known"
    )
    actual = score_against_baseline(
        docs_df.union(docs_df), counts, broadcast_tokens=broadcast_tokens
    ).collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert (row.n_known, row.base_score) == pytest.approx(
            reference_model.baseline(texts[row.doc_id]), rel=1e-9
        )


def test_empty_training_set_gives_zero_scores(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, ["a b"])
    counts = count_ngrams(empty_df)
    assert_rows_equal(score_against_baseline(docs_df, counts), [(0, 3, 0.0, 0, 0.0)])
    assert_rows_equal(score_against_baseline(empty_df, counts), [])


def test_held_out_sample_documents_score_better_than_baseline(spark, larger_source):
    texts = {row["doc_id"]: row["text"] for row in table(larger_source, "documents")}
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    reference_model = BruteForceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    actual = language_model_scores(spark, larger_source).collect()
    train_tokens = reference_model.unigrams.total()
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    for row in actual:
        assert (row.n_tokens, row.train_tokens) == (
            len(reference_tokens(texts[row.doc_id])),
            train_tokens,
        )
        assert (row.n_known, row.base_score) == pytest.approx(
            reference_model.baseline(texts[row.doc_id]), rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
