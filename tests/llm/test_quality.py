from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest
import regex
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.queries import quality_scores
from tests.llm.samples import (
    random_text,
    table,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_rows_equal, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def random_junk_text(rng, word_count):
    return " ".join(f"{word.upper()}!!" for word in words(rng, 5) * (word_count // 5))


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    texts = [
        random_text(rng, 80) if doc_id % 4 else random_junk_text(rng, 80)
        for doc_id in range(120)
    ]
    return make_documents_df(spark, texts), spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(120)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples)


def test_held_out_documents_meet_minimum_recall(spark, larger_source):
    labels = {row["doc_id"]: row["quality"] for row in table(larger_source, "labels")}
    scored_rows = quality_scores(spark, larger_source).collect()
    assert len(scored_rows) == len(table(larger_source, "documents"))
    for row in scored_rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall


def test_neighbour_votes_are_weighted_by_exact_cosine_similarity(spark, examples):
    docs, _ = examples
    model = fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) label"))
    similarities = model.examples.astype(float) @ model.examples.T
    nearest = np.argsort(-similarities)[:, :5]
    expected = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, axis=1),
    )
    actual = [row.score for row in score_quality(docs, model, neighbours=5).collect()]
    assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-5)


def term_vectors(text):
    """Yield square-root term frequency vectors for words, word shapes, and gaps between repeated words and bigrams."""

    def bucket_repeat_gaps(values):
        last_seen = {}
        for position, value in enumerate(values):
            yield (position - last_seen.get(value, position)).bit_length()
            last_seen[value] = position

    def get_word_shape(word):
        return regex.sub(
            r"(\p{Lu}+)|([^\P{L}\p{Lu}]+)|(\p{N}+)",
            lambda match: " Aa0"[match.lastindex],
            word,
        )

    tokens = text.lower().split()
    hashed = [
        [xxh3_64_intdigest(term.encode()) for term in terms]
        for terms in (tokens, map(get_word_shape, text.split()))
    ]
    for terms, num_buckets in zip(
        [
            *hashed,
            bucket_repeat_gaps(tokens),
            bucket_repeat_gaps(zip([None, *tokens], tokens)),
        ],
        (768, 192, 32, 32),
    ):
        counts = Counter(term % num_buckets for term in terms)
        yield np.sqrt([counts[bucket] for bucket in range(num_buckets)])


def test_unseen_text_scores_match_brute_force_model(spark):
    rng = Random(3)
    texts = [
        f"{random_text(rng, rng.randint(5, 80))} {random_junk_text(rng, rng.randint(0, 60))}"
        for _ in range(130)
    ]
    labels = np.array([rng.randint(0, 1) for _ in range(100)])
    tf_blocks = [np.array(block) for block in zip(*map(term_vectors, texts))]
    tfidf_blocks = [
        block * (1 + np.log(101 / (1 + (block[:100] > 0).sum(axis=0))))
        for block in tf_blocks
    ]
    features = np.hstack(
        [block / np.linalg.norm(block, axis=1, keepdims=True) for block in tfidf_blocks]
    )
    latent = features @ np.linalg.svd(features[:100], full_matrices=False).Vh[:12].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    similarities = latent[100:] @ latent[:100].T
    nearest = np.argsort(-similarities)[:, :5]
    expected = np.average(
        labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, axis=1),
    )

    docs = make_documents_df(spark, texts)
    model = fit_quality(
        docs,
        spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA),
        dimensions=12,
    )
    scored_df = score_quality(
        docs.filter("doc_id >= 100"), model, neighbours=5
    ).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_source, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{sample_source}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)),
        collect_rows(quality_scores(spark, sample_source)),
    )


def test_scores_edge_case_rows(spark, model):
    rng = Random(2)
    texts = [
        None,
        "",
        " \n",
        *[random_text(rng, 80)] * 2,
        random_junk_text(rng, 200_000),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            make_documents_df(spark, texts), "score", "given_text"
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "given_text", "odd.name", "score"]
    assert [row.score for row in scored_df.collect()] == [0.75, 0.75, 0.75, 1, 1, 0]


def test_ignores_invalid_labels_and_includes_all_tied_neighbours(spark):
    rows = [(1, "same"), (1, "same"), (2, None), (3, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality(
        with_conflicting_columns(docs, "label", "lot"),
        with_conflicting_columns(labels, "text"),
    )
    assert sorted(model.labels) == [0, 0, 1]
    assert score_quality(docs, model, neighbours=1).first().score == pytest.approx(0.5)


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs, labels = examples
    original_model, repartitioned_model = (
        fit_quality(df, labels, max_examples=30) for df in (docs, docs.repartition(3))
    )
    assert len(original_model.labels) == 30
    np.testing.assert_array_equal(original_model.examples, repartitioned_model.examples)


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_rows(score_quality(make_documents_df(spark, ["a"]), model)) == [
        (0, "a", 0.5)
    ]
    assert_rows_equal(score_quality(empty_df, model), [])
