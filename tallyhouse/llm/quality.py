"""A k-nearest-neighbours text quality classifier over latent semantic analysis (LSA) vectors.

See Deerwester et al., "Indexing by Latent Semantic Analysis" (JASIS 1990). The features are words, word shapes, and the
distances between repeated words and repeated bigrams. They are hashed into a fixed number of buckets, weighted by
inverse document frequency (IDF), and projected onto the top singular vectors of the training examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.arrays import (
    to_list_array,
    to_padded_matrix,
    hash_strings,
    lengths_to_offsets,
    mix64,
    split_words,
)
from tallyhouse.llm.support.columns import document_key, sanitize_text
from tallyhouse.llm.support.execution import stage, with_batch_columns

# Hash buckets per feature group: words, word shapes, word repeat distances, bigram repeat distances.
_FEATURE_WIDTHS = (768, 192, 32, 32)
# A word shape collapses each run of uppercase letters, other letters or digits to one symbol and keeps the rest.
_SHAPE_RULES = ((r"[^\P{L}\p{Lu}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
_TEXT_BATCH_SIZE = 512


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: IDF weights, LSA components, and the unit vectors and labels of the training examples."""

    term_weights: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the fraction of positive labels among each text's neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean(dtype=np.float64))
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            term_freqs = _term_frequencies(texts.slice(start, _TEXT_BATCH_SIZE))
            similarities = (
                _l2_normalize(
                    _apply_term_weights(term_freqs, self.term_weights) @ self.axes
                )
                @ self.examples.T
            )
            kth = -min(neighbours, len(self.labels))
            rows, neighbour_indices = np.nonzero(
                (similarities >= np.partition(similarities, kth, axis=1)[:, [kth]])
                & (similarities > 0)
            )
            weights = similarities[rows, neighbour_indices]
            total_weight = np.bincount(rows, weights, len(term_freqs))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(term_freqs)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + len(term_freqs)],
                where=total_weight > 0,
            )
        return scores


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit the model on the `text` of up to `max_examples` labelled documents, sampled by hash.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with no matching document are
    ignored. Duplicate rows count once, and a document with both labels is an example of each class. Null text is
    treated as empty. Regardless of text length, each example uses 4 kB during fitting and 4 bytes for each of the
    `dimensions` afterwards.
    """
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    labelled = (
        texts.select("document")
        .distinct()
        .join(valid_labels, F.col("document.doc_id") == F.col("doc_id"))
    )
    hashed = labelled.select(
        "document", "label", F.xxhash64("document", "label").alias("lot")
    )
    sample = texts.join(
        F.broadcast(stage(hashed.orderBy("lot").limit(max_examples))), "document"
    )

    def extract_features(batch: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                _term_frequencies(batch).ravel(),
                np.full(len(batch), sum(_FEATURE_WIDTHS)),
            )
        ]

    features = with_batch_columns(
        sample, F.col("text"), extract_features, "terms array<float>"
    )
    examples = (
        features.select("lot", "label", "terms")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    term_freqs = to_padded_matrix(examples["terms"], np.float32).reshape(
        examples.num_rows, sum(_FEATURE_WIDTHS)
    )
    term_weights = (
        1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    ).astype(np.float32)
    tfidf = _apply_term_weights(term_freqs, term_weights)
    components = (
        np.linalg.eigh(tfidf.T @ tfidf)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(term_freqs))]
        .copy()
    )
    return QualityModel(
        term_weights,
        components,
        _l2_normalize(tfidf @ components),
        examples["label"].to_numpy().astype(np.float32),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a `score` between 0 and 1 computed from the full `text`, replacing any existing column with that name.

    Each text is compared with every training example, and ties with the k-th neighbour are included. A text that is
    null, has no words or is similar to no example gets the positive rate of the training set, or 0.5 if that set is
    empty. Rows are scored independently, so duplicates are allowed.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        docs,
        sanitize_text(),
        lambda texts: [pa.array(broadcast_model.value.vote(texts, neighbours))],
        "score double",
    )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root-scaled term counts, with one row per text."""
    words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.indices]
    text_word_keys = word_hashes + mix64(text_indices)
    previous_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(word_hashes, 1), np.uint64(0)
    )
    feature_groups = (
        word_hashes,
        hash_strings(shapes)[words.indices],
        _log_repeat_distances(text_word_keys),
        _log_repeat_distances(text_word_keys + mix64(previous_hashes)),
    )
    counts = [
        np.bincount(
            text_indices * width + (terms % width).astype(np.intp),
            minlength=len(texts) * width,
        ).reshape(-1, width)
        for terms, width in zip(feature_groups, _FEATURE_WIDTHS)
    ]
    return np.sqrt(np.hstack(counts, dtype=np.float32))


def _log_repeat_distances(values: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each value's previous occurrence, or 0 for a first occurrence."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    log_distances = np.zeros(len(values), np.intp)
    log_distances[order[1:][is_repeat]] = np.frexp(np.diff(order)[is_repeat])[1]
    return log_distances


def _apply_term_weights(term_freqs: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Apply the IDF weights and L2-normalize each feature group so that all groups contribute equally."""
    return np.hstack(
        [
            _l2_normalize(group)
            for group in np.hsplit(
                term_freqs * term_weights,
                lengths_to_offsets(np.array(_FEATURE_WIDTHS))[1:-1],
            )
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
