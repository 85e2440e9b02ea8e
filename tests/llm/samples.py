"""Test data and brute-force reference implementations for the corpus operators. All words and texts are synthetic."""

from collections import Counter
from fractions import Fraction
from hashlib import sha256
from math import exp, sqrt
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from tests.support.tables import settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "ri", "mo", "na"],
    "su": ["sch", "ü", "ber", "ein", "ung", "lich", "ver", "zu"],
    "ро": ["ро", "ст", "ни", "ве", "да", "ло", "ми", "ка"],
}


def words(rng: Random, count, lang="ka"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: Random, count, lang="ka"):
    return " ".join(words(rng, count, lang))


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own columns, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'mine' `{name}`" for name in (*names, "odd.name")))


def table(source_dir, name):
    return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_runs(words, min_words=6, min_repeats=4):
    """Return the runs as (start, length, period) and the collapsed text by checking every period at every position."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.diff(
            word_ids[:-period] == word_ids[period:], prepend=False, append=False
        )
        for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if (length := end - start + period) >= max(min_words, min_repeats * period):
                periods.setdefault((start, length), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def summarize_runs(words):
    runs, collapsed_text = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(
            sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def poisson_count(doc_id, text, rate, seed=0):
    """Evaluate the inverse Poisson CDF at Spark's xxhash64 of the seed, ID and text hash. Nulls are skipped, as in Spark."""
    text_hash = 42 if text is None else xxh64_intdigest(text.encode(), 42)
    row_hash = xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    for value in (doc_id, text_hash):
        row_hash = (
            row_hash
            if value is None
            else xxh64_intdigest((value % 2**64).to_bytes(8, "little"), row_hash)
        )
    uniform = (row_hash >> 11) / 2**53
    probability = exp(-rate)
    copies = 0
    while (uniform := uniform - probability) >= 0:
        copies += 1
        probability *= rate / copies
    return copies


def reference_tempered_counts(docs):
    """Return each document's sample count, weighting sources by the square root of their character counts."""
    source_sizes = Counter()
    for row in docs:
        source_sizes[row["source"]] += len(row["text"] or "")
    scale = source_sizes.total() / sum(map(sqrt, source_sizes.values()))
    return [
        poisson_count(
            row["doc_id"], row["text"], scale / sqrt(source_sizes[row["source"]])
        )
        for row in docs
    ]


def small_arrow_batches(spark):
    return settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
