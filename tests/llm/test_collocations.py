import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import phrase_counts
from tallyhouse.llm.collocations import (
    mine_collocations,
    score_phrases,
    top_collocations,
)
from tallyhouse.llm.phrase_counts import count_phrases
from tallyhouse.llm.queries import phrase_collocations
from tallyhouse.llm.support import relay
from tallyhouse.llm.support.execution import in_own_tasks
from tests.llm.samples import (
    random_text,
    table,
    small_arrow_batches,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, settings

DOCS_SCHEMA = "lang string, text string"


def reference_counts(docs, max_words, min_count):
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:end]))
                    for end in ends
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_scores(counts, absorbed_percent=100):
    max_superphrase_counts = defaultdict(int)
    for (lang, words), count in counts.items():
        for subphrase in {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in counts.items():
        if (
            len(words) > 1
            and 100 * max_superphrase_counts[lang, words] < absorbed_percent * count
        ):
            total = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:pos]], counts[lang, words[pos:]])
                for pos in range(1, len(words))
            ]
            scored_splits = [
                (left, right, total, 1000 * count * total // (left * right))
                for left, right in split_counts
            ]
            yield lang, " ".join(words), count, *min(
                scored_splits, key=lambda split: split[-1]
            )


def reference_ranking(rows, per_language):
    rank_by_lang = Counter()
    for row in sorted(rows, key=lambda row: (-row[-1], -row[2], row[1].encode())):
        rank_by_lang[row[0]] += 1
        if rank_by_lang[row[0]] <= per_language:
            yield *row, rank_by_lang[row[0]]


def make_overlapping_phrase_docs():
    """Generate documents from a small vocabulary and a few fixed phrases to produce overlapping, nested and tied phrases."""
    rng = Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "a\x01",
        "É",
        "é",
        "🎤",
        "ﬁ",
        "x\xa0y",
        "one two three",
        "p q r s t u v",
        "a a a a a a",
    ]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(120)
    ]
    return [(rng.choice(["en", "en", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize(
    "group_windows, fan_out", [(40, 2**14), (1000, 2**14), (2**19, 2**14), (1000, 3)]
)
def test_counts_are_exact_regardless_of_hot_phrases(
    spark, monkeypatch, group_windows, fan_out
):
    monkeypatch.setattr(relay, "FAN_OUT", fan_out)
    docs = make_overlapping_phrase_docs()
    with small_arrow_batches(spark):
        actual = count_phrases(
            spark.createDataFrame(docs, DOCS_SCHEMA), 5, 4, group_windows
        ).collect()
    expected = sorted(reference_counts(docs, 5, 4).items())
    assert (
        sorted(((lang, tuple(words)), count) for lang, words, count in actual)
        == expected
    )


@pytest.mark.parametrize(
    "block_rows, absorbed_percent", [(3, 100), (50, 60), (2**16, 100)]
)
def test_scores_match_reference_across_blocks_and_range_partitions(
    spark, block_rows, absorbed_percent
):
    counts = reference_counts(make_overlapping_phrase_docs(), 5, 6)
    rows = [(lang, list(words), count) for (lang, words), count in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            score_phrases(counts_df, 5, absorbed_percent, block_rows),
            reference_scores(counts, absorbed_percent),
        )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    base_count = 10**15
    counts = {
        (): 9 * base_count + 7,
        ("a",): 3 * base_count + 1,
        ("b",): 3 * base_count,
        ("c",): 3 * base_count + 2,
    }
    counts |= {
        ("a", "b"): 2 * base_count,
        ("b", "c"): 2 * base_count,
        ("a", "b", "c"): base_count + 11,
    }
    counts_df = spark.createDataFrame(
        [("en", list(words), count) for words, count in counts.items()],
        "lang string, words array<string>, count long",
    )
    expected = list(
        reference_scores({("en", words): count for words, count in counts.items()})
    )
    assert expected[-1] == (
        "en",
        "a b c",
        base_count + 11,
        3 * base_count + 1,
        2 * base_count,
        9 * base_count + 7,
        1500,
    )
    assert_rows_equal(score_phrases(counts_df, 3), expected)


def test_handles_edge_case_rows_and_ranking_ties(spark):
    edge_case_docs = [
        ("en", None),
        (None, ""),
        ("xx", " .\t"),
        ("de", "la " * 200_000),
        *[("fr", "ﬁ y. 🎤 z. b c")] * 3,
    ]
    docs = make_overlapping_phrase_docs() + edge_case_docs
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCS_SCHEMA), "count", "words", "group", "rank"
    )
    assert_rows_equal(
        top_collocations(mine_collocations(docs_df, 4, 3), 25),
        reference_ranking(reference_scores(reference_counts(docs, 4, 3)), 25),
    )


def test_hot_bigram_does_not_skew_group_sizes(spark, monkeypatch):
    rng, group_sizes = Random(2), []
    docs = [
        ("en", " ".join(f"of the {random_text(rng, 1)}" for _ in range(100)))
        for _ in range(300)
    ]

    def record_group_sizes(df, group, count):
        line_counts_df = df.groupBy(group).agg(
            F.sum(F.size(F.split(F.array_join("lines", "\n"), "\n")))
        )
        group_sizes.extend(row[-1] for row in line_counts_df.collect())
        return in_own_tasks(df, group, count)

    monkeypatch.setattr(phrase_counts, "in_own_tasks", record_group_sizes)
    counts_df = count_phrases(
        spark.createDataFrame(docs, DOCS_SCHEMA), 5, 100, group_windows=4000
    )
    assert ("en", ["of", "the"], 30_000) in counts_df.collect()
    assert max(group_sizes) < 8000


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_empty_or_null_input_returns_no_phrases(spark, docs):
    assert_rows_equal(
        top_collocations(
            mine_collocations(spark.createDataFrame(docs, DOCS_SCHEMA), min_count=1), 5
        ),
        [],
    )


def test_sample_documents_match_brute_force(spark, larger_source):
    docs = [(row["lang"], row["text"]) for row in table(larger_source, "documents")]
    expected = [
        (row[0], row[-1], *row[1:-1])
        for row in reference_ranking(
            reference_scores(reference_counts(docs, 5, 100)), 2000
        )
    ]
    result_df = phrase_collocations(spark, larger_source)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert expected
    assert_rows_equal(result_df, expected)
