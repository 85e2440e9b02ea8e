from random import Random

import pytest

import corpus_pipeline
from tallyhouse.sources.staging import stage
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    random_text,
    reference_tempered_counts,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    rng = Random(1)
    texts = [
        random_text(rng, 100, "ka" if doc_id % 2 else "su") for doc_id in range(40)
    ]
    near_duplicate = texts[1].replace(" ", "\n", 1) + " and an ending"
    unique_line = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    edge_cases = {
        40: None,
        41: "12345",
        42: texts[0],
        43: f"{texts[3]}!\n{unique_line}",
        44: near_duplicate,
        45: long_text,
    }
    rows = [
        (n, text, "ka" if n % 2 else "su", "web" if n > 3 else None, len(text))
        for n, text in enumerate(texts)
    ]
    rows += [
        (doc_id, text, None, "web", None) for doc_id, text in edge_cases.items()
    ] + rows[5:6]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "score",
        "lines_kept",
        "copy",
        "kept",
        "token_ids",
    )

    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    identified, cleaned, deduplicated, mixed, encoded = (
        result.collect() for result in results[1:]
    )

    assert sorted(row.doc_id for row in identified) == sorted(
        [*range(40), 5, 42, 43, 44, 45]
    )
    assert {row.doc_id for row in cleaned} == {*range(40), 43, 44, 45}
    assert [row[1:5] for row in cleaned if row.doc_id == 43] == [
        (unique_line, "ka", "web", len(unique_line))
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 43, 45]
    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))
    assert {value for row in mixed for value in row[5:]} == {"mine"}
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_near_dedup_keeps_one_full_document_and_no_fragments(spark, tmp_path):
    rng = Random(2)
    lines = [random_text(rng, 40) for _ in range(12)]

    def make_variant(*edited_indices):
        return "\n".join(
            f"{line} and more" if index in edited_indices else line
            for index, line in enumerate(lines)
        )

    unique_line = random_text(rng, 200)
    texts = [
        make_variant(),
        make_variant(0, 1, 2),
        make_variant(5, 9),
        f"{lines[3]}\n{unique_line}",
        make_variant(11),
    ]
    rows = [(doc_id, text, "ka", "web", len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    unrelated_row = (4, random_text(rng, 50), "ka", "web", 0)
    docs = spark.createDataFrame([*rows[:4], unrelated_row], DOCUMENTS_SCHEMA)

    cleaned_df = stage(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    )
    assert cleaned_df.count() == 5
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, cleaned_df, str(tmp_path)
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(0, texts[0]), (3, unique_line), unrelated_row[:2]],
    )


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    """Twenty regular documents plus edge cases: null text, empty text, null ID, very long text and a duplicate row."""
    rng = Random(3)
    source_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, random_text(rng, 100), "ka", "web", 1) for doc_id in range(20)]
    rows += [
        (20, None, None, "web", None),
        (21, "", "ka", "web", 0),
        (None, random_text(rng, 100), None, "web", None),
    ]
    rows += [(22, random_text(rng, 50_000), "ka", None, None), rows[0]]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "document",
        "line",
        "keeper",
        "lot",
        "rejected",
    )
    docs.write.parquet(str(source_dir / "documents.parquet"))
    return docs, str(source_dir)


@pytest.mark.parametrize(
    "name, odd_ids",
    [
        ("language_id", [None, 22, 0]),
        ("line_dedup", [20, 21, None, 22, 0]),
        ("minhash_near_dedup", [20, 21, None, 22]),
        ("bpe_encoding", [20, 21, None, 22, 0]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, odd_docs, name, odd_ids):
    docs, source_dir = odd_docs
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, source_dir)
    texts_by_id = dict(docs["doc_id", "text"].collect())
    if name == "bpe_encoding":
        expected = [
            (doc_id, bool(texts_by_id[doc_id]), True)
            for doc_id in [*range(20), *odd_ids]
        ]
        assert_rows_equal(
            result_df.selectExpr("doc_id", "n_tokens > 0", "round_trip"), expected
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert_rows_equal(
            result_df["doc_id", "text"],
            [(doc_id, texts_by_id[doc_id]) for doc_id in [*range(20), *odd_ids]],
        )


def test_mixing_handles_edge_cases_in_isolation(spark, odd_docs):
    docs, source_dir = odd_docs
    rows = docs.collect()
    expected = [
        row
        for row, count in zip(rows, reference_tempered_counts(rows))
        for _ in range(count)
    ]
    assert_rows_equal(
        corpus_pipeline.mix_to_target_weights(spark, docs, source_dir), expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
    assert_rows_equal(result_df, [])
