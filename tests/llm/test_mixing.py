import re
from collections import Counter
from math import exp, factorial

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    compute_temperature_weights,
)
from tallyhouse.llm.queries import source_mixture, mix_by_temperature
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    poisson_count,
    table,
    reference_tempered_counts,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, get_executed_plan, collect_rows


def make_per_source_df(spark, value_col, rows):
    return spark.createDataFrame(rows, f"source string, {value_col} double")


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "case when id < 16000 then 'web' when id < 19000 then 'books' end source"
    )
    return spark.range(20_000).selectExpr(
        "id doc_id", "repeat('x', int(id % 7)) text", source_expr
    )


def test_copy_counts_match_inverse_poisson_cdf_of_document_hash(spark, docs):
    rates = {"web": 0.3, "books": 2.5, None: 40.0}
    mixed_df = mix_sources(
        docs, make_per_source_df(spark, "rate", list(rates.items())), seed=7
    )
    expected = {
        doc_id: poisson_count(doc_id, text, rates[source], 7)
        for doc_id, text, source in docs.collect()
    }
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(),
        [(doc_id, copies) for doc_id, copies in expected.items() if copies],
    )


def test_sample_mixture_matches_brute_force(spark, larger_source):
    docs = table(larger_source, "documents")
    docs_with_counts = zip(docs, reference_tempered_counts(docs))
    expected = [
        (row["doc_id"], row["text"], copy + 1)
        for row, copies in docs_with_counts
        for copy in range(copies)
    ]
    assert_rows_equal(
        source_mixture(spark, larger_source).select("doc_id", "text", "copy"), expected
    )


def test_source_sizes_match_target_weights(spark, docs):
    weights_df = make_per_source_df(
        spark, "weight", [("web", 2.0), ("books", 5.0), (None, 3.0)]
    )
    mixed_df = mix_sources(
        docs,
        compute_sampling_rates(
            compute_source_sizes(docs, F.length("text")), weights_df, total=100_000
        ),
    )
    sizes = dict(mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert sizes == pytest.approx(
        {"web": 20_000, "books": 50_000, None: 30_000}, rel=0.04
    )


def test_copy_counts_follow_poisson_distribution(spark, docs):
    mixed_df = mix_sources(docs, make_per_source_df(spark, "rate", [("web", 1.5)]))
    copies_by_doc = (
        mixed_df.groupBy("doc_id").agg(F.sort_array(F.collect_list("copy"))).collect()
    )
    assert all(
        copy_numbers == list(range(1, len(copy_numbers) + 1))
        for _, copy_numbers in copies_by_doc
    )
    histogram = Counter(
        len(copy_numbers) for _, copy_numbers in copies_by_doc
    ) + Counter({0: 16_000 - len(copies_by_doc)})
    for count in range(7):
        expected = 16_000 * exp(-1.5) * 1.5**count / factorial(count)
        assert abs(histogram[count] - expected) < 4 * expected**0.5


def test_output_order_is_random_and_depends_only_on_seed(spark, docs):
    rates_df = make_per_source_df(spark, "rate", [("books", 2.0)])
    rows = collect_rows(mix_sources(docs, rates_df).select("doc_id", "copy"))
    assert rows == collect_rows(
        mix_sources(docs.repartition(3), rates_df).select("doc_id", "copy")
    )
    assert rows != collect_rows(
        mix_sources(docs, rates_df, seed=1).select("doc_id", "copy")
    )
    assert sum(prev < curr for prev, curr in zip(rows, rows[1:])) == pytest.approx(
        len(rows) / 2, rel=0.05
    )
    assert sum(prev[0] == curr[0] for prev, curr in zip(rows, rows[1:])) < 15


def test_skewed_source_is_sorted_into_balanced_partitions_without_range_sampling(
    spark, docs
):
    mixed_df = mix_sources(
        docs, make_per_source_df(spark, "rate", [("web", 1.0), ("books", 0.1)])
    )
    keys, partition_ids = zip(
        *mixed_df.select("shuffle_key", F.spark_partition_id()).collect()
    )
    assert list(keys) == sorted(keys)
    assert list(Counter(partition_ids).values()) == pytest.approx(
        [len(keys) / 8] * 8, rel=0.1
    )
    assert "rangepartitioning" not in get_executed_plan(mixed_df)


def test_sampling_rates_ignore_invalid_weights_and_empty_sources(spark):
    sizes_df = make_per_source_df(
        spark, "size", [("a", 9.0), ("b", 1.0), ("empty", 0.0), ("unwanted", 30.0)]
    )
    ignored_weights = [
        ("a", float("nan")),
        ("a", None),
        ("a", float("inf")),
        ("unwanted", -1.0),
        ("empty", 5.0),
        ("absent", 5.0),
    ]
    weights_df = make_per_source_df(
        spark, "weight", [("a", 4.0), ("a", 5.0), ("b", 1.0), *ignored_weights]
    )
    assert dict(
        compute_sampling_rates(sizes_df, weights_df).collect()
    ) == pytest.approx({"a": 4, "b": 4})
    assert dict(compute_temperature_weights(sizes_df, 0.5).collect())["a"] == 3


def test_handles_edge_case_rows_and_high_sampling_rate(spark):
    rows = [
        (None, None, None),
        (1, "", "rare"),
        (2, "twice", "some"),
        (2, "twice", "some"),
        (3, "y" * 10**6, "some"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        "count",
        "copy",
        "salt",
    )
    mixed_df = mix_sources(
        docs_df,
        make_per_source_df(
            spark, "rate", [(None, 50.0), ("rare", 20_000.0), ("some", 20.0)]
        ),
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "count",
        "salt",
        "odd.name",
        "copy",
        "shuffle_key",
    ]
    copy_stats = {
        row[0]: row[1:]
        for row in mixed_df.groupBy("doc_id").agg(F.count("*"), F.max("copy")).collect()
    }
    assert copy_stats[1][0] == copy_stats[1][1] == pytest.approx(20_000, abs=600)
    assert copy_stats[2][0] == 2 * copy_stats[2][1]
    assert 20 < copy_stats[None][0] < 80 and 5 < copy_stats[3][0] < 40


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        mix_by_temperature(spark.createDataFrame([], DOCUMENTS_SCHEMA)), []
    )


def test_plan_has_no_python_udfs_or_cartesian_products(spark, sample_source):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian",
        get_executed_plan(source_mixture(spark, sample_source)),
    )
