from math import floor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.llm import impact_search
from tallyhouse.llm.impact_search import build_index, search, quantize_vector
from tallyhouse.llm.queries import top_k_search
from tests.llm.samples import table, with_conflicting_columns
from tests.support.tables import assert_rows_equal, collect_rows


def brute_force_search(vectors, queries, k, skip_own_id):
    expected = []
    for query_id, weights in queries:
        candidates = [row for row in vectors if row[0] != query_id or not skip_own_id]
        top_k = sorted(
            (-sum(w * x for w, x in zip(weights, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


def run(spark, vectors, queries, k, skip_own_id=False, **index_options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id long, vector array<long>"),
        "shard",
        "score",
    )
    queries_df = with_conflicting_columns(
        spark.createDataFrame(queries, "query_id long, vector array<long>"),
        "block",
        "rank",
    )
    return search(
        build_index(vectors_df, **index_options),
        queries_df,
        k,
        skip_own_id,
        block_bytes=4000,
    )


def test_sample_embeddings_top_k_matches_brute_force(spark, larger_source):
    vectors = [
        (row["vec_id"], [floor(64 * x) for x in row["embedding"]])
        for row in table(larger_source, "embeddings")
    ]
    result_df = top_k_search(spark, larger_source)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(
        result_df,
        brute_force_search(
            vectors, [row for row in vectors if row[0] % 20 == 0], 20, True
        ),
    )


@pytest.mark.parametrize("magnitude, impact_levels", [(2, 32), (1000, 3), (10**8, 32)])
def test_search_is_exact_with_ties_coarse_impacts_and_large_values(
    spark, magnitude, impact_levels
):
    values = np.random.default_rng(1).integers(-magnitude, magnitude, (400, 6)).tolist()
    vectors = list(enumerate(values + [values[0]] * 200 + [[0] * 6]))
    queries = vectors[::20]
    result_df = run(
        spark, vectors, queries, 5, True, shard_rows=250, impact_levels=impact_levels
    )
    assert_rows_equal(result_df, brute_force_search(vectors, queries, 5, True))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, 1]),
        (1, [3, 1]),
        (2, [2]),
        (3, []),
        (4, [0, -1, 7]),
        (7, [2**31 + 5, 1]),
    ]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9])]
    queries = [*valid_rows, (8, [1, 1, 1, 1])]
    assert_rows_equal(
        run(spark, valid_rows + invalid_rows, queries + invalid_rows, 20),
        brute_force_search(valid_rows, queries, 20, False),
    )


def test_searches_large_vectors_and_raises_only_on_output_overflow(spark):
    vectors = [(0, [64, 0]), (1, [2_560_000_000, 0]), (2, [32, 32])]
    assert_rows_equal(
        run(spark, vectors, vectors[:1], 20, True),
        [(0, 1, 1, 163_840_000_000), (0, 2, 2, 2048)],
    )

    vectors = [
        (0, [2**63 - 1, 3 - 2**63]),
        (1, [-(2**63), -(2**63)]),
        *((n, [n % 7 - 5, 0]) for n in range(2, 60)),
    ]
    queries = [(0, [2**40, 2**40])]
    assert_rows_equal(
        run(spark, vectors, queries, 3), brute_force_search(vectors, queries, 3, False)
    )
    with pytest.raises(PySparkException, match="score overflows"):
        run(spark, vectors, queries, 60)
    with pytest.raises(PySparkException, match="component overflows"):
        spark.range(1).select(
            quantize_vector(F.array(F.col("id") + 1e18), 64)
        ).collect()


def test_empty_vectors_or_queries_return_no_rows(spark):
    assert_rows_equal(run(spark, [], [(1, [1])], 3), [])
    assert_rows_equal(run(spark, [(1, [1])], [], 3), [])


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.01], [float("nan")], [float("-inf")], [None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert (
        collect_rows(vectors_df.select(quantize_vector(F.col("vector"), 64)))
        == [([32, -1],)] + [(None,)] * 4
    )


def test_pruning_leaves_few_candidates_and_retains_top_k():
    vectors = np.random.default_rng(2).normal(0, 8, (3000, 32)).astype(np.int64)
    vectors_table = pa.table(
        {
            "shard": [0] * len(vectors),
            "vec_id": range(len(vectors)),
            "vector": list(vectors),
        }
    )
    shard_index = impact_search._index_shard(vectors_table, impact_levels=127)
    assert (np.diff(np.abs(shard_index["impacts"][0].as_py())) <= 0).all()
    candidate_mask = impact_search._Shard(shard_index).possible_members(
        vectors[:20], np.ones((20, len(vectors)), bool), 10
    )
    assert candidate_mask.sum(axis=1).max() <= 40
    assert np.take_along_axis(
        candidate_mask, np.argsort(-vectors[:20] @ vectors.T)[:, :10], axis=1
    ).all()
