from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.minhash import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.minhash_signatures import MinHash
from tallyhouse.llm.queries import minhash_near_dedup
from tests.llm.samples import (
    reference_components,
    table,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal


def brute_force_clusters(texts, shingle_words):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + shingle_words])
            for pos in range(max(1, len(words) - shingle_words + 1))
            if words
        }

    def is_near_duplicate(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    cluster_ids = reference_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            doc_id == cluster_ids[doc_id],
        )
        for doc_id in shingles
    ]


def numbered(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 160, 200])
def test_jaccard_estimates_correct_for_random_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    num_unshared = (200 - shared) // 2
    texts = [
        numbered(*span, f"p{pair}-")
        for pair in range(200)
        for span in ((0, 200 - num_unshared), (num_unshared, 200))
    ]
    signatures = np.frombuffer(
        b"".join(minhash.sketch(pa.array(texts))[2].to_pylist()), np.uint64
    ).reshape(200, 2, -1)
    assert signatures[0, 0].nbytes == 32 * bits
    estimates = [minhash.estimate(pair[0], pair[1:])[0] for pair in signatures]
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.015)
    if shared == 160:
        assert np.std(estimates) == pytest.approx((0.8 - minhash.cutoff) / 5, rel=0.2)


def test_all_pairs_at_threshold_share_an_lsh_band():
    texts = [
        numbered(*span, f"p{pair}-")
        for pair in range(3000)
        for span in ((0, 45), (5, 50))
    ]
    bands = np.array(MinHash(shingle_words=1).sketch(pa.array(texts))[3].to_pylist())
    assert (bands[0::2] == bands[1::2]).any(axis=1).all()
    assert (bands[0::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.01)


def test_clusters_chains_and_borderline_pairs_match_brute_force_with_small_tiles(spark):
    rng = Random(1)
    texts = [numbered(start, start + 100) for start in range(0, 200, 8)]
    for prefix, num_edits in (("close", 1), ("borderline", 2), ("distant", 4)):
        for variant in range(80):
            words = numbered(0, 120, prefix).split()
            for pos in rng.sample(range(120), num_edits):
                words[pos] = f"changed{variant}"
            texts += [" ".join(words), " ".join(words[: -rng.randint(1, 30)])][
                : 1 + variant % 2
            ]
    texts += [texts[30]] * 200
    rng.shuffle(texts)
    result_df = find_near_duplicates(make_documents_df(spark, texts), tile_bytes=60_000)
    assert_rows_equal(result_df, brute_force_clusters(dict(enumerate(texts)), 5))


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\x0btwo ",
        "two one",
        "one\xa0two",
        "É",
        "é",
    ]
    texts += [
        "a a a a a a",
        "a a a a",
        numbered(0, 8),
        numbered(0, 7),
        numbered(0, 103, "x"),
        numbered(0, 82, "x"),
    ]
    texts += [numbered(0, 100_000, "long"), numbered(9, 100_000, "long")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "member", "document", "kept"
    )
    expected = brute_force_clusters(dict(enumerate(texts)), 4)
    assert (expected[13], expected[15]) == ((13, 4, 12, False), (15, 79, 15, True))
    null_id_df = docs_df.filter("doc_id = 4").selectExpr("null", "* except (doc_id)")
    result_df = find_near_duplicates(
        docs_df.union(docs_df).union(null_id_df), MinHash(shingle_words=4)
    )
    assert_rows_equal(result_df, [*expected, *expected, (None, 1, 4, False)])


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (2, numbered(0, 50)),
        (2, numbered(0, 50)),
        (3, numbered(1, 50)),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "document"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*rows[i], "mine", "mine") for i in (0, 3, 4, 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(make_documents_df(spark, [])), [])


def test_sample_documents_match_brute_force(spark, larger_source):
    result_df = minhash_near_dedup(spark, larger_source)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_rows_equal(
        result_df,
        brute_force_clusters(
            {row["doc_id"]: row["text"] for row in table(larger_source, "documents")}, 4
        ),
    )
