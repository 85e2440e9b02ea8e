"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyhouse.llm.trigram_index import build_trigram_index
from tallyhouse.llm.trigram_queries import required_trigrams
from tests.llm.samples import table, make_documents_df
from tests.support.tables import get_executed_plan

# Each base rule as (plain regex, capture group holding the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(df):
    return sorted(
        ((doc_id, list(map(tuple, spans))) for doc_id, spans in df.collect()), key=repr
    )


def matches_trigram_query(text, pattern):
    query = required_trigrams(pattern)
    return not query.terms or query.evaluate(lambda trigram: trigram in text.lower())


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{32,}",
        "abc|d",
        "(abc)*",
        "a.c",
        "éèê",
        r"\p{L}abc",
        "[a[b]]cde",
        "[a&&b]cde",
        "(?iu)key",
    ],
)
def test_unindexable_patterns_require_no_trigrams(pattern):
    assert not required_trigrams(pattern).terms


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "cab", "abca", "[ab]", "[a-c]", "[^a]", ".", "é", ""]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{5}", "+?"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    PATTERNS.flatmap(
        lambda pattern: st.tuples(
            st.just(pattern), st.from_regex(pattern, fullmatch=True)
        )
    )
)
def test_trigram_query_has_no_false_negatives(example):
    pattern, text = example
    assert matches_trigram_query(text, pattern)


@pytest.mark.parametrize("size", [0, 20, 400])
def test_partial_index_contains_exact_postings_for_selected_trigrams(spark, size):
    rng = Random(3)
    texts = [
        "".join(rng.choices("abcDEF É\n🎤", k=length))
        for length in (0, 2, 3, 50, 400, 3000)
    ]
    all_postings = {
        (text.lower()[i : i + 3], doc_id)
        for doc_id, text in enumerate(texts)
        for i in range(len(text) - 2)
    }
    selected_trigrams = rng.sample(
        sorted({trigram for trigram, _ in all_postings}), size
    )
    index = build_trigram_index(
        make_documents_df(spark, [*texts, None]), selected_trigrams
    )
    postings = {
        (row.trigram, doc_id)
        for row in index.postings.collect()
        for doc_id in range(64)
        if row.bitmap >> doc_id & 1
    }
    assert postings == {
        posting for posting in all_postings if posting[0] in selected_trigrams
    }
