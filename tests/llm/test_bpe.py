import os
import time
from hashlib import sha256
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Decoder, Encoder, decode, encode
from tallyhouse.llm.bpe_vocabulary import Vocabulary
from tallyhouse.llm.queries import bpe_round_trip
from tests.llm.samples import (
    table,
    make_documents_df,
    small_arrow_batches,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, get_executed_plan, collect_rows

many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0'sa0=.é語🎤",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "aaaa",
    " the",
    "࢏",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@many_examples
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_encode_matches_tokenizers_library(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_ids(library, text) for text in texts
    ]


def test_whitespace_contraction_and_special_token_combinations_match_tokenizers_library(
    encoder, library
):
    fragments = ["", " ", "\n", "'", "s", "l", "é", "1", ".", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=5)))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@many_examples
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_tokenizers_library(decoder, library, ids):
    decoded = decoder.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_pre_tokenizer_character_classes_match_tokenizers_library(vocabulary, library):
    text = "".join(
        f"a{chr(code_point)}1 "
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    pre_tokens = vocabulary.split([text])[0].cast(pa.string()).to_pylist()
    assert list(map(len, pre_tokens)) == [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_lists_match_naive_bpe(seed):
    rng = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"ab", *b"ab", *range(256, len(tokens))][:12], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def apply_merges(text):
        ids = list(text.encode())
        for left, right, token in merges:
            for pos in range(len(ids)):
                if ids[pos : pos + 2] == [left, right]:
                    ids[pos : pos + 2] = [token]
        return ids

    texts = ["".join(rng.choices("ab", k=length)) for length in range(60)]
    actual = Encoder(Vocabulary(tokens, list(range(256)), {}, merges)).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == list(map(apply_merges, texts))


def test_encode_time_scales_linearly_with_word_length(encoder):
    def time_encode(length):
        start_time = time.process_time()
        encoder.encode(pa.array(["ab" * length]))
        return time.process_time() - start_time

    time_encode(100)
    assert time_encode(400_000) < 30 * time_encode(40_000)


def test_handles_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a<|endoftext|> b",
        "x" * 50_000,
        "long text " * 100_000,
    ] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts).coalesce(1),
        "token_ids",
        "DECODED",
        "given_text",
    )
    with small_arrow_batches(spark):
        result_df = decode(encode(docs_df, vocabulary), vocabulary)
        assert result_df.columns == [
            "doc_id",
            "text",
            "given_text",
            "odd.name",
            "token_ids",
            "decoded",
        ]
        assert collect_rows(result_df) == [
            (doc_id, text, "mine", "mine", encode_ids(library, text), text or "")
            for doc_id, text in enumerate(texts)
        ]
    assert_rows_equal(encode(docs_df.limit(0), vocabulary), [])


def test_handles_invalid_token_ids_and_malformed_utf8(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(token_ids_df, vocabulary).collect()] == [
        "",
        "",
        "ab",
        "�",
    ]
    malformed_df = spark.range(1).selectExpr("string(x'61ff') text")
    assert decode(encode(malformed_df, vocabulary), vocabulary).first().decoded == "a�"


def test_sample_documents_round_trip_without_shuffle(spark, sample_source, library):
    expected = []
    for row in table(sample_source, "documents"):
        ids = encode_ids(library, row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = bpe_round_trip(spark, sample_source)
    assert_rows_equal(result_df, expected)
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tokenizer_path("word_bpe_49k.json"))
