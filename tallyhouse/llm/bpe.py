"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: encoding the pair's
bytes alone gives those two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder takes
the longest Aho-Corasick match at each position, falls back to shorter tokens while the match is incompatible with the
previous token, and backtracks when none is compatible. Each prefix has a unique encoding, so a failed position is never
retried and the running time is linear in the text length.
"""

from array import array
from functools import cached_property, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bpe_vocabulary import Vocabulary
from tallyhouse.llm.support.arrays import to_list_array, lengths_to_offsets
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.execution import with_batch_columns

_MAX_CACHE_ENTRIES = 2**18
_MAX_CACHED_LENGTH = 64


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text` without truncation into a `token_ids` column, replacing any existing column of that name.

    Null and empty texts have no tokens. Special tokens in the text map to their ids, and none are added. Rows are
    encoded independently, so duplicates are allowed. Other columns pass through; empty input gives empty output.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    return with_batch_columns(
        docs,
        sanitize_text(),
        lambda texts: [encoder.value.encode(texts)],
        "token_ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, replacing any existing column of that name.

    Special tokens are included in the output. A null list is treated as empty, null and unknown ids are skipped, and
    invalid UTF-8 becomes replacement characters. Empty input gives empty output.
    """
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(vocabulary))
    return with_batch_columns(
        df,
        F.col("token_ids"),
        lambda ids: [decoder.value.decode(ids)],
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and `decode` in a single pass, using one Python worker per task instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(vocabulary), Decoder(vocabulary))
    )

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return with_batch_columns(
        docs, sanitize_text(), round_trip_batch, "token_ids array<int>, decoded string"
    )


class Encoder:
    """Encodes batches of texts. Lookup tables are built lazily on each worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch, processing each distinct pre-token once and caching short ones across batches."""
        pretokens, text_offsets = self._vocabulary.split(texts.to_pylist())
        pretokens = pretokens.dictionary_encode()
        encode_cached = self._remembered
        encode_uncached = self._backtracker.encode
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            (
                encode_cached(pretoken)
                if len(pretoken) <= _MAX_CACHED_LENGTH
                else encode_uncached(pretoken)
            )
            for pretoken in distinct
        ]
        encodings = to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.fromiter(map(len, packed), np.int64) // 4,
        )
        ordered_encodings = encodings.take(pretokens.indices)
        return pa.ListArray.from_arrays(
            ordered_encodings.offsets.take(text_offsets), ordered_encodings.values
        )

    @cached_property
    def _backtracker(self) -> "_Backtracker":
        return _Backtracker(self._vocabulary)

    @cached_property
    def _remembered(self):
        return lru_cache(_MAX_CACHE_ENTRIES)(self._backtracker.encode)


class Decoder:
    """Decodes batches of token id lists using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        # Unknown ids map to an empty sentinel token at the end of the vocabulary.
        self._unknown = len(vocabulary.tokens)
        self._offsets = lengths_to_offsets(np.array([*map(len, vocabulary.tokens), 0]))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        output_offsets = lengths_to_offsets(lengths)
        data = self._bytes[
            np.repeat(starts - output_offsets[:-1], lengths)
            + np.arange(output_offsets[-1])
        ].tobytes()
        row_offsets = output_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in zip(row_offsets, row_offsets[1:])
            ],
            pa.string(),
        )


class _Backtracker:
    """Encodes a single pre-token. The automaton matches strings, so bytes are decoded as Latin-1."""

    def __init__(self, vocabulary: Vocabulary):
        self._special_ids = {
            text.encode(): token for text, token in vocabulary.special_ids.items()
        }
        self._merges = vocabulary.merges
        self._merge_ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._made_at = [-1] * len(vocabulary.tokens)
        self._lengths = [len(token) for token in vocabulary.tokens]

        # A token is reachable only if both of its parts are, and no earlier merge crosses the boundary between them.
        reachable = set(vocabulary.byte_ids)
        for rank, (left, right, token) in enumerate(self._merges):
            self._made_at[token] = rank
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        ids = {vocabulary.tokens[token].decode("latin-1"): token for token in reachable}

        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [None] * len(vocabulary.tokens)
        for token_text, token in ids.items():
            self._automaton.add_word(token_text, (token, len(token_text) - 1))
            prefixes = (
                token_text[:length] for length in range(len(token_text) - 1, 0, -1)
            )
            self._next_shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), None
            )
        self._automaton.make_automaton()
        # A full pair-compatibility table would have billions of entries, so compute and cache them on demand.
        self._compatible = lru_cache(_MAX_CACHE_ENTRIES)(self._stay_apart)

    def encode(self, pretoken: bytes) -> bytes:
        """Return the token ids of a non-empty pre-token, packed as 32-bit integers."""
        if pretoken in self._special_ids:
            return array("i", [self._special_ids[pretoken]]).tobytes()
        data = pretoken.decode("latin-1")
        longest_match = [0] * len(data)
        for end_index, (token, offset) in self._automaton.iter(data):
            longest_match[end_index - offset] = token

        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while True:
            end = position + lengths[token]
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(data):
                    return array("i", tokens).tobytes()
                position, token = end, longest_match[end]
                continue
            while next_shorter[token] is None:
                failed_positions.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = next_shorter[token]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge with a rank below `rank_limit` crosses the boundary between the two tokens.

        Undoes the merges that produced the tokens in reverse order, checking every pair adjacent at the boundary.
        """
        while self._merge_ranks.get((left, right), inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._merges[left_rank][1]
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one across the boundary takes precedence here.
                rank_limit = right_rank + 1
                right = self._merges[right_rank][0]
            else:
                return True
        return False
