"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file."""

import json
import re
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallyhouse.llm.support.arrays import lengths_to_offsets

# Byte-level BPE pre-tokenization distinguishes English contractions and three character classes: whitespace, letters
# and digits. All other characters are class 0.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_WHITESPACE_CLASS = 1
_CHAR_CLASS_PATTERNS = {_WHITESPACE_CLASS: r"\s", 2: r"\p{L}", 3: r"\p{N}"}


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class, using the Unicode version of `tokenizers`. Planes 4 and up are class 0."""
    char_classes = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        char_classes[
            _code_points(Replace(Regex(f"[^{pattern}]+"), "").normalize_str(characters))
        ] = char_class
    return char_classes


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, the ids of single-byte and special tokens, and the merges in rank order.

    Each merge is a tuple of (left, right, merged) token ids.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    special_ids: dict[str, int]
    merges: list[tuple[int, int, int]]
    character_kinds: np.ndarray = field(default_factory=_build_char_class_table)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Raises `ValueError` if it requires features beyond plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_by_id = {
            token: bytes(map(char_to_byte.get, text))
            for text, token in ids.items()
            if text not in special_ids
        }
        bytes_by_id |= {token: text.encode() for text, token in special_ids.items()}

        merges, known_tokens = [], set(char_to_byte)
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            known_tokens.add(left + right)
            merges.append((ids[left], ids[right], ids[left + right]))
        tokens = [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)]
        return cls(
            tokens, [ids[character] for character in char_to_byte], special_ids, merges
        )

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize `texts`, returning the UTF-8 pre-tokens and each text's offset into that array.

        A pre-token is a special token, a contraction, or a run of one character class; tokens never span pre-tokens.
        The last whitespace character before another run is split off, and is prepended to that run if it is a space.
        """
        joined = "".join(texts)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets)
            for match in special_pattern.finditer(joined, start, end)
        ]
        is_hard_boundary = np.zeros(len(joined) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(special_spans, np.intp)
        ] = True

        code_points = _code_points(joined)
        is_start = is_hard_boundary.copy()
        char_classes = self.character_kinds[code_points]
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_whitespace = (
            (char_classes[:-1] == _WHITESPACE_CLASS)
            & (char_classes[1:] != _WHITESPACE_CLASS)
            & ~is_hard_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        data = joined.encode() + b"\0"
        is_leading_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        offsets = np.flatnonzero(is_leading_byte)[is_start]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        return pretokens, np.searchsorted(np.flatnonzero(is_start), text_offsets)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, affixes or dropout is supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the file's character-to-byte mapping: visible Latin-1 maps to itself, other bytes count up from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
