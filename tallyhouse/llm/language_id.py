"""Compression-based language identification: predict the language whose Zstandard dictionary compresses a text best.

See Benedetto et al., "Language Trees and Zipping" (Physical Review Letters, 2002). Each dictionary is a raw-content
dictionary made of plain-text passages in that language.
"""

from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.support.columns import document_key, sanitize_text
from tallyhouse.llm.support.execution import stage_coalesced, with_batch_columns

UNDETERMINED = "und"

_MAX_LANGUAGES = 512
_PASSAGE_CHARS = 128
# The fast strategy with a positive target length leaves literals uncompressed. Entropy coding would shrink them equally
# under every dictionary, making languages harder to distinguish.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "window_log": 20,
    "hash_log": 17,
}
# Texts are compressed in chunks of this size. In larger chunks, matches within the text would outweigh the dictionary.
_CHUNK_BYTES = 2048
# Zstandard does not search for matches in the last bytes of a block or compress tiny blocks, so each chunk is padded.
_PADDING = b" " + bytes(32)
_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


def train_dictionaries(
    docs: DataFrame, sample_documents: int = 2048, passages: int = 2048
) -> dict[str, bytes]:
    """Build a dictionary of up to `passages` 128-character passages per `lang`, most frequent language first.

    Passages are hash-sampled from the full `text` of up to `sample_documents` documents per language, which are also
    hash-sampled. Rows with a null language or no letters are ignored, and duplicate rows count once. Raises
    `ValueError` for more than 512 languages, which bounds the size of the sample and the dictionaries.
    """
    valid_docs = docs.filter(
        F.col("lang").isNotNull() & sanitize_text().rlike(_LETTER.pattern)
    )
    texts = valid_docs.select(
        "lang", F.xxhash64(document_key()).alias("lot"), sanitize_text().alias("text")
    )
    doc_hashes = stage_coalesced(texts.select("lang", "lot").distinct())
    languages = (
        doc_hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"more than {_MAX_LANGUAGES} languages")

    doc_sample = _sample_per_language(doc_hashes, sample_documents)
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0
    )
    candidates = texts.join(F.broadcast(doc_sample), ["lang", "lot"]).select(
        "lang", F.explode(passage_array).alias("passage")
    )
    passage_sample = _sample_per_language(
        stage_coalesced(candidates.distinct().withColumn("lot", F.xxhash64("passage"))),
        passages,
    )
    content = F.array_join(
        F.array_sort(F.collect_list(F.struct("lot", "passage")))["passage"], " "
    )
    content_by_lang = dict(passage_sample.groupBy("lang").agg(content).collect())
    return {row.lang: _normalize_text(content_by_lang[row.lang]) for row in languages}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each full `text` and add `lang_pred`, `score` and `rejected`, replacing any columns with those names.

    `lang_pred` is the language with the smallest compressed size, with ties broken by order in `dictionaries`. `score`
    is its margin, from 0 to 1: the relative size reduction over the next best option, including using no dictionary. A
    text is `rejected` if its score is below `min_margin`. Texts that are null or have no letters are labelled `und`,
    score 0 and are rejected, as are all texts if `dictionaries` is empty. Rows are classified independently, so
    duplicates are allowed.
    """
    classifier = docs.sparkSession.sparkContext.broadcast(
        _CompressionClassifier(dictionaries)
    )

    def classify_batch(texts: pa.Array) -> list[pa.Array]:
        predictions = [classifier.value.language_of(text) for text in texts.to_pylist()]
        return [
            pa.array(
                [UNDETERMINED if lang is None else lang for lang, _ in predictions],
                pa.string(),
            ),
            pa.array([margin for _, margin in predictions], pa.float64()),
            pa.array(
                [lang is None or margin < min_margin for lang, margin in predictions],
                pa.bool_(),
            ),
        ]

    return with_batch_columns(
        docs,
        sanitize_text(),
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hash (`lot`) for each language. Reads `df` twice.

    Hashes are uniformly distributed, so a language's row count gives a cutoff that keeps about twice the rows needed.
    Only those rows are sorted, however frequent the language is. The broadcast counts have one row per language.
    """
    fraction = (2 * sample_size + 100) / F.col("count")
    with_counts = df.join(F.broadcast(df.groupBy("lang").count()), "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked = with_counts.filter(F.col("lot") / 2.0**64 + 0.5 <= fraction).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= sample_size).select(df.columns)


def _normalize_text(text: str) -> bytes:
    """Lowercase, strip ASCII digits and punctuation, and collapse consecutive duplicate words, which add no signal."""
    return b" ".join(
        [
            word
            for word, _ in groupby(
                text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
            )
        ]
    )


class _CompressionClassifier:
    """Classifies texts by compressing them with each dictionary. Compressors are created lazily on the worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._languages = list(dictionaries)
        self._contents = list(dictionaries.values())

    def language_of(self, text: str) -> tuple[str | None, float]:
        if not self._languages or not _LETTER.search(text):
            return None, 0.0
        data = _normalize_text(text)
        chunks = [
            b" " + data[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_idx = int(np.argmin(sizes[:-1]))
        best_size = sizes.pop(best_idx)
        return self._languages[best_idx], max(0.0, 1 - best_size / min(sizes))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, followed by a baseline compressor with no dictionary."""
        params = zstandard.ZstdCompressionParameters(
            **_ZSTD_PARAMS, chain_log=6, search_log=1, write_content_size=False
        )
        raw_dicts = [
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in self._contents
        ]
        for dictionary in raw_dicts:
            dictionary.precompute_compress(compression_params=params)
        return [
            zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)
            for dict_data in [*raw_dicts, None]
        ]
