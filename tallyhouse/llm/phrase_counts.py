"""Compute exact counts of all frequent phrases with a single shuffle of the text.

See Berberich and Bedathur, "Computing n-Gram Statistics in MapReduce" (EDBT 2013). Each word starts one window, which
extends to the end of its segment, capped at the maximum phrase length. Every occurrence of a phrase is a prefix of
exactly one window, so partitioning and sorting the windows by prefix counts all phrase lengths at once.

A hot prefix such as "of the" would skew a single task. Hot phrases are therefore pre-aggregated map-side, and each
window is partitioned by its shortest non-hot prefix. The set of hot phrases affects load balance, never the counts.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.support.arrays import (
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    mix64,
)
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.execution import (
    in_own_tasks,
    configure_workers,
    stage,
    stage_coalesced,
)
from tallyhouse.llm.support.relay import BundledShuffle

UNKNOWN_LANGUAGE = "und"

# Punctuation and line feed through carriage return delimit segments. Spaces and tabs only delimit words.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SEPARATOR_TRANSLATION = bytes.maketrans(
    _SEGMENT_DELIMITERS + b"\t", b"\n" * len(_SEGMENT_DELIMITERS) + b" "
)

_SAMPLES_PER_GROUP = 256
_MAX_HOT_PHRASES = 2**22
_HOT_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "key": pa.uint64(), "lines": pa.string(), "count": pa.int64()}
)
_PARTITIONED_WINDOWS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "group": pa.int64(),
        "hot_words": pa.int32(),
        "lines": pa.string(),
        "count": pa.int64(),
    }
)
_PHRASE_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, group_windows: int = 2**19
) -> DataFrame:
    """Return `lang`, `words` and `count` for each phrase of up to `max_words` that occurs at least `min_count` times.

    The result includes the empty phrase, whose count is the language's total word count. Each task sorts about
    `group_windows` windows at a time. The broadcast is limited to 2^22 hot phrase hashes (32 MB).
    """
    spark = docs.sparkSession
    configure_workers(spark)
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))

    rate = min(1.0, _SAMPLES_PER_GROUP / group_windows)
    sample = stage_coalesced(
        texts.mapInArrow(
            partial(_sample_prefix_keys, max_words=max_words, rate=rate),
            "length int, key long",
        )
    )
    sample_size = sample.where(F.col("length") == 1).count()
    groups = max(
        ceil(sample_size / rate / group_windows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skewed_keys = (
        sample.groupBy("key")
        .count()
        .where(F.col("count") > max(1.0, sample_size / groups / 8))
    )
    top_keys = skewed_keys.orderBy(F.desc("count"), "key").limit(
        min(_MAX_HOT_PHRASES, 8 * max_words * groups)
    )
    hot_keys = spark.sparkContext.broadcast(
        np.sort(top_keys.toArrow()["key"].to_numpy().view(np.uint64))
    )

    shuffle = BundledShuffle(_PARTITIONED_WINDOWS_SCHEMA, "group", groups)
    partition_fn = partial(
        _partition_windows, max_words=max_words, hot=hot_keys, groups=groups
    )
    partitioned = texts.mapInArrow(
        lambda batches: map(shuffle.bundled, partition_fn(batches)), shuffle.bundle_type
    )
    phrase_counts = in_own_tasks(
        shuffle.forwarded(partitioned), "route", groups
    ).applyInArrow(
        lambda bundles: pa.concat_tables(
            _count_group(shuffle.unbundled(bundles), min_count)
        ),
        from_arrow_schema(_PHRASE_COUNTS_SCHEMA),
    )
    return stage(
        phrase_counts.select(
            "lang", F.array_remove(F.split("phrase", " "), "").alias("words"), "count"
        )
    )


class _Windows:
    """Tokenized texts of a single language, with the length of the window starting at each word."""

    def __init__(self, lang: str, texts: pa.Array, max_words: int):
        joined = b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
        characters = np.frombuffer(
            joined.lower().translate(_SEPARATOR_TRANSLATION), np.uint8
        )
        is_segment_end = characters == ord("\n")
        in_word = ~is_segment_end & (characters != ord(" "))
        starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T + 1
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(ends - starts), characters[in_word])
        )
        self.words = pa.LargeStringArray.from_buffers(len(starts), *buffers).cast(
            pa.string()
        )

        segment_offsets = np.searchsorted(starts, np.flatnonzero(is_segment_end))
        words_to_segment_end = np.repeat(
            segment_offsets[1:], np.diff(segment_offsets)
        ) - np.arange(len(starts))
        self.lengths = np.minimum(words_to_segment_end, max_words)
        encoded = self.words.dictionary_encode()
        self._hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        self.lang = lang
        self.root = np.array([xxh3_64_intdigest(lang.encode())], np.uint64)

    def extended(self, keys: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the partition keys of the `length`-word prefixes at `starts`, given the `keys` for `length - 1`."""
        return mix64(keys + self._hashes[starts + length - 1])

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return _join_words(self.words, starts, lengths)


def _windows_by_language(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_Windows]:
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for lang in batch["lang"].unique():
            yield _Windows(
                lang.as_py(),
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                max_words,
            )


def _sample_prefix_keys(
    batches: Iterator[pa.RecordBatch], max_words: int, rate: float
) -> Iterator[pa.RecordBatch]:
    """Yield the partition key of every prefix in a random sample of the windows."""
    rng = np.random.default_rng(0)
    for windows in _windows_by_language(batches, max_words):
        starts = np.flatnonzero(rng.random(len(windows.lengths)) < rate)
        keys = windows.root.repeat(len(starts))
        for length in range(1, max_words + 1):
            keys = windows.extended(keys, starts, length)
            yield pa.record_batch(
                {
                    "length": np.full(len(keys), length, np.int32),
                    "key": keys.view(np.int64),
                }
            )
            has_next_word = windows.lengths[starts] > length
            starts = starts[has_next_word]
            keys = keys[has_next_word]


def _partition_windows(
    batches: Iterator[pa.RecordBatch], max_words: int, hot: Broadcast, groups: int
) -> Iterator[pa.Table]:
    """Yield blocks of windows by group and hot prefix length, then the task's partial counts of hot phrases."""
    hot_counts = _HOT_COUNTS_SCHEMA.empty_table()
    for windows in _windows_by_language(batches, max_words):
        starts = np.arange(len(windows.lengths))
        blocks = []
        keys = windows.root.repeat(len(starts))
        batch_counts = [
            pa.table(
                [[windows.lang], windows.root, [""], [len(starts)]],
                schema=_HOT_COUNTS_SCHEMA,
            )
        ]
        for length in range(1, max_words + 1):
            keys = windows.extended(keys, starts, length)
            is_hot = _isin_sorted(keys, hot.value)
            blocks.append(
                _blocks(
                    windows,
                    starts[~is_hot],
                    _get_group_ids(keys[~is_hot], groups),
                    length - 1,
                )
            )

            starts, keys = starts[is_hot], keys[is_hot]
            hot_phrases = pa.table(
                {
                    "key": keys,
                    "lines": windows.phrases(starts, np.full(len(starts), length)),
                }
            )
            hot_phrases = hot_phrases.group_by(
                hot_phrases.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            batch_counts.append(
                pa.table(
                    [
                        pa.repeat(windows.lang, hot_phrases.num_rows),
                        *hot_phrases.columns,
                    ],
                    schema=_HOT_COUNTS_SCHEMA,
                )
            )
            has_next_word = windows.lengths[starts] > length
            starts = starts[has_next_word]
            keys = keys[has_next_word]
        yield pa.Table.from_batches(blocks)
        hot_counts = _sum_counts(pa.concat_tables([hot_counts, *batch_counts]))
    lang, keys, lines, counts = hot_counts.columns
    group_ids = _get_group_ids(keys.to_numpy(), groups).astype(np.int64)
    yield pa.table(
        [lang, group_ids, pa.nulls(len(lang), pa.int32()), lines, counts],
        schema=_PARTITIONED_WINDOWS_SCHEMA,
    )


def _get_group_ids(keys: np.ndarray, groups: int) -> np.ndarray:
    return (keys % np.uint64(groups)).astype(np.min_scalar_type(groups))


def _blocks(
    windows: _Windows, starts: np.ndarray, group_ids: np.ndarray, hot_words: int
) -> pa.RecordBatch:
    """Return one row per distinct group id, with the group's windows packed into a newline-delimited string."""
    order = np.argsort(group_ids, kind="stable")
    starts, (unique_group_ids, sizes) = starts[order], np.unique(
        group_ids[order], return_counts=True
    )
    lines = pc.binary_join(
        to_list_array(windows.phrases(starts, windows.lengths[starts]), sizes), "\n"
    )
    lang, hot_prefix_lengths, null_counts = (
        pa.repeat(value, len(sizes)) for value in (windows.lang, hot_words, None)
    )
    return pa.record_batch(
        [lang, unique_group_ids, hot_prefix_lengths, lines, null_counts],
        _PARTITIONED_WINDOWS_SCHEMA.names,
    ).cast(_PARTITIONED_WINDOWS_SCHEMA)


def _count_group(group: pa.Table, min_count: int) -> Iterator[pa.Table]:
    for lang in group["lang"].unique():
        rows = group.filter(pc.field("lang") == lang)
        hot_counts = _sum_counts(rows.select(["lines", "count"]).drop_null()).filter(
            pc.field("count") >= min_count
        )
        phrase_counts = [hot_counts.columns]
        for hot_words in rows["hot_words"].drop_null().unique():
            blocks = (
                rows["lines"]
                .filter(pc.equal(rows["hot_words"], hot_words))
                .combine_chunks()
            )
            phrase_counts += _find_frequent_prefixes(
                pc.split_pattern(blocks, "\n").flatten(), hot_words.as_py(), min_count
            )
        for phrases, counts in phrase_counts:
            yield pa.table(
                [pa.repeat(lang, len(counts)), phrases, counts],
                schema=_PHRASE_COUNTS_SCHEMA,
            )


def _find_frequent_prefixes(
    lines: pa.Array, hot_words: int, min_count: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield frequent prefixes and their counts, sorting windows one word at a time and pruning infrequent prefixes.

    Prefixes of up to `hot_words` words are shared with windows in other groups, so they are not emitted here.
    """
    word_lists = pc.split_pattern(lines, " ")
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    prefix_ids = np.zeros(len(lines), np.int64)
    for length in range(1, lengths.max() + 1):
        next_words = words.take(starts + length - 1).dictionary_encode()
        keys = prefix_ids * len(next_words.dictionary) + next_words.indices.to_numpy()
        _, prefix_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_frequent = counts >= min_count
        if length > hot_words:
            prefix_starts = np.empty(len(counts), np.int64)
            prefix_starts[prefix_ids] = starts
            yield _join_words(
                words, prefix_starts[is_frequent], np.full(is_frequent.sum(), length)
            ), counts[is_frequent]
        can_extend = is_frequent[prefix_ids] & (lengths > length)
        starts = starts[can_extend]
        lengths = lengths[can_extend]
        prefix_ids = prefix_ids[can_extend]


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum `count`, which must be the last column, grouped by all other columns."""
    sums = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.rename_columns(counts.column_names)


def _join_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the space-joined phrases with the given `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pc.binary_join(to_list_array(words.take(positions), lengths), " ")


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys
