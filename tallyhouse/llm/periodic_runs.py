"""Detect periodic runs (consecutive repeats of a word sequence) in text using maximal pairs.

See Gusfield, "Algorithms on Strings, Trees and Sequences" (1997), and Abouelhoda et al., "Replacing Suffix Trees with
Enhanced Suffix Arrays" (2004). Two equal spans form a maximal pair if both their preceding and their following words
differ. If they are q words apart and overlap, their union is a span of period q that cannot be extended on either side.
Maximal pairs that are long enough relative to their distance are therefore the runs, with both boundaries known.

The LCP intervals of the suffix array are traversed bottom-up, and each groups its positions by preceding word. Two
positions from different children and different groups form a maximal pair whose length is the interval's depth.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.arrays import to_list_array, lengths_to_offsets, split_words
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.execution import with_batch_columns

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_MIN_LIST_SIZE = 1024


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add `runs` and `collapsed` columns computed from `text`, replacing any existing columns with those names.

    Words are split on ASCII whitespace (space, and tab through carriage return) and indexed from 0. Each run has a
    `start`, a `length` of at least `min_words` words and `min_repeats` periods, and its smallest `period`. Runs may
    overlap or nest, and are sorted by start, then period. `collapsed` drops every word that falls after the first
    period of any run and joins the rest with single spaces.

    Null or empty text has no runs and collapses to an empty string. Long texts are not truncated. Rows are processed
    independently with no shuffle, so duplicate rows are allowed and empty input gives empty output.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    return with_batch_columns(
        docs,
        sanitize_text(),
        partial(_find_runs_in_batch, min_words=min_words, min_repeats=min_repeats),
        _RESULT_SCHEMA,
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _find_runs_in_batch(
    texts: pa.Array, min_words: int, min_repeats: int
) -> list[pa.Array]:
    """Return the runs and collapsed text for a batch, using a single suffix array.

    Each text gets its own symbol range and end sentinel, so matches never cross texts.
    """
    words = split_words(texts)
    text_offsets = words.offsets + np.arange(len(words.offsets))
    sentinel = len(words.distinct)
    indices = np.insert(words.indices, words.offsets[1:], sentinel)
    symbols = (
        np.repeat(np.arange(len(texts)), np.diff(text_offsets)) * (sentinel + 1)
        + indices
    )

    # A run also produces pairs at multiples of its period, so keep only the smallest.
    period_by_span: dict[tuple[int, int], int] = {}
    for start, length, period in _find_periodic_maximal_pairs(
        symbols, min_words, min_repeats
    ):
        period_by_span[start, length] = min(
            period, period_by_span.get((start, length), period)
        )
    sorted_runs = sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )
    starts, periods, lengths = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    runs_per_text = np.diff(np.searchsorted(starts, text_offsets))
    relative_starts = starts - np.repeat(text_offsets[:-1], runs_per_text)
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    repeat_starts, repeat_ends = (
        np.bincount(starts + offset, minlength=len(symbols))
        for offset in (periods, lengths)
    )
    keep_mask = (np.cumsum(repeat_starts - repeat_ends) == 0) & (indices != sentinel)
    collapsed_words = to_list_array(
        words.distinct.take(indices[keep_mask]).cast(pa.string()),
        np.diff(lengths_to_offsets(keep_mask)[text_offsets]),
    )
    return [to_list_array(runs, runs_per_text), pc.binary_join(collapsed_words, " ")]


@dataclass(slots=True)
class _SortedPositions:
    """Positions stored in several sorted lists. Full lists of equal size merge, so inserts never shift a long list."""

    lists: list[list[int]]

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self.lists)

    def between(self, low: int, high: int) -> Iterator[int]:
        for sorted_list in self.lists:
            yield from sorted_list[
                bisect_left(sorted_list, low) : bisect_right(sorted_list, high)
            ]

    def add(self, position: int) -> None:
        lists = self.lists
        insort(lists[-1], position)
        if len(lists[-1]) == _MIN_LIST_SIZE:
            while len(lists) > 1 and len(lists[-2]) == len(lists[-1]):
                lists.append(sorted(lists.pop() + lists.pop()))
            lists.append([])


@dataclass(slots=True)
class _Interval:
    """An LCP interval of `size` suffixes with a common prefix of `depth` words, grouped by preceding word."""

    depth: int
    classes: dict[int, _SortedPositions] = field(default_factory=dict)
    size: int = 0

    def absorb(
        self, child: "_Interval", left_symbols: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the maximal pairs within `max_distance` between `child` and earlier children, then merge `child` in.

        Small-to-large merging iterates over the smaller side only, so each position is visited O(log n) times.
        """
        smaller, larger = (
            (self.classes, child.classes)
            if self.size < child.size
            else (child.classes, self.classes)
        )
        for word, positions in smaller.items():
            for position in positions:
                low = max(position - max_distance, 0)
                high = position + max_distance
                candidate_words = (
                    larger.keys()
                    if len(larger) <= 2 * max_distance
                    else larger.keys() & left_symbols[low : high + 1].tolist()
                )
                for other_positions in (
                    larger[other_word]
                    for other_word in candidate_words
                    if other_word != word
                ):
                    for other_position in other_positions.between(low, high):
                        yield min(position, other_position), abs(
                            position - other_position
                        )
        for word, positions in smaller.items():
            if (merged := larger.setdefault(word, positions)) is not positions:
                for position in positions:
                    merged.add(position)
        self.classes, self.size = larger, self.size + child.size


def _find_periodic_maximal_pairs(
    symbols: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, combined length and distance of each maximal pair that is long enough to be a run."""
    left_symbols = np.roll(symbols, 1)
    periods = range(1, max(min_words, 1) + 1)
    min_depth = min(max(min_words, min_repeats * period) - period for period in periods)
    positions, lcp = _left_diverse_lcp_intervals(symbols, left_symbols, min_depth)

    stack = [_Interval(0)]
    for position, word, depth in zip(
        positions.tolist(), left_symbols[positions].tolist(), lcp.tolist()
    ):
        child = _Interval(0, {word: _SortedPositions([[position]])}, 1)
        while True:
            if stack[-1].depth < depth:
                stack.append(_Interval(depth))
            parent = stack[-1]
            if parent.depth:
                for start, distance in parent.absorb(
                    child, left_symbols, parent.depth // (min_repeats - 1)
                ):
                    if parent.depth + distance >= min_words:
                        yield start, parent.depth + distance, distance
            if parent.depth == depth:
                break
            child = stack.pop()


def _left_diverse_lcp_intervals(
    symbols: np.ndarray, left_symbols: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the next, with values below `min_depth` set to 0.

    Subtrees whose suffixes all have the same preceding word contain no maximal pair and are pruned.
    """
    suffix_array, ranks = _build_suffix_array(symbols)
    level = min(min_depth.bit_length(), len(ranks)) - 1
    candidates = np.flatnonzero(
        ranks[level][suffix_array[:-1]] == ranks[level][suffix_array[1:]]
    )
    suffixes = suffix_array[candidates]
    next_suffixes = suffix_array[candidates + 1]
    candidate_lcp = np.zeros(len(candidates), np.int64)
    for level in reversed(range(len(ranks))):
        candidate_lcp += (
            ranks[level][suffixes + candidate_lcp]
            == ranks[level][next_suffixes + candidate_lcp]
        ) * 2**level
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[candidates] = np.where(candidate_lcp >= min_depth, candidate_lcp, 0)

    subtree_ids = lengths_to_offsets(lcp == 0)[:-1]
    is_left_diverse = np.zeros(len(suffix_array), bool)
    is_left_diverse[
        subtree_ids[
            candidates[
                (candidate_lcp >= min_depth)
                & (left_symbols[suffixes] != left_symbols[next_suffixes])
            ]
        ]
    ] = True
    return suffix_array[is_left_diverse[subtree_ids]], lcp[is_left_diverse[subtree_ids]]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with the suffix ranks by the first 2^k symbols for each k.

    Each iteration sorts only the suffixes that are still tied. The last symbol must be unique.
    """
    suffix_array = np.arange(len(symbols))
    slots = np.arange(len(symbols))
    keys = symbols
    rank = np.zeros(len(symbols), np.int32)
    ranks = []
    while True:
        sort_order = np.argsort(keys)
        suffixes = suffix_array[slots[sort_order]]
        keys = keys[sort_order]
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank = rank.copy()
        suffix_array[slots], rank[suffixes] = suffixes, np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * len(symbols)
            + rank[suffixes + 2 ** len(ranks)]
        )
        ranks.append(rank)
        if not len(slots):
            return suffix_array, ranks
