"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bits each.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (EMNLP 2007). A count c is quantised to level
1 + floor(log2 c), and its key is inserted once per level up to that one. A lookup probes successive levels until the
first miss. It never underestimates the level, and overestimates by each extra level with a probability of about 2.5%.

The filter is blocked (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", WEA 2007): an entry sets four
bits of one 64-bit word, and a key's levels occupy consecutive words, so a lookup costs about one cache miss.

The high 32 bits of a key select its shard, and the low 32 bits are its fingerprint within that shard, so only four
bytes per key are shuffled. With a million keys, one in 4,000 has a fingerprint collision, which can only raise its
count.
"""

from functools import cache

import numpy as np

from tallyhouse.llm.support.arrays import mix64

_ENTRIES_PER_WORD = 7
_NUM_LEVELS = 64
_PATTERN_BITS = 14
_KEY_BATCH_SIZE = 2**15
_HASH_MULTIPLIERS = mix64(np.arange(_NUM_LEVELS)) | 1
_LEVEL_MIDPOINTS = np.append(0, (3 * 2.0 ** np.arange(_NUM_LEVELS) - 1) / 2)


def get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard id of each key. Keys are range-partitioned, so sorted keys give sorted shard ids."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).astype(np.intp)


def get_addresses(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's filter address: the shard id in the high 32 bits and the fingerprint in the low 32 bits."""
    return get_shard_ids(keys, shard_count).astype(np.uint64) << 32 | _fingerprints(
        keys
    )


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the midpoint of its count range."""
    return _LEVEL_MIDPOINTS.take(levels)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from `keys` (or fingerprints) and positive `counts`, sized by the number of entries."""
    keys, levels = _fingerprints(keys), np.frexp(counts)[1]
    words = np.zeros(
        int(levels.sum()) // _ENTRIES_PER_WORD + 2 * _NUM_LEVELS, np.uint64
    )
    base_indices = _first_word_index(keys, np.uint64(len(words)))
    for level in range(levels.max(initial=0)):
        keys, base_indices, levels = (
            array[levels > level] for array in (keys, base_indices, levels)
        )
        np.bitwise_or.at(words, base_indices + level, _bit_pattern(keys, level))
    return words.tobytes()


def probe_shard(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key (or fingerprint) in a shard, returning 0 for keys that are not found."""
    words = np.frombuffer(bits, np.uint64)
    key_batches = np.array_split(keys, len(keys) // _KEY_BATCH_SIZE + 1)
    return np.concatenate(
        [_probe_levels(words, _fingerprints(batch)) for batch in key_batches]
    )


def _probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    base_indices = _first_word_index(keys, np.uint64(len(words)))
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(_NUM_LEVELS):
        patterns = _bit_pattern(keys, level)
        hits = np.flatnonzero(words.take(base_indices + level) & patterns == patterns)
        if not len(hits):
            break
        keys = keys[hits]
        base_indices = base_indices[hits]
        active_indices = active_indices[hits]
        levels[active_indices] = level + 1
    return levels


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(0xFFFFFFFF)


def _first_word_index(fingerprints: np.ndarray, num_words: np.ndarray) -> np.ndarray:
    """Return the word index of each key's first level, leaving room for all others. Requires `num_words` < 2^32."""
    return (fingerprints * (num_words - _NUM_LEVELS) >> 32).view(np.int64)


def _bit_pattern(fingerprints: np.ndarray, level: int) -> np.ndarray:
    return _bit_pattern_table().take(
        (fingerprints * _HASH_MULTIPLIERS[level] >> (64 - _PATTERN_BITS)).view(np.int64)
    )


@cache
def _bit_pattern_table() -> np.ndarray:
    """Return a deterministic lookup table of 64-bit words, each with four pseudorandom bits set."""
    random_values = mix64(np.arange(64 << _PATTERN_BITS)).reshape(-1, 64)
    return (np.uint64(1) << random_values.argpartition(4)[:, :4].astype(np.uint64)).sum(
        axis=1
    )
