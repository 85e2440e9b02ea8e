"""b-bit MinHash signatures of word shingles. See Li and König, "b-Bit Minwise Hashing" (WWW 2010)."""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tallyhouse.llm.support.arrays import to_list_array, mix64, split_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Text is ASCII-lowercased and split into words on ASCII whitespace. Its shingles are the distinct sequences of
    `shingle_words` consecutive words; a shorter text forms a single shingle. A signature stores the low `bits` of each
    of `permutations` min-hash values. Bands use as many rows as possible while keeping the false negative rate for a
    pair at the threshold at or below `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations < 1
            or self.permutations * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.permutations // rows)

        return max(
            (
                rows
                for rows in range(1, self.permutations + 1)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def cutoff(self) -> float:
        """The minimum estimated similarity for a pair to be verified: five standard deviations below the threshold."""
        collision_rate = 2.0**-self.bits
        match_rate = collision_rate + (1 - collision_rate) * self.threshold
        return self.threshold - 5 * sqrt(
            match_rate * (1 - match_rate) / self.permutations
        ) / (1 - collision_rate)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a UTF-8 text, which must contain at least one word."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's distinct shingle count, 128-bit shingle set digest, packed signature and LSH band keys."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        salts = mix64(np.arange(self.permutations))
        multipliers = salts.astype(np.uint32) | 1
        min_hashes = np.full((len(texts), self.permutations), 2**32 - 1, np.uint32)
        shingle_counts, digests = [], []
        for row_min_hashes, start, end in zip(
            min_hashes, words.offsets, words.offsets[1:]
        ):
            shingles = self._hashed_shingles(word_hashes[start:end])
            shingle_counts.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            odd_hashes = shingles.astype(np.uint32) | 1
            for offset in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_min_hashes,
                    (
                        odd_hashes[offset : offset + _SHINGLE_BATCH_SIZE, None]
                        * multipliers
                    ).min(axis=0),
                    out=row_min_hashes,
                )

        # Multiplicative hashing orders shingles by the product's high bits. Rehash to make the low bits uniform too.
        min_hashes = mix64(min_hashes ^ salts)
        band_count = self.permutations // self.band_rows
        bands = (
            min_hashes[:, : band_count * self.band_rows]
            .reshape(len(texts), band_count, self.band_rows)
            .sum(axis=2)
        )
        return [
            pa.array(shingle_counts, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(
                [signature.tobytes() for signature in self._pack(min_hashes)],
                pa.binary(),
            ),
            to_list_array(
                bands.view(np.int64).ravel(), np.full(len(texts), band_count)
            ),
        ]

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of a packed signature to each of `others`, correcting for b-bit collisions."""
        diff_bits = others ^ signature
        for shift in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.permutations
        )
        collision_rate = 2.0**-self.bits
        return (match_rate - collision_rate) / (1 - collision_rate)

    def _hashed_shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        shingles = word_hashes
        for position in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = mix64(shingles[:-1]) + word_hashes[position:]
        shingles = np.sort(shingles)
        return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (min_hashes & (2**self.bits - 1)).reshape(
            len(min_hashes), self.permutations // len(shifts), len(shifts)
        )
        return (low_bits << shifts).sum(axis=2)
