"""Shingle sets and MinHash LSH band keys, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and the minimum hash in each bin is
one value of the signature (Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin
in its own random probe sequence (Shrivastava, 2017). Two signatures then match in each bin with
probability equal to the Jaccard similarity of their sets, however small the sets are.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.blocks import SPACE, flatten_bytes, split_words

BINS = 256
PARITY_WORDS = 16

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def _window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one combined hash per sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= _GAMMA
        combined += hashes[offset : offset + num_windows]
    return _mix_hashes(combined)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the
    shingle size yields a single shingle of all its words. A text with no words yields an empty set.
    """
    words = split_words(*flatten_bytes(pc.ascii_lower(texts)), ~SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingle_hashes = _window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                _window_hashes(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature of ``BINS`` values per sorted set. Empty sets yield zeros."""
    bin_starts = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
    signatures = np.zeros((len(shingle_sets), BINS), np.uint64)
    is_filled = np.ones((len(shingle_sets), BINS), bool)
    for row, shingles in enumerate(shingle_sets):
        if len(shingles):
            bin_offsets = np.searchsorted(shingles, bin_starts)
            signatures[row] = shingles.take(bin_offsets, mode="clip")
            is_filled[row] = bin_offsets < np.append(bin_offsets[1:], len(shingles))

    random_keys = _mix_hashes(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * _GAMMA)
    rows, empty_bins = np.nonzero(~is_filled)
    for probes in np.argsort(random_keys.reshape(BINS, BINS), axis=0):
        probed_bins = probes[empty_bins]
        found = is_filled[rows, probed_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probed_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of ``PARITY_WORDS`` 64-bit words in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their sets (Sandes et al., 2017).
    """
    bit_indices = (shingles % (64 * PARITY_WORDS)).astype(np.intp)
    return np.packbits(np.bincount(bit_indices, minlength=64 * PARITY_WORDS) % 2).view(
        np.int64
    )


@dataclass(frozen=True)
class Banding:
    """LSH parameters: signatures share a bucket if all ``rows`` match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def choose(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Return the most selective banding within ``false_negative_rate`` at ``threshold``."""
        for rows in range(BINS, 0, -1):
            if (banding := cls(BINS // rows, rows)).miss_probability(
                threshold
            ) <= false_negative_rate:
                return banding
        raise ValueError(
            f"{BINS} bins cannot find a similarity of {threshold} that reliably"
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit bucket key per signature and band."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = _mix_hashes(
                keys * _GAMMA + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)
