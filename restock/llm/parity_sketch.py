"""Parity sketches of a text's shingles.

Each shingle's hash is XORed into one segment of a sketch. Shingles that two texts share cancel out, so
the number of segments in which their sketches differ is at most the size of their symmetric difference.
There are two kinds of sketch. The key sketch has 64-bit segments, selective enough to be join keys. In the
bit sketch, each shingle flips a single bit, which gives a tight Hamming bound in little space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# The low bits of a key store its size band.
BAND_MASK = 63

_FIRST_BAND_END = 16
_SHINGLES_PER_SEGMENT = 3
_EXTRA_SEGMENTS = 16
_BITS_PER_SHINGLE = 8
# SplitMix64 generator constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar when the Jaccard index of their shingle sets is at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text is one shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def verified(self, text: bytes, other_text: bytes) -> float | None:
        """Return the exact Jaccard index of the unhashed shingles, or None if the texts are not similar."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap / union_size
            if overlap > 0 and 100 * overlap >= self.percent * union_size
            else None
        )

    def max_difference(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(1, len(word_hashes) - self.shingle_words + 1)
        shingle_hashes = word_hashes[:n_shingles]
        for offset in range(1, len(word_hashes) - n_shingles + 1):
            shingle_hashes = (
                shingle_hashes * _GAMMA + word_hashes[offset : offset + n_shingles]
            )
        sorted_hashes = np.sort(_mix_hash_bits(shingle_hashes))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def key_sketches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``band, spare, keys`` for each of a set's size bands.

        At most ``len(keys) - spare - 1`` keys can be missing from a similar set, so the two still share
        a key after each drops its last ``spare`` keys under any global ordering (prefix filtering).
        """
        size = len(hashes)
        for band, band_end in self._bands(size):
            min_keys = (
                self.max_difference(
                    size, size * 100 // self.percent if size <= band_end else band_end
                )
                + 1
            )
            keys = self._keys(hashes, band, band_end, min_keys)
            yield band, len(keys) - min_keys, keys

    def bit_sketches(self, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield ``band, parity`` for each of a set's size bands."""
        for band, band_end in self._bands(len(hashes)):
            n_bits = 64 * (2 + band_end * _BITS_PER_SHINGLE // 64)
            flip_counts = np.bincount(
                _hashes_to_bins(hashes & 0xFFFFFFFF, n_bits), minlength=n_bits
            )
            yield band, np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()

    def _bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield the index and upper bound of each size band in which a set can match, ending with its own.

        Two sets are compared in the band of the smaller set.
        """
        band, start, end = 0, 1, _FIRST_BAND_END
        while start <= size:
            if 100 * end >= self.percent * size:
                yield band, end
            band, start, end = band + 1, end + 1, end * 3 // 2

    def _keys(
        self, hashes: np.ndarray, band: int, band_end: int, min_keys: int
    ) -> np.ndarray:
        """Hash each segment with its index into a join key. Empty segments are used only to reach ``min_keys``.

        Unrelated texts match on empty segments, so these come last in the global ordering, sorted by index.
        """
        n_segments = max(
            band_end // _SHINGLES_PER_SEGMENT,
            band_end * (100 - self.percent) * 4 // (3 * self.percent),
        )
        sketch = np.zeros(n_segments + _EXTRA_SEGMENTS, np.uint64)
        np.bitwise_xor.at(sketch, _hashes_to_bins(hashes >> 32, len(sketch)), hashes)
        indices = np.flatnonzero(sketch)
        if len(indices) < min_keys:
            indices = np.concatenate(
                [indices, np.flatnonzero(sketch == 0)[: min_keys - len(indices)]]
            )
        return (sketch[indices] + indices.astype(np.uint64) * _GAMMA) & ~np.uint64(
            BAND_MASK
        ) | np.uint64(band)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def _hashes_to_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Scale 32-bit hashes to ``range(n_bins)``."""
    return (hashes * np.uint64(n_bins) >> 32).view(np.int64)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
