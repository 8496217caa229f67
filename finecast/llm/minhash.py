"""Shingle sets and their circulant MinHash signatures (Li and Li, 2021), computed on executors."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from finecast.llm import tokens

_UNIVERSE = 1 << 20
_SHINGLES_PER_STEP = 512


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    ASCII letters are lowercased. A text shorter than ``n_words`` has one shingle, and a text without words has none.
    """
    for chunk in tokens.pieces(texts):
        words = tokens.split_words(texts[chunk])
        padding = np.where(words.counts > 0, np.maximum(n_words - words.counts, 0), 0)
        hashes = np.insert(
            tokens.hash_words(words.vocabulary)[words.codes],
            np.repeat(words.bounds[1:], padding),
            0,
        )
        shingles = tokens.combine_hashes(
            *(np.roll(hashes, -shift) for shift in range(n_words))
        ).view(np.int64)
        offsets = tokens.sizes_to_offsets(words.counts + padding).tolist()
        for start, end in zip(offsets, offsets[1:]):
            sorted_hashes = np.sort(shingles[start : max(start, end - n_words + 1)])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest for comparing shingle sets for equality."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class CirculantMinHash:
    """MinHash that uses two permutations instead of one per signature coordinate.

    The first randomizes shingle positions in the hash universe. Coordinate k of a signature is the minimum
    over those positions of the second permutation, circularly shifted by k.
    """

    def __init__(self, n_bands: int, rows_per_band: int, seed: int):
        self._shape = (n_bands, rows_per_band)
        rng = np.random.default_rng(seed)
        self._scatter, perm = (
            rng.permutation(np.arange(_UNIVERSE, dtype=np.int32)) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.resize(perm, _UNIVERSE + n_bands * rows_per_band - 1),
            n_bands * rows_per_band,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature. Per-coordinate collision probability approximates Jaccard similarity."""
        positions = self._scatter[shingles & (_UNIVERSE - 1)]
        minima = np.full(self._shifts.shape[1], _UNIVERSE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                self._shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=minima,
            )
        return minima

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket hash per signature band for each shingle set."""
        n_bands, rows_per_band = self._shape
        bands = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, rows_per_band
        )
        return (
            tokens.combine_hashes(*bands.T, np.arange(len(bands)) % n_bands)
            .view(np.int64)
            .reshape(-1, n_bands)
        )
