"""Vectorized tokenization and hashing of Arrow batches within a task, without a Python object per word."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 30x the size of the text, so batches are processed in chunks.
PIECE_BYTES = 2 << 20

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(
    separators: str = string.whitespace, lower_case: bool = True
) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    upper = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


LOWER_CASE = make_translation_table()
PRESERVE_CASE = make_translation_table(lower_case=False)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.Array  # the distinct words, as bytes
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray  # text i spans words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # each word's byte offset within its text

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about ``PIECE_BYTES`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // PIECE_BYTES, return_index=True
    )[1].tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def split_words(texts: pa.Array, translation_table: bytes = LOWER_CASE) -> Words:
    """Tokenize texts after applying a table from ``make_translation_table``. Null texts yield no words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    text_offsets, raw = _get_offsets_and_bytes(padded)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    word_offsets = sizes_to_offsets(ends - starts).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    starts = starts - np.repeat(text_offsets[:-1], np.diff(bounds))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into an order-sensitive 64-bit hash. The first part must be an array."""
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in (*parts, len(parts)):
        hashes += np.asarray(part).astype(np.uint64, copy=False)
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def get_word_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' byte offsets and their concatenated bytes."""
    return _get_offsets_and_bytes(words.cast(pa.binary()))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    offsets, data = get_word_buffers(words)
    keys = (places(offsets) + 1 << 8) + data
    # Unless a word is very long, there are few possible (position, byte) keys, so hash each only once.
    n_possible = keys.max(initial=0) + 1
    hashes = (
        combine_hashes(np.arange(n_possible), 0).take(keys)
        if n_possible < len(keys)
        else combine_hashes(keys, 0)
    )
    return combine_hashes(sum_segments(hashes, offsets))


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
