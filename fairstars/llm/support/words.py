"""Dictionary-encode the words in a batch of texts so that work is done per distinct word instead of per occurrence."""

from array import array
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SLICE_WORDS = 400_000


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        # Deduplicate common words per slice first, so that each hash table fits in the CPU cache.
        flat = lists.flatten()
        slices = [
            flat.slice(start, SLICE_WORDS).dictionary_encode()
            for start in range(0, len(flat) + 1, SLICE_WORDS)
        ]
        encoded = pa.chunked_array(slices).unify_dictionaries().combine_chunks()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            segment_bounds(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace, dropping empty words."""
        words = cls.of_lists(pc.ascii_split_whitespace(texts))
        return words.keep(pc.binary_length(words.distinct).to_numpy() > 0)

    def keep(self, mask: np.ndarray) -> "Words":
        """Filter to the occurrences of the distinct words selected by ``mask``."""
        if mask.all():
            return self
        selected = mask[self.codes]
        return Words(
            self.distinct,
            self.codes[selected],
            self.bounds - np.searchsorted(np.flatnonzero(~selected), self.bounds),
        )

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return sums(word_values.to_numpy().astype(np.int64)[self.codes], self.bounds)

    def spell(
        self, packed_ids: pa.Array, suffix_ids: Sequence[int] = ()
    ) -> pa.ListArray:
        """Build each text's token ids from the packed 32-bit ids of each distinct word, and append ``suffix_ids``."""
        lookup = pa.concat_arrays(
            [packed_ids, pa.array([array("i", suffix_ids).tobytes()])]
        )
        _, offsets, data = lookup.take(
            np.insert(self.codes, self.bounds[1:], len(packed_ids))
        ).buffers()
        bounds = (
            np.frombuffer(offsets, np.int32)[self.bounds + np.arange(len(self.bounds))]
            // 4
        )
        return pa.ListArray.from_arrays(
            bounds, np.frombuffer(data, np.int32, bounds[-1])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across batches."""
        return pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )[self.codes]


def segment_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every sliding window of ``width`` within a segment, and each segment's window bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), segment_bounds(counts)


def window_hashes(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every sliding window of unsigned ``values``, and the bounds of each segment's hashes."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    starts, window_bounds = windows(bounds, width)
    return hashes[starts], window_bounds


def run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.diff(np.flatnonzero(is_boundary))


class WordTokenCache:
    """Applies a word-to-token-ids function to arrays of words, memoizing the results in a size-bounded cache."""

    MEMORY_BYTES = 48 << 20
    WORDS_AT_ONCE = 10_000

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as 32-bit integers."""
        if self._words.nbytes + self._ids.nbytes > self.MEMORY_BYTES:
            # Evict the newer half of the cache, since common words tend to be seen first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        id_chunks = [self._ids]
        for start in range(n_cached, len(encoded.dictionary), self.WORDS_AT_ONCE):
            new_words = encoded.dictionary.slice(start, self.WORDS_AT_ONCE).to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                pa.array(
                    [
                        array("i", ids).tobytes()
                        for ids in map(self._encode_word, new_words)
                    ]
                )
            )
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(id_chunks)
        return self._ids.take(encoded.indices[n_cached:])
