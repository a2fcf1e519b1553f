"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard verification.

A signature has ``BANDS`` integers, each packing ``ROWS_PER_BAND`` MinHash values of ``VALUE_BITS`` bits. Two sets with
Jaccard similarity s match in each value with probability s, and form a candidate pair if an entire band matches. The
false negative rate is three per million at s = 0.8 and seven per billion at s = 0.85.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fairstars.llm.support.words import (
    GOLDEN_RATIO_64,
    Words,
    segment_bounds,
    run_lengths,
    window_hashes,
)

BANDS = 32
ROWS_PER_BAND = 5
VALUE_BITS = 12
# Candidate pairs are pruned after this many bands have been compared.
CHECKPOINTS = (2, 4, 8, 16, 32)

_MULTIPLIERS = np.random.RandomState(0).randint(
    0, 2**32, (BANDS * ROWS_PER_BAND, 1), np.uint32
) | np.uint32(1)
_SHIFTS = np.arange(ROWS_PER_BAND) * VALUE_BITS
_TOP_BITS = int(np.sum(1 << (VALUE_BITS - 1) << _SHIFTS))
_LOW_BITS = (1 << ROWS_PER_BAND * VALUE_BITS) - 1 - _TOP_BITS
_SHINGLE_BATCH_SIZE = 1024
_BITSET_BYTES = 16 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles. Short texts are padded to one shingle."""
    words = Words.of(texts)
    pad_lengths = np.maximum(shingle_size - np.diff(words.bounds), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    hashes, bounds = window_hashes(
        padded, words.bounds + segment_bounds(pad_lengths), shingle_size
    )
    for start, stop in pairwise(bounds):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[bounds[:-1]] = True
    return [hashes[start:stop][is_new[start:stop]] for start, stop in pairwise(bounds)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute MinHash signatures as one row of ``BANDS`` packed integers per set."""
    min_hashes = np.full((len(sets), len(_MULTIPLIERS)), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, sets):
        hashes32 = shingles.astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (_MULTIPLIERS * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=row,
            )
    values = (min_hashes * GOLDEN_RATIO_64 >> np.uint64(64 - VALUE_BITS)).astype(
        np.int64
    )
    return (values.reshape(len(sets), BANDS, ROWS_PER_BAND) << _SHIFTS).sum(axis=2)


def lsh_miss_probability(similarity: float) -> float:
    return (1 - similarity**ROWS_PER_BAND) ** BANDS


def posterior(n_matches: int, n_compared: int, threshold: float) -> float:
    """Return the probability that the similarity reaches ``threshold``, given the match count and a uniform prior.

    This is the tail of a Beta(n_matches + 1, n_compared - n_matches + 1) distribution, written as a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_matches + 1)
    )


def min_matches_per_checkpoint(threshold: float, tolerance: float) -> list[int]:
    """Return the number of matching values required at each checkpoint for the posterior to reach ``tolerance``."""
    sizes = [n_bands * ROWS_PER_BAND for n_bands in CHECKPOINTS]
    return [
        next(
            (m for m in range(size) if posterior(m, size, threshold) >= tolerance), size
        )
        for size in sizes
    ]


def prune_candidates(
    signatures_by_band: np.ndarray,
    pairs: np.ndarray,
    band_masks: np.ndarray,
    min_matches: list[int],
) -> np.ndarray:
    """Return the columns of ``pairs`` that pass every checkpoint and whose first matching band is in their band mask.

    ``signatures_by_band`` holds one signature per column. Later bands are compared only for pairs not yet pruned.
    """
    n_matches, matched_bands = np.zeros((2, pairs.shape[1]), np.int64)
    for (start, stop), n_required in zip(pairwise([0, *CHECKPOINTS]), min_matches):
        diff_bits = signatures_by_band[start:stop].take(
            pairs[0], axis=1
        ) ^ signatures_by_band[start:stop].take(pairs[1], axis=1)
        # The addition carries into a value's top bit if and only if one of its lower bits is set.
        n_mismatches = np.bitwise_count(
            ((diff_bits & _LOW_BITS) + _LOW_BITS | diff_bits) & _TOP_BITS
        )
        n_matches += (stop - start) * ROWS_PER_BAND - n_mismatches.sum(
            axis=0, dtype=np.int64
        )
        matched_bands += ((diff_bits == 0) << np.arange(start, stop)[:, None]).sum(
            axis=0
        )
        first_band_bit = matched_bands & -matched_bands
        keep = np.flatnonzero(
            (n_matches >= n_required) & (first_band_bit & band_masks == first_band_bit)
        )
        pairs = pairs[:, keep]
        band_masks = band_masks[keep]
        n_matches = n_matches[keep]
        matched_bands = matched_bands[keep]
    return pairs[:, matched_bands != 0]


def jaccard_similarities(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair, using bitsets of the shingles found in two or more sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    counts = run_lengths(shingles[order])
    set_indices = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    bit_indices = np.repeat(np.arange(len(counts)), counts)
    bounds = segment_bounds(counts)

    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    bitset_width = max(_BITSET_BYTES // len(sets), 64)
    for start in range(0, len(counts), bitset_width):
        stop = min(start + bitset_width, len(counts))
        membership = np.zeros((len(sets), math.ceil((stop - start) / 64) * 64), bool)
        membership[
            set_indices[bounds[start] : bounds[stop]],
            bit_indices[bounds[start] : bounds[stop]] - start,
        ] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        batch_size = max((1 << 15) // bitsets.shape[1], 1)
        for offset in range(0, len(intersection_sizes), batch_size):
            left, right = pairs[:, offset : offset + batch_size]
            intersection_sizes[offset : offset + batch_size] += np.bitwise_count(
                bitsets[left] & bitsets[right]
            ).sum(axis=1, dtype=np.int64)
    return intersection_sizes / (sizes[pairs].sum(axis=0) - intersection_sizes)
