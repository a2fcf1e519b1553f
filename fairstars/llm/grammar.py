"""Re-Pair compression of a bounded-length sequence of token ids.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000): frequent pairs of adjacent symbols are
repeatedly replaced with new symbols. This implementation replaces many pairs per pass. When two pairs overlap, the more
frequent one takes precedence, as it would in the sequential algorithm.
"""

from typing import NamedTuple

import numpy as np

from fairstars.llm.support.words import segment_bounds, concat_ranges, run_lengths


class Grammar(NamedTuple):
    """A Re-Pair grammar and its compressed symbol sequence.

    Symbol ``s`` is token id ``terminals[s]`` if ``s < len(terminals)``, and rule ``r = s - len(terminals)`` otherwise.
    Rule ``r`` produces the symbols ``left[r]`` and ``right[r]``, which together expand to ``lengths[r]`` token ids.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(
        cls, token_ids: np.ndarray, min_uses: int = 4, min_gain: float = 0.02
    ) -> "Grammar":
        """Build rules used at least ``min_uses`` times until a pass saves at most ``min_gain`` of the symbols."""
        present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(present)
        sequence = (np.cumsum(present, dtype=np.int32) - 1).take(token_ids)
        rules = np.empty((2, 0), np.int64)
        lengths = np.ones(len(terminals), np.int64)
        # Merging symbols cannot make a rare pair more frequent, so later passes skip its position.
        is_candidate = np.ones(max(len(sequence) - 1, 0), bool)
        while is_candidate.any():
            pairs, positions = _sorted_pairs(
                sequence, np.flatnonzero(is_candidate), len(lengths)
            )
            counts = run_lengths(pairs)
            frequency = np.zeros(len(is_candidate), np.int32)
            frequency[positions] = np.repeat(counts.astype(np.int32), counts)
            is_candidate = frequency >= min_uses

            selected = np.flatnonzero(
                _select_non_overlapping_pairs(frequency, is_candidate).take(positions)
            )
            n_uses = run_lengths(pairs.take(selected))
            selected = selected[np.repeat(n_uses >= min_uses, n_uses)]
            n_uses = n_uses[n_uses >= min_uses]
            new_rules = np.stack(
                np.divmod(pairs[selected[segment_bounds(n_uses)[:-1]]], len(lengths))
            )
            positions = positions.take(selected)

            sequence[positions + 1] = np.repeat(
                np.arange(len(n_uses), dtype=np.int32) + len(lengths), n_uses
            )
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions] = False
            keep_indices = np.flatnonzero(keep_mask)
            sequence = sequence.take(keep_indices)
            is_candidate = is_candidate.take(keep_indices[:-1])
            rules = np.concatenate([rules, new_rules], axis=1)
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=0)])
            if len(positions) <= min_gain * len(sequence):
                break
        return cls(terminals, *rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using rule lengths to locate the symbols that cover them."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        bounds = segment_bounds(lengths[self.sequence])
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:last]
        offsets = bounds[first:last] - bounds[first]

        leaves = np.empty(bounds[last] - bounds[first], np.int64)
        while len(symbols):
            leaves[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rules = symbols[nonterminal_indices] - n_terminals
            offsets = offsets[nonterminal_indices]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return self.terminals[leaves[start - bounds[first] : stop - bounds[first]]]


def _sorted_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pairs starting at ``positions`` as integers and return them sorted, along with their positions."""
    pairs = np.multiply(sequence.take(positions), n_symbols, dtype=np.int64)
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if (n_symbols**2).bit_length() + position_bits > 63:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    # Packing the position into the low bits and sorting is several times faster than an argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    np.bitwise_and(pairs, (1 << position_bits) - 1, out=positions)
    pairs >>= position_bits
    return pairs, positions


def _select_non_overlapping_pairs(
    frequency: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask of candidate pairs whose frequency is a local maximum, taking every other pair in a run of ties."""
    is_peak = is_candidate.copy()
    is_peak[1:] &= frequency[1:] >= frequency[:-1]
    is_peak[:-1] &= frequency[:-1] >= frequency[1:]
    tied_positions = np.flatnonzero(is_peak[1:] & is_peak[:-1]) + 1
    run_sizes = run_lengths(tied_positions - np.arange(len(tied_positions)))
    is_peak[tied_positions] = (
        concat_ranges(np.zeros_like(run_sizes), run_sizes) % 2 == 1
    )
    return is_peak
