"""An FM-index over integer symbols with vectorised phrase search (Ferragina and Manzini, 2000)."""

import numpy as np

from quayside.llm.arrays import lengths_to_offsets, run_start_mask

SAMPLE_RATE = 8


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A balanced wavelet tree, stored level by level without pointers (the wavelet matrix layout).

    Each level stably partitions the symbols by one bit, zeros first, starting with the least significant bit.
    The leaves are therefore sorted, and a traversal ends at the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, (bit_vector, num_zeros) in enumerate(self._levels):
            ones_before = bit_vector.rank(positions)
            go_right = (
                bit_vector.at(positions) if symbols is None else symbols >> bit & 1
            )
            positions = np.where(
                go_right, num_zeros + ones_before, positions - ones_before
            )
        return positions


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be the unique minimum.
    """
    ranks = text.astype(np.int64)
    order = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_start)
        tied = tied.compress(~(is_start & np.append(is_start[1:], True)))
        prefix_length *= 2
    return order


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every eighth text position."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = sort_suffixes(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(text)
        self._largest = text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each ``symbols[start:start + length]``; return row ranges as ``[lows, highs]``."""
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, matched_length = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > matched_length)
                & (bounds[0, active] < bounds[1, active])
            ]
        ):
            matched_length += 1
            preceding = symbols[starts[active] + lengths[active] - matched_length]
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], preceding
            ) * (preceding <= self._largest)
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions
