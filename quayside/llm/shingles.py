"""Word shingle sets, MinHash signatures, and exact set intersection sizes."""

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    run_offsets,
)
from quayside.llm.texts import TextBlock

# Signatures are computed in chunks of this many shingles so that each chunk fits in the CPU cache.
_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, stored contiguously."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> "ShingleSets":
        """Build shingle sets from lowercased words. A text with 1 to ``width`` words yields a single shingle."""
        words = block.lower().words()
        counts = np.diff(words.offsets)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(rolling_hashes)]
            )
        counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        values = mix64(
            rolling_hashes[
                concat_ranges(
                    words.offsets[:-1] + width * np.arange(len(block)), counts
                )
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            values[start:stop].sort()
        distinct = run_start_mask(values, segment_ids(offsets))
        return cls(values[distinct], lengths_to_offsets(distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> "ShingleSets":
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature using ``num_hashes`` multiply-shift hashes (a universal family)."""
        multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)
        minima = np.full(
            (len(self.sizes), num_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = segment_ids(self.offsets)
        for start in range(0, len(self.values), _CACHED_SHINGLES):
            chunk = slice(start, start + _CACHED_SHINGLES)
            set_starts = np.flatnonzero(run_start_mask(set_ids[chunk]))
            chunk_minima = np.array(
                [
                    np.minimum.reduceat(self.values[chunk] * factor, set_starts)
                    for factor in multipliers
                ]
            )
            minima[set_ids[chunk][set_starts]] = np.minimum(
                minima[set_ids[chunk][set_starts]], chunk_minima.T
            )
        return minima >> np.uint64(16)


class OverlapIndex:
    """Inverted index for computing exact intersection sizes between shingle sets.

    Each set is indexed by its symmetric difference from the majority set, so near-duplicates need few postings.
    """

    def __init__(self, sets: ShingleSets):
        self._sizes = sets.sizes
        num_sets = len(sets.sizes)
        order = np.argsort(sets.values)
        offsets = run_offsets(sets.values[order])
        set_ids = segment_ids(sets.offsets)[order]
        shingle_ids = segment_ids(offsets)
        frequencies = np.diff(offsets)

        is_common = 2 * frequencies > num_sets
        is_missing = np.ones((np.count_nonzero(is_common), num_sets), bool)
        is_common_entry = is_common[shingle_ids]
        is_missing[
            (np.cumsum(is_common) - 1)[shingle_ids[is_common_entry]],
            set_ids[is_common_entry],
        ] = False
        self._members = np.append(set_ids[~is_common_entry], np.nonzero(is_missing)[1])
        self._posting_sizes = np.append(frequencies[~is_common], is_missing.sum(axis=1))
        self._posting_starts = lengths_to_offsets(self._posting_sizes)
        self._differences = np.bincount(self._members, minlength=num_sets)

        postings = segment_ids(self._posting_starts)
        shared = np.flatnonzero(self._posting_sizes[postings] > 1)
        self._shared = postings[shared[np.argsort(self._members[shared])]]
        self._shared_offsets = lengths_to_offsets(
            np.bincount(self._members[shared], minlength=num_sets)
        )

    def intersections(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        postings = self._shared[
            self._shared_offsets[set_id] : self._shared_offsets[set_id + 1]
        ]
        matching_ids = self._members[
            concat_ranges(self._posting_starts[postings], self._posting_sizes[postings])
        ]
        shared_differences = np.bincount(matching_ids, minlength=len(self._sizes))[
            other_ids
        ]
        distance = (
            self._differences[set_id]
            + self._differences[other_ids]
            - 2 * shared_differences
        )
        return (self._sizes[set_id] + self._sizes[other_ids] - distance) // 2
