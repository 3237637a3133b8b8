"""NumPy helpers shared by the corpus operators. Ragged data is stored as a flat array plus Arrow-style offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator; empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any key."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def iter_lockstep_positions(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the positions of every segment's first element, then every segment's second element, and so on.

    This vectorises a recurrence across segments: one array operation per step instead of one per element.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    for step, active_count in enumerate(active_counts[:-1]):
        yield starts[:active_count] + step


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX[1]
    values ^= values >> np.uint64(31)
    return values


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


class KeyIndex:
    """A linear-probing hash table for vectorised lookup of the positions of 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        bits = max(4 * len(keys), 2).bit_length()
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._slots = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array that the index was built from, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        positions = self._slots[slots].astype(np.int64)
        collisions = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & self._mask
            positions[collisions] = entries = self._slots[slots[collisions]]
            collisions = collisions[
                (entries >= 0) & (self._keys[entries] != keys[collisions])
            ]
        return positions
