"""Split texts into fragments so identical windows can be co-located, and find repeated windows among fragments.

A window is any substring of ``length`` bytes. Its anchor is the substring within it with the lowest hash
(winnowing; Schleimer et al., 2003), so identical windows have the same anchor at the same offset. A fragment
is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from quayside.llm.arrays import (
    concat_ranges,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    run_offsets,
)
from quayside.llm.suffix_array import suffix_array
from quayside.llm.texts import TextBlock

CELLS_PER_WINDOW = 8

_WINDOW_BATCH_SIZE = 1 << 16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _find_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on a tie.

    Hashes and sliding minima are computed by doubling the span they cover at each step.
    """
    if anchor_length == length:
        return np.arange(len(data) - length + 1)
    hashes, span = _BYTE_HASHES.take(data), 1
    while span < anchor_length:
        step = min(span, anchor_length - span)
        hashes = (hashes[:-step] ^ hashes[:-step] >> 15) * np.uint32(
            0x9E3779B1
        ) + hashes[step:]
        span = span + step
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span <= length - anchor_length:
        step = min(span, length - anchor_length + 1 - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32)


def _compute_digests(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    data = block.data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def extract_fragments(
    block: TextBlock, length: int, anchor_length: int
) -> list[np.ndarray]:
    """Return each fragment's text index, byte offset, window count, anchor offset, anchor hash, digest and repeats.

    Periodic text produces runs of identical fragments; each run is collapsed to one entry with ``repeats`` above 1.
    """
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for offset in range(0, len(block.data) - length + 1, _WINDOW_BATCH_SIZE):
        batch_anchors = _find_anchors(
            block.data[offset : offset + _WINDOW_BATCH_SIZE + length - 1],
            length,
            anchor_length,
        )
        is_start = run_start_mask(batch_anchors)
        is_start[
            block.offsets[
                slice(
                    *np.searchsorted(
                        block.offsets, [offset, offset + len(batch_anchors)]
                    )
                )
            ]
            - offset
        ] = True
        starts.append(offset + np.flatnonzero(is_start))
        anchors.append(offset + batch_anchors[starts[-1] - offset].astype(np.int64))
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    text_ids = np.searchsorted(block.offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts, len(block.data))[1:],
            block.offsets[text_ids + 1] - length + 1,
        )
        - starts
    )
    text_ids, starts, anchors, window_counts = (
        values[window_counts > 0]
        for values in (text_ids, starts, anchors, window_counts)
    )

    anchor_hashes = _compute_digests(block, anchors, anchors + anchor_length)
    digests = _compute_digests(block, starts, starts + window_counts + length - 1)
    run_bounds = run_offsets(text_ids, anchor_hashes, digests)
    columns = (
        text_ids,
        starts - block.offsets[text_ids],
        window_counts,
        anchors - starts,
        anchor_hashes,
        digests,
    )
    return [*(values[run_bounds[:-1]] for values in columns), np.diff(run_bounds)]


def _group_suffixes_by_core(
    symbols: np.ndarray, is_valid: np.ndarray, core_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid suffixes in sorted order, and their equivalence classes by the first ``core_length`` symbols."""
    suffixes = suffix_array(symbols)
    suffixes = suffixes[is_valid[suffixes]]
    is_start = run_start_mask(
        np.zeros(len(suffixes)),
        *(symbols[suffixes + offset] for offset in range(core_length)),
    )
    return suffixes, np.cumsum(is_start) - 1


def _refine_prefix_classes(
    classes: np.ndarray, cells: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the equivalence classes refined by cell prefix, for each prefix length from 0 to the cell width."""
    keys = np.hstack([classes.astype(">u4").view(np.uint8).reshape(-1, 4), cells])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
    mismatches = np.pad(
        keys[order[1:]] != keys[order[:-1]], [(1, 0), (0, 1)], constant_values=True
    )
    common_prefix_lengths = mismatches.argmax(axis=1) - 4
    inverse_order = np.argsort(order)
    for prefix_length in range(cells.shape[1] + 1):
        yield np.cumsum(common_prefix_lengths < prefix_length, dtype=np.int32)[
            inverse_order
        ]


def find_repeated_windows(
    fragments: TextBlock, anchor_offsets: np.ndarray, copies: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the runs of windows that occur more than once, as fragment index, start offset and end offset.

    Each fragment is split into cells aligned to its anchor, so identical windows have the same cell boundaries.
    A window then consists of a cell suffix, a core of whole cells, and a cell prefix. The suffix array over the
    cells makes identical cores adjacent, and the bytes on either side determine which windows match. ``copies``
    is the occurrence count of each fragment.
    """
    width = max(
        size
        for size in range(1, max(1, length // CELLS_PER_WINDOW) + 1)
        if length % size == 0
    )
    core_length = length // width - 1
    sizes = np.diff(fragments.offsets)
    padding = -anchor_offsets % width
    cell_offsets = lengths_to_offsets((padding + sizes) // width + 1)
    starts = cell_offsets[:-1] * width + padding
    grid = np.zeros((cell_offsets[-1], width), np.uint8)
    grid.ravel()[concat_ranges(starts, sizes)] = fragments.data
    cells = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(grid), [None, pa.py_buffer(grid)]
    )

    # Byte offset of each cell from the start of its fragment's first and last windows.
    fragment_ids = segment_ids(cell_offsets)
    from_first = np.arange(len(grid)) * width - starts[fragment_ids]
    from_last = from_first - (sizes - length)[fragment_ids]
    is_valid = (from_first >= 0) & (from_last < width)
    suffixes, classes = _group_suffixes_by_core(
        cells.dictionary_encode().indices.to_numpy(), is_valid, core_length
    )
    has_shared_core = np.bincount(classes, copies[fragment_ids[suffixes]])[classes] > 1
    suffixes = suffixes[has_shared_core]
    classes = classes[has_shared_core]

    is_repeated = np.zeros(grid.size, bool)
    from_first = from_first[suffixes]
    from_last = from_last[suffixes]
    has_copies = copies[fragment_ids[suffixes]] > 1
    right_classes = list(_refine_prefix_classes(classes, grid[suffixes + core_length]))
    for left_length, left_classes in zip(
        range(width), _refine_prefix_classes(classes, grid[suffixes - 1, ::-1])
    ):
        members = np.flatnonzero(
            (from_last <= left_length) & (left_length <= from_first)
        )
        keys = (
            left_classes[members].astype(np.int64) << 32
            | right_classes[width - left_length][members]
        )
        order = np.argsort(keys)
        members = members[order]
        is_start = run_start_mask(keys[order])
        is_repeated[suffixes[members] * width - left_length] = has_copies[members] | ~(
            is_start & np.roll(is_start, -1)
        )

    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    run_fragment_ids = fragment_ids[bounds[::2] // width]
    return [
        run_fragment_ids,
        bounds[::2] - starts[run_fragment_ids],
        bounds[1::2] - starts[run_fragment_ids],
    ]
