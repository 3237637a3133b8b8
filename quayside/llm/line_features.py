"""Line-level features for separating prose from junk. They use no vocabulary, so they transfer across languages."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from quayside.llm.texts import TextBlock, Words

# Byte classes: lowercase and non-ASCII, uppercase, digits, whitespace, sentence terminators, and other prose
# punctuation. Any other byte is a symbol.
_CLASS_MEMBERS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".?",
    b",;:'\"()-",
)
_UPPER = 1
_SENTENCE_END = 4
_SYMBOL = len(_CLASS_MEMBERS)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CLASS_MEMBERS)
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)
_SHORT_TEXT_WORDS = 8, 64
_HALF_WEIGHT_BYTES = 80

NUM_LINE_FEATURES = 20


@dataclass(frozen=True)
class LineFeatures:
    """Per-line feature vectors (``measures``) and lengths, including the newline. ``offsets`` marks text boundaries."""

    measures: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _count_repeats(
    hashes: np.ndarray, scope_ids: np.ndarray, line_ids: np.ndarray, line_count: int
) -> np.ndarray:
    """Count the hashes in each line that already occurred in the same scope."""
    line_bits = np.uint64(line_count.bit_length())
    keys = np.sort(
        mix64(hashes + scope_ids.view(np.uint64) * GOLDEN_GAMMA) << line_bits
        | line_ids.view(np.uint64)
    )
    duplicates = keys[~run_start_mask(keys >> line_bits)]
    return np.bincount(
        (duplicates - (duplicates >> line_bits << line_bits)).view(np.int64),
        minlength=line_count,
    )


def _byte_class_ratios(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return, for each byte class, the fraction of each line's bytes in that class."""
    bin_ids = np.repeat(np.arange(len(lengths)) * (_SYMBOL + 1), lengths) + classes
    return (
        np.bincount(bin_ids, minlength=len(lengths) * (_SYMBOL + 1))
        .reshape(len(lengths), -1)
        .T
        / lengths
    )


def _word_ratios(
    words: Words, classes: np.ndarray, line_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return per-line fractions of words that are short, are long, start or end with an unusual byte, or repeat."""
    lengths = words.ends - words.starts
    hashes = words.hashes()
    masks = (
        lengths <= 3,
        lengths >= 8,
        lengths >= 20,
        classes[words.starts] > _UPPER,
        classes[words.ends - 1] == _SYMBOL,
    )
    line_ids = segment_ids(line_offsets)
    text_ids = segment_ids(words.offsets)
    line_count = len(line_offsets) - 1
    trigram_ends = np.flatnonzero(text_ids[2:] == text_ids[:-2]) + 2
    trigrams = (
        hashes[trigram_ends - 2] * GOLDEN_GAMMA + hashes[trigram_ends - 1]
    ) * GOLDEN_GAMMA + hashes[trigram_ends]
    counts = [
        *(segment_sums(mask, line_offsets) for mask in masks),
        _count_repeats(hashes, line_ids, line_ids, line_count),
        _count_repeats(
            trigrams, text_ids[trigram_ends], line_ids[trigram_ends], line_count
        ),
    ]
    return [count / np.maximum(np.diff(line_offsets), 1) for count in counts]


def _sentence_flags(
    words: Words, classes: np.ndarray, line_offsets: np.ndarray
) -> list[np.ndarray]:
    """Flag the lines that start with an uppercase letter, end with a sentence terminator, or are blank."""
    has_words = np.diff(line_offsets) > 0
    starts_upper, ends_sentence = np.zeros((2, len(has_words)), bool)
    starts_upper[has_words] = (
        classes[words.starts[line_offsets[:-1][has_words]]] == _UPPER
    )
    ends_sentence[has_words] = (
        classes[words.ends[line_offsets[1:][has_words] - 1] - 1] == _SENTENCE_END
    )
    return [starts_upper, ends_sentence, ~has_words]


def extract_line_features(block: TextBlock) -> LineFeatures:
    """Compute features for every line of every text. An empty text counts as one empty line."""
    words = block.words()
    line_bounds = np.append(0, np.flatnonzero(words.block.data == ord("\n")) + 1)
    offsets = np.searchsorted(line_bounds, words.block.offsets)
    lengths = np.diff(line_bounds)
    classes = words.block.translated(_CLASS_OF_BYTE)
    line_offsets = np.searchsorted(words.starts, line_bounds)
    text_word_counts = np.repeat(np.diff(words.offsets), np.diff(offsets))
    features = [
        *_byte_class_ratios(classes, lengths),
        *_word_ratios(words, classes, line_offsets),
        *_sentence_flags(words, classes, line_offsets),
        np.log1p(lengths) / 8,
        *(scale / (scale + text_word_counts) for scale in _SHORT_TEXT_WORDS),
    ]
    return LineFeatures(np.stack(features, axis=1, dtype=np.float32), lengths, offsets)


def iter_feature_tables(lines: LineFeatures) -> Iterator[np.ndarray]:
    """Yield the raw line features, then the length-weighted features of the current, previous and next line.

    Ratios are more informative for long lines, so the weight increases with length. The first and last lines
    of a text use their own features in place of the missing neighbour.
    """
    weighted = (
        lines.measures
        * (lines.lengths / (lines.lengths + _HALF_WEIGHT_BYTES)).astype(np.float32)[
            :, None
        ]
    )
    yield from (lines.measures, weighted)
    for shift, boundary_lines in ((1, lines.offsets[:-1]), (-1, lines.offsets[1:] - 1)):
        neighbours = np.roll(weighted, shift, axis=0)
        neighbours[boundary_lines] = weighted[boundary_lines]
        yield neighbours
