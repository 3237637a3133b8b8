"""Exact token counts for every prefix of a text, computed by dynamic programming.

The encoding of a prefix ends in the only piece that can follow the last piece of the text before it,
so its count is that shorter prefix's count plus one. Counts are not monotonic, because a longer
piece may replace several short ones; truncating a list of token IDs would miss this.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import ConfigError
from quayside.llm.arrays import (
    concat_ranges,
    to_list_array,
    iter_lockstep_positions,
    lengths_to_offsets,
    segment_ids,
)
from quayside.llm.pieces import LONG_WORD, PIECE_BLOCK_BYTES, Lattice, PieceModel
from quayside.llm.texts import TextBlock, annotate


@dataclass(frozen=True)
class PrefixCounts:
    """``counts[offsets[i] + n - 1]`` is the number of tokens in the first ``n`` characters of text ``i``."""

    counts: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        totals = np.zeros(len(self.offsets) - 1, np.int64)
        non_empty = np.diff(self.offsets) > 0
        totals[non_empty] = self.counts[self.offsets[1:][non_empty] - 1]
        return totals

    def longest_within(self, max_tokens: int) -> np.ndarray:
        """Return the length in characters of each text's longest prefix of at most ``max_tokens`` tokens."""
        lengths = np.diff(self.offsets)
        for i in np.flatnonzero(self.totals() > max_tokens):
            within_limit = np.flatnonzero(
                self.counts[self.offsets[i] : self.offsets[i + 1]] <= max_tokens
            )
            lengths[i] = within_limit[-1] + 1 if len(within_limit) else 0
        return lengths


def _counts_within_word(
    model: PieceModel, longest_pieces: np.ndarray, utf8_lengths: np.ndarray
) -> list[int]:
    """Count the tokens in every prefix of one word. Unknown characters fall back to one token per byte."""
    steps = model.single_steps
    last_pieces = [model.unknown]
    counts = [0]
    for longest, utf8_length in zip(longest_pieces.tolist(), utf8_lengths.tolist()):
        for piece in steps.pieces_ending(longest):
            prev_index = -steps.lengths[piece]
            if steps.score(last_pieces[prev_index], piece) > -np.inf:
                counts.append(
                    counts[prev_index] + (utf8_length if piece == model.unknown else 1)
                )
                last_pieces.append(piece)
                break
    return counts[1:]


def _counts_within_words(model: PieceModel, lattice: Lattice) -> np.ndarray:
    """Count prefix tokens for all distinct words at once. Each word has an extra DP cell for the empty prefix."""
    cells = (
        np.arange(len(lattice.longest_piece)) + segment_ids(lattice.word_offsets) + 1
    )
    counts = np.zeros(len(cells) + len(lattice.word_offsets), np.int32)
    last_piece = np.full(len(counts), model.unknown)
    utf8_lengths = np.diff(lattice.utf8_offsets)
    for positions in itertools.islice(
        iter_lockstep_positions(lattice.word_offsets), LONG_WORD
    ):
        curr_cells = cells[positions]
        word_indices, pieces = model.pieces_ending(lattice.longest_piece[positions])
        prev_cells = curr_cells[word_indices] - model.lengths[pieces]
        valid = np.flatnonzero(
            model.merge_rules.stay_apart(last_piece[prev_cells], pieces)
        )
        last_piece[curr_cells] = pieces = pieces[valid]
        counts[curr_cells] = counts[prev_cells[valid]] + np.where(
            pieces == model.unknown, utf8_lengths[positions], 1
        )
    for word in lattice.long_words():
        counts[cells[word]] = _counts_within_word(
            model, lattice.longest_piece[word], utf8_lengths[word]
        )
    return counts[cells]


def prefix_counts(model: PieceModel, block: TextBlock) -> PrefixCounts:
    """Compute a block's prefix counts: the count within each word plus the tokens of the text's preceding words."""
    lattice = model.lattice(block)
    word_prefix_counts = _counts_within_words(model, lattice)
    starts = lattice.word_offsets[lattice.word_ids]
    ends = lattice.word_offsets[lattice.word_ids + 1]
    preceding = lengths_to_offsets(word_prefix_counts[ends - 1])
    preceding = preceding[:-1] - np.repeat(
        preceding[lattice.text_offsets[:-1]], np.diff(lattice.text_offsets)
    )
    counts = word_prefix_counts[concat_ranges(starts, ends - starts)]
    counts += np.repeat(preceding.astype(np.int32), ends - starts)
    offsets = lengths_to_offsets(ends - starts)[lattice.text_offsets]
    # Drop the leading space added by the model, since it is not part of the text.
    has_prefix = (np.diff(offsets) > 0) & bool(model.prefix)
    return PrefixCounts(
        np.delete(counts, offsets[:-1][has_prefix]),
        offsets - lengths_to_offsets(has_prefix),
    )


def count_tokens(
    docs: DataFrame, model: PieceModel, limit: int = 4096, keep_table: bool = False
) -> DataFrame:
    """Count the tokens in each ``text`` using a BPE model, excluding special tokens.

    Adds ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars``, the length of the longest prefix
    within ``limit`` tokens. ``keep_table`` adds ``prefix_tokens``, the count after every character, so
    that :func:`tokens_in_prefix` and :func:`truncate` can be used later without the model.

    Returns one row per input row, including duplicates, regardless of the other columns. Columns named
    like an output are replaced. Null and empty texts have zero tokens, and long texts are not truncated.
    """
    if model.merge_rules is None:
        raise ConfigError("prefix counts need a BPE model")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def analyse(block: TextBlock) -> list:
        table = prefix_counts(broadcast_model.value, block)
        results = [
            np.diff(block.offsets),
            table.totals(),
            table.totals() > limit,
            table.longest_within(limit),
        ]
        return (
            [*results, to_list_array(table.offsets, table.counts)]
            if keep_table
            else results
        )

    output_ddl = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    output_ddl += ", prefix_tokens array<int>" if keep_table else ""
    return annotate(docs, output_ddl, analyse, block_bytes=PIECE_BLOCK_BYTES)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` characters."""
    return F.coalesce(
        F.get(prefix_tokens, F.least(F.lit(n_chars), F.size(prefix_tokens)) - 1),
        F.lit(0),
    )


def truncate(text: Column, prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``max_tokens`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.left(text, F.coalesce(F.array_max(valid_lengths), F.lit(0)))
