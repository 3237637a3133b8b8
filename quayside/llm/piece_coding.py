"""SentencePiece encoding (streaming Viterbi) and decoding.

The best path to a boundary extends the best path to one of the previous ``window`` boundaries, where
``window`` is the maximum piece length. Only that many scores are kept, and once all surviving paths
converge on one boundary, later text cannot change the ids before it.

A unigram model allows every transition. BPE excludes transitions that its merges cannot produce,
so the best path matches the SentencePiece library's encoding.
"""

import codecs
import itertools
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import ship_package
from quayside.llm.arrays import (
    concat_ranges,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from quayside.llm.pieces import (
    CONTROL,
    LONG_WORD,
    NORMAL,
    PIECE_BLOCK_BYTES,
    Lattice,
    PieceModel,
)
from quayside.llm.texts import TextBlock, annotate

_DECODE_ERROR_HANDLER = "quayside.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1))


def stream_pieces(model: PieceModel, longest_pieces: Iterable[int]) -> Iterator[int]:
    """Given the longest piece ending at each character, yield the best path's ids as they become final."""
    transitions = model.single_steps
    window = int(model.lengths.max())
    scores = deque([0.0], maxlen=window)
    backpointers = [model.unknown]
    next_check = window

    def backtrack(boundary: int) -> list[int]:
        path = []
        while boundary:
            path.append(backpointers[boundary])
            boundary -= transitions.lengths[backpointers[boundary]]
        return path[::-1]

    def score_path(piece: int) -> float:
        return scores[-transitions.lengths[piece]] + transitions.score(
            backpointers[-transitions.lengths[piece]], piece
        )

    for longest_piece in longest_pieces:
        best_piece = max(transitions.pieces_ending(longest_piece), key=score_path)
        scores.append(score_path(best_piece))
        backpointers.append(best_piece)
        if len(backpointers) > next_check:
            heads = set(range(len(backpointers) - window, len(backpointers)))
            while len(heads) > 1:
                heads.remove(head := max(heads))
                heads.add(head - transitions.lengths[backpointers[head]])
            yield from backtrack(convergence_point := heads.pop())
            del backpointers[:convergence_point]
            # Back off exponentially while the paths have not converged, to keep the total work linear.
            next_check = 2 * len(backpointers)
    yield from backtrack(len(backpointers) - 1)


class StreamingViterbi:
    """Vectorised :func:`stream_pieces`: one lane per word, sorted longest first and advanced in lockstep.

    ``scores`` is a ring buffer over the last ``window`` boundaries. ``back`` holds the backpointers of
    uncommitted boundaries: row ``r`` is the last piece on the best path to boundary ``base + r``.
    """

    def __init__(self, model: PieceModel, lattice: Lattice):
        self.model = model
        self.longest_piece = lattice.longest_piece
        self.window = int(model.lengths.max())
        lengths = np.diff(lattice.word_offsets)
        order = np.argsort(-lengths, kind="stable")[
            np.count_nonzero(lengths > LONG_WORD) :
        ]
        self.starts = lattice.word_offsets[order]
        self.lengths = lengths[order]
        self.scores = np.zeros((self.window, len(order)))
        self.back = np.full((1, len(order)), model.unknown)
        self.committed = np.zeros(len(order), np.int64)
        self.base = self.read = 0
        self.output = np.full(len(self.longest_piece), -1)

    def run(self) -> np.ndarray:
        """Return the id of the piece ending at each character, or -1 if there is none."""
        while len(self.starts):
            self.advance()
        return self.output

    def advance(self) -> None:
        """Read one window of characters, commit the converged prefixes and discard their state."""
        stride = min(self.window, self.lengths[0] - self.read)
        self.back = np.vstack(
            [self.back, np.empty((stride, len(self.starts)), np.int64)]
        )
        for _ in range(stride):
            self._read_character()
        n_active = np.count_nonzero(self.lengths > self.read)
        boundaries = np.append(self._meeting_points(n_active), self.lengths[n_active:])
        self._commit(boundaries)

        self.starts, self.lengths, self.committed = (
            self.starts[:n_active],
            self.lengths[:n_active],
            boundaries[:n_active],
        )
        base = self.committed.min(initial=self.read)
        self.scores = self.scores[:, :n_active].copy()
        self.back, self.base = self.back[base - self.base :, :n_active], base

    def _read_character(self) -> None:
        n_active = np.count_nonzero(self.lengths > self.read)
        n_lanes = len(self.starts)
        lanes, pieces = self.model.pieces_ending(
            self.longest_piece[self.starts[:n_active] + self.read]
        )
        self.read += 1
        piece_starts = self.read - self.model.lengths[pieces]
        path_scores = self.model.step_scores(
            self.back.take((piece_starts - self.base) * n_lanes + lanes), pieces
        )
        path_scores += self.scores.take(piece_starts % self.window * n_lanes + lanes)
        best_scores = np.full(n_active, -np.inf)
        np.maximum.at(best_scores, lanes, path_scores)
        best_indices = np.flatnonzero(path_scores == best_scores[lanes])
        self.scores[self.read % self.window, :n_active] = best_scores
        self.back[self.read - self.base, :n_active] = pieces[
            best_indices[run_start_mask(lanes[best_indices])]
        ]

    def _meeting_points(self, n_active: int) -> np.ndarray:
        """Backtrack the surviving paths of each active lane and return the boundary where they converge."""
        heads = np.repeat(self.read - np.arange(self.window)[:, None], n_active, axis=1)
        while (is_ahead := heads > heads.min(axis=0)).any():
            heads -= (
                is_ahead
                * self.model.lengths[self.back[heads - self.base, np.arange(n_active)]]
            )
        return heads[0]

    def _commit(self, boundaries: np.ndarray) -> None:
        lanes = np.arange(len(boundaries))
        while len(pending := np.flatnonzero(boundaries > self.committed[lanes])):
            lanes = lanes[pending]
            boundaries = boundaries[pending]
            pieces = self.back[boundaries - self.base, lanes]
            self.output[self.starts[lanes] + boundaries - 1] = pieces
            boundaries = boundaries - self.model.lengths[pieces]


def encode_block(model: PieceModel, block: TextBlock) -> pa.ListArray:
    """Return the token ids of each text, using byte fallback for out-of-vocabulary characters."""
    lattice = model.lattice(block)
    pieces = StreamingViterbi(model, lattice).run()
    for word in lattice.long_words():
        path = np.fromiter(
            stream_pieces(model, lattice.longest_piece[word].tolist()), np.int64
        )
        pieces[word.start + np.cumsum(model.lengths[path]) - 1] = path
    unknown = np.flatnonzero(pieces == model.unknown)
    counts = (pieces >= 0).astype(np.int64)
    counts[unknown] = lattice.utf8_offsets[unknown + 1] - lattice.utf8_offsets[unknown]
    ids = np.repeat(pieces.astype(np.int32), counts)
    offsets = lengths_to_offsets(counts)
    unknown_bytes = lattice.utf8[
        concat_ranges(lattice.utf8_offsets[unknown], counts[unknown])
    ]
    ids[concat_ranges(offsets[unknown], counts[unknown])] = model.byte_ids[
        unknown_bytes
    ]
    words = to_list_array(offsets[lattice.word_offsets], ids).take(lattice.word_ids)
    return to_list_array(words.offsets.to_numpy()[lattice.text_offsets], words.values)


def decode_lists(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text."""
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.kinds)), ids, model.unknown)
    surfaces = TextBlock(model.surfaces.take(ids))
    starts = surfaces.offsets[offsets[:-1]]
    ends = surfaces.offsets[offsets[1:]]
    control_indices = np.flatnonzero((model.kinds == CONTROL)[ids])
    bounds = np.searchsorted(control_indices, offsets)
    data = surfaces.data.tobytes()
    texts = []
    first_non_empty = np.searchsorted(surfaces.offsets, starts, "right") - 1
    for start, end, first, low, high in zip(
        starts, ends, first_non_empty, bounds, bounds[1:]
    ):
        if (
            model.prefix
            and start < end
            and model.kinds[ids[first]] == NORMAL
            and data[start] == ord(" ")
        ):
            start += 1
        # Byte tokens separated by a control token must not combine into one character.
        splits = [start, *surfaces.offsets[control_indices[low:high]].clip(start), end]
        texts.append(
            "".join(
                data[a:b].decode(errors=_DECODE_ERROR_HANDLER)
                for a, b in itertools.pairwise(splits)
            )
        )
    return pa.array(texts, pa.string())


def encode(docs_df: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each ``text``, without special tokens.

    ``verify`` decodes the ids again and adds ``round_trip``. It is false only for text containing
    U+2581, which SentencePiece cannot distinguish from a space.

    Produces one row per input row, including duplicates, regardless of other columns. Existing columns
    with an output column's name are overwritten. Null and empty texts produce no ids, and long texts are
    not truncated. Score ties are broken in favour of the path with the longer last piece.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def encode_texts(block: TextBlock) -> list:
        ids = encode_block(model_bc.value, block)
        results = [ids, pc.list_value_length(ids)]
        return (
            [*results, pc.equal(decode_lists(model_bc.value, ids), block.texts)]
            if verify
            else results
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return annotate(docs_df, schema, encode_texts, block_bytes=PIECE_BLOCK_BYTES)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into the ``text`` column.

    Null and empty lists decode to an empty string. Control ids are skipped, null or out-of-range ids decode
    to the unknown token, and each byte id that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    ship_package(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode_lists(model_bc.value, id_lists)

    return df.withColumn("text", decode_udf("token_ids"))
