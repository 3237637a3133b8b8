"""Array-based SentencePiece model: finds the pieces ending at each position and the valid transitions between them.

A piece sequence is the byte-pair encoding (BPE) of a text if and only if every adjacent pair re-encodes to
the same two pieces in isolation. This turns merging, which needs a whole word, into a left-to-right check.
"""

import functools
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside import storage
from quayside.errors import ConfigError
from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    concat_ranges,
    lengths_to_offsets,
    segment_ids,
)
from quayside.llm.texts import TextBlock, view_as_strings

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word is processed once per block, so larger blocks benefit more from deduplication.
PIECE_BLOCK_BYTES = 2 << 20
# Words up to this length use the vectorised path. The few longer ones are faster to process individually.
LONG_WORD = 128

# Model file format constants: piece types, model types, and the whitespace marker.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
SPACE_SIGN = "\u2581"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CODE_POINT_BITS = 21
_MEMO_BITS = 21


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size


class MergeRules:
    """Checks whether pairs of pieces can be adjacent in BPE output."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        self._steps = max(map(len, ids))
        ranks = np.unique(-scores, return_inverse=True)[1]
        piece_ranks = {piece: int(ranks[piece_id]) for piece, piece_id in ids.items()}
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: rank
            for piece, rank in piece_ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = KeyIndex(np.array(list(merges), np.int64))
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        # Build each piece from its characters, recording each merge's rank and the first and last symbols before it.
        history = np.full((self._size, self._steps, 3), _NO_MERGE_RANK, np.int32)
        self.reachable = {}
        for piece, piece_id in ids.items():
            symbols, steps, rank = list(piece), [], 0
            while rank < _NO_MERGE_RANK:
                pair_ranks = [
                    piece_ranks.get(left + right, _NO_MERGE_RANK)
                    for left, right in zip(symbols, symbols[1:])
                ]
                rank = min(pair_ranks, default=_NO_MERGE_RANK)
                steps.append((rank, ids[symbols[0]], ids[symbols[-1]]))
                if rank < _NO_MERGE_RANK:
                    index = pair_ranks.index(rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            history[piece_id, : len(steps)] = steps
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        self._rank, self._first, self._last = history.reshape(-1, 3).T.copy()

    @functools.cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair stays unmerged. A fixed-size cache holds the latest pair and result per slot."""
        pairs = left * self._size + right
        slots = (
            (pairs.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = 2 * pairs[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first; return False where a cross-boundary merge applies."""
        is_unmerged = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(pending):
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            boundary_pair = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_rank = self._pair_ranks[self._pairs.find(boundary_pair)]
            boundary_rank[self._first[right] == _NO_MERGE_RANK] = _NO_MERGE_RANK
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_unmerged[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
            pending = pending[active]
        return is_unmerged


@dataclass(frozen=True)
class Lattice:
    """A block of texts split into words at boundaries that no piece can span.

    Text ``i`` is ``word_ids[text_offsets[i]:text_offsets[i + 1]]``. The other fields describe the
    characters of the distinct words, delimited by ``word_offsets``.
    """

    word_ids: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    longest_piece: np.ndarray
    utf8: np.ndarray
    utf8_offsets: np.ndarray

    def long_words(self) -> list[slice]:
        long_word_ids = np.flatnonzero(np.diff(self.word_offsets) > LONG_WORD)
        return [
            slice(*self.word_offsets[word_id : word_id + 2])
            for word_id in long_word_ids
        ]


class PieceModel:
    """A BPE or unigram model with byte fallback and no text normalisation, as used by language models.

    Raises :class:`ConfigError` for models that normalise text or have user-defined pieces.
    """

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        trainer, normaliser = (
            dict(_iter_protobuf_fields(b"".join(v for n, v in fields if n == number)))
            for number in (2, 3)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        names = [entry[1].decode().replace(SPACE_SIGN, " ") for entry in entries]
        self.kinds = np.array([entry.get(3, NORMAL) for entry in entries])
        self.scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        ids = {
            name: piece_id
            for piece_id, name in enumerate(names)
            if self.kinds[piece_id] == NORMAL
        }

        model_type = trainer.get(3, UNIGRAM)
        space_is_suffix = trainer.get(24)
        byte_fallback = trainer.get(35)
        normalises_text = (
            normaliser.get(2) or normaliser.get(4, True) or not normaliser.get(5, True)
        )
        vocab_supported = (
            not np.isin(self.kinds, (USER_DEFINED, UNUSED)).any()
            and set("".join(ids)) <= ids.keys()
        )
        if (
            model_type not in (UNIGRAM, BPE)
            or space_is_suffix
            or normalises_text
            or not (byte_fallback and vocab_supported)
        ):
            raise ConfigError(
                "only BPE and unigram models with byte fallback and no normalisation are supported"
            )

        self.prefix = " " if normaliser.get(3, True) else ""
        self.unknown = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.byte_ids = np.array(
            [names.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.lengths = np.where(self.kinds == NORMAL, [len(name) for name in names], 1)
        self.surfaces = pa.array(
            map(self._surface, names, self.kinds), pa.large_binary()
        )
        self.merge_rules = MergeRules(ids, self.scores) if model_type == BPE else None
        self._index_pieces(self.merge_rules.reachable if self.merge_rules else ids)

    @functools.cached_property
    def single_steps(self) -> "SingleSteps":
        return SingleSteps(self)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "single_steps"
        }

    @staticmethod
    def _surface(name: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes.fromhex(name[3:5])
        return {UNKNOWN: " \u2047 ", CONTROL: ""}.get(kind, name).encode()

    def _index_pieces(self, ids: dict[str, int]) -> None:
        """Build the trie of reversed pieces, each piece's suffix list, and the table of splittable byte pairs."""
        nodes = {}
        node_pieces = {}
        suffixes = [[piece_id] for piece_id in range(len(self.kinds))]
        for piece, piece_id in ids.items():
            node = -1
            for character in reversed(piece):
                node = nodes.setdefault(
                    (node + 1) << _CODE_POINT_BITS | ord(character), len(nodes)
                )
            node_pieces[node] = piece_id
            suffixes[piece_id] = [
                ids[piece[start:]]
                for start in range(len(piece))
                if piece[start:] in ids
            ]
        self._trie = KeyIndex(np.array(list(nodes), np.int64))
        self._node_pieces = np.array(
            [node_pieces.get(node, -1) for node in range(len(nodes))]
        )
        self._suffix_counts = np.array([len(suffix_ids) for suffix_ids in suffixes])
        self._suffix_starts, self._suffixes = lengths_to_offsets(
            self._suffix_counts
        ), np.concatenate(suffixes)

        pieces = TextBlock(list(ids))
        inner_positions = np.setdiff1d(np.arange(len(pieces.data)), pieces.offsets)
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[
            pieces.data[inner_positions - 1], pieces.data[inner_positions]
        ] = False
        self._can_cut[:, 0x80:0xC0] = False

    def lattice(self, block: TextBlock) -> Lattice:
        """Split texts into words and find the longest piece ending at each character of each distinct word."""
        texts = pc.replace_substring(block.wrapped(self.prefix).texts, SPACE_SIGN, " ")
        prefixed = TextBlock(pc.if_else(np.diff(block.offsets) > 0, texts, None))
        boundaries = np.ones(len(prefixed.data) + 1, bool)
        boundaries[1:-1] = self._can_cut.take(
            prefixed.data[:-1].astype(np.uint16) << 8 | prefixed.data[1:]
        )
        boundaries[prefixed.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = view_as_strings(prefixed.data, boundaries).dictionary_encode()

        words = TextBlock(encoded.dictionary)
        utf8_offsets = words.character_starts()
        word_offsets = np.searchsorted(utf8_offsets, words.offsets)
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        longest = self._longest_pieces(code_points, word_offsets)
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        return Lattice(
            word_ids,
            np.searchsorted(boundaries, prefixed.offsets),
            word_offsets,
            longest,
            words.data,
            utf8_offsets,
        )

    def _longest_pieces(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        # Insert a sentinel (an invalid code point) before each word to stop trie traversal at the word boundary.
        padded = np.insert(
            code_points.astype(np.int64), word_offsets[:-1], (1 << _CODE_POINT_BITS) - 1
        )
        longest = np.full(len(code_points), self.unknown)
        ends = np.arange(len(code_points))
        cursor = ends + segment_ids(word_offsets) + 1
        nodes = np.full(len(ends), -1)
        while len(ends):
            nodes = self._trie.find((nodes + 1) << _CODE_POINT_BITS | padded[cursor])
            active = np.flatnonzero(nodes >= 0)
            ends = ends[active]
            cursor = cursor[active] - 1
            nodes = nodes[active]
            pieces = self._node_pieces[nodes]
            matches = np.flatnonzero(pieces >= 0)
            longest[ends[matches]] = pieces[matches]
        return longest

    def pieces_ending(self, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all pieces that are suffixes of the given ones, longest first, as (indices into ``longest``, ids)."""
        counts = self._suffix_counts[longest]
        return (
            np.repeat(np.arange(len(longest)), counts),
            self._suffixes[concat_ranges(self._suffix_starts[longest], counts)],
        )

    def step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Score the transitions from ``previous`` to ``pieces``. Transitions BPE never produces score ``-inf``."""
        if self.merge_rules is None:
            return self.scores[pieces]
        return np.where(
            self.merge_rules.stay_apart(previous, pieces), self.scores[pieces], -np.inf
        )


class SingleSteps:
    """Cached scalar versions of a model's ``pieces_ending`` and ``step_scores``."""

    def __init__(self, model: PieceModel):
        cached = functools.lru_cache(maxsize=1 << 16)
        self.lengths = model.lengths.tolist()
        self.pieces_ending = cached(
            lambda longest: model.pieces_ending(np.array([longest]))[1].tolist()
        )
        self.score = cached(
            lambda previous, piece: model.step_scores(
                np.array([previous]), np.array([piece])
            ).item()
        )


def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece ``.model`` file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return _parse_model_cached(
        storage.read_resource(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}")
    )


_parse_model_cached = functools.lru_cache(maxsize=2)(PieceModel)
