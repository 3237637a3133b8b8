"""An inverted index of byte trigrams, and the Boolean query that every match of a regex must satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both the index and the query
lowercase ASCII letters, so one index serves case-sensitive and case-insensitive patterns.
"""

import functools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_syntax

import numpy as np

from quayside.llm.arrays import sorted_distinct
from quayside.llm.texts import TextBlock

# A subpattern that matches more strings than this is no longer tracked as an exact set.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


type Query = bytes | AllOf | AnyOf
type Spellings = set[bytes]

MATCH_ALL = AllOf(frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: Spellings | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_concatenation(parts: Iterable[Spellings | Query]) -> Spellings | Query:
    """Concatenate adjacent exact sets, up to ``MAX_EXACT_STRINGS``, to capture trigrams that span them."""
    required, exact = [], {b""}
    for part in parts:
        if not isinstance(part, set):
            required, exact = [*required, exact, part], {b""}
        elif len(exact) * len(part) > MAX_EXACT_STRINGS:
            required, exact = [*required, exact], part
        else:
            exact = {left + right for left in exact for right in part}
    return _all_of(map(_as_query, [*required, exact])) if required else exact


def _analyse_alternation(options: list[Spellings | Query]) -> Spellings | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(merged := set().union(*options)) <= MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of(map(_as_query, options))


def _analyse(node: tuple) -> Spellings | Query:
    """Return the exact set of strings a regex AST node can match, or else a query that its matches satisfy."""
    match str(node[0]), node[1]:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [_analyse(("LITERAL", code)) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyse_alternation([_analyse(member) for member in members])
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_concatenation(map(_analyse, branch)) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyse_concatenation(map(_analyse, body))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (n_min, n_max, body):
            item = _analyse_concatenation(map(_analyse, body))
            if (n_min, n_max) == (0, 1):
                return _analyse_alternation([{b""}, item])
            return _analyse_concatenation(
                [item] * n_min
                if n_min == n_max <= 3
                else [item] * min(n_min, 3) + [MATCH_ALL]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL


def trigram_query(pattern: str) -> Query:
    """Build the query for a pattern matched with ``re.ASCII``. Return ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyse_concatenation(map(_analyse, regex_syntax.parse(pattern, re.ASCII)))
    )


class TrigramIndex:
    """An inverted index from each trigram to the sorted indices of the block's texts that contain it."""

    def __init__(self, block: TextBlock):
        self._size = len(block)
        self._bits = len(block).bit_length()
        self._type = np.uint32 if self._bits <= 8 else np.uint64
        # Padding keeps trigrams from spanning two texts; a false positive only costs an extra verification.
        block = block.lower().wrapped(after="\0\0")
        data = block.data.astype(self._type)
        postings = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) << self._bits
        postings |= np.repeat(
            np.arange(len(block), dtype=self._type), np.diff(block.offsets)
        )[:-2]
        self._postings = sorted_distinct(postings)

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, intersecting the shortest posting lists first."""
        if query == MATCH_ALL:
            return np.arange(self._size)
        if isinstance(query, bytes):
            base_key = int.from_bytes(query) << self._bits
            low, high = np.searchsorted(
                self._postings, np.array([base_key, base_key + self._size], self._type)
            )
            return self._postings[low:high].astype(np.int64) - base_key
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if isinstance(query, AnyOf):
            return sorted_distinct(np.concatenate(posting_lists))
        return functools.reduce(
            functools.partial(np.intersect1d, assume_unique=True), posting_lists
        )
