"""License detection using conditional compression.

A text block that contains a license compresses better when the compressor is primed with that license. Each
candidate block is compressed with every template as a zstandard raw dictionary. The templates with the
largest savings are then verified with a word-level diff, since two licenses can differ by a single word.
"""

import difflib
import functools
import itertools
import re
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.license_templates import Template, build_standard_templates
from quayside.llm.texts import TextBlock, annotate

# Only text near one of these keywords is scanned.
CUE_PATTERN = r"licen[cs]e|copyright|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons|cc\W?by|cc0"
MAX_CANDIDATES = 6
MIN_SIMILARITY = 0.75

# Words that change the meaning of a license when they are added to it.
_DISTINGUISHING_WORDS = frozenset(
    "not no non never lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_NOTICE_WORDS = 16
_MAX_GAP_WORDS = 8
# The compressor does not search for matches in the trailing bytes of a dictionary or an input.
_PADDING = 16


class Finding(NamedTuple):
    """A license match at ``text[start:end]``, with the words that differ from its template."""

    license_id: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


_FINDING_SCHEMA = """struct<license_id: string, start: int, end: int, saved_bytes: int, similarity: double,
    missing: array<string>, added: array<string>>"""


def _score_finding(finding: Finding) -> float:
    return (finding.end - finding.start) * finding.similarity**2


def _normalise_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _words(text: str) -> list[str]:
    return [_normalise_word(word) for word in _WORD.findall(text)]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


@functools.cache
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(_PADDING), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=14,
        hash_log=10,
        chain_log=10,
        search_log=4,
        min_match=5,
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _size(compressor: zstandard.ZstdCompressor, block: bytes) -> int:
    return len(compressor.compress(block + bytes(range(1, _PADDING + 1))))


class _TemplateMatcher:
    """Matches text blocks against one template, using a primed compressor and a word-level diff."""

    def __init__(self, template: Template):
        self.license_id = template.license_id
        self.words = _words(template.text)
        self._essential, encoded = set(_words(template.essential)), _encode_words(
            self.words
        )
        self.compressor = _build_compressor(encoded)
        self.full_saving = _size(_build_compressor(b""), encoded) - _size(
            self.compressor, encoded
        )

    def _aligned(self, words: list[str]) -> list[difflib.Match]:
        """Chain nearby runs of words that match the template, and return the chain with the most matched words."""
        runs = difflib.SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        chains = []
        max_gap = min(_MAX_GAP_WORDS, len(self.words) // 4)
        for run in runs:
            if not chains or run.b - chains[-1][-1].b - chains[-1][-1].size > max_gap:
                chains.append([])
            chains[-1].append(run)
        return max(chains, key=lambda chain: sum(run.size for run in chain), default=[])

    def confirm(self, words: list[str], saved_bytes: int) -> Finding | None:
        """Return a finding if ``words`` match the template. Its ``start`` and ``end`` are word offsets."""
        runs = self._essential.issubset(words) and self._aligned(words)
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        alignment = {run.a + i: run.b + i for run in runs for i in range(run.size)}
        missing = [
            word
            for position, word in enumerate(self.words)
            if position not in alignment
        ]
        added = [
            words[position]
            for position in sorted(set(range(start, end)) - set(alignment.values()))
        ]
        similarity = len(alignment) / (len(self.words) + len(added))
        negated = not {"not", "never"}.isdisjoint(
            words[max(0, start - runs[0].a - 1) : start]
        )
        meaning_changed = (
            negated
            or self._essential.intersection(missing)
            or _DISTINGUISHING_WORDS.intersection(added)
        )
        if similarity < MIN_SIMILARITY or meaning_changed:
            return None
        return Finding(
            self.license_id, start, end, saved_bytes, similarity, missing, added
        )


class _Scanner:
    """Scans text for templates of similar length, using sliding windows sized to those templates."""

    def __init__(self, templates: Sequence[Template], cues: str):
        self._matchers = [_TemplateMatcher(template) for template in templates]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._longest = (
            max(len(matcher.words) for matcher in self._matchers) + _MAX_GAP_WORDS
        )
        # Every character of a template is within this distance of one of its cues, even if lines are indented.
        self._reach = (
            2
            * max(
                len(part)
                for template in templates
                for part in self._cues.split(template.text)
            )
            + 20
        )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield sliding windows of words around the cues, overlapping by the length of the longest template."""
        regions = []
        for cue in self._cues.finditer(text):
            if regions and cue.start() - self._reach <= regions[-1][1]:
                regions[-1][1] = cue.end() + self._reach
            else:
                regions.append(
                    [max(0, cue.start() - self._reach), cue.end() + self._reach]
                )
        for start, end in regions:
            words = list(_WORD.finditer(text, start, end))
            for offset in range(0, max(1, len(words) - self._longest), self._longest):
                yield words[offset : offset + 2 * self._longest]

    def _best(self, words: list[str]) -> Finding | None:
        """Return the best verified match, ranking templates by bytes saved times the fraction of their full saving.

        Related licenses have nearly equal savings, so the next batch is tried if no top candidate is verified.
        """
        block = _encode_words(words)
        if not self._cues.search(block.decode()):
            return None
        baseline_size = _size(_build_compressor(b""), block)
        savings = [
            (baseline_size - _size(matcher.compressor, block), matcher)
            for matcher in self._matchers
        ]
        savings = [(saved, matcher) for saved, matcher in savings if saved > 0]
        savings.sort(
            key=lambda entry: entry[0] ** 2 / max(entry[1].full_saving, 1), reverse=True
        )
        for candidates in itertools.batched(savings, MAX_CANDIDATES):
            if confirmed := [
                finding
                for saved, matcher in candidates
                if (finding := matcher.confirm(words, saved))
            ]:
                return max(confirmed, key=_score_finding)
        return None

    def findings(self, text: str) -> Iterator[Finding]:
        for matches in self._blocks(text):
            words = [_normalise_word(match[0]) for match in matches]
            while best := self._best(words):
                yield best._replace(
                    start=matches[best.start].start(), end=matches[best.end - 1].end()
                )
                words[best.start : best.end] = [""] * (best.end - best.start)


@functools.lru_cache(maxsize=2)
def _get_scanners(templates: tuple[Template, ...], cues: str) -> list[_Scanner]:
    """Build and cache the scanners on each worker, since compressors cannot be pickled.

    Short notices use a separate scanner because their small savings would be lost in the noise of a long block.
    """
    notices = [
        template
        for template in templates
        if len(_words(template.text)) <= _NOTICE_WORDS
    ]
    full_texts = [template for template in templates if template not in notices]
    return [_Scanner(group, cues) for group in (notices, full_texts) if group]


def _scan_text(text: str, scanners: Sequence[_Scanner]) -> list[Finding]:
    """Return findings sorted by position, keeping the higher-scoring one when two overlap."""
    findings = []
    for finding in sorted(
        (match for scanner in scanners for match in scanner.findings(text)),
        key=attrgetter("start"),
    ):
        if findings and finding.start < findings[-1].end:
            finding = max(findings.pop(), finding, key=_score_finding)
        findings.append(finding)
    return findings


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Add the columns ``license_findings`` (see :class:`Finding`) and ``licenses`` (sorted distinct license ids).

    Findings are ordered by position, with offsets in code points. Each template must contain a match for the
    regex ``cues``. Case, punctuation and line breaks are ignored. When several templates match the same words,
    the longer and more similar match is kept, with ties broken by compression savings.

    Returns one row per input row, including duplicates, regardless of the other columns. Existing columns with
    an output name are overwritten. Null and empty texts have no findings, and long texts are not truncated.
    """
    templates = tuple(build_standard_templates() if templates is None else templates)

    def scan_block(block: TextBlock) -> list:
        scanners = _get_scanners(templates, cues)
        findings = [[] for _ in range(len(block))]
        for row in np.flatnonzero(
            pc.match_substring_regex(block.texts, cues, ignore_case=True)
        ):
            findings[row] = _scan_text(block.texts[row].as_py(), scanners)
        return [findings]

    annotated = annotate(docs, f"license_findings array<{_FINDING_SCHEMA}>", scan_block)
    return annotated.withColumn(
        "licenses", F.array_sort(F.array_distinct("license_findings.license_id"))
    )
