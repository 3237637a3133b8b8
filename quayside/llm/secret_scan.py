"""Credential detection and masking. Each shard of texts is indexed once, regardless of the number of rules."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import TextBlock, annotate, unique_column_name
from quayside.llm.trigrams import TrigramIndex, trigram_query

SHARD_BYTES = 512 << 10


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that finds leftmost, non-overlapping matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=]*-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, trigram_query(rule.pattern)) for rule in rules]

    def findings(self, shard: TextBlock) -> list[list[tuple[str, int, int]]]:
        index = TrigramIndex(shard)
        texts = shard.texts.to_pylist()
        findings_by_row = [[] for _ in texts]
        for rule, query in self._rules:
            for row in index.candidates(query).tolist():
                findings_by_row[row] += [
                    (rule.kind, *span) for span in rule.spans(texts[row])
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in findings_by_row]


def _mask_findings(text: str, findings: list[tuple[str, int, int]], mask: str) -> str:
    unmasked_parts, masked_end = [], 0
    for _, start, end in findings:
        if start > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*unmasked_parts, text[masked_end:]])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``(kind, start, end)`` of all matches in ``text``, in code points, end exclusive.

    Each rule runs only on texts containing its required trigrams, or on all texts if it has none. Findings are
    sorted by start offset, with ties broken by rule order.

    Returns one row per input row, including duplicates, regardless of other column values. An existing ``secrets``
    column is overwritten. Null and empty texts have no findings; long texts are not truncated.
    """
    scanner = _Scanner(rules)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return annotate(
        docs, schema, lambda shard: [scanner.findings(shard)], block_bytes=SHARD_BYTES
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask``, preserving other content and nulls.

    If ``docs`` has ``length_column``, it is set to the new length of each text that changed.
    """
    scanner = _Scanner(rules)
    masked_column = unique_column_name(docs, "masked")

    def mask_shard(shard: TextBlock) -> list:
        text_findings = zip(shard.texts, scanner.findings(shard))
        return [
            [
                _mask_findings(text.as_py(), findings, mask) if findings else None
                for text, findings in text_findings
            ]
        ]

    updates = {"text": F.coalesce(masked_column, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(masked_column), length_column)
    return (
        annotate(docs, f"{masked_column} string", mask_shard, block_bytes=SHARD_BYTES)
        .withColumns(updates)
        .drop(masked_column)
    )
