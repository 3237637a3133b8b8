"""Tests for the trigram index and secret scanning against a plain regex reference."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.secret_scan import RULES, find_secrets, mask_secrets
from quayside.llm.texts import TextBlock
from quayside.llm.trigrams import MATCH_ALL, AllOf, TrigramIndex, trigram_query
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents

# All credentials below are fake test data.
LEAKS = [
    "é😀 PassWord' := x API_KEY\" : 'abcDEF123456=='",
    "token=short secret = " + "0123456789abcdef" * 2,
    "token=secret:" + "x" * 12,
    "toKen=" + "y" * 12 + " ſecret=" + "y" * 12,
    "AKIA" + "X" * 13 + " AKIA" + "1" * 16 + " akia" + "X" * 16,
    "a" * 15 + " " + "f" * 16,
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY----- ghp_"
    + "Z" * 36,
    "see https://nobody:invented@example.org xoxb-" + "0" * 12,
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_trigram_query_contains_only_required_trigrams():
    assert trigram_query("abcd.*xy") == AllOf(frozenset([b"abc", b"bcd"]))
    assert (
        trigram_query("AB+C")
        == trigram_query("abc|d")
        == trigram_query("(abc)?")
        == MATCH_ALL
    )
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_prunes_non_matching_texts():
    index = TrigramIndex(
        TextBlock(["my TOKEN", "tok", "en", "an apikey", *["nothing"] * 300, "passwd"])
    )
    assert index.candidates(trigram_query(RULES[0].pattern)).tolist() == [0, 3, 304]


ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "abA",
        "é",
        ".",
        "[ab]",
        "[^a]",
        "[^ab]",
        "[a-c]",
        r"\b",
        r"\w",
        "(?!b)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=3).map("".join)
    | st.tuples(inner, inner).map("({0[0]}|{0[1]})".format)
    | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])).map(
        "(?i:{0[0]}){0[1]}".format
    ),
    max_leaves=6,
)


@given(PATTERNS, st.lists(st.text("abAé ", max_size=10), min_size=10, max_size=30))
@settings(deadline=None, max_examples=300, database=None)
def test_index_has_no_false_negatives(pattern, texts):
    candidates = set(
        TrigramIndex(TextBlock(texts)).candidates(trigram_query(pattern)).tolist()
    )
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= candidates


def test_findings_match_full_regex_scan(spark):
    texts = [*LEAKS, *EDGE_CASE_TEXTS]
    actual = {
        row.doc_id: row.secrets
        for row in find_secrets(documents(spark, texts)).collect()
    }
    for doc_id, text in enumerate(texts):
        assert [
            span for span in actual[doc_id] if span[0] in ("assign", "access", "hex")
        ] == find_reference_spans(text or "")
    assert actual[6] == [("private_key", 0, 74), ("github_token", 75, 115)]
    assert [kind for kind, _, _ in actual[7]] == ["url_password", "slack_token"]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    masked = index_by_id(
        mask_secrets(
            documents(spark, [f"é {LEAKS[1]} und {LEAKS[5]}.", *EDGE_CASE_TEXTS]),
            mask="#",
        )
    )
    assert [masked[doc_id]["text"] for doc_id in sorted(masked)] == [
        f"é token=short # und {'a' * 15} #.",
        *EDGE_CASE_TEXTS,
    ]


def test_query_matches_full_regex_scan(spark, corpus_dir, corpus_texts):
    actual = index_by_id(queries.secret_scan(spark, corpus_dir))
    assert actual.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        spans, row = find_reference_spans(text), actual[doc_id]
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            spans_str,
            hashlib.sha256(spans_str.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == spans_str.count(kind)
            for kind in ("assign", "access", "hex")
        )
