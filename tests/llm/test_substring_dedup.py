"""Tests for suffix arrays (against sorted()) and substring deduplication (against a sliding-window reference)."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.substring_dedup import find_repeats
from quayside.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_words,
    prose,
)


def brute_force(texts: dict, window_size: int) -> dict:
    """Return each text's removed spans and remaining bytes."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for doc_id, data in encoded_texts.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in window_hashes.values()
        for window_hash in doc_hashes
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        is_duplicate = np.zeros(len(data), bool)
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                is_duplicate[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected[doc_id] = spans, np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
    return expected


def collect_dedup_results(df) -> dict:
    return {
        row.doc_id: (list(map(list, row.repeat_spans)), row.kept_bytes)
        for row in df.collect()
    }


@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 50), max_size=8).map(lambda pattern: pattern * 7)
)
@settings(deadline=None, max_examples=500, database=None)
def test_suffix_array_matches_naive_sort(text):
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("length", "max_anchor_fragments"), [(1, 8192), (13, 8192), (24, 8192), (16, 5)]
)
def test_finds_random_repeats_across_lengths_and_alignments(
    spark, length, max_anchor_fragments
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abé", [8, 3, 1], k=rng.randrange(200))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    result_df = find_repeats(documents(spark, texts), length, max_anchor_fragments)
    assert collect_dedup_results(result_df) == brute_force(
        dict(enumerate(texts)), length
    )


@pytest.mark.parametrize("large", [False, True])
def test_removes_duplicates_shared_passages_and_periodic_text(
    spark, monkeypatch, large
):
    if large:
        monkeypatch.setattr("quayside.operators.joins.BROADCAST_ROWS", -1)
    base_text = prose(600, 0)
    passage = prose(90, 1)
    ascii_text = prose(400, 2).replace("é", "e")
    texts = [
        base_text,
        base_text,
        replace_words(base_text, 5, 0),
        "a" * 400,
        "b" * 401,
        "tick tock " * 20_000,
        *["c" * 200] * 3,
    ]
    texts += [
        f"{prose(50, seed)} {passage} {prose(50, -seed)}" for seed in range(10, 50)
    ]
    texts += [
        f"<{ascii_text[:399]}>",
        f"[{ascii_text[:399]}]",
        f"<{ascii_text[500:900]}>",
        f"[{ascii_text[500:900]}]",
    ]
    texts += [f"é{ascii_text[1000:1400]}é", f"©{ascii_text[1000:1400]}è"]
    result_df = find_repeats(
        documents(spark, texts), max_anchor_fragments=8 if large else 8192
    )
    assert collect_dedup_results(result_df) == brute_force(dict(enumerate(texts)), 400)


def test_deduplicates_identical_rows_with_duplicate_or_null_ids(spark):
    texts = [prose(100, 0), prose(100, 0), prose(100, 1), prose(100, 1), prose(100, 2)]
    actual = find_repeats(documents(spark, texts, [1, 1, None, None, 1])).collect()
    assert sorted(bytes(row.kept_bytes) for row in actual) == [b""] * 4 + [
        texts[4].encode()
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    actual = index_by_id(queries.substring_dedup(spark, corpus_dir))
    assert actual.keys() == corpus_texts.keys() and any(
        row["n_removed"] for row in actual.values()
    )
    for doc_id, (spans, kept_bytes) in brute_force(corpus_texts, 400).items():
        size = len(corpus_texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
