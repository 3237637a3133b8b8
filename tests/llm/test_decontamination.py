"""Tests for the FM-index and benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.decontamination import remove_contaminated_spans, find_contamination
from quayside.llm.fm_index import FMIndex
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, words

ITEM_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(texts: dict, items: list[tuple]) -> dict:
    ngram_index = defaultdict(set)
    for item_id, tokens in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index[tokens[start : start + 13]].add(item_id)
    expected = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        expected[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
            contaminated,
        )
    return expected


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=150),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text))
    (low,), (high,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("batch_bytes", [1 << 20, 400])
def test_handles_edge_cases_in_single_and_multiple_batches(spark, batch_bytes):
    item_words = words(30, 0)
    filler_words = words(300, 1)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (9, "Short, ONE"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        " ".join(filler_words[:247] + item_words[:13]),
        " ".join(filler_words[:248] + item_words[:13]),
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        "é😀; "
        + "--\n".join(item_words).title()
        + " short one; rest: no id short one short",
        *EDGE_CASE_TEXTS,
    ]
    contamination_df = find_contamination(
        documents(spark, texts),
        create_literal_df(spark, items * 2, ITEM_SCHEMA),
        batch_bytes=batch_bytes,
    )
    rows = index_by_id(remove_contaminated_spans(contamination_df))
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for doc_id, row in rows.items()
    }
    assert actual == brute_force(dict(enumerate(texts)), items)
    assert rows[0]["contaminated"] and not rows[1]["contaminated"]
    assert rows[0]["text"] == " ".join(filler_words[:247]) + " "
    assert rows[4]["text"].startswith("é😀; ") and rows[4]["text"].endswith(
        "; rest:  short"
    )


def test_empty_benchmark_produces_no_matches(spark):
    [row] = find_contamination(
        documents(spark, ["two words"]), create_literal_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_brute_force_reference(spark, corpus_dir, corpus_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    actual = index_by_id(queries.decontamination(spark, corpus_dir).drop("hit_spans"))
    assert actual.keys() == corpus_texts.keys() and any(
        row["contaminated"] for row in actual.values()
    )
    for doc_id, (n_words, n_hit, item_ids, contaminated) in brute_force(
        corpus_texts, items
    ).items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
