"""Tests for connected components, within-group linking and MinHash deduplication against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.components import connected_components
from quayside.llm.minhash import MinHash, near_duplicates
from quayside.llm.shingles import OverlapIndex, ShingleSets
from quayside.llm.texts import TextBlock
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_words,
    prose,
    brute_force_components,
    words,
)
from tests.support.checks import assert_rows_equal


def shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force(texts: dict, width: int) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2)
        if set_a
        and 100 * (n_common := len(set_a & set_b))
        >= 80 * (len(set_a) + len(set_b) - n_common)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in brute_force_components(shingle_sets, edges).items()
    }


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*itertools.pairwise(chain), *((150, leaf) for leaf in range(100, 200))]
    edges += [(500, 501), (501, 500), (7000, 7000)]
    result_df = connected_components(
        create_literal_df(
            spark, [*edges, (None, 3), (8000, None)], "left long, right long"
        )
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_signatures_estimate_jaccard_similarity_and_intersections_are_exact():
    base_text = prose(400, 0)
    texts = [
        base_text,
        *(replace_words(base_text, n_edits, n_edits) for n_edits in (1, 10, 40, 150)),
        prose(50_000, 1),
        "one",
    ]
    shingle_sets = ShingleSets.of(TextBlock(texts), 2)
    expected = [shingles(text, 2) for text in texts]
    signatures = shingle_sets.signatures(1000)
    overlap_index = OverlapIndex(shingle_sets)
    for a, b in itertools.permutations(range(len(texts)), 2):
        n_common = len(expected[a] & expected[b])
        assert overlap_index.intersections(a, np.array([b])) == [n_common]
        similarity = n_common / len(expected[a] | expected[b])
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            similarity, abs=0.06
        )


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert index_by_id(queries.minhash_dedup(spark, corpus_dir)) == brute_force(
        corpus_texts, 2
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, -1])
def test_splitting_large_groups_preserves_components(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("quayside.llm.linking.BLOCK_ROWS", 16)
    monkeypatch.setattr("quayside.llm.linking.STRAY_SCALE", 1)
    monkeypatch.setattr("quayside.operators.joins.BROADCAST_ROWS", broadcast_rows)
    base_text = prose(200, 0)
    dissimilar_texts = [replace_words(base_text, 7, seed) for seed in range(100, 130)]
    texts = [replace_words(base_text, 1 + seed % 4, seed) for seed in range(60)]
    texts += dissimilar_texts + [
        replace_words(text, 2, 7) for text in dissimilar_texts[:9]
    ]
    texts += [base_text.upper().replace("É", "é")] * 30 + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    assert index_by_id(near_duplicates(documents(spark, texts))) == brute_force(
        dict(enumerate(texts)), 5
    )


def test_threshold_boundary_with_null_and_duplicate_ids(spark):
    tokens = words(12, 0)
    ten_words, eight_words, seven_words = (
        " ".join(tokens[:count]) for count in (10, 8, 7)
    )
    rows = [
        (1, ten_words),
        (2, eight_words),
        (None, ten_words),
        (None, ten_words),
        (3, prose(99, 1)),
        (3, ten_words),
    ]
    rows += [(4, prose(99, 1)), (4, prose(99, 1)), (5, f"{seven_words} x y")]
    result_df = near_duplicates(
        create_literal_df(spark, rows, "doc_id int, text string"),
        MinHash(shingle_words=1),
    )
    expected = [(1, 1, True), (2, 1, False), (5, 5, True)] + [
        (None, None, True),
        (3, 3, True),
        (4, 3, False),
    ] * 2
    assert_rows_equal(result_df.drop("n_shingles"), expected)
