"""Tests for the conditional random field (against brute-force enumeration) and the classifier's held-out accuracy."""

import itertools
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.crf import ChainCRF
from quayside.llm.quality import score_quality, train_quality_model
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose

LABEL_SCHEMA = "doc_id long, quality int"


def test_crf_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    parameters = rng.normal(size=7)
    offsets = np.array([0, 3, 4, 9])
    labels = rng.integers(2, size=9)
    crf = ChainCRF.from_vector(parameters)
    expected_marginals, expected_loss = [], 0
    for start, stop in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product([0, 1], repeat=stop - start)))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ features[start:stop] @ crf.weights + transition_scores)
        expected_marginals += list(weights @ paths / weights.sum())
        expected_loss -= np.log(
            weights[(paths == labels[start:stop]).all(axis=1)][0] / weights.sum()
        )
    assert crf.marginals(features @ crf.weights, offsets) == pytest.approx(
        expected_marginals
    )

    loss, gradient = crf.loss(features, offsets, labels)
    perturbed_losses = [
        ChainCRF.from_vector(parameters + step).loss(features, offsets, labels)[0]
        for step in 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_query_accuracy_on_held_out_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = index_by_id(queries.quality_scores(spark, data_dir))
    assert len(scored) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    for quality, min_recall in [(0, 0.8), (1, 0.97)]:
        is_correct = [
            scored[row["doc_id"]]["predicted"] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall


def junk(count: int, seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(count, seed).upper().replace(" ", "$$$ ")


def test_lines_are_classified_and_weighted_by_length(spark):
    texts = [(junk if i % 3 == 0 else prose)(90, i) for i in range(120)]
    labels = [(i, int(i % 3 > 0)) for i in range(120)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 1),
        (999, 0),
    ]
    model = train_quality_model(
        documents(spark, texts), create_literal_df(spark, labels, LABEL_SCHEMA)
    )

    mixed_text = f"{prose(120, 500)}\n{junk(60, 501)}\n{prose(120, 502)}"
    scored = index_by_id(
        score_quality(
            documents(spark, [mixed_text, prose(200_000, 503), *EDGE_CASE_TEXTS]), model
        )
    )
    assert [score > 0.5 for score in scored[0]["line_scores"]] == [True] * 4 + [
        False
    ] * 2 + [True] * 4
    line_lengths = [len(line.encode()) + 1 for line in mixed_text.split("\n")]
    assert scored[0]["score"] == pytest.approx(
        np.average(scored[0]["line_scores"], weights=line_lengths), abs=1e-6
    )
    assert scored[1]["score"] > 0.9
    assert scored[2]["score"] == scored[3]["score"]
    assert all(0 <= row["score"] <= 1 for row in scored.values())


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, [prose(50, 0), None])
    model = train_quality_model(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]
