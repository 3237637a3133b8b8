"""Tests that multi-stage operators tolerate losing all executor state after each Parquet write."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from quayside.llm.embedding_dedup import find_near_duplicate_vectors
from quayside.llm.lm_scoring import score_texts, train_language_model
from quayside.llm.minhash import near_duplicates
from quayside.llm.substring_dedup import find_repeats
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import documents, replace_words, prose
from tests.support.checks import assert_rows_equal

FIRST, SECOND = prose(200, 0), prose(200, 1)


@pytest.fixture(autouse=True)
def loss_after_every_write(spark, monkeypatch):
    """Simulate executor loss by dropping shuffle outputs and cached blocks after each Parquet write."""
    jsc = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_drop_executor_state(writer, path):
        original_write(writer, path)
        jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            jsc.sc().env().executorId()
        )
        for cached_rdd in jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_executor_state)
    yield
    assert written_paths


def test_minhash_dedup_tolerates_executor_loss(spark):
    result_df = near_duplicates(
        documents(spark, [FIRST, SECOND, replace_words(FIRST, 1, 0), SECOND])
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 0), (3, 1)]
    )


def test_embedding_dedup_tolerates_executor_loss(spark):
    vectors = [*np.eye(4).tolist(), [1, 0.1, 0, 0]]
    rows = [
        (vec_id, [float(value) for value in vector], 0)
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        create_literal_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )
    assert_rows_equal(
        result_df.select("vec_id", "component_id"),
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)],
    )


def test_substring_dedup_tolerates_executor_loss(spark):
    result_df = find_repeats(documents(spark, [FIRST, SECOND, f"<{FIRST}>"]))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(kept_bytes)"),
        [(0, ""), (1, SECOND), (2, "<>")],
    )


def test_lm_scoring_tolerates_executor_loss(spark):
    scored_df = score_texts(
        documents(spark, [FIRST, "unseen"]),
        train_language_model(documents(spark, [FIRST])),
    )
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known"), [(0, 201, 201), (1, 2, 1)]
    )
