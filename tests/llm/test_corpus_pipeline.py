"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.tables import load_table
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_words,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library
):
    clean_texts = [prose(200, seed) for seed in range(40)]
    # The low-quality texts are deliberately corrupted, and the password is a fake test value.
    low_quality_texts = [
        prose(200, seed).upper().replace(" ", "!!! ") for seed in range(100, 120)
    ]
    secret_text = prose(100, 200) + "\npassword = invented12345"
    benchmark_text = prose(30, 201)
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        replace_words(clean_texts[1], 2, 0),
        f"{prose(100, 202)}\n{benchmark_text}",
        secret_text,
    ]
    tables = {
        "documents": documents(spark, texts).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n < 40)) for n in range(0, 60, 2)],
            "doc_id long, quality int",
        ),
        "benchmark": create_literal_df(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    actual = index_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    expected = dict(enumerate(clean_texts)) | {63: prose(100, 200) + "\n[SECRET]"}
    assert {
        doc_id: library.decode(row["token_ids"]) for doc_id, row in actual.items()
    } == expected
    assert all(
        row["round_trip"] and row["n_chars"] == len(expected[doc_id])
        for doc_id, row in actual.items()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_preserve_schema(spark, corpus_dir, name):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[prose(100, 0)] * 4],
        [*range(len(EDGE_CASE_TEXTS)), None, 77, 77, 78],
    )
    docs_df = docs_df.withColumns(
        {"n_chars": F.lit(None).cast("long")}
        | {column: F.lit("clash") for column in CONFLICTING_COLUMNS}
    )
    result_df = STAGES[name](spark, docs_df, corpus_dir)
    rows = result_df.collect()
    if name != "sentencepiece_encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows) <= set(docs_df.collect())
    if name == "minhash_near_dedup":
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            [*range(len(EDGE_CASE_TEXTS)), None, 77], key=str
        )
    elif name != "quality_classifier":
        assert len(rows) == docs_df.count()


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_empty_input(spark, corpus_dir, name):
    assert (
        STAGES[name](
            spark, load_table(spark, corpus_dir, "documents").limit(0), corpus_dir
        ).collect()
        == []
    )
