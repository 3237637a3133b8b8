"""Tests for every text operator on empty input, null IDs, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_contamination
from quayside.llm.license_scan import find_licenses
from quayside.llm.lm_scoring import score_texts, train_language_model
from quayside.llm.minhash import near_duplicates
from quayside.llm.piece_coding import encode
from quayside.llm.pieces import load_model
from quayside.llm.quality import score_quality, train_quality_model
from quayside.llm.secret_scan import find_secrets
from quayside.llm.substring_dedup import find_repeats
from quayside.llm.token_counts import count_tokens
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose

ROW_WISE_OPERATORS = {
    "n_tokens": lambda df: count_tokens(df, load_model()),
    "token_ids": lambda df: encode(df, load_model(), verify=True),
    "secrets": find_secrets,
    "licenses": find_licenses,
    "score": lambda df: score_quality(
        df, train_quality_model(df, df.withColumn("quality", df.doc_id % 2))
    ),
    "contaminated": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
}
OPERATORS = ROW_WISE_OPERATORS | {
    "kept": near_duplicates,
    "base_score": lambda df: score_texts(df, train_language_model(df)),
    "repeat_spans": find_repeats,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert OPERATORS[result](documents(spark, [])).select(result).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_returns_one_row_per_edge_case_input_row(spark, result):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 77, 77]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, None, *[prose(100, 0)] * 3], ids)
    invalid_utf8_df = spark.sql("SELECT 99L, CAST(X'61FF20C3' AS string)")
    result_df = OPERATORS[result](
        docs_df.union(invalid_utf8_df).withColumns(
            {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
        )
    )
    actual = result_df.select("doc_id", result).collect()
    assert sorted((row.doc_id for row in actual), key=str) == sorted(
        [*ids, 99], key=str
    )
    assert all(row[result] not in (None, "clash") for row in actual)


@pytest.mark.parametrize("result", ROW_WISE_OPERATORS)
def test_plan_has_single_udf_pass_column_pruning_and_no_shuffle(
    spark, corpus_dir, capsys, result
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id < 10"
    )
    ROW_WISE_OPERATORS[result](docs_df).filter(F.col(result).isNotNull()).select(
        "doc_id", result
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
