import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from quayside.llm.pieces import DEFAULT_MODEL
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Copy the generated corpus tables, adding edge-case texts and one very long text to the documents."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_DATA_SCALE", "sf0.001"
    )
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_docs = [
        {"doc_id": 10**9 + i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(200_000, 1)])
    ]
    for name in ("documents", "labels", "benchmark", "embeddings"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_docs if name == "documents" else [], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.fixture(scope="session")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
