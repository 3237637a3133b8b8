"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns, including extra ones, and
return no rows for empty input. Each operator documents how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.cluster import store
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.minhash import MinHash, drop_near_duplicates
from quayside.llm.piece_coding import encode
from quayside.llm.pieces import load_model
from quayside.llm.quality import filter_by_quality, train_quality_model
from quayside.llm.secret_scan import mask_secrets
from quayside.llm.tables import load_documents, load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    model = train_quality_model(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` for modified texts. No documents are dropped."""
    return mask_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip`` flags whether decoding restores the text."""
    return encode(docs, load_model(), verify=True).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
