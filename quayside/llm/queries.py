"""Queries that run each corpus operator on the full tables in a data directory, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_contamination
from quayside.llm.embedding_dedup import find_near_duplicate_vectors
from quayside.llm.license_scan import find_licenses
from quayside.llm.lm_scoring import score_texts, train_language_model
from quayside.llm.minhash import MinHash, near_duplicates
from quayside.llm.piece_coding import encode
from quayside.llm.pieces import load_model
from quayside.llm.quality import score_quality, train_quality_model
from quayside.llm.secret_scan import BASE_RULES, find_secrets
from quayside.llm.substring_dedup import find_repeats
from quayside.llm.tables import load_documents, load_table
from quayside.llm.token_counts import count_tokens


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, which is reproducible across engines."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in a 4,096-token context window."""
    counts = count_tokens(load_documents(spark, data_dir), load_model(), limit=4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one third of the labels from training."""
    held_out = _assign_fold(3) == 1
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(load_table(spark, data_dir, "documents"), labels)
    return score_quality(load_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and verify that they decode to the original text."""
    encoded = encode(load_documents(spark, data_dir), load_model(), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 80% of their word bigrams."""
    return near_duplicates(load_documents(spark, data_dir), MinHash(shingle_words=2))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses in each document, with their positions and differences from the standard text."""
    return find_licenses(load_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_findings"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarise the matching items."""
    contamination = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out one tenth of the documents from training."""
    docs = load_documents(spark, data_dir)
    held_out = _assign_fold(10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated substrings of at least 400 bytes."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return find_repeats(load_documents(spark, data_dir), min_length=400).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("repeat_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
