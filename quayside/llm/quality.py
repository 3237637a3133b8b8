"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels are per document, so each line inherits its document's label during training. Some training chains
concatenate a good and a bad document, so the model learns that quality can change within a text.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    concat_ranges,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from quayside.llm.crf import ChainCRF, fit_crf
from quayside.llm.line_features import (
    NUM_LINE_FEATURES,
    LineFeatures,
    iter_feature_tables,
    extract_line_features,
)
from quayside.llm.texts import TextBlock, annotate

MAX_DOCUMENTS = 3000
MAX_LINES = 256
MIXED_CHAIN_FRACTION = 0.05

# Prevents a feature with near-zero variance in the sample from dominating the score of outlier texts.
_MIN_FEATURE_SCALE = 0.05


def _line_scores(model: ChainCRF, lines: LineFeatures) -> np.ndarray:
    """Return each line's probability of being good. The model has one weight per feature table column, plus a bias."""
    weighted = map(
        np.matmul,
        iter_feature_tables(lines),
        model.weights[:-1].reshape(-1, NUM_LINE_FEATURES),
    )
    return model.marginals(sum(weighted) + model.weights[-1], lines.offsets)


def _sample_line_features(
    docs: DataFrame, labels: DataFrame, sample_size: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Sample labelled documents by id hash and extract their line features on the executors."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    id_hash = F.xxhash64("doc_id")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(consistent_labels.orderBy(id_hash).limit(sample_size)), "doc_id"
    )

    def extract_features(block: TextBlock) -> list:
        lines = extract_line_features(block)
        return [
            to_list_array(lines.offsets * NUM_LINE_FEATURES, lines.measures.ravel()),
            to_list_array(lines.offsets, lines.lengths),
        ]

    doc_features = annotate(
        sampled_docs, "measures array<float>, lengths array<long>", extract_features
    ).drop("text")
    sample = (
        doc_features.filter(F.size("lengths") <= max_lines)
        .orderBy(id_hash, "measures")
        .limit(sample_size)
        .toArrow()
    )
    features, lengths = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("measures", "lengths")
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["lengths"]).to_numpy())
    return LineFeatures(
        features.reshape(-1, NUM_LINE_FEATURES), lengths, offsets
    ), sample["label"].to_numpy().astype(np.int64)


def _build_training_chains(
    lines: LineFeatures, labels: np.ndarray
) -> tuple[LineFeatures, np.ndarray]:
    """Return one chain per document plus a few pairing a good and a bad document, with per-line labels."""
    good_docs = np.flatnonzero(labels == 1)
    bad_docs = np.flatnonzero(labels == 0)
    num_pairs = min(
        len(good_docs), len(bad_docs), int(MIXED_CHAIN_FRACTION * len(labels))
    )
    pairs = np.column_stack([good_docs[:num_pairs], bad_docs[:num_pairs]])
    pairs[::2] = pairs[::2, ::-1]
    doc_indices = np.append(np.arange(len(labels)), pairs)
    line_counts = np.diff(lines.offsets)[doc_indices]
    rows = concat_ranges(lines.offsets[doc_indices], line_counts)
    offsets = np.delete(
        lengths_to_offsets(line_counts), np.arange(len(labels) + 1, len(doc_indices), 2)
    )
    return LineFeatures(lines.measures[rows], lines.lengths[rows], offsets), np.repeat(
        labels[doc_indices], line_counts
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
    penalty: float = 3.0,
    steps: int = 80,
) -> ChainCRF:
    """Fit the model on at most ``max_documents`` labelled documents of at most ``max_lines`` lines each.

    ``labels`` has ``doc_id`` and ``quality`` (1 = good). Features come from ``text`` only. Null ids, null labels,
    and ids with conflicting labels are excluded. If there are no valid labels, every text scores 0.5.
    """
    chains, line_labels = _build_training_chains(
        *_sample_line_features(docs, labels, max_documents, max_lines)
    )
    features = np.hstack(list(iter_feature_tables(chains)), dtype=np.float64)
    mean = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1))
        + _MIN_FEATURE_SCALE
    )
    standardised = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    fitted = fit_crf(standardised, chains.offsets, line_labels, penalty, steps)
    weights = fitted.weights[:-1] / scale
    return ChainCRF(
        np.append(weights, fitted.weights[-1] - mean @ weights), fitted.transitions
    )


def score_quality(docs: DataFrame, model: ChainCRF) -> DataFrame:
    """Add ``line_scores`` (each line's probability of being good) and ``score`` (their length-weighted mean).

    Returns one row per input row, including duplicates, regardless of other column values. Existing output
    columns are overwritten. Null and empty texts are scored as one empty line; long texts are not truncated.
    """

    def score_block(block: TextBlock) -> list:
        lines = extract_line_features(block)
        line_scores = _line_scores(model, lines)
        scores = segment_sums(
            line_scores * lines.lengths, lines.offsets
        ) / segment_sums(lines.lengths, lines.offsets)
        return [
            np.clip(scores, 0, 1),
            to_list_array(lines.offsets, line_scores.astype(np.float32)),
        ]

    return annotate(docs, "score double, line_scores array<float>", score_block)


def filter_by_quality(
    docs: DataFrame, model: ChainCRF, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
