"""Train a maximum-entropy language model on a full corpus and score texts with it.

Tokens are lowercased words plus one end-of-text token per text, identified by 64-bit hashes. Exact counts
are kept in a table that grows with the corpus. Only a fixed number of frequent words is broadcast; the rest
are joined, salting skewed keys that were rare in training but are common in the scored texts.

The weight table grows with the number of distinct features, which the counting pass estimates with a
k-minimum-values (KMV) sketch (Bar-Yossef et al., 2002). A small table is broadcast. A larger one is
sharded, and the tokens are shuffled to their shards (``lm_shards``).

Training runs in rounds over disjoint splits of the corpus. In each round, tasks take gradient steps on their
own partitions, and Spark averages the updates (iterative parameter mixing; McDonald et al., 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store, get_parallelism
from quayside.errors import ConfigError
from quayside.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    sorted_distinct,
)
from quayside.llm.groups import map_arrays
from quayside.llm.lm_shards import CHUNK_ROWS, CHUNKS_AT_ONCE, ShardLayout, ShardedModel
from quayside.llm.maxent import (
    BRANCHING_FACTOR,
    MaxEntModel,
    WordClasses,
    feature_hashes,
    token_hashes,
)
from quayside.llm.texts import TextBlock, annotate, iter_text_blocks, valid_text
from quayside.operators.joins import salted_join

SMOOTHING = 0.1

_TOKENS_COUNTED_AT_ONCE = 6_000_000
# A KMV sketch of this size estimates the number of distinct features with a standard error of 1.6 percent.
_SKETCH_HASHES = 4096
_UNIGRAM_MEASURES = "n_tokens long, n_rare long, log_counts double, rare array<long>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``frequent_words`` limits the broadcast counts, and ``task_tokens`` the work per task.

    The weight table has at least one row per ``features_per_row`` distinct features. No task holds more
    than ``shard_rows`` rows.
    """

    frequent_words: int = 1 << 18
    features_per_row: int = 32
    rounds: int = 3
    task_tokens: int = 50_000_000
    rate: float = 4.0
    patience: float = 100.0
    shard_rows: int = 1 << 18

    def __post_init__(self):
        if self.shard_rows < CHUNK_ROWS or self.shard_rows.bit_count() != 1:
            raise ConfigError(
                f"shard_rows must be a power of two, and at least {CHUNK_ROWS}"
            )


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` is the materialised ``(word, count)`` table; ``frequent_counts`` is indexed by ``maxent`` word id."""

    maxent: MaxEntModel | ShardedModel
    frequent_counts: np.ndarray
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    distinct_features: int


def _total_mass(train_tokens: int, distinct_tokens: int) -> float:
    return train_tokens + SMOOTHING * (distinct_tokens + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield a partition's token counts, then the KMV sketch of its features, flagged with ``is_feature``."""

    def count_hashes(hashes: np.ndarray, is_feature: bool = False) -> list:
        distinct, counts = np.unique(hashes, return_counts=True)
        return [np.full(len(distinct), is_feature), distinct, counts]

    buffer, sketch = [], np.empty(0, np.int64)
    for block in iter_text_blocks(batches):
        hashes, offsets = token_hashes(block)
        features = feature_hashes(hashes, offsets)
        if len(sketch) == _SKETCH_HASHES:
            features = features[features < sketch[-1]]
        sketch = sorted_distinct(np.append(sketch, features))[:_SKETCH_HASHES]
        buffer.append(hashes.view(np.int64))
        if sum(map(len, buffer)) >= _TOKENS_COUNTED_AT_ONCE:
            yield count_hashes(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield count_hashes(np.concatenate(buffer))
    yield count_hashes(sketch, is_feature=True)


def _estimate_distinct_features(sketches: DataFrame) -> int:
    """Estimate feature cardinality from the KMV sketches. Counts below the sketch size are exact."""
    min_hashes = sketches.orderBy("word").limit(_SKETCH_HASHES)
    num_hashes, max_hash = min_hashes.selectExpr("count(*)", "max(word)").first()
    return (
        num_hashes
        if num_hashes < _SKETCH_HASHES
        else (num_hashes - 1) * 2**64 // (max_hash + 2**63)
    )


def _compute_local_updates(
    texts: DataFrame, broadcast_state: Broadcast, config: TrainingConfig
) -> DataFrame:
    """Train on each partition locally, and emit the visit counts and weight deltas of each updated chunk."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        classes, initial_weights, initial_visits = broadcast_state.value
        model, visits = (
            MaxEntModel(classes, initial_weights.astype(np.float32)),
            initial_visits.copy(),
        )
        for block in iter_text_blocks(batches):
            model.learn(*token_hashes(block), visits, config.rate, config.patience)
        visits -= initial_visits
        visits = visits.reshape(-1, CHUNK_ROWS)
        old_weights, new_weights = (
            table.reshape(len(visits), -1) for table in (initial_weights, model.weights)
        )
        updated_chunks = np.flatnonzero(visits.any(axis=1))
        for chunks in np.split(
            updated_chunks, range(CHUNKS_AT_ONCE, len(updated_chunks), CHUNKS_AT_ONCE)
        ):
            tables = visits[chunks].astype(np.float32), (
                new_weights[chunks] - old_weights[chunks]
            ).astype(np.float16)
            yield [chunks, *([chunk.tobytes() for chunk in table] for table in tables)]

    return map_arrays(
        texts, "chunk int, visits binary, changes binary", train_partition
    )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Average each row's weight deltas and visit counts across tasks, weighted by visit count."""
    sums = {}
    for batch in batches:
        for chunk, visits, deltas in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            visits = np.frombuffer(visits, np.float32).astype(np.float64)[:, None]
            update = np.hstack(
                [
                    np.frombuffer(deltas, np.float16).reshape(-1, BRANCHING_FACTOR),
                    visits,
                    np.ones_like(visits),
                ]
            )
            sums[chunk] = sums.get(chunk, 0) + visits * update
    means = [total[:, :-1] / np.maximum(total[:, -1:], 1) for total in sums.values()]
    yield [list(sums), [mean.astype(np.float32).tobytes() for mean in means]]


def _train_weights(
    texts: DataFrame,
    classes: WordClasses,
    num_tokens: int,
    rows: int,
    config: TrainingConfig,
) -> MaxEntModel:
    spark = texts.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_tokens // (config.rounds * config.task_tokens),
    )
    model = MaxEntModel(classes, np.zeros((rows, BRANCHING_FACTOR), np.float16))
    visits = np.zeros(rows)
    for round_index in range(config.rounds):
        broadcast_state = spark.sparkContext.broadcast((classes, model.weights, visits))
        round_texts = (
            texts.filter(F.pmod("draw", config.rounds) == round_index)
            .select("text")
            .coalesce(num_tasks)
        )
        updates = _compute_local_updates(
            round_texts, broadcast_state, config
        ).repartition(get_parallelism(spark), "chunk")
        means = map_arrays(
            updates, "chunk int, mean binary", _average_updates
        ).rdd.persist(StorageLevel.DISK_ONLY)
        # Materialise all partitions in parallel, then fetch them to the driver one at a time.
        means.count()
        for chunk, mean in means.toLocalIterator():
            update = np.frombuffer(mean, np.float32).reshape(CHUNK_ROWS, -1)
            chunk_slice = slice(chunk * CHUNK_ROWS, (chunk + 1) * CHUNK_ROWS)
            model.weights[chunk_slice] += update[:, :-1]
            visits[chunk_slice] += update[:, -1]
        means.unpersist().cleanShuffleDependencies(blocking=True)
        broadcast_state.destroy()
    return model


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train a model on the ``text`` column. ``doc_id`` is used only to assign rows to rounds.

    Null and empty texts count as one end-of-text token, and duplicate rows count each time. Words with equal
    counts are ordered by hash. Empty input gives an empty vocabulary, and every token gets probability 1.
    """
    texts = docs.select(valid_text(), F.xxhash64("doc_id").alias("draw"))
    partial_counts = map_arrays(
        texts.select("text"), "is_feature boolean, word long, count long", _count_tokens
    )
    totals = store(
        partial_counts.groupBy("is_feature", "word").agg(F.sum("count").alias("count"))
    )
    counts = totals.filter("NOT is_feature").drop("is_feature")
    num_features = _estimate_distinct_features(totals.filter("is_feature"))
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    frequent_words = _collect_frequent_words(counts, config.frequent_words)
    frequent_counts = frequent_words["count"].to_numpy()
    other_mass = _total_mass(
        num_tokens - int(frequent_counts.sum()), vocab_size - len(frequent_words)
    )
    classes = WordClasses(
        frequent_words["word"].to_numpy(), frequent_counts + SMOOTHING, other_mass
    )
    rows = 1 << math.ceil(
        math.log2(max(16 * CHUNK_ROWS, num_features / config.features_per_row))
    )
    if rows <= config.shard_rows:
        maxent = _train_weights(texts, classes, num_tokens, rows, config)
    else:
        layout = ShardLayout(classes, rows // config.shard_rows, config.shard_rows)
        untrained = ShardedModel.untrained(
            docs.sparkSession, layout, config.rounds, config.task_tokens
        )
        maxent = untrained.trained(texts, counts, config.rate, config.patience)
    return LanguageModel(
        maxent, frequent_counts, counts, num_tokens, vocab_size, num_features
    )


def _collect_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect frequent words, using a count histogram to find the lowest threshold that keeps at most ``limit``."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    frequent_words = counts.filter(
        F.col("count") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    )
    return frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _compute_unigram_stats(
    classes: WordClasses,
    log_counts: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
) -> list:
    ids = classes.ids(hashes)
    is_rare = ids == classes.other
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    rare_words = to_list_array(rare_offsets, hashes[is_rare].view(np.int64))
    return [
        np.diff(offsets),
        np.diff(rare_offsets),
        segment_sums(log_counts[ids], offsets),
        rare_words,
    ]


def _compute_stats_unsharded(
    docs: DataFrame, maxent: MaxEntModel, log_counts: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Assign each text a ``row`` id. Return the materialised unigram stats, and the same rows with their ``gain``."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast((maxent, log_counts))

    def compute_block_stats(block: TextBlock) -> list:
        (model, word_log_counts), (hashes, offsets) = (
            broadcast_state.value,
            token_hashes(block),
        )
        gains = segment_sums(model.log10_gains(hashes, offsets), offsets)
        return [
            *_compute_unigram_stats(model.classes, word_log_counts, hashes, offsets),
            gains,
        ]

    stats = annotate(
        docs, f"{_UNIGRAM_MEASURES}, gain double", compute_block_stats
    ).drop("text")
    stats = store(stats.withColumn("row", F.monotonically_increasing_id()))
    return stats, stats


def _compute_stats_sharded(
    docs: DataFrame, maxent: ShardedModel, log_counts: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_compute_stats_unsharded`, but also materialise the texts so row ids stay stable across rounds."""
    broadcast_layout = maxent.shared_layout
    broadcast_log_counts = docs.sparkSession.sparkContext.broadcast(log_counts)

    def compute_block_stats(block: TextBlock) -> list:
        layout, (hashes, offsets) = broadcast_layout.value, token_hashes(block)
        # The first row holds the per-shard token counts for the whole block.
        shard_loads = [
            np.bincount(layout.shards_of(hashes)),
            *[None] * (len(block) - 1),
        ]
        return [
            *_compute_unigram_stats(
                layout.classes, broadcast_log_counts.value, hashes, offsets
            ),
            shard_loads,
        ]

    stats = annotate(
        docs, f"{_UNIGRAM_MEASURES}, loads array<long>", compute_block_stats
    )
    stats = store(stats.withColumn("row", F.monotonically_increasing_id()))
    gains = maxent.log10_gains(
        stats.select("row", valid_text()), stats.select(F.posexplode("loads"))
    )
    return stats, stats.join(gains.hint("merge"), "row")


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the full model, and ``base_score`` under a unigram model
    with additive smoothing. ``n_known`` counts the tokens seen in training.

    Returns one row per input row, even for null or duplicate ids; other columns are ignored. Null and empty
    texts count as one end-of-text token, and long texts are not truncated.
    """
    log_counts = np.log10(np.append(model.frequent_counts, 0) + SMOOTHING)
    compute_stats = (
        _compute_stats_sharded
        if isinstance(model.maxent, ShardedModel)
        else _compute_stats_unsharded
    )
    stats, scored = compute_stats(
        docs.select("doc_id", "text"), model.maxent, log_counts
    )

    # All rare words were treated as out-of-vocabulary above. Correct the scores of those seen in training.
    known_rare_words = salted_join(
        stats.select("row", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("correction")
    corrections = known_rare_words.groupBy("row").agg(
        F.count("*").alias("seen"), correction
    )
    joined = scored.join(corrections, "row", "left").fillna(0, ["seen", "correction"])

    log_mass = math.log10(_total_mass(model.train_tokens, model.distinct_tokens))
    base_score = (
        F.col("log_counts") + F.col("correction") - F.col("n_tokens") * log_mass
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - n_rare + seen").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
        F.pow(10, -(base_score + F.col("gain")) / F.col("n_tokens")).alias(
            "perplexity"
        ),
    )
