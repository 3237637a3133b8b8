"""Tests for the maximum-entropy model: normalisation, exact base scores and gains on held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from quayside.cluster import pin
from quayside.errors import ConfigError
from quayside.llm import lm_scoring, lm_shards, queries
from quayside.llm.groups import map_groups
from quayside.llm.lm_scoring import TrainingConfig, score_texts, train_language_model
from quayside.llm.lm_shards import CHUNK_ROWS
from quayside.llm.maxent import BRANCHING_FACTOR, MaxEntModel, WordClasses, token_hashes
from quayside.llm.texts import TextBlock
from quayside.operators.joins import salted_join
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose, words
from tests.support.checks import assert_rows_equal, local, get_shuffle_columns


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def assert_base_scores(scored: dict, texts: dict, train_texts: list) -> None:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert scored.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts, row = [counts[token] for token in tokens(text)], scored[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert -math.inf < row["score"] <= 0


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    frequencies = 1e4 / np.arange(1, 6001)
    classes = WordClasses(np.arange(6000), frequencies, 700.0)
    model = MaxEntModel(
        classes, rng.normal(size=(1024, BRANCHING_FACTOR)).astype(np.float32)
    )
    sequences = np.column_stack([np.tile([5, 900, 2], (6001, 1)), np.arange(6001)])
    gains = model.log10_gains(sequences.ravel(), 4 * np.arange(6002))[3::4]
    assert np.average(
        10**gains, weights=np.append(frequencies, 700)
    ) == pytest.approx(1, abs=1e-4)
    assert gains.std() > 0.1


def test_learns_word_order_and_skip_grams(spark):
    vocabulary = [f"{word}{i}" for i, word in enumerate(words(60, 0))]

    def make_patterned_text(seed: int, shift: int) -> str:
        rng = random.Random(seed)
        first_ids = (rng.randrange(10) for _ in range(100))
        trigrams = (
            (first_id, rng.randrange(20, 60), 10 + (first_id + shift) % 10)
            for first_id in first_ids
        )
        return " ".join(
            vocabulary[word_id] for trigram in trigrams for word_id in trigram
        )

    model = train_language_model(
        documents(spark, [make_patterned_text(seed, 0) for seed in range(600)])
    )
    scored = index_by_id(
        score_texts(
            documents(
                spark, [make_patterned_text(-1000, 0), make_patterned_text(-1000, 1)]
            ),
            model,
        )
    )
    assert scored[0]["score"] > scored[0]["base_score"] + 150
    assert scored[0]["score"] > scored[1]["score"] + 100


def test_rare_words_are_distinct_contexts(spark):
    train_texts = [f"cue{i} {'left' if i % 2 else 'right'}" for i in range(20)] * 100
    model = train_language_model(
        documents(spark, train_texts), TrainingConfig(frequent_words=3)
    )
    scored = index_by_id(
        score_texts(documents(spark, ["cue1 left", "cue2 left"]), model)
    )
    assert scored[0]["base_score"] == scored[1]["base_score"]
    assert scored[0]["score"] > scored[1]["score"] + 0.2


def test_weight_table_scales_with_distinct_features_not_token_count(spark):
    distinct_texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(1000))
        for doc_id in range(200)
    ]
    large, small = (
        train_language_model(documents(spark, texts))
        for texts in (distinct_texts, distinct_texts[:1] * 200)
    )
    assert large.train_tokens == small.train_tokens
    assert (len(large.maxent.weights), len(small.maxent.weights)) == (1 << 15, 1 << 14)
    assert large.distinct_features == pytest.approx(800_000, rel=0.05)
    assert small.distinct_features == 1001 + 1001 + 1000 + 999


def test_large_model_is_sharded_and_scores_each_token_once(spark):
    train_texts = [prose(1000, seed) for seed in range(20)] + [
        " ".join(f"w{position}" for position in range(70_000))
    ]
    model = train_language_model(
        documents(spark, train_texts), TrainingConfig(features_per_row=1)
    )
    layout = model.maxent.layout
    texts = [*train_texts[-3:], prose(300, 99), *EDGE_CASE_TEXTS]
    assert (
        layout.shard_rows
        == 1 << 18
        < model.distinct_features
        <= layout.shards * layout.shard_rows
    )

    weights = np.zeros(
        (
            layout.shards * layout.shard_rows // CHUNK_ROWS,
            CHUNK_ROWS * BRANCHING_FACTOR,
        ),
        np.float16,
    )
    for chunk in model.maxent.chunks.collect():
        weights[chunk.chunk] = np.frombuffer(chunk.weights, np.float16)
    hashes, offsets = token_hashes(TextBlock(texts))
    weight_tables = weights.reshape(layout.shards, -1, BRANCHING_FACTOR)
    gains_by_shard = [
        MaxEntModel(layout.classes, table).log10_gains(hashes, offsets)
        for table in weight_tables
    ]
    expected = np.add.reduceat(
        np.choose(layout.shards_of(hashes), gains_by_shard), offsets[:-1]
    )

    scored = index_by_id(score_texts(documents(spark, texts), model))
    assert_base_scores(scored, dict(enumerate(texts)), train_texts)
    gains = [
        scored[doc_id]["score"] - scored[doc_id]["base_score"]
        for doc_id in range(len(texts))
    ]
    assert gains == pytest.approx(expected, rel=1e-5, abs=1e-5)
    assert min(gains[:3]) > 0


def test_sharded_model_learns_skip_grams_and_empty_rounds_preserve_weights(spark):
    train_texts = [
        f"cue{i % 2} gap{i % 7} {'left' if i % 2 else 'right'}" for i in range(2800)
    ]
    model = train_language_model(
        documents(spark, train_texts), TrainingConfig(shard_rows=1 << 12)
    )
    scored = index_by_id(
        score_texts(documents(spark, ["cue1 gap3 left", "cue0 gap3 left"]), model)
    )
    assert scored[0]["score"] > scored[1]["score"] + 0.5

    empty_df = documents(spark, []).selectExpr("text", "doc_id AS draw")
    retrained = replace(model.maxent, rounds=1).trained(
        empty_df, model.counts, rate=4.0, patience=100.0
    )
    assert sorted(retrained.chunks.collect()) == sorted(model.maxent.chunks.collect())


def test_only_multi_task_shards_are_shuffled_for_averaging(spark, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        lm_shards,
        "map_groups",
        lambda df, *args: shuffled_dfs.append(df) or map_groups(df, *args),
    )
    train_texts = [f"{prose(100, seed)} {'again ' * 300}" for seed in range(30)] + [
        None,
        "",
    ]
    model = train_language_model(
        documents(spark, train_texts),
        TrainingConfig(rounds=1, shard_rows=4 * CHUNK_ROWS),
    )
    replica_counts = Counter(row.chunk for row in shuffled_dfs[0].collect())
    assert len(replica_counts) == 4 and min(replica_counts.values()) > 1
    assert sorted(row.chunk for row in model.maxent.chunks.collect()) == list(range(16))


def test_scoring_reads_one_file_per_shard_without_shuffling_weights(spark, monkeypatch):
    docs_df = documents(
        spark, [f"{prose(100, seed)} {'again ' * 300}" for seed in range(30)]
    )
    model = train_language_model(
        docs_df, TrainingConfig(rounds=1, shard_rows=4 * CHUNK_ROWS)
    )
    shuffled_columns = set()
    monkeypatch.setattr(
        lm_shards,
        "pin",
        lambda df: shuffled_columns.update(*get_shuffle_columns(df)) or pin(df),
    )
    score_texts(docs_df, model)
    assert shuffled_columns & {"tokens", "weights", "visits"} == {"tokens"}
    assert (
        len(list(local(model.maxent._store_weights()).rglob("*.parquet")))
        == model.maxent.layout.shards
    )


def test_untrained_shard_has_zero_weights_but_missing_path_raises(spark, tmp_path):
    model = train_language_model(
        documents(spark, []), TrainingConfig(rounds=1, shard_rows=1 << 13)
    )
    scored_df = score_texts(documents(spark, ["a b", None]), model)
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score - base_score"), [(0, 0), (1, 0)]
    )
    with pytest.raises(ConfigError):
        lm_shards._read_weights(str(tmp_path / "absent"), 0, CHUNK_ROWS)


def test_rare_word_lists_are_not_shuffled_and_edge_case_counts_are_preserved(spark):
    model = train_language_model(
        documents(spark, ["a a a seldom"]),
        TrainingConfig(frequent_words=1, shard_rows=1 << 13),
    )
    texts = ["a seldom unseen", "a seldom unseen", "seldom seldom", None, ""]
    ids = [1, 1, None, 2, 3]
    scored_df = score_texts(documents(spark, texts, ids), model)
    assert set().union(*get_shuffle_columns(scored_df)) & {"rare", "text", "gain"} == {
        "gain"
    }
    expected = [(1, 4, 3), (1, 4, 3), (None, 3, 3), (2, 1, 1), (3, 1, 1)]
    assert_rows_equal(scored_df.select("doc_id", "n_tokens", "n_known"), expected)


def test_rare_words_are_joined_with_exact_counts(spark):
    texts = [prose(200, seed) for seed in range(20)] + EDGE_CASE_TEXTS
    train_texts = texts[5:] * 2
    model = train_language_model(
        documents(spark, train_texts, [None] * len(train_texts)),
        TrainingConfig(frequent_words=10),
    )
    assert len(model.frequent_counts) <= 10
    assert_base_scores(
        index_by_id(score_texts(documents(spark, texts), model)),
        dict(enumerate(texts)),
        train_texts,
    )


def test_rare_training_word_does_not_cause_join_skew(spark, monkeypatch, many_slices):
    joined_dfs = []
    monkeypatch.setattr(
        lm_scoring,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[0],
    )
    train_texts = ["a a a a a seldom"]
    text = "seldom " * 50
    model = train_language_model(
        documents(spark, train_texts), TrainingConfig(frequent_words=1)
    )
    scored_df = score_texts(
        spark.range(0, 80, 1, 8).selectExpr("id AS doc_id", f"'{text}' AS text"), model
    )
    assert_base_scores(
        index_by_id(scored_df), dict.fromkeys(range(80), text), train_texts
    )
    assert joined_dfs[0].selectExpr("spark_partition_id()").distinct().count() > 1


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = train_language_model(documents(spark, []))
    assert_base_scores(
        index_by_id(score_texts(documents(spark, ["a b"]), model)), {0: "a b"}, []
    )


def test_query_has_exact_base_scores_and_beats_baseline_on_held_out_texts(
    spark, corpus_dir, corpus_texts
):
    scored = index_by_id(queries.lm_scores(spark, corpus_dir))
    held_out_ids = {
        doc_id for doc_id in corpus_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [
        text for doc_id, text in corpus_texts.items() if doc_id not in held_out_ids
    ]
    assert_base_scores(scored, corpus_texts, train_texts)
    assert {doc_id for doc_id, row in scored.items() if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in scored.values()} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert (
        np.median(
            [
                scored[doc_id]["score"] - scored[doc_id]["base_score"]
                for doc_id in held_out_ids
            ]
        )
        > 0
    )
