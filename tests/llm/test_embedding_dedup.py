"""Tests for the inverted multi-index and embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import embedding_dedup, queries
from quayside.llm.embedding_dedup import (
    CosineSearch,
    estimate_link_recall,
    find_near_duplicate_vectors,
)
from quayside.llm.groups import map_groups
from quayside.llm.multi_index import MultiIndex, normalise_rows
from quayside.sources.datasets import create_literal_df
from tests.llm.corpus import index_by_id, brute_force_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(ids, vectors: np.ndarray, labels: np.ndarray) -> dict:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    roots = brute_force_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency, 1))]
    )
    return {
        id_: {
            "vec_id": id_,
            "n_links": row.sum() - 1,
            "component_id": roots[id_],
            "kept": roots[id_] == id_,
        }
        for id_, row in zip(ids, adjacency)
    }


def make_clustered_vectors(
    n_clusters: int, count: int, noise: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(n_clusters)
    cluster_ids = rng.integers(n_clusters, size=count)
    return (
        rng.normal(size=(n_clusters, 32))[cluster_ids]
        + noise * rng.normal(size=(count, 32)),
        cluster_ids % 2,
    )


def table(spark, vectors, labels):
    return create_literal_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def test_traversal_visits_cells_in_distance_order():
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(200, 8)))
    index = MultiIndex.fit(vectors, 5, 0.93, 0.9)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert (np.column_stack(list(index.traverse(vectors))) == expected).all()
    assert 1 < index.probes < 12
    assert index.ranks(vectors[0], expected[0]).tolist() == [*range(1, 26)]


def test_recall_near_similarity_threshold(spark):
    vectors, labels = make_clustered_vectors(400, 3000, 0.27)
    df = table(spark, vectors, labels)
    expected = brute_force(range(3000), vectors, labels)
    result_df = find_near_duplicate_vectors(df, CosineSearch(cell_rows=16))
    actual_links, expected_links = (
        np.array([rows[i]["n_links"] for i in range(3000)])
        for rows in (index_by_id(result_df, "vec_id"), expected)
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.97 * expected_links.sum() > 0
    assert (
        estimate_link_recall(df, result_df, every=2)
        == actual_links[::2].sum() / expected_links[::2].sum()
    )


def compute_recall(
    spark, vectors: np.ndarray, search: CosineSearch, n_queries: int
) -> float:
    """Return link recall over the first ``n_queries`` vectors."""
    unit_vectors = normalise_rows(vectors)
    expected_links = (unit_vectors[:n_queries] @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    result = index_by_id(
        find_near_duplicate_vectors(
            table(spark, vectors, np.zeros(len(vectors), int)), search
        ),
        "vec_id",
    )
    actual_links = np.array([result[i]["n_links"] for i in range(n_queries)])
    assert (actual_links <= expected_links).all()
    return actual_links.sum() / expected_links.sum()


def test_recall_for_loose_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(0)
    cluster = normalise_rows(rng.normal(size=(1, 64))) + 0.24 * normalise_rows(
        rng.normal(size=(2000, 64))
    )
    vectors = np.vstack([cluster, rng.normal(size=(4000, 64))])
    assert compute_recall(spark, vectors, CosineSearch(cell_rows=1), 2000) >= 0.98


def test_recall_with_correlated_dimensions(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 8)) @ rng.normal(size=(8, 64))
    assert compute_recall(spark, vectors, CosineSearch(cell_rows=4), 4000) >= 0.98


@pytest.mark.parametrize("clique_sample", [embedding_dedup.CLIQUE_SAMPLE, 1])
def test_oversized_cells_count_each_link_once(spark, monkeypatch, clique_sample):
    monkeypatch.setattr(embedding_dedup, "CLIQUE_SAMPLE", clique_sample)
    (tight, labels), (loose, _) = make_clustered_vectors(
        3, 400, 0.17
    ), make_clustered_vectors(3, 400, 0.33)
    vectors = np.vstack([tight[:150], loose[150:300], tight[:10].repeat(10, axis=0)])
    labels[300:] = labels[:10].repeat(10)
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, labels), CosineSearch(recall=1, block_rows=24)
    )
    assert index_by_id(result_df, "vec_id") == brute_force(range(400), vectors, labels)


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "map_groups",
        lambda *args: shuffled_dfs.append(args[0]) or map_groups(*args),
    )
    vectors = np.vstack(
        [make_clustered_vectors(1, 2000, 0.05)[0], make_clustered_vectors(20, 20, 5)[0]]
    )
    labels = np.zeros(2020, int)
    actual = index_by_id(
        find_near_duplicate_vectors(
            table(spark, vectors, labels), CosineSearch(block_rows=32)
        ),
        "vec_id",
    )
    assert [actual[i]["n_links"] for i in range(2020)] == [1999] * 2000 + [0] * 20
    assert [actual[i]["component_id"] for i in range(2020)] == [0] * 2000 + [
        *range(2000, 2020)
    ]
    assert sum(shuffled_df.count() for shuffled_df in shuffled_dfs) < 10 * len(vectors)


def test_shuffle_size_is_linear_for_clusters_missed_by_initial_sample(
    spark, monkeypatch
):
    shuffled_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "map_groups",
        lambda *args: shuffled_dfs.append(args[0]) or map_groups(*args),
    )
    monkeypatch.setattr(embedding_dedup, "CLIQUE_SAMPLE", 1)
    vectors, cluster_ids = make_clustered_vectors(2, 3000, 0.05)
    df = table(spark, vectors, np.zeros(3000, int))
    actual = index_by_id(
        find_near_duplicate_vectors(df, CosineSearch(sample_rows=16, block_rows=32)),
        "vec_id",
    )
    assert [actual[i]["n_links"] for i in range(3000)] == (
        np.bincount(cluster_ids)[cluster_ids] - 1
    ).tolist()
    assert [actual[i]["component_id"] for i in range(3000)] == [
        np.argmax(cluster_ids == id_) for id_ in cluster_ids
    ]
    assert sum(shuffled_df.count() for shuffled_df in shuffled_dfs) < 10 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (vec_id, [1.0, 0.1], label)
        for vec_id, label in [(1, 1), (None, 1), (3, 2), (4, None), (5, None)]
    ]
    rows += [(2, [1e300, 1e299], 1)] * 2 + [
        (6, [1.0, 0.1, 0.0], 1),
        (7, [2.0, 0.2, 0.1], 1),
        (8, [3.0], 1),
    ]
    actual = find_near_duplicate_vectors(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    ).collect()
    assert len(actual) == len(rows)
    linked = sorted(
        (row.vec_id, row.n_links, row.component_id) for row in actual if row.n_links
    )
    assert linked == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (6, 1, 6), (7, 1, 6)]
    assert all(
        row.kept and row.component_id == row.vec_id for row in actual if not row.n_links
    )


def test_empty_input_with_conflicting_columns_returns_no_rows(spark):
    df = create_literal_df(
        spark, [], f"{EMBEDDING_SCHEMA}, id int, space int, digest int, n_links string"
    )
    assert find_near_duplicate_vectors(df).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    expected = brute_force(
        embeddings["vec_id"],
        np.array(embeddings["embedding"]),
        np.array(embeddings["label"]),
    )
    assert index_by_id(queries.embedding_dedup(spark, corpus_dir), "vec_id") == expected
