"""An inverted multi-index (Babenko and Lempitsky, 2012): the Cartesian product of two half-vector codebooks."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_STEPS = 12
_CALIBRATION_PAIRS = 4000
_BATCH_ROWS = 4096
_TIE_MARGIN = 1e-12


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows without overflow or underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fold_to_dimension(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Resize vectors to ``dim`` dimensions: zero-pad shorter ones, and sum longer ones by index modulo ``dim``."""
    return (
        np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % dim)])
        .reshape(len(vectors), -1, dim)
        .sum(axis=1)
    )


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to all codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [
                _distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        counts = np.bincount(labels, minlength=len(codebook))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(codebook)) for column in points.T]
        )
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * len(second) + j`` concatenates codeword ``i`` of ``first`` and codeword ``j`` of ``second``."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Train both codebooks on unit vectors of even dimension, and calibrate the minimum number of probes.

        Each sampled query gets two synthetic neighbours at similarity ``cosine``: one in a random direction, and one
        in a direction in which the sample varies. Probes are added until both kinds reach the target ``recall``.
        Real neighbours may need more probes; use ``ranks`` to measure this.
        """
        rng = np.random.default_rng(0)
        index = cls(
            *(_k_means(half, n_codewords, rng) for half in np.hsplit(sample, 2))
        )
        queries = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        noise = rng.normal(size=queries.shape)
        # Add jitter so the direction is non-zero when the same vector is sampled twice.
        diffs = (
            np.subtract(*sample[rng.integers(len(sample), size=(2, len(queries)))])
            + 1e-6 * noise
        )
        return replace(
            index,
            probes=max(
                index._probes(queries, directions, cosine, recall)
                for directions in (noise, diffs)
            ),
        )

    def _probes(
        self, queries: np.ndarray, directions: np.ndarray, cosine: float, recall: float
    ) -> int:
        orthogonal = normalise_rows(
            directions - (directions * queries).sum(axis=1, keepdims=True) * queries
        )
        target_cells = next(
            self.traverse(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        )
        hit_counts = itertools.accumulate(
            np.count_nonzero(cells == target_cells) for cells in self.traverse(queries)
        )
        return next(
            n for n, count in enumerate(hit_counts, 1) if count >= recall * len(queries)
        )

    def _half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = np.hsplit(fold_to_dimension(vectors, 2 * self.first.shape[1]), 2)
        return _distances(halves[0], self.first), _distances(halves[1], self.second)

    def ranks(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the worst-case number of probes ``vector`` needs to reach each of ``cells``."""
        costs = np.add.outer(*self._half_distances(vector[None])).ravel()
        thresholds = costs[cells] + _TIE_MARGIN
        return np.searchsorted(
            np.sort(costs[costs <= thresholds.max()]), thresholds, "right"
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's cells in order of increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is the nearest in a frontier that holds the
        first unvisited cell of each row. A row enters the frontier only after the previous row.
        """
        distances = self._half_distances(vectors)
        row_codes, column_codes = (
            np.argsort(table, axis=1, kind="stable") for table in distances
        )
        row_costs, column_costs = (np.sort(table, axis=1) for table in distances)
        column_costs = np.pad(column_costs, [(0, 0), (0, 1)], constant_values=np.inf)

        vector_ids = np.arange(len(vectors))
        next_columns = np.zeros(row_codes.shape, np.int64)
        frontier = row_costs + column_costs[:, :1]
        for step in range(len(self.first) * len(self.second)):
            rows = frontier[:, : step + 1].argmin(axis=1)
            columns = next_columns[vector_ids, rows]
            yield row_codes[vector_ids, rows] * len(self.second) + column_codes[
                vector_ids, columns
            ]
            next_columns[vector_ids, rows] += 1
            frontier[vector_ids, rows] = (
                row_costs[vector_ids, rows] + column_costs[vector_ids, columns + 1]
            )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first."""
        traversals = (
            itertools.islice(self.traverse(batch), self.probes)
            for batch in _split_into_batches(vectors)
        )
        return np.vstack([np.column_stack(list(cells)) for cells in traversals])
