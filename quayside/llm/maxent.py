"""A maximum-entropy language model with hashed features and a class-factored softmax.

A word is predicted by up to three 16-way decisions: its class, its subclass, and its leaf in that subclass
(Goodman, 2001). Rare words share a leaf and split its probability by count. Each decision adds one weight row
per feature, indexed by hashing the feature with the class, to the unigram log-odds. With all weights at zero
this reduces to the unigram model, and the probabilities always sum to one over the whole vocabulary.

Features are built from word hashes, so a rare word is as distinct a context as a frequent one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quayside.llm.arrays import GOLDEN_GAMMA, KeyIndex, mix64, segment_ids
from quayside.llm.texts import TextBlock

BRANCHING_FACTOR = 16
TREE_DEPTH = 3
# Lags of the context words in each feature: a bigram, a trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
BATCH_TOKENS = 4096

_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_CUMSUM_MATRIX = np.tri(BRANCHING_FACTOR, dtype=np.float32)
_MASKED_LOGIT = -1e4
_BOS_HASH = np.iinfo(np.uint64).max
_EOS_HASH = 0


def _split_by_mass(masses: np.ndarray) -> np.ndarray:
    """Return bounds that split words, most frequent first, into at most ``BRANCHING_FACTOR`` bins of similar mass."""
    cumulative = np.append(0, np.cumsum(masses))
    bounds = [0]
    for remaining in range(min(BRANCHING_FACTOR, len(masses)), 1, -1):
        target = (
            cumulative[bounds[-1]]
            + (cumulative[-1] - cumulative[bounds[-1]]) / remaining
        )
        split_index = np.searchsorted(cumulative, target, "right") - 1
        bounds.append(
            min(max(split_index, bounds[-1] + 1), len(masses) - remaining + 1)
        )
    return np.array([*bounds, len(masses)])


class WordClasses:
    """Class tree built from word hashes in descending frequency order. The last id is for out-of-vocabulary words.

    ``nodes`` holds each word's internal node at each level, or -1 once the word has reached its own leaf.
    """

    def __init__(self, hashes: np.ndarray, masses: np.ndarray, oov_mass: float):
        self._index = KeyIndex(hashes)
        self.other = len(hashes)
        masses = np.append(masses, oov_mass)
        self.nodes = np.full((TREE_DEPTH, len(masses)), -1, np.int16)
        self.branches = np.zeros((TREE_DEPTH, len(masses)), np.int8)
        priors, classes = [], [(0, len(masses))]
        for level in range(TREE_DEPTH):
            to_split, classes = [
                (start, stop) for start, stop in classes if stop - start > 1
            ], []
            for start, stop in to_split:
                bounds = _split_by_mass(masses[start:stop])
                self.nodes[level, start:stop], self.branches[level, start:stop] = len(
                    priors
                ), segment_ids(bounds)
                probs = (
                    np.add.reduceat(masses[start:stop], bounds[:-1])
                    / masses[start:stop].sum()
                )
                priors.append(
                    np.pad(
                        np.log(probs),
                        (0, BRANCHING_FACTOR - len(probs)),
                        constant_values=_MASKED_LOGIT,
                    )
                )
                classes += zip(start + bounds, start + bounds[1:])
        self.priors = np.array(priors, np.float32).reshape(-1, BRANCHING_FACTOR)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._index.find(hashes)
        return np.where(indices < 0, self.other, indices)


@dataclass(frozen=True)
class _BranchBatch:
    """A sparse batch at one tree level: token indices with their nodes, target branches and weight row indices."""

    tokens: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    rows: np.ndarray


def token_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lower-cased words and EOS marker, and the per-text offsets."""
    words = block.lower().words()
    return np.insert(
        words.hashes(), words.offsets[1:], _EOS_HASH
    ), words.offsets + np.arange(len(block) + 1)


def feature_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the context words of each feature for every token. Texts are left-padded with BOS markers."""
    lagged = [hashes.view(np.uint64)]
    for _ in range(max(map(max, FEATURES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][offsets[:-1]] = _BOS_HASH
    contexts = np.empty((len(FEATURES), len(hashes)), np.uint64)
    for feature_id, lags in enumerate(FEATURES):
        combined = np.full(1, feature_id + 1, np.uint64)
        for lag in lags:
            combined = combined * GOLDEN_GAMMA + lagged[lag]
        contexts[feature_id] = mix64(combined)
    return contexts.view(np.int64)


@dataclass(frozen=True)
class MaxEntModel:
    """``weights`` has a power-of-two row count and one column per branch. Only training requires float32."""

    classes: WordClasses
    weights: np.ndarray

    @cached_property
    def _wide_weights(self) -> np.ndarray:
        return self.weights.astype(np.float32, copy=False)

    def _batches(self, ids: np.ndarray, contexts: np.ndarray) -> Iterator[_BranchBatch]:
        mask = len(self.weights) - 1
        for level in range(TREE_DEPTH):
            nodes = self.classes.nodes[level].take(ids)
            branches = self.classes.branches[level].take(ids)
            active_tokens = np.flatnonzero(nodes >= 0)
            for start in range(0, len(active_tokens), BATCH_TOKENS):
                tokens = active_tokens[start : start + BATCH_TOKENS]
                classes = nodes.take(tokens).astype(np.int64)
                yield _BranchBatch(
                    tokens,
                    classes,
                    branches.take(tokens),
                    contexts.take(tokens, axis=1) + classes & mask,
                )

    def _odds(self, batch: _BranchBatch) -> np.ndarray:
        """Return each token's unnormalised softmax over the branches."""
        logits = self._wide_weights.take(batch.rows[0], axis=0)
        for rows in batch.rows[1:]:
            logits += self._wide_weights.take(rows, axis=0)
        np.clip(logits, -25, 25, out=logits)
        logits += self.classes.priors.take(batch.nodes, axis=0)
        return np.exp(logits, out=logits)

    def log10_gains(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's conditional probability to its unigram probability."""
        return self.gains_in_contexts(
            self.classes.ids(hashes), feature_hashes(hashes, offsets)
        )

    def gains_in_contexts(self, ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Like :meth:`log10_gains`, but takes precomputed token ids and feature hashes."""
        gains = np.zeros(len(ids))
        for batch in self._batches(ids, contexts):
            odds = self._odds(batch)
            log_prior = self.classes.priors.take(
                batch.nodes * BRANCHING_FACTOR + batch.branches
            )
            target_odds = odds.take(
                np.arange(len(odds)) * BRANCHING_FACTOR + batch.branches
            )
            gains[batch.tokens] += np.log(target_odds / (odds @ _ONES)) - log_prior
        return gains / np.log(10)

    def learn(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        visits: np.ndarray,
        lr: float,
        lr_offset: float,
    ) -> None:
        """Run one SGD step per batch, in place. A row's step size is ``lr / (lr_offset + visits)``.

        The gradient is the one-hot target branch minus the model's expectation. Sampling one branch from the model
        estimates that expectation without bias, so each token updates two weights per row instead of sixteen.
        """
        seed = int(hashes.view(np.uint64).sum())
        self.learn_in_contexts(
            self.classes.ids(hashes),
            feature_hashes(hashes, offsets),
            visits,
            lr,
            lr_offset,
            seed,
        )

    def learn_in_contexts(
        self,
        ids: np.ndarray,
        contexts: np.ndarray,
        visits: np.ndarray,
        lr: float,
        lr_offset: float,
        seed: int,
    ) -> None:
        """Like :meth:`learn`, but takes precomputed token ids and feature hashes."""
        # An unpickled array has its own dtype instance, which makes ``ufunc.at`` ten times slower.
        weights = self.weights.ravel().view(np.float32)
        visits = visits.view(np.float64)
        rng = np.random.default_rng(seed)
        for batch in self._batches(ids, contexts):
            cumulative = _CUMSUM_MATRIX @ self._odds(batch).T
            draws = rng.random(len(batch.tokens), np.float32) * cumulative[-1]
            sampled_branches = (cumulative[:-1] < draws).sum(axis=0, dtype=np.int8)
            np.add.at(visits, batch.rows.ravel(), 1.0)
            step_sizes = (lr / (lr_offset + visits.take(batch.rows.ravel()))).astype(
                np.float32
            )
            np.add.at(
                weights,
                (batch.rows * BRANCHING_FACTOR + batch.branches).ravel(),
                step_sizes,
            )
            np.subtract.at(
                weights,
                (batch.rows * BRANCHING_FACTOR + sampled_branches).ravel(),
                step_sizes,
            )
