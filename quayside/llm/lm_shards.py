"""A sharded maximum-entropy model, for weights too large to fit in a single task.

Weights are stored as a table of chunks, grouped into fixed-size shards, so the shard count grows with the features.
Tokens are partitioned by the hash of the preceding word, so each bigram or trigram has one set of weights,
trained on all its occurrences. A skip-gram feature has separate weights in every shard in which it occurs.

Each task loads one shard; the driver loads none. A hot shard is replicated across several tasks,
and the replicas are averaged after each training round. Scoring is read-only, so each shard is
written once and read by the tasks that need it.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, get_shared_folder
from quayside.errors import ConfigError
from quayside.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)
from quayside.llm.groups import map_arrays, map_groups
from quayside.llm.maxent import (
    BRANCHING_FACTOR,
    FEATURES,
    MaxEntModel,
    WordClasses,
    feature_hashes,
    token_hashes,
)
from quayside.llm.texts import TextBlock, block_rows
from quayside.operators.per_row import Batches, iter_batch_rows
from quayside.sources.datasets import create_literal_df

CHUNK_ROWS = 1024
CHUNKS_AT_ONCE = 32

_CHUNKS = "chunk long, weights binary, visits binary"
# The slice of a block's tokens assigned to one task; ``lengths`` is the token count of each text in ``rows``.
_PIECES = "task int, block long, tokens binary, rows array<long>, lengths array<int>"


def _as_bytes(table: np.ndarray, dtype: type) -> list[bytes]:
    return [row.tobytes() for row in table.astype(dtype)]


def _from_bytes(column: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class ShardLayout:
    """Maps tokens to shards and weight rows. ``shards`` and ``shard_rows`` must be powers of two."""

    classes: WordClasses
    shards: int
    shard_rows: int

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's shard. Expects complete texts, so that each text's first token follows an EOS marker."""
        return np.roll(hashes.view(np.int64), 1) & self.shards - 1

    @property
    def _token(self) -> np.dtype:
        """Compact structured dtype for a token id and the weight row indices of its features."""
        high_dtype = np.min_scalar_type(
            max(self.shard_rows - 1, self.classes.other) >> 16
        )
        return np.dtype(
            [
                ("low", np.uint16, 1 + len(FEATURES)),
                ("high", high_dtype, 1 + len(FEATURES)),
            ]
        )

    def pack(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Serialise each token to a row of bytes."""
        tokens = np.empty(len(hashes), self._token)
        contexts = feature_hashes(hashes, offsets)
        contexts &= self.shard_rows - 1
        for i, values in enumerate([self.classes.ids(hashes), *contexts]):
            tokens["low"][:, i], tokens["high"][:, i] = values, values >> 16
        return tokens.view(np.uint8).reshape(len(hashes), -1)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and contexts of packed tokens."""
        tokens = _from_bytes(packed, self._token)
        values = tokens["high"].T.astype(np.int32, order="C")
        values <<= 16
        values |= tokens["low"].T
        return values[0], values[1:]


def _partition_tokens(
    layout: ShardLayout, task_offsets: np.ndarray, block: TextBlock, rows: np.ndarray
) -> list:
    """Partition a block's tokens by task. The hash of a text's row id selects the replica within each shard."""
    hashes, offsets = token_hashes(block)
    shards = layout.shards_of(hashes)
    text_ids = segment_ids(offsets)
    salts = mix64(rows.view(np.uint64)).astype(np.uint32)
    replica_counts = np.diff(task_offsets).astype(np.uint32)
    tasks = task_offsets.take(shards) + salts.take(text_ids) % replica_counts.take(
        shards
    )
    order = np.argsort(
        tasks.astype(np.min_scalar_type(task_offsets[-1])), kind="stable"
    )
    tasks = tasks.take(order)
    text_ids = text_ids.take(order)
    tokens = layout.pack(hashes, offsets).take(order, axis=0)
    slice_offsets = run_offsets(tasks)
    text_offsets = run_offsets(tasks, text_ids)
    list_offsets = np.searchsorted(text_offsets, slice_offsets)
    return [
        tasks[slice_offsets[:-1]],
        np.full(len(slice_offsets) - 1, rows[0]),
        [
            token_slice.tobytes()
            for token_slice in np.split(tokens, slice_offsets[1:-1])
        ],
        to_list_array(list_offsets, rows[text_ids[text_offsets[:-1]]]),
        to_list_array(list_offsets, np.diff(text_offsets).astype(np.int32)),
    ]


def _load_leading_chunks(
    batches: Batches, weights: np.ndarray, *visit_tables: np.ndarray
) -> Batches:
    """Load the chunks at the start of a partition into the shard's arrays, then yield the token batches."""
    for batch in batches:
        n_chunks = batch["block"].null_count
        for chunk_id, chunk_weights, chunk_visits in iter_batch_rows(
            batch[:n_chunks], ["chunk", "weights", "visits"]
        ):
            start = chunk_id * CHUNK_ROWS % len(weights)
            weights[start : start + CHUNK_ROWS] = np.frombuffer(
                chunk_weights, np.float16
            ).reshape(-1, BRANCHING_FACTOR)
            for table in visit_tables:
                table[start : start + CHUNK_ROWS] = np.frombuffer(
                    chunk_visits, np.float32
                )
        if n_chunks < len(batch):
            yield batch[n_chunks:]


def _read_weights(folder: str, shard: int, shard_rows: int) -> np.ndarray:
    """Read one shard's weights from ``folder``. An untrained shard has no file and is returned as zeros."""
    if not storage.exists(folder):
        raise ConfigError(f"this executor cannot reach the model's weights in {folder}")
    shard_path = f"{folder}/shard={shard}"
    chunks_per_shard = shard_rows // CHUNK_ROWS
    weights = np.zeros((chunks_per_shard, CHUNK_ROWS * BRANCHING_FACTOR), np.float32)
    for name in (
        file.name
        for file in storage.entries(shard_path)
        if file.name.endswith(".parquet")
    ):
        with storage.open_file(f"{shard_path}/{name}") as source:
            for chunks in pq.ParquetFile(source).iter_batches(
                CHUNKS_AT_ONCE, use_threads=False
            ):
                indices = chunks["chunk"].to_numpy() % chunks_per_shard
                weights[indices] = _from_bytes(chunks["weights"], np.float16).reshape(
                    len(chunks), -1
                )
    # Release the read buffers, which Arrow's memory pool would otherwise hold throughout scoring.
    pa.default_memory_pool().release_unused()
    return weights.reshape(shard_rows, BRANCHING_FACTOR)


def _average_replicas(copies: pa.RecordBatch, offsets: np.ndarray) -> list:
    """Average each row's replicas, weighted by new visits. Unvisited rows are identical, so use the first replica."""
    new_visits = _from_bytes(copies["new_visits"], np.float32).reshape(
        len(copies), CHUNK_ROWS, 1
    )
    total_visits = np.add.reduceat(new_visits, offsets[:-1])
    starts = offsets[:-1]

    def weighted_mean(column: str, dtype: type) -> list[bytes]:
        values = _from_bytes(copies[column], dtype).reshape(len(copies), CHUNK_ROWS, -1)
        sums = np.array(
            [group.sum(axis=0) for group in np.split(values * new_visits, starts[1:])]
        )
        return _as_bytes(
            np.where(
                total_visits > 0, sums / np.maximum(total_visits, 1), values[starts]
            ),
            dtype,
        )

    return [
        copies["chunk"].take(starts),
        weighted_mean("weights", np.float16),
        weighted_mean("visits", np.float32),
    ]


def _sum_by_row(pieces: pa.RecordBatch, _: np.ndarray) -> list:
    row_ids, inverse = np.unique(
        pieces["rows"].flatten().to_numpy(), return_inverse=True
    )
    return [row_ids, np.bincount(inverse, pieces["gains"].flatten().to_numpy())]


def _checkpoint_round(rows: DataFrame) -> DataFrame:
    """Checkpoint a round's result and delete its shuffle files, so only one round's tokens are on disk at a time."""
    checkpointed_df = pin(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def _merge_replicas(copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge checkpointed replicas. Return the single-replica (``sole``) chunks, which need no shuffle, and the rest."""

    def convert_single_replicas(batches: Batches) -> Iterator[list]:
        return (
            _average_replicas(batch, np.arange(len(batch) + 1)) for batch in batches
        )

    averaged_df = map_groups(
        copies.filter("NOT sole"), ["chunk"], _CHUNKS, _average_replicas
    )
    return map_arrays(
        copies.filter("sole"), _CHUNKS, convert_single_replicas
    ), _checkpoint_round(averaged_df)


@dataclass(frozen=True)
class ShardedModel:
    """Each record in ``chunks`` holds weights and visit counts for ``CHUNK_ROWS`` rows. Missing chunks are zeros."""

    layout: ShardLayout
    shared_layout: Broadcast
    chunks: DataFrame
    rounds: int
    task_tokens: int

    @classmethod
    def untrained(
        cls, spark: SparkSession, layout: ShardLayout, rounds: int, task_tokens: int
    ) -> "ShardedModel":
        return cls(
            layout,
            spark.sparkContext.broadcast(layout),
            create_literal_df(spark, [], _CHUNKS),
            rounds,
            task_tokens,
        )

    def trained(
        self, texts_df: DataFrame, counts_df: DataFrame, rate: float, patience: float
    ) -> "ShardedModel":
        """Train on each ``text`` in the round selected by its ``draw``. ``counts_df`` holds their ``(word, count)``."""
        task_offsets = self._first_tasks(
            counts_df.select(F.pmod("word", self.layout.shards), "count")
        )
        layout_bc = self.shared_layout
        task_to_shard = segment_ids(task_offsets)
        has_one_task = np.diff(task_offsets) == 1

        def train_partition(batches: Batches) -> Iterator[list]:
            layout = layout_bc.value
            model = MaxEntModel(
                layout.classes,
                np.zeros((layout.shard_rows, BRANCHING_FACTOR), np.float32),
            )
            visits, prev_visits = np.zeros((2, layout.shard_rows))
            for batch in _load_leading_chunks(
                batches, model.weights, visits, prev_visits
            ):
                seed = abs(batch["block"][0].as_py())
                model.learn_in_contexts(
                    *layout.unpack(batch["tokens"]), visits, rate, patience, seed
                )
            n_chunks = layout.shard_rows // CHUNK_ROWS
            weights, visits, prev_visits = (
                table.reshape(n_chunks, -1)
                for table in (model.weights, visits, prev_visits)
            )
            visited = np.flatnonzero(visits.any(axis=1))
            shard = task_to_shard[TaskContext.get().partitionId()]
            for chunks in np.split(
                visited, range(CHUNKS_AT_ONCE, len(visited), CHUNKS_AT_ONCE)
            ):
                yield [
                    shard * n_chunks + chunks,
                    _as_bytes(weights[chunks], np.float16),
                    _as_bytes(visits[chunks], np.float32),
                    _as_bytes(visits[chunks] - prev_visits[chunks], np.float32),
                    np.full(len(chunks), has_one_task[shard]),
                ]

        model = self
        for round_id in range(self.rounds):
            round_df = texts_df.filter(
                F.pmod("draw", self.rounds) == round_id
            ).withColumn("row", F.xxhash64("draw", "text"))
            replicas_df = model._map_shards(
                round_df,
                task_offsets,
                f"{_CHUNKS}, new_visits binary, sole boolean",
                train_partition,
            )
            single_replica_df, averaged_df = _merge_replicas(
                _checkpoint_round(replicas_df)
            )
            model = replace(model, chunks=single_replica_df.union(averaged_df))
        # Averaging spreads a shard's chunks across partitions. Repartition so each shard is written as one file.
        return replace(
            model, chunks=single_replica_df.union(averaged_df.repartition(self._shard))
        )

    def log10_gains(self, texts_df: DataFrame, token_counts_df: DataFrame) -> DataFrame:
        """Return ``row`` and ``gain`` for a materialised DataFrame with ``text`` and a unique ``row``.

        ``token_counts_df`` holds (shard, count) rows that sum to the texts' token count in each shard.
        """
        task_offsets = self._first_tasks(token_counts_df)
        layout_bc = self.shared_layout
        task_to_shard = segment_ids(task_offsets)
        folder = self._store_weights()

        def score_partition(batches: Batches) -> Iterator[list]:
            layout = layout_bc.value
            shard = task_to_shard[TaskContext.get().partitionId()]
            model = MaxEntModel(
                layout.classes, _read_weights(folder, shard, layout.shard_rows)
            )
            for batch in batches:
                gains = model.gains_in_contexts(*layout.unpack(batch["tokens"]))
                lengths = batch["lengths"]
                sums = segment_sums(
                    gains, lengths_to_offsets(lengths.flatten().to_numpy())
                )
                yield [
                    batch["block"],
                    batch["rows"],
                    to_list_array(
                        lengths_to_offsets(lengths.value_lengths().to_numpy()), sums
                    ),
                ]

        results = []
        for round_id in range(self.rounds):
            round_df = texts_df.filter(F.pmod("row", self.rounds) == round_id)
            tokens_df = self._deal(round_df, task_offsets).repartitionById(
                int(task_offsets[-1]), "task"
            )
            partials_df = map_arrays(
                tokens_df,
                "block long, rows array<long>, gains array<double>",
                score_partition,
            )
            results.append(
                _checkpoint_round(
                    map_groups(
                        partials_df, ["block"], "row long, gain double", _sum_by_row
                    )
                )
            )
        return reduce(DataFrame.union, results)

    @property
    def _shard(self) -> Column:
        """Column expression that maps ``chunk`` to its shard id."""
        return F.expr(f"chunk DIV {self.layout.shard_rows // CHUNK_ROWS}")

    def _store_weights(self) -> str:
        """Write the weights under the shared folder, partitioned by shard, and return the path."""
        folder = (
            f"{get_shared_folder(self.chunks.sparkSession)}/weights-{uuid.uuid4().hex}"
        )
        self.chunks.select(
            "chunk", "weights", self._shard.alias("shard")
        ).write.partitionBy("shard").parquet(folder)
        return folder

    def _first_tasks(self, token_counts_df: DataFrame) -> np.ndarray:
        """Allocate tasks to shards in proportion to their token counts, and return the per-shard task offsets."""
        totals = (
            token_counts_df.toDF("shard", "tokens")
            .groupBy("shard")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
        )
        counts = np.zeros(self.layout.shards)
        counts[totals["shard"].to_numpy()] = totals["tokens"].to_numpy()
        cores = token_counts_df.sparkSession.sparkContext.defaultParallelism
        shard_cores = np.rint(cores * counts / max(counts.sum(), 1))
        return lengths_to_offsets(
            np.maximum(
                shard_cores, counts // (self.rounds * self.task_tokens) + 1
            ).astype(np.int64)
        )

    def _deal(self, texts_df: DataFrame, task_offsets: np.ndarray) -> DataFrame:
        """Split texts into token slices, each tagged with its target ``task``."""
        layout_bc = self.shared_layout

        def assign_tasks(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for block in (batch[rows] for rows in block_rows(batch["text"])):
                    yield _partition_tokens(
                        layout_bc.value,
                        task_offsets,
                        TextBlock(block["text"]),
                        block["row"].to_numpy(),
                    )

        return map_arrays(texts_df.select("row", "text"), _PIECES, assign_tasks)

    def _map_shards(
        self,
        texts_df: DataFrame,
        task_offsets: np.ndarray,
        schema: str,
        func: Callable[[Batches], Iterator[Sequence]],
    ) -> DataFrame:
        """Apply ``func`` to each task's partition: its shard's weight chunks, followed by its token slices."""
        tasks_df = create_literal_df(
            texts_df.sparkSession,
            enumerate(segment_ids(task_offsets).tolist()),
            "task int, shard long",
        )
        chunks_df = self.chunks.withColumn("shard", self._shard).join(
            F.broadcast(tasks_df), "shard"
        )
        combined_df = self._deal(texts_df, task_offsets).unionByName(
            chunks_df.drop("shard"), allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(
            int(task_offsets[-1]), "task"
        ).sortWithinPartitions(F.asc_nulls_first("block"))
        return map_arrays(partitioned_df, schema, func)
