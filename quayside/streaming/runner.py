"""Utilities for starting streaming jobs and replaying stored tables through them."""

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.sinks.tables import KeyedTable
from quayside.workspace import Workspace

BATCH_ID_COLUMN = "_batch"

# These jobs must not drop late data, so state never expires and has to be stored on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextlib.contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    # State partitions are never coalesced, and each commits its own state store, so use one per core.
    defaults = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the stored result.

    Spark reprocesses uncommitted batches, so ``store`` must be idempotent.
    """

    changes: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    @classmethod
    def upserting(
        cls,
        workspace: Workspace,
        aggregate_df: DataFrame,
        folder: str,
        keys: Sequence[str],
        period: Column | None = None,
    ) -> "StreamJob":
        """Create a job that upserts a streaming aggregate into a table; each batch writes only changed groups."""
        table = open_batch_table(workspace, folder, aggregate_df, keys, period)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(with_batch_id(batch_df, batch_id))

        return cls(
            aggregate_df,
            "update",
            write_batch,
            lambda: table.read().drop(BATCH_ID_COLUMN),
        )

    def start(self, checkpoint_location: str, **trigger) -> StreamingQuery:
        """Start or resume the query. Uses ``availableNow`` unless given a ``trigger`` such as ``processingTime``."""
        writer = self.changes.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_location
        )
        with _default_state_settings(self.changes.sparkSession):
            return (
                writer.foreachBatch(self.store)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def open_batch_table(
    workspace: Workspace,
    folder: str,
    template_df: DataFrame,
    keys: Sequence[str],
    period: Column | None = None,
) -> KeyedTable:
    """Open a table with the columns of ``template_df`` that resolves each key to its row from the latest batch."""
    return KeyedTable(
        workspace,
        folder,
        with_batch_id(template_df, 0).schema,
        keys,
        BATCH_ID_COLUMN,
        period,
    )


def replay(
    workspace: Workspace,
    source_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
) -> DataFrame:
    """Replay a Parquet table through a job as a file stream, and return the job's result.

    Rows are assigned to batches pseudo-randomly, so duplicates can span batches. Two thirds arrive in two
    batches; the job then stops, restarts from its checkpoint and processes the rest.
    """
    input_dir = workspace.path("inbox")
    bucketed_df = source_df.withColumn(
        "_arrival",
        F.expr("pmod(xxhash64(_metadata.file_name, _metadata.row_index), 3)"),
    )
    for phase, (condition, batch_count) in enumerate(
        [("_arrival < 2", 2), ("_arrival = 2", 1)]
    ):
        bucketed_df.filter(condition).write.partitionBy("_arrival").parquet(
            f"{input_dir}/{phase}"
        )
        file_count = sum(
            entry.name.endswith(".parquet")
            for entry in storage.entries(f"{input_dir}/{phase}", recursive=True)
        )
        reader = workspace.spark.readStream.schema(source_df.schema).option(
            "maxFilesPerTrigger", max(-(-file_count // batch_count), 1)
        )
        job = job_factory(reader.parquet(input_dir, recursiveFileLookup=True))
        job.start(workspace.path("checkpoint")).awaitTermination()
    return job.result()
