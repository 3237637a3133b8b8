"""Helpers that apply Python functions to DataFrame rows, transferring the data as Arrow batches."""

import functools
import gc
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from quayside.cluster import ship_package
from quayside.errors import task_errors

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4_000_000
# Python objects use several times the memory of Arrow values, so batches are converted in chunks.
CONVERSION_CHUNK_ROWS = 256
CONVERSION_CHUNK_BYTES = 256 << 10


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    At the default 64 MB, the JVM and the Python worker hold several off-heap copies of each large batch.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@functools.cache
def settle_worker() -> None:
    """Exclude imported libraries from the garbage collection that Spark runs in a worker after every task.

    Scanning their objects can take several times as long as a short task itself.
    """
    gc.freeze()


def _iter_pylist_chunks(arrays: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield columns as Python lists in small chunks. A row over ``CONVERSION_CHUNK_BYTES`` gets its own chunk."""
    rows = min(map(len, arrays), default=0)
    if rows > CONVERSION_CHUNK_ROWS or (
        rows > 1 and sum(array.nbytes for array in arrays) > CONVERSION_CHUNK_BYTES
    ):
        yield from _iter_pylist_chunks([array[: rows // 2] for array in arrays])
        yield from _iter_pylist_chunks([array[rows // 2 :] for array in arrays])
    else:
        yield [array.to_pylist() for array in arrays]


def iter_batch_rows(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[tuple]:
    """Yield the named columns of a batch as one tuple per row."""
    for columns in _iter_pylist_chunks([batch.column(name) for name in column_names]):
        yield from zip(*columns)


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Convert rows to Arrow batches lazily, so that a task does not hold all its results in memory."""
    for chunk in itertools.batched(rows, CONVERSION_CHUNK_ROWS):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches, pa.Schema], Batches],
    keep: Sequence[str],
    output_ddl: str = "",
) -> DataFrame:
    """Run ``func(batches, schema)`` per partition. ``schema`` is the ``keep`` columns followed by ``output_ddl``."""
    ship_package(rows.sparkSession)
    use_small_batches(rows.sparkSession)
    output_fields = StructType.fromDDL(output_ddl).fields if output_ddl else []
    schema = StructType([rows.schema[name] for name in keep] + output_fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        settle_worker()
        yield from func(batches, arrow_schema)
        # Release unused memory so that an idle worker does not hold on to its peak allocation.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str] | None = None,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Call ``func`` with the ``input_cols`` of each row and emit one row per tuple that it yields.

    ``output_ddl`` is the schema of the tuples. The ``keep`` columns are copied to each output row
    and default to all columns that the outputs do not replace.
    """
    if keep is None:
        output_names = StructType.fromDDL(output_ddl).names
        keep = [name for name in rows.columns if name not in output_names]

    def flat_map_batches(batches, schema):
        output_types = schema.types[len(keep) :]
        for batch in batches:
            results = (
                (i, *result)
                for i, row in enumerate(iter_batch_rows(batch, input_cols))
                for result in func(*row)
            )
            for chunk in itertools.batched(results, rows_per_batch):
                row_indices, *columns = zip(*chunk)
                passthrough_arrays = [
                    batch.column(name).take(pa.array(row_indices)) for name in keep
                ]
                yield pa.record_batch(
                    passthrough_arrays + list(map(pa.array, columns, output_types)),
                    schema=schema,
                )

    return map_batches(
        rows.select(*dict.fromkeys([*keep, *input_cols])),
        flat_map_batches,
        keep,
        output_ddl,
    )


@task_errors()
def for_each_row(rows: DataFrame, act: Callable[..., object]) -> None:
    """Call ``act`` with the columns of each row, on the executors. A task retry calls it again."""

    def process_row(*row):
        act(*row)
        return []

    flat_map_rows(rows, process_row, rows.columns, "nothing int", keep=[]).write.format(
        "noop"
    ).mode("append").save()


def apply_values(func: Callable, result_type: str, *args: Column | str) -> Column:
    """Return ``func(*args)`` as a column that is evaluated once per row."""
    ship_package(SparkSession.active())
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        settle_worker()
        return pa.concat_arrays(
            [
                pa.array(list(map(func, *columns)), arrow_type)
                for columns in _iter_pylist_chunks(arrays)
            ]
        )

    # Mark the UDF nondeterministic so that Catalyst does not inline it into every filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*args)
