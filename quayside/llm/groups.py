"""Apply NumPy functions to many small groups without a JVM-to-Python call per group."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.cluster import get_parallelism
from quayside.llm.arrays import run_offsets
from quayside.operators.per_row import Batches, map_batches

SHARD_BYTES = 4 << 20


def map_arrays(
    df: DataFrame, schema_ddl: str, func: Callable[[Batches], Iterator[Sequence]]
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields lists of arrays, which are cast to ``schema_ddl``."""

    def process_batches(batches: Batches, schema: pa.Schema) -> Batches:
        for results in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return map_batches(df, process_batches, [], schema_ddl)


def _iter_shards(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input into shards of complete groups, yielding each shard with its group offsets."""
    pending_group = None
    for batch in batches:
        batch = pa.concat_batches([pending_group, batch]) if pending_group else batch
        offsets = run_offsets(
            *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
        )[:-1]
        shard_ids = offsets[:-1] // max(1, len(batch) * SHARD_BYTES // batch.nbytes)
        bounds = run_offsets(shard_ids)
        for start, stop in zip(bounds, bounds[1:]):
            yield batch[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]
        pending_group = batch[offsets[-1] :]
    if pending_group:
        yield pending_group, np.array([0, len(pending_group)])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
) -> DataFrame:
    """Repartition by non-null ``keys`` and call ``func`` with each shard of complete groups and its group offsets.

    The caller must ensure that group sizes are bounded.
    """
    grouped = df.repartition(
        get_parallelism(df.sparkSession, bulk=True), *keys
    ).sortWithinPartitions(*keys)
    return map_arrays(
        grouped,
        schema_ddl,
        lambda batches: (func(*shard) for shard in _iter_shards(batches, keys)),
    )
