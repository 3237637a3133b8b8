"""Pre-filters that reduce downstream work."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle. Only the key columns leave the JVM.

    Unlike its batch form, streaming ``dropDuplicates`` shuffles every duplicate of a key to the same
    task. Running this first leaves only a few duplicates per batch to shuffle.
    """

    @F.arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        grouped = pa.table([*columns, row_indices], [*keys, "_place"]).group_by(
            keys, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, grouped.aggregate([("_place", "min")])["_place_min"])
        )

    return df.filter(is_first.asNondeterministic()(*keys))
