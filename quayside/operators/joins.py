"""Joins that broadcast based on measured size and otherwise handle skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quayside.cluster import pin

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def _byte_size_sql(name: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the size of a value in bytes."""
    if isinstance(data_type, StructType):
        paths = (
            f"{name}.`{field.replace('`', '``')}`".lstrip(".")
            for field in data_type.names
        )
        return " + ".join(
            _byte_size_sql(path, field.dataType)
            for path, field in zip(paths, data_type)
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"8L + coalesce(octet_length(CAST({name} AS string)), 0)"
    return "8L"


def measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the approximate size in bytes."""
    return tuple(
        rows.selectExpr(
            "count(*)", f"coalesce(sum({_byte_size_sql('', rows.schema)}), 0)"
        ).first()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. The join reads it again, so it should be materialized."""
    n_rows, n_bytes = measure_size(df)
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, or a sort-merge hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a materialized lookup ``table``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` in proportion to its row count.

    Only the ``table`` rows of hot keys are replicated. The number of hot keys is capped at the shuffle
    partition count, which bounds the broadcast. The salt is derived from the input partition ID, so it
    also distributes identical rows and is stable across task retries.
    """
    keys = list(keys)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"))
        .limit(n_partitions)
    )
    fraction = F.col("_rows") / F.sum("_rows").over(Window.partitionBy())
    salt_counts = top_keys.select(
        *keys, F.ceil(fraction * n_partitions).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(pin(salt_counts.filter("_salts > 1")))

    n_salts = F.coalesce("_salts", F.lit(1))
    left = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), n_salts)
    )
    right = table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
