"""Row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the
rows into similarly sized partitions (slices) and process each independently. Only one summary row
per group and slice goes through a window, to compute each slice's starting offset.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.cluster import pin, get_parallelism
from quayside.operators.joins import broadcast_if_small, measure_size

SINGLE_TASK_ROWS = 10_000
SAMPLED_PER_SLICE = 60
# Row count for the initial key sample and for estimating the average row size.
PILOT_ROWS = 1000
# Above this row count, slices are sized by bytes. Once MAX_SLICES is reached, they grow and their sort spills.
UNMEASURED_SLICE_ROWS = 50_000
SLICE_BYTES = 256 << 20
MAX_SLICES = 1 << 15

Order = Sequence[Column | str]


def _estimate_range_bounds(sample: DataFrame, n_slices: int) -> tuple[Column, float]:
    """Estimate range bounds and the total row count from the keys with the lowest random ``lot`` values."""
    bounds_sql = f"transform(sequence(1L, {n_slices}), n -> get(keys, CAST(n * size(keys) DIV {n_slices} AS int)))"
    summary = sample.selectExpr(
        "sort_array(collect_list(key)) AS keys",
        "try_divide(count(*), max(lot)) AS total",
    )
    summary = summary.selectExpr(f"{bounds_sql} AS bounds", "total")
    bounds, total = summary.select(F.to_json("bounds"), "total").first()
    return F.from_json(F.lit(bounds), summary.schema["bounds"].dataType), total or 0


def _estimate_partition_count(rows: DataFrame, total: float) -> int:
    sample_rows, sample_bytes = measure_size(rows.limit(PILOT_ROWS))
    return min(
        math.ceil(total * sample_bytes / max(sample_rows, 1) / SLICE_BYTES), MAX_SLICES
    )


def _repartition_by_key_sample(
    rows: DataFrame, min_slices: int, keys: Sequence[str]
) -> DataFrame:
    """Range-partition by sampling only the keys, whereas ``repartitionByRange`` computes every column to sample.

    A pilot sample estimates the row count. A larger one is drawn only if the pilot is too small to set the bounds.
    """
    key = F.struct(*(F.col(name).alias(f"key_{i}") for i, name in enumerate(keys)))
    keys_df, n_slices = (
        rows.select(key.alias("key"), F.rand(0).alias("lot")),
        min_slices,
    )
    bounds, total = _estimate_range_bounds(
        keys_df.orderBy("lot").limit(PILOT_ROWS), n_slices
    )
    if total > n_slices * UNMEASURED_SLICE_ROWS:
        n_slices = max(n_slices, _estimate_partition_count(rows, total))
    if n_slices > min_slices or min(total, SAMPLED_PER_SLICE * n_slices) > PILOT_ROWS:
        bounds, _ = _estimate_range_bounds(
            keys_df.filter(F.col("lot") < SAMPLED_PER_SLICE * n_slices / total),
            n_slices,
        )

    # Assign each row to a slice by binary search over the bounds (one per slice).
    sliced = rows.withColumn("_slice", F.lit(0))
    index = F.col("_slice")
    for step in (1 << bit for bit in reversed(range((n_slices - 1).bit_length()))):
        sliced = sliced.withColumn(
            "_slice",
            index + F.when(key > F.get(bounds, index + step - 1), step).otherwise(0),
        )
    return sliced.repartitionById(n_slices, "_slice").drop("_slice")


def _range_sort(rows: DataFrame, keys: Order, wide: bool) -> DataFrame:
    # A fixed count keeps row counts balanced. AQE would coalesce by compressed size, which is tiny for duplicates.
    n_slices = get_parallelism(rows.sparkSession, bulk=True)
    # Use the input partition ID as a tiebreaker so that heavily duplicated keys can span several slices.
    df, keys = rows.withColumn("_origin", F.spark_partition_id()), [*keys, "_origin"]
    use_key_sample = wide and all(isinstance(key, str) for key in keys)
    sliced = (
        _repartition_by_key_sample(df, n_slices, keys)
        if use_key_sample
        else df.repartitionByRange(n_slices, *keys)
    )
    return sliced.sortWithinPartitions(*keys).drop("_origin")


def _sort_and_checkpoint(
    rows: DataFrame, group_cols: Sequence[str], order: Order, wide: bool = False
) -> DataFrame:
    """Sort and checkpoint rows. ``_id`` is consecutive within a slice; ``_run`` identifies a (slice, group) pair.

    If ``order`` is empty, the existing partitions serve as slices, and nothing is sampled or shuffled.
    """
    if order:
        rows = _range_sort(rows, [*group_cols, *order], wide)
    elif group_cols:
        rows = rows.sortWithinPartitions(*group_cols)
    indexed = rows.withColumns(
        {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    return pin(indexed).withColumn("_run", F.struct("_slice", *group_cols))


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    few_groups: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Add ``_row_no`` (1-based within each group) and ``_span``. If ``order`` is empty, use the existing order.

    ``_span.total`` is the size of the group. Rows ``_span.first`` through ``_span.last`` are in
    the same partition, which lets a writer split files without another shuffle.

    There are at most as many summary rows as groups plus slices. Their size is checked before
    broadcasting, unless the caller sets ``few_groups`` to indicate that the group count is bounded.
    Set ``wide`` when the named sort columns are much cheaper to read than full rows, as in a scan.
    """
    sliced = _sort_and_checkpoint(rows, group_cols, order, wide)
    stats = sliced.groupBy("_slice", *group_cols).agg(
        F.expr("count(*) AS _rows"), F.expr("min(_id) AS _first_id")
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    last = F.sum("_rows").over(window)
    total = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    span = F.struct(
        (last - F.col("_rows") + 1).alias("first"),
        last.alias("last"),
        total.alias("total"),
    )
    spans = stats.select(
        F.struct("_slice", *group_cols).alias("_run"), "_first_id", span.alias("_span")
    )
    spans = (
        F.broadcast(spans)
        if few_groups or not group_cols
        else broadcast_if_small(pin(spans))
    )
    numbered = sliced.join(spans, "_run").withColumn(
        "_row_no", F.expr("_id - _first_id + _span.first")
    )
    return numbered.drop("_run", "_slice", "_id", "_first_id")


def with_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    aggs: Mapping[str, tuple[Callable[[Column | str], Column], str]],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same group. They are null for the group's first row.

    ``aggs`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and an input column.
    """
    sliced = _sort_and_checkpoint(rows, group_cols, order).drop("_run")
    totals = sliced.groupBy("_slice", *group_cols).agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in aggs.items())
    )

    def agg_preceding(df, window):
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg_func(name).over(preceding)
                for name, (agg_func, _) in aggs.items()
            }
        )

    # Seed each slice with the aggregate of the preceding slices, as a leading row with a null ID.
    seeds = agg_preceding(
        totals, Window.partitionBy(*group_cols).orderBy("_slice")
    ).dropna("all", subset=[*aggs])
    values = sliced.withColumns(
        {name: F.col(column) for name, (_, column) in aggs.items()}
    )
    seeded = values.unionByName(seeds, allowMissingColumns=True)
    result = agg_preceding(
        seeded,
        Window.partitionBy("_slice", *group_cols).orderBy(F.asc_nulls_first("_id")),
    )
    return result.filter("_id IS NOT NULL").drop("_slice", "_id")


def limit_rows(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``. Only small counts use Spark's limit, which ends in one task."""
    if count <= SINGLE_TASK_ROWS:
        return rows.orderBy(*order).limit(count)
    return (
        number_rows(rows, [], order)
        .filter(F.col("_row_no") <= count)
        .drop("_row_no", "_span")
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key. Spark applies a group limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
