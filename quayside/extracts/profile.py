"""Approximate source table profiling. Each estimate takes a single scan and shuffles only sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.datasets import create_literal_df

WHOLE_TABLE = "ALL"

# 2**15 buckets give a standard error of 0.6 percent, and exact counts at low cardinality.
_DISTINCT_SKETCH_BITS = 15
# Gives a rank error below 0.1 percent.
_QUANTILE_SKETCH_SIZE = 4096


def profile_distinct_counts(
    df: DataFrame, date_column: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Compute row counts and approximate distinct counts per date and for the whole table (``scope`` ALL).

    ``column_map`` maps output columns to source columns. Table-level estimates are computed by merging
    the daily HyperLogLog sketches.
    """
    # HLL sketches ignore empty strings, so hash the values first.
    hashes = {
        name: F.when(F.col(source).isNotNull(), F.xxhash64(source))
        for name, source in column_map.items()
    }
    daily_df = df.groupBy(date_column).agg(
        F.count("*").alias("record_count"),
        *(
            F.hll_sketch_agg(value, _DISTINCT_SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    scopes = F.array_compact(
        F.array(F.col(date_column).cast("string"), F.lit(WHOLE_TABLE))
    )
    default_total_df = create_literal_df(
        df.sparkSession, [(WHOLE_TABLE, 0)], "scope string, record_count bigint"
    )
    return (
        daily_df.withColumn("scope", F.explode(scopes))
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("record_count").alias("record_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in column_map
            ),
        )
    )


def estimate_split_bounds(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Estimate the integer key boundaries that partition a table into ranges with equal row counts.

    The KLL sketch stores keys as 64-bit integers, so every ``upper_bound`` is an actual key in the table.
    """
    sketch_df = df.agg(
        F.kll_sketch_agg_bigint(key, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count(key).alias("total_rows"),
    )
    probabilities = F.lit([k / num_ranges for k in range(1, num_ranges)])
    bounds = F.when(
        F.col("total_rows") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", probabilities),
    )
    return sketch_df.select("total_rows", F.posexplode(bounds)).selectExpr(
        "pos + 1 AS bound_no", "col AS upper_bound", "total_rows"
    )
