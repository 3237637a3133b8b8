"""Skew detection: separates groups that fit in a single task from the few that are too large."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 8
# A bucket with at most this many rows is never considered skewed, however small the others are.
UNCROWDED_ROWS = 5_000


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-skewed groups, repartitioned by ``keys``, and those of skewed groups, unshuffled.

    One pass over the keys counts the rows per hash bucket, so only a few counts per shuffle partition are
    collected. All groups in a bucket over twice the average size are treated as skewed. Buckets subdivide
    the partitions, so no large partition of non-skewed groups exceeds twice the average size either.
    """
    n_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.hash(*keys), n_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(UNCROWDED_ROWS, 2 * sum(bucket_sizes.values()) / n_buckets)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return df.filter(~is_skewed).repartition(*keys), df.filter(is_skewed)
