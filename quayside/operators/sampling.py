"""Fixed-size sampling for tables of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the first ``sample_size`` rows ordered by the hash of their unique ``key``. ``df`` is read twice.

    A plain sort and limit would send ``sample_size`` rows from every partition to one task. Pre-filtering
    on a hash threshold means only about twice the sample size reaches the sort.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(F.xxhash64(key))
        .limit(sample_size)
    )
