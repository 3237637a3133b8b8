"""Reconciliation of batch files (``<delivery>_batch-<n>.dat``) against the sender's ``<delivery>.ctl``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.control.files import EXTENSION, with_declared_count
from quayside.sources.records import with_record_count

_DATA_SUFFIX_PATTERN = r"_batch-(\d{1,9})\.dat\z"


def delivery_from_path(path: Column | str) -> Column:
    return F.regexp_replace(path, r"(_batch-\d+\.dat|\.ctl)\z", "").alias("delivery")


def reconcile(files_df: DataFrame) -> DataFrame:
    """Compare each delivery's declared and actual record counts, and count missing batch files."""
    delivery = delivery_from_path("file_path")
    batches_df = with_record_count(
        files_df.filter(F.col("file_path").rlike(_DATA_SUFFIX_PATTERN)), quote='"'
    ).select(
        delivery,
        F.regexp_extract("file_path", _DATA_SUFFIX_PATTERN, 1)
        .cast("bigint")
        .alias("batch_no"),
        "record_count",
    )
    controls_df = with_declared_count(
        files_df.filter(F.col("file_path").endswith(EXTENSION))
    ).select(delivery, "declared_count")
    deliveries_df = (
        batches_df.unionByName(controls_df, allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            F.expr("count(batch_no) AS file_count"),
            F.expr(
                "coalesce(max(batch_no) + 1 - count(DISTINCT batch_no), 0) AS missing_files"
            ),
            F.expr("max(declared_count) AS declared_count"),
            F.expr("coalesce(sum(record_count), 0) AS actual_count"),
            F.expr("bool_or(batch_no IS NULL) AS has_control"),
        )
    )
    verdict = F.expr("""CASE WHEN NOT has_control THEN 'no_control'
                             WHEN declared_count IS NULL THEN 'bad_control'
                             WHEN file_count = 0 THEN 'no_data'
                             WHEN missing_files > 0 THEN 'gap'
                             WHEN declared_count <> actual_count THEN 'mismatch'
                             ELSE 'ok' END""")
    return deliveries_df.withColumn("verdict", verdict).drop("has_control")
