"""Reconcile a delivered extract with its source, beyond the record count in its control file."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin, store
from quayside.errors import CountMismatchError
from quayside.extracts.files import read_control_counts, read_delimited
from quayside.extracts.job import ExtractJob, Records


def _source_records(records: Records) -> DataFrame:
    dated_df = records.rows.filter(records.pos_dt.isNotNull())
    return dated_df.select(records.pos_dt.alias("pos_dt"), records.text.alias("record"))


def compare_with_source(files_df: DataFrame, records: Records) -> DataFrame:
    """Return counts and a ``verdict`` per business date: ``no_control``, ``miscounted``, ``altered`` or ``ok``.

    Each side is aggregated to a count and a sum of record hashes per date, so no records are shuffled.
    """

    def aggregate_by_date(df: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(F.xxhash64("record").cast("decimal(20)"))
        return df.groupBy("pos_dt").agg(
            F.count("*").alias(f"{side}_count"), checksum.alias(f"{side}_checksum")
        )

    totals_df = (
        aggregate_by_date(_source_records(records), "source")
        .join(
            aggregate_by_date(read_delimited(files_df, ["pos_dt"]), "delivered"),
            "pos_dt",
            "full",
        )
        .join(read_control_counts(files_df), "pos_dt", "full")
        .fillna(0, ["source_count", "delivered_count"])
    )
    return totals_df.selectExpr(
        "pos_dt",
        "source_count",
        "delivered_count",
        "control_count",
        """CASE WHEN control_count IS NULL THEN 'no_control'
                WHEN source_count <> control_count OR delivered_count <> control_count THEN 'miscounted'
                WHEN source_checksum <> delivered_checksum THEN 'altered'
                ELSE 'ok' END AS verdict""",
    )


def unmatched_records(files_df: DataFrame, records: Records) -> DataFrame:
    """Diff delivered and source records as multisets, returning each record's surplus ``copies`` and their ``side``."""
    delivered_df = read_delimited(files_df, ["pos_dt"]).selectExpr(
        "pos_dt", "record", "-1 AS weight"
    )
    combined_df = (
        _source_records(records).withColumn("weight", F.lit(1)).union(delivered_df)
    )
    diff_df = (
        combined_df.groupBy("pos_dt", "record")
        .agg(F.sum("weight").alias("balance"))
        .filter("balance <> 0")
    )
    return diff_df.selectExpr(
        "pos_dt",
        "if(balance > 0, 'source', 'published') AS side",
        "abs(balance) AS copies",
        "record",
    )


def _filter_by_dates(
    job: ExtractJob, records: Records, dates: list[date]
) -> tuple[DataFrame, Records]:
    source_df = records.rows.filter(records.pos_dt.isin(dates))
    return job.delivered().filter(F.col("pos_dt").isin(dates)), replace(
        records, rows=source_df
    )


def _get_failed_dates(comparison_df: DataFrame) -> list[date]:
    return [
        row.pos_dt
        for row in comparison_df.filter("verdict <> 'ok'").select("pos_dt").collect()
    ]


def repair(job: ExtractJob, records: Records) -> DataFrame:
    """Detect missing, extra or altered records in the delivered files and redeliver only the affected dates.

    Checksums rule out the matching dates, so only records of failed dates are shuffled. Returns each date's counts
    before the repair, its ``verdict`` (``ok``, ``missing``, ``extra`` or ``altered``) and its ``final_count``.
    """
    before_df = pin(compare_with_source(job.delivered(), records))
    failed_dates = _get_failed_dates(before_df)
    unmatched_df = store(
        unmatched_records(*_filter_by_dates(job, records, failed_dates))
    )
    job.workspace.report("unmatched_records", unmatched_df)

    job.run(records, failed_dates)
    after_df = pin(compare_with_source(*_filter_by_dates(job, records, failed_dates)))
    if unrepaired := _get_failed_dates(after_df):
        raise CountMismatchError(
            f"the files of {', '.join(map(str, sorted(unrepaired)))} still differ from the source"
        )

    diff_df = (
        unmatched_df.groupBy("pos_dt")
        .pivot("side", ["source", "published"])
        .sum("copies")
    )
    counts_df = before_df.join(
        diff_df.toDF("pos_dt", "missing_count", "extra_count"), "pos_dt", "left"
    ).fillna(0)
    return counts_df.join(
        after_df.selectExpr("pos_dt", "delivered_count AS repaired_count"),
        "pos_dt",
        "left",
    ).selectExpr(
        "pos_dt",
        "source_count",
        "delivered_count AS found_count",
        "missing_count",
        "extra_count",
        """CASE WHEN missing_count > 0 AND extra_count > 0 THEN 'altered'
                WHEN missing_count > 0 THEN 'missing'
                WHEN extra_count > 0 THEN 'extra'
                ELSE 'ok' END AS verdict""",
        "coalesce(repaired_count, delivered_count) AS final_count",
    )
