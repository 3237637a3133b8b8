"""Daily incremental extracts of a collection, with control counts from a separate query.

A cumulative control query lets the receiver detect a skipped day.
All dates run as one job, which scans the collection once for each of the two queries.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.control.files import COUNT_FIELDS
from quayside.documents.extract import build_document_records
from quayside.documents.selection import Selection, select_by_date
from quayside.extracts.files import read_control_counts, with_data_count
from quayside.extracts.job import ExtractJob, Records
from quayside.schedule.placeholders import DatedQuery
from quayside.sources.datasets import create_literal_df


@dataclass(frozen=True)
class IncrementalExtract:
    """Configuration for an incremental extract: the extract query, control query and control file header."""

    extract: DatedQuery
    control: DatedQuery
    control_header: tuple[str, ...] = COUNT_FIELDS

    def run(
        self,
        job: ExtractJob,
        collection_df: DataFrame,
        dates: Collection[date],
        bypassed: Collection[date] = (),
    ) -> None:
        """Extract, count, publish and log each date. For ``bypassed`` dates, write only the control file."""

        def build_records() -> Records:
            selected_df = select_by_date(
                collection_df,
                {day: self.extract.bind(day) for day in dates if day not in bypassed},
            )
            records = build_document_records(
                Selection(selected_df), F.col("pos_dt"), job.files.extension
            )
            return replace(records, declared=self._counts(collection_df, dates))

        replace(job, control_header=self.control_header).run(
            build_records, dates, bypassed
        )

    def _counts(self, collection_df: DataFrame, dates: Collection[date]) -> DataFrame:
        matched_df = select_by_date(
            collection_df, {day: self.control.bind(day) for day in dates}
        ).select("pos_dt")
        date_spine_df = create_literal_df(
            collection_df.sparkSession, zip(set(dates)), "pos_dt date"
        )
        return (
            matched_df.union(date_spine_df)
            .groupBy("pos_dt")
            .agg((F.count("*") - 1).alias("declared_count"))
        )


def compute_backlog(files_df: DataFrame) -> DataFrame:
    """Compare each date's control count with the running total of delivered documents."""
    data_counts_df = with_data_count(files_df.filter("NOT is_control")).select(
        "pos_dt", "record_count"
    )
    daily_df = (
        data_counts_df.unionByName(
            read_control_counts(files_df), allowMissingColumns=True
        )
        .groupBy("pos_dt")
        .agg(
            F.expr("count(record_count) AS file_count"),
            F.expr("coalesce(sum(record_count), 0) AS record_count"),
            F.expr("max(control_count) AS control_count"),
        )
    )
    # The unpartitioned window is safe because there is only one row per date.
    cumulative_df = daily_df.withColumn(
        "received_count", F.sum("record_count").over(Window.orderBy("pos_dt"))
    )
    return cumulative_df.withColumn(
        "missing_count", F.expr("control_count - received_count")
    )
