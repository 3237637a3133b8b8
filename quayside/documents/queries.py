"""Extract and profiling queries for the campaign documents in a data directory."""

import functools
import json
from collections.abc import Callable, Collection
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import repartition_scan_if_needed
from quayside.documents import profile, tiers
from quayside.documents.collection import (
    extract_timestamp,
    get_latest_documents,
    filter_non_documents,
    extract_object_id,
)
from quayside.documents.extract import build_document_records, write_daily_controls
from quayside.documents.incremental import IncrementalExtract, compute_backlog
from quayside.documents.selection import Selection
from quayside.extracts.files import FileSet, read_delimited
from quayside.extracts.job import ExtractJob
from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.delimited import QUOTED_PIPE_DIALECT
from quayside.functions.json_values import as_string, get_nested_field
from quayside.functions.text import decode
from quayside.operators.chains import find_chain_roots
from quayside.schedule.period import BUSINESS_DATE, CUTOFF, PERIOD
from quayside.schedule.placeholders import DatedQuery
from quayside.settings import from_settings
from quayside.sinks.tables import Table
from quayside.sources.datasets import load_table
from quayside.sources.records import read_records
from quayside.workspace import Workspace

BATCH_SIZE = 10_000
ALL_DOCUMENTS = DatedQuery("[]")
INCREMENTAL_CONFIG = Path(__file__).with_name("incremental_extract.json")
CHANGED_ON_DATE = DatedQuery(file=str(Path(__file__).with_name("changed_on_date.json")))


def _load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan_if_needed(
        load_table(spark, data_dir, "campaign_docs"), "doc_seq"
    )


def _prepare_extract(
    spark: SparkSession,
    data_dir: str,
    files: FileSet,
    pos_dt: date,
    query: DatedQuery = ALL_DOCUMENTS,
    then: Callable[[Selection], Selection] = lambda selection: selection,
    allow_zero_record: bool = True,
) -> tuple[ExtractJob, Selection]:
    workspace = Workspace(spark)

    @functools.cache
    def load_selection() -> Selection:
        selection, rejected_df = Selection.snapshot(
            _load_collection(spark, data_dir), query.bind(pos_dt)
        )
        Table.save(workspace, workspace.path("quarantine"), rejected_df)
        return then(selection)

    job = ExtractJob.within(workspace, "campaigns", files, allow_zero_record)
    job.run(
        lambda: build_document_records(load_selection(), pos_dt, files.extension),
        [pos_dt],
    )
    return job, load_selection()


def document_extract_tiers_csv(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Flatten each campaign's leading tier into delimited files, and return the published field values."""
    files = FileSet("campaign_tiers_YYYYMMDD", "csv", BATCH_SIZE)
    job, selection = _prepare_extract(
        spark, data_dir, files, pos_dt, then=tiers.leading_tiers
    )
    fields = F.transform(
        QUOTED_PIPE_DIALECT.split(F.col("record")), QUOTED_PIPE_DIALECT.unquote
    )
    records_df = read_delimited(job.delivered(), ["part_number"]).withColumn(
        "cells", fields
    )
    return records_df.selectExpr(
        "part_number",
        "record_no",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(selection.fields)),
    )


def document_extract_json(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Export the collection as JSON array files with plain values, and return the published documents."""
    job, _ = _prepare_extract(
        spark, data_dir, FileSet("campaigns_YYYYMMDD", "json", BATCH_SIZE), pos_dt
    )
    # Each document is on its own line; the first and last lines are the array brackets.
    lines_df = read_records(job.delivered().filter("NOT is_control"), ["part_number"])
    return lines_df.filter("record_no > 1 AND records_after > 0").select(
        "part_number",
        (F.col("record_no") - 1).alias("record_no"),
        F.rtrim(decode(F.col("raw")), F.lit(",")).alias("document"),
    )


def document_extract_sparse_csv(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Export documents with varying schemas using the union of their fields; return headers and records."""
    job, _ = _prepare_extract(
        spark, data_dir, FileSet("campaigns_YYYYMMDD", "csv", BATCH_SIZE), pos_dt
    )
    return read_delimited(job.delivered(), ["part_number"], with_header=True)


def document_extract_time_window(
    spark: SparkSession,
    data_dir: str,
    pos_dt: date = BUSINESS_DATE,
    query: DatedQuery = CHANGED_ON_DATE,
    extension: str = "csv",
    allow_zero_record: bool = True,
) -> DataFrame:
    """Extract the documents matching a stored query for one business date, and return them as typed rows."""
    files = FileSet("campaign_changes_YYYYMMDD", extension, BATCH_SIZE)
    _, selection = _prepare_extract(
        spark, data_dir, files, pos_dt, query, allow_zero_record=allow_zero_record
    )
    return selection.parsed().select(
        "doc_seq",
        extract_object_id("_id").alias("doc_id"),
        as_string(get_nested_field(F.col("doc"), "campaign_id")).alias("campaign_id"),
        extract_timestamp("updated_at").alias("updated_at"),
        as_string(get_nested_field(F.col("doc"), "pos_date")).alias("pos_date"),
    )


def document_incremental_extract(
    spark: SparkSession,
    data_dir: str,
    dates: Collection[date] = PERIOD,
    bypassed: Collection[date] = (CUTOFF.date(),),
) -> DataFrame:
    """Run daily incremental extracts and return the backlog, where cumulative control counts reveal skipped days."""
    settings = from_settings(
        IncrementalExtract,
        json.loads(INCREMENTAL_CONFIG.read_bytes()),
        INCREMENTAL_CONFIG.name,
    )
    job = ExtractJob.within(
        Workspace(spark),
        "campaigns",
        FileSet("campaigns_YYYYMMDD", "json", batch_size=100),
    )
    settings.run(job, _load_collection(spark, data_dir), dates, bypassed)
    return compute_backlog(job.delivered())


def document_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection's control file for every business date, and return the control totals."""
    workspace = Workspace(spark)
    files = FileSet("campaigns_YYYYMMDD")
    counts_df = write_daily_controls(
        workspace,
        _load_collection(spark, data_dir),
        "updated_at",
        files,
        workspace.path("control"),
    )
    return counts_df.select(
        F.col("pos_dt").cast("string").alias("pos_date"),
        "record_count",
        timestamp_ntz_literal(workspace.started_at).alias("control_time"),
        files.control_file(F.col("pos_dt")).alias("control_file"),
    )


def document_field_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collection's top-level fields in first-seen order, with document and null counts."""
    return profile.field_order(_load_collection(spark, data_dir))


def document_iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ISO-8601 UTC strings at any depth in each document as timestamps."""
    return profile.extract_iso_timestamps(_load_collection(spark, data_dir))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the types observed at each field path, with the first and last occurrence of each type."""
    return profile.detect_schema_drift(_load_collection(spark, data_dir))


def document_tier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tiers from the latest version of each campaign to a typed child table."""
    workspace = Workspace(spark)
    Table.save(
        workspace,
        workspace.path("quarantine"),
        filter_non_documents(_load_collection(spark, data_dir)),
    )
    return Table.save(
        workspace,
        workspace.path("campaign_tiers"),
        tiers.explode_tiers(_load_collection(spark, data_dir)),
    ).read()


def document_reference_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each campaign's renewal chain to its root, flagging dangling references and cycles."""
    edges_df = get_latest_documents(
        _load_collection(spark, data_dir),
        extract_object_id("renews", "$id").alias("parent"),
    )
    return find_chain_roots(edges_df.withColumnRenamed("doc_id", "node")).toDF(
        "doc_id", "status", "root_id", "depth"
    )
