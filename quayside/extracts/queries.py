"""Extract queries over the purchase references table in a data folder.

Each query runs a job in a new workspace, then reports on the output files as a downstream consumer
would see them.
"""

import contextlib
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.control.files import with_declared_count
from quayside.errors import NoRecordError
from quayside.extracts import catch_up, profile
from quayside.extracts.files import FileSet, read_control_counts, read_delimited
from quayside.extracts.job import ExtractJob, Records
from quayside.extracts.mapping import ColumnMapping
from quayside.extracts.verify import compare_with_source
from quayside.functions.dates import date_range, timestamp_ntz_literal
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect
from quayside.functions.text import decode
from quayside.operators.ordering import limit_rows, number_rows
from quayside.runs.log import JobIdentity
from quayside.schedule.holidays import BusinessCalendar
from quayside.schedule.period import BUSINESS_DATE, CUTOFF, PERIOD
from quayside.schedule.placeholders import DatedQuery
from quayside.schedule.queries import read_calendar_folder
from quayside.sinks.files import with_fingerprint
from quayside.sinks.parts import write_delimited
from quayside.sinks.tables import KeyedTable, Table
from quayside.sources.datasets import create_literal_df, load_table, table_path
from quayside.sources.records import read_records, with_record_count
from quayside.workspace import Workspace

TABLE = "purchase_refs"
ORDER = ["pur_ref_no", "version_no"]
DAILY_QUERY = DatedQuery(
    "SELECT * FROM purchase_refs WHERE trns_date = DATE '{{ pos_dt }}'"
)
DAILY_FILES = FileSet("purchase_refs_YYYYMMDD", batch_size=1000)
LARGE_DAILY_FILES = replace(DAILY_FILES, batch_size=10_000)
# Extends to the Monday after the period, because that run extracts the period's last day.
LAGGING_RUN_DATES = date_range(PERIOD[0], date(2025, 4, 21))
MAPPING_FILE = str(Path(__file__).with_name("maturing_refs_mapping.json"))


def _records_by_date(spark: SparkSession, data_dir: str) -> Records:
    return Records.delimited(load_table(spark, data_dir, TABLE), "trns_date", ORDER)


def _compute_totals(
    files_df: DataFrame, records: Records, keys: list[str]
) -> DataFrame:
    """Aggregate file count, record count, reference range and total fees from the delivered data files."""

    def parse_field(name: str) -> Column:
        text = QUOTED_PIPE_DIALECT.field_at(
            F.col("record"), records.rows.columns.index(name)
        )
        return text.try_cast(records.rows.schema[name].dataType)

    parsed_df = read_delimited(files_df, keys, with_header=True).withColumns(
        {"reference": parse_field("pur_ref_no"), "fee": parse_field("fac_fee_amt")}
    )
    return parsed_df.groupBy(*keys).agg(
        F.count_if(F.col("record_no") == 0).alias("file_count"),
        F.count_if(F.col("record_no") > 0).alias("record_count"),
        F.min("reference").alias("first_ref"),
        F.max("reference").alias("last_ref"),
        F.sum("fee").alias("fee_total"),
    )


def _with_control_count(rows: DataFrame, files_df: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one control file per date.
    return rows.join(F.broadcast(read_control_counts(files_df)), "pos_dt", "left")


def table_extract_snapshot(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Extract the full table into files of 10,000 records, and return each file's key range, size and checksum."""
    records = Records.delimited(load_table(spark, data_dir, TABLE), pos_dt, ORDER)
    job = ExtractJob.within(
        Workspace(spark),
        "purchase_all",
        FileSet("purchase_all_YYYYMMDD", batch_size=10_000),
    )
    job.run(records, [pos_dt])
    files_df = job.delivered()
    stats_df = with_fingerprint(files_df.filter("NOT is_control")).join(
        _compute_totals(files_df, records, ["part_number"]), "part_number"
    )
    return stats_df.select(
        "part_number",
        "file_name",
        "record_count",
        "first_ref",
        "last_ref",
        "size_bytes",
        "sha256",
    )


def table_extract_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the audit columns, extract them into one unnumbered file per date, and return all published records."""
    audit_df = load_table(spark, data_dir, TABLE).selectExpr(
        *ORDER,
        "CAST(class_level AS string) AS class_level",
        "CAST(trns_date AS timestamp_ntz) AS pos_ts",
        "substring_index(CAST(updated_at AS string), '.', 1) AS updated_dt",
        "update_by",
    )
    records = replace(
        Records.delimited(audit_df, "pos_ts", ORDER),
        pos_dt=F.col("pos_ts").cast("date"),
    )
    job = ExtractJob.within(
        Workspace(spark),
        "purchase_audit",
        FileSet("purchase_audit_YYYYMMDD", part_suffix=None),
    )
    job.run(records, records.dates())
    return read_delimited(job.delivered(), ["file_name"])


def table_extract_previous_business_day(
    spark: SparkSession, data_dir: str, run_dates: list[date] = LAGGING_RUN_DATES
) -> DataFrame:
    """Extract the previous business day for each run date, and return the published totals per run."""
    workspace = Workspace(spark)
    records = _records_by_date(spark, data_dir)
    calendar = BusinessCalendar.from_lines(read_calendar_folder(workspace, data_dir))
    pos_dt_by_run_date = {
        run_date: calendar.day_before(run_date) for run_date in run_dates
    }
    job = ExtractJob.within(workspace, "purchase_refs_lagging", DAILY_FILES)
    job.run(
        records,
        {
            f"schedule-{run_date}": pos_dt
            for run_date, pos_dt in pos_dt_by_run_date.items()
        },
    )
    runs_df = create_literal_df(
        spark, pos_dt_by_run_date.items(), "run_date date, pos_dt date"
    )
    control_file = DAILY_FILES.control_file(F.col("pos_dt")).alias("control_file")
    return runs_df.join(
        _compute_totals(job.delivered(), records, ["pos_dt"]), "pos_dt"
    ).select(
        "run_date", "pos_dt", control_file, "file_count", "record_count", "fee_total"
    )


def table_extract_zero_records(
    spark: SparkSession, data_dir: str, dates: list[date] = PERIOD
) -> DataFrame:
    """Extract every calendar date with ``allow_zero_record`` enabled and disabled, and return both outcomes."""
    workspace = Workspace(spark)
    records = _records_by_date(spark, data_dir)

    def run_extract(allow_zero_record: bool) -> DataFrame:
        job_nm = (
            "purchase_refs_lenient" if allow_zero_record else "purchase_refs_strict"
        )
        job = ExtractJob.within(
            workspace, job_nm, LARGE_DAILY_FILES, allow_zero_record=allow_zero_record
        )
        with contextlib.suppress(NoRecordError):
            job.run(records, dates)
        files_df = job.delivered()
        files_by_date = with_record_count(
            files_df.filter("NOT is_control"), quote='"'
        ).groupBy("pos_dt")
        totals_df = files_by_date.agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
        )
        runs_df = job.run_log.load().select(
            F.col("pos_dt").cast("date"),
            F.lit(allow_zero_record).alias("allow_zero_record"),
            "job_status",
        )
        return _with_control_count(
            runs_df.join(totals_df, "pos_dt", "left").fillna(0), files_df
        )

    return run_extract(True).union(run_extract(False))


def table_extract_rerun(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Extract all dates, rerun one with a larger batch size, and list the resulting target files."""
    records = _records_by_date(spark, data_dir)
    job = ExtractJob.within(Workspace(spark), "purchase_refs_daily", DAILY_FILES)
    job.run(records, records.dates())
    replace(job, files=LARGE_DAILY_FILES).run(records, [pos_dt])
    files_df = job.delivered()
    declared_counts_df = with_declared_count(files_df.filter("is_control")).select(
        "file_name", "declared_count"
    )
    df = with_record_count(files_df, quote='"').join(
        declared_counts_df, "file_name", "left"
    )
    return df.select(
        "file_name",
        "record_count",
        "declared_count",
        (F.col("pos_dt") == pos_dt).alias("rewritten"),
    )


def table_extract_backfill(
    spark: SparkSession, data_dir: str, stop_at: date = BUSINESS_DATE
) -> DataFrame:
    """Resume a backfill interrupted between publishing a date's data and control files, and list the data files."""
    records = _records_by_date(spark, data_dir)
    job = ExtractJob.within(Workspace(spark), "purchase_refs_backfill", DAILY_FILES)
    dates = records.dates()
    job.run(records, [day for day in dates if day < stop_at])
    if stop_at in dates:
        job.copier.copy_all(job.stage_data(records, [stop_at]), job.published_path())

    catch_up.backfill(job, records)
    files_df = job.delivered()
    totals_df = _compute_totals(
        files_df, records, ["pos_dt", "part_number", "file_name"]
    )
    return _with_control_count(totals_df.drop("file_count"), files_df)


def late_rows_reextract(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Extract the rows as of ``cutoff``, re-extract the dates with late-arriving rows, and compare the counts."""
    workspace = Workspace(spark)
    records = _records_by_date(spark, data_dir)
    files = FileSet("YYYYMMDD/purchase_refs_YYYYMMDD")
    job = ExtractJob(
        workspace, JobIdentity("purchase_refs_landing"), files, workspace.path("landed")
    )
    is_late = F.coalesce(
        F.col("updated_at") >= timestamp_ntz_literal(cutoff), F.lit(False)
    )
    initial_records = replace(records, rows=records.rows.filter(~is_late))
    job.run(initial_records, initial_records.dates())
    initial_counts_df = pin(
        read_control_counts(job.delivered()).withColumnRenamed(
            "control_count", "first_count"
        )
    )

    catch_up.reextract_late_dates(job, records, "updated_at", cutoff)
    totals_df = _compute_totals(job.delivered(), records, ["pos_dt"]).join(
        initial_counts_df, "pos_dt", "left"
    )
    return totals_df.fillna({"first_count": 0}).selectExpr(
        "pos_dt",
        "first_count",
        "record_count - first_count AS late_count",
        "record_count AS final_count",
        "fee_total",
        "CASE first_count WHEN record_count THEN 'kept' WHEN 0 THEN 'new' ELSE 'replaced' END AS action",
    )


def extract_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all dates, and reconcile each date's published records with the source using checksums."""
    records = _records_by_date(spark, data_dir)
    job = ExtractJob.within(Workspace(spark), "purchase_refs_daily", LARGE_DAILY_FILES)
    job.run(records, records.dates())
    return compare_with_source(job.delivered(), records)


def change_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three successive change extracts, replay one, and return the latest version of each reference."""
    workspace = Workspace(spark)
    source_df = load_table(spark, data_dir, TABLE)
    updated_at = F.col("updated_at")
    first_cutoff = timestamp_ntz_literal(datetime(2025, 3, 27))
    second_cutoff = timestamp_ntz_literal(CUTOFF)
    first_batch_df = source_df.filter(updated_at < first_cutoff)
    second_batch_df = source_df.filter(
        (updated_at >= first_cutoff) & (updated_at < second_cutoff)
    )
    third_batch_df = source_df.filter(
        (updated_at >= second_cutoff) | updated_at.isNull()
    )

    target = KeyedTable(
        workspace,
        workspace.path("current"),
        source_df.schema,
        ["pur_ref_no"],
        "version_no",
    )
    for changes_df in (
        first_batch_df,
        second_batch_df,
        third_batch_df,
        second_batch_df,
    ):
        catch_up.merge_changes(target, changes_df)
    return target.read().select(
        *ORDER, "client_code", "trns_date", "fac_fee_amt", "close_date", "updated_at"
    )


def row_limit_extract(
    spark: SparkSession, data_dir: str, limit: int = 300, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Extract the ``limit`` most recently updated rows, with a control total that counts only those rows."""
    columns = [*ORDER, "client_code", "fac_fee_amt", "updated_at"]
    order = [F.desc_nulls_last("updated_at"), *ORDER]
    latest_df = pin(
        limit_rows(load_table(spark, data_dir, TABLE).select(*columns), order, limit)
    )
    job = ExtractJob.within(
        Workspace(spark),
        "purchase_recent",
        FileSet("purchase_recent_YYYYMMDD", part_suffix=None),
    )
    job.run(Records.delimited(latest_df, pos_dt, order), [pos_dt])
    control_count = F.lit(
        read_control_counts(job.delivered()).first().control_count
    ).cast("bigint")
    row_no = F.col("_row_no").cast("int").alias("row_no")
    return number_rows(latest_df, [], order).select(
        row_no, *columns, control_count.alias("control_count")
    )


def delimited_minimal_quoting(
    spark: SparkSession, data_dir: str, dialect: Dialect = Dialect(header=False)
) -> DataFrame:
    """Write the table as CSV with minimal quoting, and return all written records."""
    source_df = load_table(spark, data_dir, TABLE).select(
        *ORDER,
        "debtor_code",
        "trns_date",
        "fac_fee_amt",
        "updated_at",
        "reverse_ar",
        "remark",
    )
    files_df = write_delimited(
        source_df, Workspace(spark).path("purchase_refs"), dialect
    )
    raw_df = read_records(files_df, [], dialect.quote).filter(
        F.col("record_no") > int(dialect.header)
    )
    return raw_df.select(decode(F.col("raw"), dialect.encoding).alias("record")).select(
        dialect.field_at(F.col("record"), 0).cast("bigint").alias("pur_ref_no"),
        dialect.field_at(F.col("record"), 1).cast("int").alias("version_no"),
        "record",
    )


def column_mapping_load(
    spark: SparkSession,
    data_dir: str,
    mapping_file: str = MAPPING_FILE,
    pos_dt: date = BUSINESS_DATE,
) -> DataFrame:
    """Load the references that mature in the business date's year using a declarative column mapping."""
    workspace = Workspace(spark)
    mapped_df = ColumnMapping.read(mapping_file).apply(
        load_table(spark, data_dir, TABLE), pos_dt
    )
    return Table.save(workspace, workspace.path("maturing_refs"), mapped_df).read()


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reference, client and debtor counts per business date and overall."""
    column_map = {
        "approx_refs": "pur_ref_no",
        "approx_clients": "client_code",
        "approx_debtors": "debtor_code",
    }
    return profile.profile_distinct_counts(
        load_table(spark, data_dir, TABLE), "trns_date", column_map
    )


def approx_split_bounds(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Estimate the reference numbers that partition the table into equal-sized ranges for parallel extraction."""
    return profile.estimate_split_bounds(
        load_table(spark, data_dir, TABLE), "pur_ref_no", ranges
    )
