"""Load tables from a data folder and build DataFrames from job parameters."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Explicit schemas avoid a schema inference pass, and streaming reads require them anyway.
SCHEMAS = {
    "purchase_refs": """
        pur_ref_no bigint, version_no int, org_code string, pur_no bigint, client_code string, debtor_code string,
        trns_date date, doc_date date, currency string, fac_fee_amt decimal(18,2), fac_fee_wht decimal(18,2),
        update_by string, updated_at timestamp_ntz, class_level int, maturity_date date, close_date date,
        reverse_ar boolean, reverse_ap boolean, prev_reverse_ar boolean, prev_reverse_ap boolean, remark string
    """,
    "campaign_docs": "doc_seq bigint, doc_json string",
    "card_lines": "feed string, pos_dt date, file_no int, line_no bigint, raw_bytes binary",
    "hsm_keys": "wrapped_key string, clear_key string",
    "inbound_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "sender_keys": "area_nm string, pass_enc string, secret_key binary",
    "job_configs": """
        job_nm string, area_nm string, job_seq int, source_dir string, file_pattern string, date_format string,
        load_mode string, source_type string
    """,
    "job_runs": """
        job_nm string, pos_dt string, scheduler_id string,
        job_start_datetime timestamp_ntz, job_end_datetime timestamp_ntz,
        job_status string, job_message string, area_nm string, job_seq int,
        extract_file_path array<string>, target_file_path string, files_size array<bigint>
    """,
    "cloud_listing": "area_nm string, entry_text string",
    "transfer_calls": """
        call_id bigint, transfer_id bigint, attempt_no int, job_nm string, started_at timestamp_ntz,
        planned_bytes bigint, exit_code int, allow_empty_file string, allow_zero_file string, file_exists boolean
    """,
    "transfer_lines": "call_id bigint, line_no int, line_text string",
    "holiday_lines": "file_name string, line_text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
