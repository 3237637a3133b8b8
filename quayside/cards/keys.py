"""Generate key files, which give the receiver a delivery's keys encrypted with the business date key.

``device`` is the HSM lookup table of ``wrapped_key`` and ``clear_key``. Plaintext keys exist only between
that join and the encryption immediately after it; they are never persisted or reported.

Card file listings are grouped into deliveries by ``key_path`` (the key file's output path),
``data_file_name`` and ``pos_dt``. ``file_order`` is the sort key for files within a delivery.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cards import layout
from quayside.cluster import pin, repartition_across_cores
from quayside.control.files import control_text
from quayside.errors import ConfigError
from quayside.functions.ciphers import encrypt_to_hex, is_block_aligned, derive_date_key
from quayside.functions.delimited import PLAIN_PIPE_DIALECT, Dialect
from quayside.functions.text import empty_to_null, trim
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import number_rows
from quayside.sinks.files import write_files
from quayside.sinks.parts import Framing, write_parts
from quayside.sources.fixed_width import Field, Layout
from quayside.sources.records import with_record_at
from quayside.workspace import Workspace

EXTENSION = ".key"
HEADER_KEY_FIELDS = [
    "date_of_key",
    "date_of_generated_key",
    "encrypted_key",
    "data_file_name",
]
BODY_KEY_FIELDS = [
    "date_of_key",
    "date_of_generated_key",
    "encrypted_key",
    "hsm_key",
    "data_file_name",
]

_DELIVERY_COLUMNS = ["key_path", "data_file_name", "pos_dt"]


@dataclass(frozen=True)
class KeyPosition:
    """Position of the wrapped key within a line, and the number of header and footer lines to skip."""

    offset: int
    size: int = 32
    header_lines: int = 0
    footer_lines: int = 0
    charset: str = layout.CHARSET

    @property
    def _field(self) -> Field:
        return Field("hsm_key", self.offset, self.size)

    def read_first(self, files: DataFrame) -> DataFrame:
        """Read ``hsm_key`` from the first line that is not skipped. Only the start of each file is read."""
        line_no = self.header_lines + 1
        prefix_bytes = self.offset + self.size
        first_lines_df = with_record_at(
            files,
            line_no,
            strip_cr=False,
            followed_by=self.footer_lines,
            first_bytes=prefix_bytes,
        )
        wrapped_key = empty_to_null(trim(self._field.text(F.col("raw"), self.charset)))
        return first_lines_df.filter("raw IS NOT NULL").withColumn(
            "hsm_key", wrapped_key
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Read ``hsm_key`` from every line; blank keys become null."""
        key_layout = Layout(
            (self._field,),
            self.charset,
            self.header_lines,
            self.footer_lines,
            missing_words=(),
        )
        return key_layout.read(files, [*_DELIVERY_COLUMNS, "file_order"])


@dataclass(frozen=True)
class KeyFormat:
    """Receiver-specific key file format: header names, dialect and file extension."""

    header: tuple[str, ...] = ()
    dialect: Dialect = PLAIN_PIPE_DIALECT
    extension: str = EXTENSION

    def names(self, fields: list[str]) -> list[str]:
        if self.header and len(set(self.header)) != len(fields):
            raise ConfigError(
                f"the header needs a different name for each of {', '.join(fields)}"
            )
        return list(self.header or fields)


@dataclass(frozen=True)
class KeyFiles:
    """Result of key file generation: the extracted keys and the written files."""

    keys: DataFrame
    files: DataFrame


def with_encrypted_key(keys_df: DataFrame, device: DataFrame) -> DataFrame:
    """Add ``date_of_key`` and ``encrypted_key`` (null if the key is unusable) from ``hsm_key`` and ``pos_dt``."""
    resolved_df = lookup_join(
        keys_df, device.selectExpr("wrapped_key AS hsm_key", "clear_key"), ["hsm_key"]
    )
    encrypted_key = encrypt_to_hex(F.col("clear_key"), derive_date_key(F.col("pos_dt")))
    return resolved_df.select(
        *keys_df.columns,
        F.col("pos_dt").cast("string").alias("date_of_key"),
        encrypted_key.alias("encrypted_key"),
    )


def filter_data_files(files: DataFrame, form: KeyFormat) -> DataFrame:
    return files.filter(~F.col("path").endswith(form.extension))


def _run_date(workspace: Workspace) -> Column:
    return F.lit(workspace.started_at.date().isoformat())


def write_header_keys(
    workspace: Workspace,
    files: DataFrame,
    position: KeyPosition,
    device: DataFrame,
    form: KeyFormat = KeyFormat(),
) -> KeyFiles:
    """Write each delivery's key file from the key in its first line.

    A delivery's ``status`` is ``ok``, ``no_key`` or ``unusable``; a file is written only for ``ok``.
    """
    files = filter_data_files(files, form)
    header_keys_df = (
        position.read_first(files)
        .groupBy("key_path")
        .agg(F.min_by("hsm_key", "file_order").alias("hsm_key"))
    )
    deliveries_df = (
        files.select(*_DELIVERY_COLUMNS)
        .distinct()
        .join(header_keys_df, "key_path", "left")
    )
    status = F.expr(
        "CASE WHEN hsm_key IS NULL THEN 'no_key' WHEN encrypted_key IS NULL THEN 'unusable' ELSE 'ok' END"
    )
    keys_df = pin(
        with_encrypted_key(deliveries_df, device).withColumns(
            {"date_of_generated_key": _run_date(workspace), "status": status}
        )
    )

    content = control_text(
        dict(zip(form.names(HEADER_KEY_FIELDS), map(F.col, HEADER_KEY_FIELDS))),
        form.dialect,
    )
    valid_df = repartition_across_cores(keys_df.filter("status = 'ok'"), "key_path")
    key_files_df = write_files(
        valid_df, F.col("key_path"), content, encoding=form.dialect.encoding
    )
    workspace.report(
        "failed_deliveries",
        keys_df.filter("status <> 'ok'").select("data_file_name", "hsm_key", "status"),
    )
    return KeyFiles(keys_df, key_files_df)


def encrypt_distinct_keys(
    workspace: Workspace, lines_df: DataFrame, device: DataFrame
) -> DataFrame:
    """Deduplicate ``hsm_key`` per delivery, record ``first_seen``, encrypt the keys and report unusable ones."""
    distinct_keys_df = lines_df.groupBy(*_DELIVERY_COLUMNS, "hsm_key").agg(
        F.min(F.struct("file_order", "line_no")).alias("first_seen"),
        F.count("*").alias("line_count"),
    )
    encrypted_keys_df = pin(
        with_encrypted_key(distinct_keys_df, device).withColumn(
            "date_of_generated_key", _run_date(workspace)
        )
    )
    invalid_keys_df = encrypted_keys_df.filter("encrypted_key IS NULL").selectExpr(
        "data_file_name",
        "hsm_key",
        "line_count",
        "if(hsm_key IS NULL, 'blank', 'unusable') AS problem",
    )
    workspace.report("key_problems", invalid_keys_df)
    return encrypted_keys_df


def write_key_records(
    encrypted_keys_df: DataFrame, deliveries_df: DataFrame, form: KeyFormat
) -> KeyFiles:
    """Write keys from :func:`encrypt_distinct_keys` in first-seen order. Deliveries with no keys still get a file."""
    numbered_df = number_rows(encrypted_keys_df, _DELIVERY_COLUMNS, ["first_seen"])
    record = form.dialect.record(numbered_df.select(*BODY_KEY_FIELDS).schema)
    framing = Framing.delimited(form.dialect, form.names(BODY_KEY_FIELDS))
    key_files_df = write_parts(
        numbered_df,
        _DELIVERY_COLUMNS,
        F.col("key_path"),
        record,
        framing,
        expected=deliveries_df,
    )
    return KeyFiles(
        numbered_df.withColumn("key_no", F.col("_row_no").cast("int")), key_files_df
    )


def write_body_keys(
    workspace: Workspace,
    files: DataFrame,
    position: KeyPosition,
    device: DataFrame,
    form: KeyFormat = KeyFormat(),
) -> KeyFiles:
    """Write each delivery's key file from the distinct keys in its lines, numbered in first-seen order."""
    files = filter_data_files(files, form)
    encrypted_keys_df = encrypt_distinct_keys(workspace, position.read(files), device)
    return write_key_records(
        encrypted_keys_df.filter("hsm_key IS NOT NULL"), files, form
    )


def transaction_key() -> Column:
    """Return the wrapped key of a stored transaction detail line, or null for other lines."""
    is_transaction = F.col("feed").startswith(
        layout.TRANSACTION_FEEDS
    ) & layout.starts_with(layout.DETAIL)
    return F.when(
        is_transaction, trim(layout.LINE_KEY.text(F.col("raw_bytes"), layout.CHARSET))
    )


def compute_key_coverage(lines_df: DataFrame, device: DataFrame) -> DataFrame:
    """Return usage statistics and the HSM lookup status for each wrapped key in the stored lines."""
    is_master_header = F.col("feed").startswith(
        layout.MASTER_FEEDS
    ) & layout.starts_with(layout.HEADER)
    header_key = trim(layout.HEADER_KEY.text(F.col("raw_bytes"), layout.CHARSET))
    wrapped_key = (
        F.when(is_master_header, header_key)
        .otherwise(transaction_key())
        .alias("wrapped_key")
    )
    usage_df = (
        lines_df.groupBy(wrapped_key, *layout.DELIVERY_COLUMNS)
        .count()
        .filter("wrapped_key <> ''")
        .groupBy("wrapped_key")
        .agg(
            F.sum("count").alias("use_count"),
            F.count("*").alias("delivery_count"),
            F.min("pos_dt").alias("first_date"),
            F.max("pos_dt").alias("last_date"),
        )
    )
    key_status_df = device.select(
        "wrapped_key",
        F.when(is_block_aligned(F.col("clear_key")), "ok")
        .otherwise("unusable")
        .alias("status"),
    )
    return usage_df.join(key_status_df, "wrapped_key", "left").fillna(
        {"status": "unknown"}
    )
