"""Conversion of documents to extract records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.control.files import count_control_text
from quayside.documents import profile, values
from quayside.documents.selection import Selection
from quayside.extracts.files import FileSet
from quayside.extracts.job import Records
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect
from quayside.functions.paths import safe_join
from quayside.operators.per_row import apply_values
from quayside.sinks.files import write_files
from quayside.sinks.parts import JSON_ARRAY, Framing
from quayside.workspace import Workspace


def build_document_records(
    selection: Selection,
    pos_dt: date | Column,
    extension: str,
    dialect: Dialect = QUOTED_PIPE_DIALECT,
) -> Records:
    """Serialize a selection in cursor order, as JSON arrays for the ``json`` extension and delimited otherwise.

    Delimited files use the query's fields as columns, falling back to all top-level fields in first-seen order.
    """
    if is_json(extension):
        record_text = apply_values(values.plain_json, "string", "doc_json")
        framing = JSON_ARRAY
    else:
        field_names = selection.fields or profile.field_names(selection.rows)
        cells = apply_values(
            lambda document: values.cells(document, field_names),
            "array<string>",
            "doc_json",
        )
        record_text = dialect.record_of_texts(cells)
        framing = Framing.delimited(dialect, field_names)
    return Records(selection.rows, F.lit(pos_dt), ["doc_seq"], record_text, framing)


def is_json(extension: str) -> bool:
    return extension.lower() == "json"


def write_daily_controls(
    workspace: Workspace, df: DataFrame, time_field: str, file_set: FileSet, folder: str
) -> DataFrame:
    """Write a control file for every date on which documents changed; return ``pos_dt`` and ``record_count``."""
    counts_df = pin(profile.daily_counts(df, time_field))
    valid_counts_df = counts_df.filter("pos_dt IS NOT NULL")
    control_text = count_control_text(
        F.col("record_count"), workspace.started_at, F.col("pos_dt")
    )
    write_files(
        valid_counts_df,
        safe_join(folder, file_set.control_file(F.col("pos_dt"))),
        control_text,
    )
    details = F.when(
        F.col("pos_dt").isNull(), "rows left out: no document, or no valid date"
    ).otherwise(control_text)
    workspace.report("control_details", counts_df.withColumn("details", details))
    return valid_counts_df
