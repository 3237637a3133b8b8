"""Control total queries for the landed files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.cluster import pin
from quayside.control.landed import write_file_controls
from quayside.control.reconcile import reconcile
from quayside.functions.paths import file_name, source_dir_from_path
from quayside.inbound.landing import restore_landing
from quayside.workspace import Workspace


def control_files_from_landed(
    spark: SparkSession, data_dir: str, last_date_only: bool = False
) -> DataFrame:
    """Write a control file to each job's directory for every date found in its delimited file names."""
    workspace = Workspace(spark)
    landing = restore_landing(workspace, data_dir, ".csv")
    source_dir = source_dir_from_path("file_path")
    files_df = landing.files(".csv").withColumns(
        {"source_dir": source_dir, "base": file_name(source_dir)}
    )
    return write_file_controls(workspace, files_df, landing.folder, last_date_only)


def control_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's data files against the sender's control total and report discrepancies."""
    workspace = Workspace(spark)
    deliveries_df = pin(
        reconcile(restore_landing(workspace, data_dir, ".dat", ".ctl").files())
    )
    workspace.report("unreconciled_deliveries", deliveries_df.filter("verdict <> 'ok'"))
    return deliveries_df
