"""Cluster utilities: shared storage, checkpointing, repartitioning and shipping this package to executors."""

import contextlib
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote, urlsplit

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from quayside import storage
from quayside.errors import ConfigError, task_errors

# Several short tasks per core mitigate stragglers and reduce recomputation after an executor is lost.
TASKS_PER_CLUSTER_CORE = 4

_contexts_with_package = weakref.WeakSet()


def _is_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        not current_dir or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_one_machine(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


@contextlib.contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints, materialized results and workspace output to a scratch directory deleted on exit."""
    ship_package(spark)
    original_dir = get_shared_folder(spark)
    scratch_dir = storage.OwnFolder(original_dir, "scratch")
    spark.sparkContext.setCheckpointDir(scratch_dir.location)
    try:
        yield
    finally:
        # Restore the parent path, because Spark appends a random subdirectory to the checkpoint directory.
        spark.sparkContext.setCheckpointDir(original_dir.rpartition("/")[0])
        scratch_dir.discard()


@task_errors()
def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitions.

    This prevents side effects and row numbering from being re-executed after an executor is lost.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@task_errors()
def store(
    rows: DataFrame, reader: SparkSession | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Materialize like :func:`pin`, but as Parquet, so downstream joins are planned with accurate size statistics.

    Use this after one-to-many operations: Spark would otherwise estimate a file listing's size from
    its input directory name and broadcast it. Pass ``reader`` to read the result in another session.
    """
    output_dir = f"{get_shared_folder(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(output_dir)


def get_parallelism(spark: SparkSession, bulk: bool = False) -> int:
    """Return a task count that saturates all cores; with ``bulk`` on a cluster, at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    if _is_one_machine(spark) and not spark.sparkContext.master.startswith(
        "local-cluster"
    ):
        return cores
    return max(
        TASKS_PER_CLUSTER_CORE * cores,
        int(spark.conf.get("spark.sql.shuffle.partitions")) if bulk else 0,
    )


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores, round-robin or by ``keys``. Use for small rows that are expensive to process."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def repartition_scan_if_needed(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table scan only if it has fewer partitions than half the number of cores."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(scan_df, *keys)
        if 2 * scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        # In local mode, use the SparkFiles root, which has the same lifetime as the application.
        staging_dir = (
            f"file:{SparkFiles.getRootDirectory()}"
            if _is_one_machine(spark)
            else get_shared_folder(spark)
        )
        zip_path = f"{staging_dir}/packages/{package_dir.name}-{uuid.uuid4().hex}.zip"
        storage.write_file(zip_path, [zip_buffer.getvalue()])
        sc.addPyFile(quote(zip_path, safe=":/@"))
    _contexts_with_package.add(sc)
