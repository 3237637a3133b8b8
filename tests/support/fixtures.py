"""Fixtures for a shared Spark session and the smallest generated dataset, extended with edge-case rows."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.session import local_session
from quayside.sources.datasets import SCHEMAS
from quayside.workspace import Workspace
from tests.support.odd_rows import build_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(temp_dir / "shared folder"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    return local_session(4, spark_conf)


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs exercise multi-partition code paths."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def query_paths(request):
    """Run all query tests through the large-data code paths when TEST_LARGE_PATHS is set."""
    if os.environ.get("TEST_LARGE_PATHS"):
        request.getfixturevalue("large_paths")


@pytest.fixture
def large_paths(spark, monkeypatch):
    """Force the large-data code paths on small inputs: salted joins, file splits and multiple partitions."""
    monkeypatch.setattr("quayside.operators.joins.BROADCAST_ROWS", -1)
    monkeypatch.setattr("quayside.operators.ordering.SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr("quayside.sources.records.SPLIT_BYTES", 997)
    monkeypatch.setattr("quayside.sources.listing.WALK_SECONDS", 0)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_DATA_SCALE", "sf0.001"
    )
    output_dir = tmp_path_factory.mktemp("data")
    edge_case_rows = build_edge_case_rows(
        pq.read_table(source_dir / "sender_keys.parquet").to_pylist()[0]
    )
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir):
    """Return each table as a list of row dictionaries, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
