"""Paths are rejected unless Spark and the tasks that open files resolve them to the same location."""

import json

import pytest

from quayside import storage
from quayside.errors import ConfigError
from quayside.functions.paths import safe_join
from quayside.plans.job import run_job
from quayside.runs.log import RunLog
from quayside.sinks.tables import Table
from quayside.sources.listing import list_files
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    write_test_files,
)


@pytest.fixture
def other_default_file_system(spark, tmp_path):
    settings = {
        "fs.defaultFS": "viewfs://lake/",
        "fs.viewfs.mounttable.lake.linkFallback": f"file://{tmp_path}/lake",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def cluster_master(spark, monkeypatch):
    """Make the session report a YARN master while its tasks still run locally."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


@pytest.mark.usefixtures("other_default_file_system")
def test_rejects_schemeless_paths_when_default_file_system_is_not_local(
    spark, workspace, tmp_path
):
    df = spark.range(5)
    schemeless_path = f"{tmp_path}/table"
    operations = (
        lambda: Table.save(workspace, schemeless_path, df),
        lambda: list_files(spark, schemeless_path),
        lambda: safe_join(schemeless_path, "name"),
    )
    for operation in operations:
        with pytest.raises(ConfigError, match="needs a scheme"):
            operation()
    assert read_folder_contents(tmp_path) == {}
    assert_rows_equal(
        Table.save(workspace, f"file://{schemeless_path}", df).read(), df.collect()
    )
    assert b"partition_by" in storage.read_resource(f"{schemeless_path}/_table.json")


@pytest.mark.parametrize("setting", ["cluster_master", "other_default_file_system"])
def test_intake_succeeds_when_uri_scheme_is_required(
    spark, workspace, tmp_path, request, setting
):
    request.getfixturevalue(setting)
    root = f"file://{tmp_path}"
    folders = {
        name: f"{root}/{name}" for name in ("source_dir", "staging", "target", "table")
    }
    tasks = {"intake": {"file_pattern": "a_YYYYMMDD*.csv", **folders}}
    config = {
        "job_name": "job",
        "area_name": "area",
        "run_log": f"{root}/log",
        "tasks": tasks,
    }
    write_test_files(
        tmp_path,
        {
            "source_dir/a_20250401.csv": b"h\n1\n",
            "job.json": json.dumps(config).encode(),
        },
    )
    df = spark.range(5).selectExpr("id", "concat('2025-04-0', 1 + id % 2) AS pos_dt")
    Table.save(workspace, folders["table"], df, ["pos_dt"])

    run_job(spark, f"{root}/job.json", "2025-04-01")

    published = read_folder_contents(tmp_path / "target")
    assert published.pop("area/a_20250401.ctl").endswith(b"|3|a_20250401.csv\n")
    assert published == {"area/a_20250401.csv": b"h\n1\n"}
    assert_rows_equal(
        RunLog(workspace, f"{root}/log").load().select("job_status"), [("SUCCESS",)]
    )
