"""Test streaming job state across micro-batches and recovery after a crash."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quayside.sinks.tables import KeyedTable, Table
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.streaming import jobs
from quayside.streaming.runner import BATCH_ID_COLUMN
from tests.support.checks import assert_rows_equal


def append_to_input_stream(workspace, schema, rows):
    create_literal_df(workspace.spark, rows, schema).coalesce(1).write.parquet(
        workspace.path("inbox"), mode="append"
    )
    return workspace.spark.readStream.schema(schema).parquet(workspace.path("inbox"))


def test_late_file_revokes_ready_status(workspace):
    batches = [
        (
            [
                ("d.ctl", None, b'"n"\r\n"1"\r\n'),
                ("d_batch-0.dat", None, b'"memo"\r\n"a\nb"\r\n'),
            ],
            ("d", 1, 1, 1, "ready"),
        ),
        ([("d_batch-1.dat", None, b'"memo"\r\n"late"')], ("d", 2, 1, 2, "excess")),
    ]
    for files, expected in batches:
        job = jobs.delivery_release(
            workspace,
            append_to_input_stream(workspace, SCHEMAS["inbound_files"], files),
            workspace.path("out"),
        )
        query = job.start(workspace.path("checkpoint"))
        query.awaitTermination()
        assert_rows_equal(job.result(), [expected])
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_batch_replay_after_crash_is_idempotent(workspace):
    day = date(2025, 4, 1)
    output_path = workspace.path("out")

    def create_landing_job(rows):
        return jobs.table_landing(
            workspace,
            append_to_input_stream(workspace, "id int, day date", rows),
            ["id"],
            "day",
            output_path,
        )

    first_job = create_landing_job([(1, day), (1, day), (2, None)])

    def store_then_crash(batch_df, batch_id):
        first_job.store(batch_df, batch_id)
        raise RuntimeError("crash")

    with pytest.raises(StreamingQueryException):
        replace(first_job, store=store_then_crash).start(
            workspace.path("checkpoint")
        ).awaitTermination()
    restarted_job = create_landing_job([(1, day), (2, None), (3, day)])
    restarted_job.start(workspace.path("checkpoint")).awaitTermination()

    assert_rows_equal(restarted_job.result(), [(1, day), (3, day)])
    assert_rows_equal(Table(workspace, f"{output_path}/quarantine").read(), [(2, None)])
    totals = Table(workspace, f"{output_path}/control_totals")
    assert_rows_equal(
        KeyedTable(workspace, totals.folder, totals.schema, ["pos_dt"], BATCH_ID_COLUMN)
        .read()
        .drop(BATCH_ID_COLUMN),
        [(day, 2)],
    )
