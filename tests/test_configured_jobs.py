"""End-to-end CLI job tests using folders outside the run's workspace. All secrets are dummy values."""

import base64
import hashlib
import json
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from quayside.errors import BadFileError, ConfigError, NoFilesError, NoRecordError
from quayside.plans.command_line import main
from quayside.plans.job import JobSettings, Tasks
from quayside.runs.log import RunLog
from quayside.settings import from_settings
from quayside.sources.datasets import SCHEMAS, create_literal_df
from tests.support import crypto
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    write_test_files,
)
from tests.support.odd_rows import (
    PLAINTEXT_KEY,
    card_detail,
    card_header,
    card_trailer,
    make_zip,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job config, replacing ``@`` with the test's temporary directory."""

    def run_job(tasks, *cli_args, pos_dt="2025-04-01", **settings):
        config = {
            "job_name": "job",
            "area_name": "Area",
            "run_log": "@/log",
            "archive_folder": "@/archive",
        }
        (tmp_path / "job.json").write_text(
            json.dumps({**config, **settings, "tasks": tasks}).replace(
                "@", str(tmp_path)
            )
        )
        main(["--config", f"{tmp_path}/job.json", "--pos-dt", pos_dt, *cli_args], spark)

    return run_job


@pytest.fixture
def log(workspace, tmp_path):
    return RunLog(workspace, f"{tmp_path}/log")


def extract(**settings):
    query = "SELECT id, '{{ pos_dt }}' AS day FROM range(3)"
    files = {"name": "t_YYYYMMDD", "batch_size": 2}
    return {
        "source": {"tables": {}},
        "query": query,
        "order_by": ["id"],
        "folder": "@/staging",
        "files": files,
        **settings,
    }


def test_lagged_extract_with_control_query_and_rerun(run, log, tmp_path):
    write_test_files(
        tmp_path,
        {
            "holiday_1.txt": b"2025-03-31\r\n",
            "count.sql": b"SELECT 3, '{{ptn_yyyy_be}}';\n",
        },
    )
    tasks = {
        "publish": {"source": "@/staging/t_{{ ptn_yyyy }}*", "target": "@/target"},
        "control": {
            "file": "@/staging/t_20250328.ctl",
            "source": {"tables": {}},
            "query_file": "@/count.sql",
            "header": ["n", "y"],
        },
        "extract": extract(),
    }
    lag_settings = {"source_type": "lpm", "holiday_files": "@/holiday_*.txt"}
    run(tasks, **lag_settings)
    assert len(read_folder_contents(tmp_path / "target")) == 3
    run(
        tasks,
        "--overrides",
        '{"tasks": {"extract": {"files": {"batch_size": 5}}}}',
        **lag_settings,
    )

    assert read_folder_contents(tmp_path / "target") == {
        "t_20250328_part-0.csv": b"id,day\r\n0,2025-03-28\r\n1,2025-03-28\r\n2,2025-03-28\r\n",
        "t_20250328.ctl": b'"n"|"y"\r\n"3"|"2568"\r\n',
    }
    assert len(read_folder_contents(tmp_path / "archive")) == 6
    assert_rows_equal(
        log.load().selectExpr("pos_dt", "job_status", "size(files_size)"),
        [("2025-03-28", "SUCCESS", n) for n in (2, 1)],
    )


def test_control_file_is_published_only_with_its_data_files(run, tmp_path):
    tasks = {
        "extract": extract(),
        "control": {"file": "@/staging/t.ctl"},
        "publish": {"target": "@/target"},
    }
    with pytest.raises(ConfigError, match="hands it files"):
        run(tasks, "--tasks", "control,publish")
    assert read_folder_contents(tmp_path / "staging") == {}
    run(tasks, compact_run_log=True)
    assert read_folder_contents(tmp_path / "target").keys() == {
        "t_20250401_part-0.csv",
        "t_20250401_part-1.csv",
        "t.ctl",
    }


def test_restart_counts_staged_records_instead_of_changed_source(run, tmp_path):
    tasks = {
        "control": {"file": "@/staging/t.ctl"},
        "publish": {"source": "@/staging/t*", "target": "@/target"},
    }
    with pytest.raises(NoFilesError):
        run(tasks | {"extract": extract()}, "--tasks", "control,publish")
    run(
        tasks
        | {"extract": extract(query="SELECT id, 'two\\nlines' AS note FROM range(3)")},
        "--tasks",
        "extract",
    )
    run(
        tasks | {"extract": extract(query="SELECT * FROM range(5)")},
        "--tasks",
        "control,publish",
    )
    assert (
        read_folder_contents(tmp_path / "target")["t.ctl"]
        .splitlines()[1]
        .startswith(b'"3"|')
    )


def test_large_control_query_result_preserves_sort_order(run, tmp_path, many_slices):
    query = "WITH ids AS (SELECT * FROM range(10001)) SELECT id + 0 FROM ids ORDER BY id DESC; -- newest first"
    run(
        {
            "control": {
                "file": "@/t.ctl",
                "source": {"tables": {}},
                "query": query,
                "header": ["n"],
                "dialect": {},
            }
        }
    )
    assert (tmp_path / "t.ctl").read_text().split() == [
        "n",
        *map(str, range(10_000, -1, -1)),
    ]


def test_control_file_counts_documents_matching_its_query(run, tmp_path):
    write_test_files(tmp_path, {"a.jsonl": b'{"n":1}\n{"n":2}\n{"n":3}'})
    query = '[{"$match": {"n": {"$gte": 2}}}]'
    run(
        {
            "control": {
                "file": "@/d.ctl",
                "source": {"documents": "@/*.jsonl"},
                "query": query,
            }
        }
    )
    assert (tmp_path / "d.ctl").read_text().splitlines()[1].startswith('"2"|')


def test_intake_reads_record_count_from_partitioned_table(spark, run, tmp_path):
    df = spark.range(10).selectExpr("id", "2025 AS pos_yr", "3 + id % 2 AS pos_mo")
    df.write.partitionBy("pos_yr", "pos_mo").parquet(f"{tmp_path}/table")
    write_test_files(tmp_path, {"in/a_20250401.csv": b"h\n1\n"})
    folders = {
        "source_dir": "@/in",
        "staging": "@/staging",
        "target": "@/target",
        "table": "@/table",
    }
    run({"intake": {"file_pattern": "a_YYYYMMDD*", "date_format": "YYYYMM", **folders}})
    assert (
        (tmp_path / "target/area/a_202504.ctl")
        .read_text()
        .endswith("|5|a_20250401.csv\n")
    )


def test_extracts_from_named_jdbc_connection(spark, run, tmp_path, monkeypatch):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark.range(3).write.jdbc("jdbc:derby:memory:configured;create=true", "numbers")
    monkeypatch.setenv("QUAYSIDE_DB_LOCAL_KIND", "derby")
    monkeypatch.setenv("QUAYSIDE_DB_LOCAL_DATABASE", "memory:configured")
    source = {"connection": "local", "split_column": "id", "ranges": 2}
    run(
        {
            "extract": extract(source=source, query="SELECT * FROM numbers"),
            "control": {"file": "@/staging/t.ctl"},
        }
    )
    staged = read_folder_contents(tmp_path / "staging")
    assert staged.pop("t.ctl").splitlines()[1].startswith(b'"3"|')
    assert staged == {
        "t_20250401_part-0.csv": b"id\r\n0\r\n1\r\n",
        "t_20250401_part-1.csv": b"id\r\n2\r\n",
    }


def test_unzip_rerun_ignores_previously_extracted_files(run, tmp_path):
    inner_zip = make_zip(("a", b"1"))
    write_test_files(tmp_path, {"in/sub/outer.zip": make_zip(("inner.zip", inner_zip))})
    for _ in range(2):
        run(
            {
                "unzip": {"source": "@/in/**.zip"},
                "publish": {"target": "@/target", "keep_folders": True},
            }
        )
    assert read_folder_contents(tmp_path / "target") == {
        "sub/_tmp_outer/inner.zip": inner_zip
    }


def test_extracts_documents_from_json_lines(run, tmp_path):
    write_test_files(
        tmp_path,
        {
            "b.jsonl": b'{"n":3.0}\n',
            "a.jsonl": b'{"n":1}\nbroken\n\n{"n":2,"_id":{"$oid":"x"}}',
        },
    )
    selection = {
        "source": {"documents": "@/*.jsonl"},
        "query": '[{"$match": {"n": {"$gte": 2}}}]',
    }
    run(
        {
            "extract": extract(**selection, files={"name": "d", "extension": "json"}),
            "control": {"file": "@/staging/d.ctl"},
        }
    )
    staged = read_folder_contents(tmp_path / "staging")
    assert staged["d_part-0.json"] == b'[\n{"n":2,"_id":"x"},\n{"n":3.0}\n]\n'
    assert staged["d.ctl"].splitlines()[1].startswith(b'"2"|')


@pytest.mark.parametrize(
    ("section", "position", "columns", "values"),
    [
        ("header", {"offset": 66, "footer_lines": 1}, "", ""),
        (
            "body",
            {"offset": 1501, "header_lines": 1, "footer_lines": 1},
            "hsm_key|",
            "GOOD|",
        ),
    ],
)
def test_output_files_are_passed_to_downstream_tasks(
    spark, run, tmp_path, section, position, columns, values
):
    cards = b"\n".join([card_header("GOOD"), card_detail("GOOD"), card_trailer(1)])
    write_test_files(
        tmp_path,
        {
            "in/cards.zip": make_zip(
                ("cards.txt.gpg", crypto.encrypt_with_passphrase(cards, "phrase"))
            )
        },
    )
    create_literal_df(
        spark, [("bank", base64.b64encode(b"phrase").decode())], SCHEMAS["sender_keys"]
    ).write.parquet(f"{tmp_path}/senders")
    create_literal_df(
        spark, [("GOOD", PLAINTEXT_KEY)], SCHEMAS["hsm_keys"]
    ).write.parquet(f"{tmp_path}/device")
    run(
        {
            "unzip": {"source": "@/in/*.zip"},
            "decrypt": {
                "sender_keys": "@/senders",
                "sender": "bank",
                "method": "passphrase",
            },
            "key_file": {
                "name": "cards_{{ptn_dd}}",
                "device": "@/device",
                "section": section,
                "position": position,
            },
            "publish": {"target": "@/target"},
        }
    )
    encrypted_key = crypto.encrypt_ecb_hex(
        hashlib.sha256(b"2025-04-01").digest(), PLAINTEXT_KEY.encode()
    )
    key_file = (
        f"date_of_key|date_of_generated_key|encrypted_key|{columns}data_file_name\r\n"
        f"2025-04-01|{date.today()}|{encrypted_key}|{values}cards_01\r\n"
    )
    assert read_folder_contents(tmp_path / "target") == {
        "cards_decrypted.txt": cards,
        "cards_01.key": key_file.encode(),
    }


def test_intake_and_control_files_for_landed_data(run, tmp_path):
    write_test_files(
        tmp_path,
        {"in/a_20250401_1_20250402.csv": b"h\n1\n", "in/a_20250331.csv": b"h\n1\n"},
    )
    run(
        {
            "intake": {
                "source_dir": "@/in",
                "file_pattern": "a_YYYYMMDD*",
                "staging": "@/staging",
                "target": "@/target",
            },
            "preprocess": {
                "control_files": {"folder": "@/in", "base": "a", "last_date_only": True}
            },
        }
    )
    assert read_folder_contents(tmp_path / "target").keys() == {
        "area/a_20250401_1_20250402.csv",
        "area/a_20250401.ctl",
    }
    record = (tmp_path / "in/a_20250402.ctl").read_text().splitlines()[1]
    assert (
        record == f'"20250402"|"{date.today():%Y%m%d}"|"1"|"a_20250401_1_20250402.csv"'
    )


def test_preprocess_runs_custom_command(run, tmp_path, monkeypatch):
    monkeypatch.setenv("SITE_FOLDER", str(tmp_path))
    run(
        {
            "preprocess": {
                "command": [
                    sys.executable,
                    "-c",
                    "import sys; open(sys.argv[1], 'w')",
                    "{{ env.SITE_FOLDER }}/{{ pos_dt }}",
                ]
            }
        }
    )
    assert (tmp_path / "2025-04-01").exists()


@pytest.mark.parametrize(
    ("tasks", "error"),
    [
        ({"extract": extract(), "publish": {"taget": "@/target"}}, ConfigError),
        ({"extract": extract(files={"name": "t", "batch_size": "5"})}, ConfigError),
        ({"extract": extract(source={"connection": "unknown"})}, ConfigError),
        ({"extract": extract(folder="{{ env.NEVER_SET }}/staging")}, ConfigError),
        ({"extract": extract(query="SELEKT 1")}, ParseException),
        (
            {
                "extract": extract(
                    source={"tables": {"t": "@/absent"}}, query="SELECT * FROM t"
                )
            },
            AnalysisException,
        ),
        (
            {"extract": extract(source={"documents": "@/docs"}, query="[{]")},
            ConfigError,
        ),
        (
            {
                "extract": extract(
                    query="SELECT 1 AS id WHERE false", allow_zero_record=False
                )
            },
            NoRecordError,
        ),
        ({"publish": {"source": "@/in/*", "target": "file:@/in/."}}, ConfigError),
        ({"publish": {"source": "@/in/*.csv", "target": "@/target"}}, NoFilesError),
        ({"publish": {"source": "@/in/*.zip", "target": "@/target"}}, NoFilesError),
        (
            {"preprocess": {"control_files": {"folder": "@/in", "base": "a"}}},
            NoFilesError,
        ),
        (
            {"unzip": {"source": "@/in/*.zip"}, "publish": {"target": "@/target"}},
            BadFileError,
        ),
    ],
)
def test_failed_job_is_logged_and_publishes_nothing(run, log, tmp_path, tasks, error):
    write_test_files(tmp_path, {"in/empty.zip": b""})
    with pytest.raises(error):
        run(tasks)
    assert (
        read_folder_contents(tmp_path / "staging")
        == read_folder_contents(tmp_path / "target")
        == {}
    )
    assert_rows_equal(
        log.load().selectExpr("job_status", "substring_index(job_message, ':', 1)"),
        [("FAILED", error.__name__)],
    )


def test_invalid_job_setting_is_logged_as_failure(run, log):
    with pytest.raises(ConfigError, match="NEVER_SET"):
        run({"extract": extract()}, report_folder="{{ env.NEVER_SET }}")
    assert_rows_equal(log.load().select("job_nm", "job_status"), [("job", "FAILED")])


def test_key_file_uses_configured_format(spark, run, tmp_path):
    write_test_files(tmp_path, {"in/cards.txt": card_header("GOOD")})
    create_literal_df(
        spark, [("GOOD", PLAINTEXT_KEY)], SCHEMAS["hsm_keys"]
    ).write.parquet(f"{tmp_path}/device")
    dialect = {"delimiter": ";", "encoding": "cp1252"}
    file_format = {
        "header": ["JOUR", "CRÉÉ", "CLÉ", "NOM"],
        "dialect": dialect,
        "extension": ".cle",
    }
    key_location = {"source": "@/in/*", "section": "header", "position": {"offset": 66}}
    run(
        {
            "key_file": {
                "name": "é",
                "device": "@/device",
                "format": file_format,
                **key_location,
            }
        }
    )
    header, record = (tmp_path / "in/é.cle").read_text("cp1252").splitlines()
    assert (
        header == "JOUR;CRÉÉ;CLÉ;NOM"
        and record.startswith("2025-04-01;")
        and record.endswith(";é")
    )


def test_rejects_malformed_date(run):
    with pytest.raises(ConfigError, match="YYYY-MM-DD"):
        run({"extract": extract()}, pos_dt="2025-4-1")


@pytest.mark.parametrize(
    "example",
    sorted((Path(__file__).parents[1] / "examples").iterdir()),
    ids=lambda path: path.stem,
)
def test_example_configs_are_valid(example):
    config = json.loads(example.read_text())
    assert any(vars(from_settings(Tasks, config.pop("tasks"), "tasks")).values())
    assert from_settings(JobSettings, config, "the job").run_log
