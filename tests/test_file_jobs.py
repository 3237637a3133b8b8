"""Output folder contents of the jobs that process landed files. Secrets, card numbers and corruption are synthetic."""

import base64
import contextlib
import random
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quayside import storage
from quayside.cards import numbers
from quayside.control.landed import count_by_date_columns
from quayside.errors import TransferError
from quayside.inbound import archives, openpgp
from quayside.inbound.decrypt import PASSPHRASE, decrypt_files
from quayside.publishing import intake, selection, trees
from quayside.publishing.publish import Publisher, PublishRules
from quayside.runs.log import RunLog
from quayside.sinks.files import FileCopier
from quayside.sinks.tables import Table
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.sources.listing import list_files
from tests.support import crypto
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    local,
    get_executed_plan,
    write_test_files,
    read_report,
)
from tests.support.odd_rows import DAY, make_zip


def landed(workspace, contents):
    write_test_files(workspace.path("in"), contents)
    return list_files(workspace.spark, workspace.path("in"))


def make_job_catalog(spark, **patterns):
    rows = [
        (name, "AREA", 1, "area/dir", pattern, None, intake.APPEND)
        for name, pattern in patterns.items()
    ]
    return create_literal_df(spark, rows, SCHEMAS["job_configs"])


def test_unpack_removes_stale_members_and_quarantines_bad_archives(workspace):
    traversal_zip = make_zip(("fine", b""), ("a/../../out", b""))
    conflicting_zip = make_zip(("a", b""), ("a/b", b""))
    files_df = landed(
        workspace,
        {
            "good.zip": make_zip(("a/b", b"new")),
            "escaping.zip": traversal_zip,
            "clashing.zip": conflicting_zip,
        },
    )
    write_test_files(
        workspace.path("out"),
        {"_tmp_good/a/b": b"old", "_tmp_good/stale": b"", "_tmp_escaping/stale": b""},
    )
    archives.quarantine_bad_archives(
        archives.unpack(workspace, files_df, workspace.path("out")),
        workspace.path("quarantine"),
    )
    assert read_folder_contents(workspace.path("out")) == {"_tmp_good/a/b": b"new"}
    quarantined = read_folder_contents(workspace.path("quarantine"))
    assert (quarantined["escaping.zip"], quarantined["clashing.zip"]) == (
        traversal_zip,
        conflicting_zip,
    )
    assert b"leads out" in quarantined["escaping.zip.reason"]


def test_invalid_member_names_do_not_block_other_archives(workspace):
    contents = {
        "long.zip": make_zip(("ก" * 90, b"")),
        "same.zip": make_zip(("x", b"1"), ("./x", b"22")),
        "good.zip": make_zip(("./x", b"1")),
    }
    members_df = archives.unpack(
        workspace, landed(workspace, contents), workspace.path("out")
    )
    assert_rows_equal(
        members_df.selectExpr("archive_path", "reason IS NULL"),
        [(name, name == "good.zip") for name in contents],
    )
    assert read_folder_contents(workspace.path("out")) == {"_tmp_good/x": b"1"}


def test_storage_error_raises_instead_of_marking_archive_bad(workspace, monkeypatch):
    write_test_files(workspace.path("in"), {"a.zip": make_zip(("a", b"1"))})
    failing_file = Mock(
        wraps=storage.open_file(workspace.path("in/a.zip")),
        read=Mock(side_effect=OSError("timed out")),
    )
    monkeypatch.setattr(
        storage, "open_file", lambda _: contextlib.nullcontext(failing_file)
    )
    with pytest.raises(TransferError, match="timed out"):
        list(
            archives._unpack_one(
                workspace.retirement,
                "a.zip",
                workspace.path("out"),
                workspace.path("out"),
            )
        )


@pytest.mark.parametrize("compression", [1, 2, 3])
def test_content_is_decompressed_in_bounded_chunks(compression):
    message = crypto.encrypt_with_passphrase(bytes(5_000_001), "phrase", compression)
    chunks = openpgp.iter_cipher_chunks([message], "phrase", [])
    sizes = list(
        map(
            len,
            openpgp.content(
                crypto.cfb(key, ciphertext, True, iv)
                for key, _, iv, ciphertext in chunks
            ),
        )
    )
    assert (sum(sizes), max(sizes)) == (5_000_001, openpgp.CHUNK_BYTES)


def test_decrypts_large_messages_in_chunks_and_removes_only_valid_sources(
    spark, workspace
):
    plaintext = random.Random(3).randbytes(2 * openpgp.CHUNK_BYTES + 5)
    message = crypto.encrypt_with_passphrase(
        plaintext, "pass ไทย", compression=1, partial=True
    )
    corrupted = message[:-1] + bytes([message[-1] ^ 1])
    files_df = landed(
        workspace, {"a.csv.gpg": message, "b.csv.gpg": corrupted}
    ).withColumn("area_nm", F.lit("area"))
    sender_keys_df = create_literal_df(
        spark,
        [("area", base64.b64encode("pass ไทย".encode()).decode())],
        SCHEMAS["sender_keys"],
    )
    decrypt_files(
        workspace,
        files_df,
        sender_keys_df,
        PASSPHRASE,
        armored=False,
        remove_source=True,
    )
    assert read_folder_contents(workspace.path("in")) == {
        "a_decrypted.csv": plaintext,
        "b.csv.gpg": corrupted,
    }
    assert [row["reason"] for row in read_report(workspace, "undecrypted_files")] == [
        "the integrity check failed"
    ]


def test_armored_keys_and_subkeys_parse_like_binary_keys(tables):
    key = tables["sender_keys"][0]["secret_key"]
    parsed_keys = openpgp.locked_keys(key, "phrase")
    armor_template = b"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n%s-----END PGP PRIVATE KEY BLOCK-----\n"
    assert len(parsed_keys) == 1
    assert (
        openpgp.locked_keys(
            armor_template % base64.encodebytes(key + b"\xc7" + key[1:]), "phrase"
        )
        == parsed_keys * 2
    )
    assert openpgp.locked_keys(key[:100], "phrase") == []


def test_detects_truncated_and_corrupted_messages():
    def try_decrypt(message):
        chunks = openpgp.iter_cipher_chunks([message], "phrase", [])
        try:
            return b"".join(
                openpgp.content(
                    crypto.cfb(key, ciphertext, True, iv)
                    for key, _, iv, ciphertext in chunks
                )
            )
        except openpgp.MessageError:
            return None

    message = crypto.encrypt_with_passphrase(b"content", "phrase", compression=2)
    assert try_decrypt(message) == b"content"
    for offset in range(len(message)):
        assert try_decrypt(message[:offset]) is None
        for bit in (1, 16, 128):
            assert (
                try_decrypt(
                    message[:offset]
                    + bytes([message[offset] ^ bit])
                    + message[offset + 1 :]
                )
                is None
            )


def test_unencrypted_card_number_is_blanked(spark):
    line = b"02000000000042" + b"4000123412341234".ljust(32) + b"Ann"
    lines_df = create_literal_df(
        spark, [("cardtxn_a", DAY, 1, 1, line)], SCHEMAS["card_lines"]
    )
    rekeyed_df = numbers.rekey_lines(
        lines_df, create_literal_df(spark, [], SCHEMAS["hsm_keys"])
    )
    assert_rows_equal(
        rekeyed_df.select("status", "raw_bytes"),
        [("no_key", b"02000000000042".ljust(46) + b"Ann")],
    )


@pytest.mark.parametrize("lenient", [False, True])
def test_publisher_applies_publish_rules(spark, workspace, lenient):
    files_df = landed(
        workspace, {"area/dir/a_20250401_1": b"new", "area/dir/e_20250401": b""}
    )
    target = workspace.path("target")
    log = RunLog(workspace, workspace.path("log"))
    write_test_files(
        target,
        {
            "full/a_20250401_2": b"old",
            "full/a_20250331_1": b"kept",
            "none/n_20250401": b"kept",
        },
    )
    jobs_df = selection.build_dated_rules(
        make_job_catalog(spark, full="a_YYYYMMDD_?", empty="e_YYYYMMDD", none="n_*"),
        [DAY],
    )
    rules = PublishRules(
        clear_target=not lenient,
        remove_source=lenient,
        allow_no_files=lenient,
        allow_no_bytes=lenient,
    )
    Publisher(workspace, target, log, rules).run(jobs_df, files_df)

    common_files = {
        "full/a_20250401_1": b"new",
        "full/a_20250331_1": b"kept",
        "none/n_20250401": b"kept",
    }
    assert read_folder_contents(target) == common_files | (
        {"full/a_20250401_2": b"old", "empty/e_20250401": b""} if lenient else {}
    )
    assert len(read_folder_contents(workspace.path("in"))) == (0 if lenient else 2)
    no_data_status = "SUCCESS" if lenient else "FAILED"
    assert_rows_equal(
        log.load().select("job_nm", "job_status"),
        [("full", "SUCCESS"), ("empty", no_data_status), ("none", no_data_status)],
    )


def test_publish_trees_resumes_without_recopying_unchanged_files(spark, workspace):
    files_df = landed(
        workspace,
        {
            "a/b/done": b"1",
            "a/b/sub/changed": b"new",
            "a/b/.empty": b"",
            "a/bc/other": b"",
        },
    )
    target = workspace.path("target")
    write_test_files(
        target,
        {
            "a%2Fb/done": b"1",
            "a%2Fb/sub/changed": b"old",
            "a%2Fb/sub/.1f.draft": b"ha",
            "foreign/x": b"",
        },
    )
    original_mtime = (local(target) / "a%2Fb/done").stat().st_mtime_ns
    trees.publish_trees(
        workspace,
        create_literal_df(spark, [("a/b",)], "source_dir string"),
        files_df,
        target,
    )
    assert read_folder_contents(target) == {
        "a%2Fb/done": b"1",
        "a%2Fb/sub/changed": b"new",
        "a%2Fb/.empty": b"",
        "foreign/x": b"",
    }
    assert (local(target) / "a%2Fb/done").stat().st_mtime_ns == original_mtime


def test_intake_stops_at_first_failed_step(spark, workspace):
    files_df = landed(
        workspace,
        {
            f"area/dir/{name}_20250401_{part}": b"head\n1\n2"
            for name in "abc"
            for part in "21"
        },
    )
    staging = workspace.path("staging")
    target = workspace.path("target")
    write_test_files(staging, {"unstaged/b_20250401_1/a folder is in the way": b""})
    write_test_files(
        target,
        {
            f"area/{name}": b"old"
            for name in (
                "a_20250401_9",
                "a_20250401_9.ctl",
                "b_20250401_9",
                "c_20250401_1/x",
            )
        },
    )
    jobs_df = make_job_catalog(
        spark, sound="a_YYYYMMDD*", unstaged="b_YYYYMMDD*", unpublished="c_YYYYMMDD*"
    )
    results_df = intake.StagedIntake(
        workspace, staging, target, FileCopier(attempts=1)
    ).run(jobs_df, files_df, "2025-04-01")

    assert_rows_equal(
        results_df.select("job_nm", "status", "file_count"),
        [
            ("sound", "ok", 2),
            ("unstaged", "failed", None),
            ("unpublished", "failed", None),
        ],
    )
    published = read_folder_contents(f"{target}/area")
    assert published.pop("a_20250401.ctl").decode().splitlines() == [
        "date_of_data|date_of_generated_data|number_of_records|source_file_name",
        f"20250401|{workspace.started_at:%Y%m%d}|4|a_20250401_1,a_20250401_2",
    ]
    assert published.keys() == {
        "a_20250401_1",
        "a_20250401_2",
        "a_20250401_9.ctl",
        "b_20250401_9",
        "c_20250401_1/x",
        "c_20250401_2",
    }


def test_first_job_publishes_data_and_control_file_on_target_name_conflict(
    spark, workspace
):
    contents = {
        "area/one/same.csv": b"h\n1\n",
        "area/three/same.csv": b"h\n1\n2\n3\n",
        "area/three/same.txt": b"h\n",
    }
    files_df = landed(workspace, contents)
    sources = zip("abcd", ["one", "three"] * 2, ["same.csv"] * 3 + ["same.txt"])
    rows = [
        (job_name, "AREA", 1, f"area/{folder}", name, None, intake.REPLACE)
        for job_name, folder, name in sources
    ]
    job = intake.StagedIntake(
        workspace, workspace.path("staging"), workspace.path("target")
    )
    results_df = job.run(
        create_literal_df(spark, rows, SCHEMAS["job_configs"]), files_df, DAY
    )

    assert_rows_equal(
        results_df.select("job_nm", "status"),
        [("a", "ok"), ("b", "failed"), ("c", "ok"), ("d", "failed")],
    )
    published = read_folder_contents(workspace.path("target/area"))
    assert published.pop("same.ctl").endswith(b"|1|same.csv\n") and published == {
        "same.csv": b"h\n1\n"
    }
    assert {"job_nm": "d", "error": "area/same.ctl belongs to a"} in read_report(
        workspace, "clashing_jobs"
    )


def test_date_column_matching_is_case_insensitive(spark, workspace, caplog):
    df = create_literal_df(
        spark,
        [(1, 2025, 4, 1), (2, 2025, 4, 2), (3, 2024, 4, 1)],
        "id int, POS_YR int, Pos_Mo int, pos_wk int",
    )
    table = Table.save(workspace, workspace.path("t"), df, ["POS_YR", "Pos_Mo"])
    counts_df = count_by_date_columns(table.read(), [DAY, date(2025, 5, 1)])
    assert_rows_equal(counts_df, [("20250401", 2), ("20250501", 0)])
    assert "pos_wk" in caplog.text
    assert "PartitionFilters: []" not in get_executed_plan(counts_df)
