"""End-to-end tests for running a job catalog. All passphrases and corrupt data are synthetic."""

import base64
import hashlib

import pytest

from quayside.publishing import queries, selection
from quayside.publishing.deliveries import CatalogRun
from quayside.publishing.expected_sql import DATED_FILE_SELECT
from quayside.runs.log import RunLog
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.sources.listing import list_files
from tests.support import crypto
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    write_test_files,
)
from tests.support.landed import get_files_by_suffix, read_archive_members
from tests.support.odd_rows import DAY, make_zip


def delivery(files: list[tuple[str, bytes]], sender: dict | None) -> tuple:
    extracted = [
        read_archive_members(content) if name.endswith(".zip") else {name: content}
        for name, content in files
    ]
    if not files or None in extracted:
        return "bad_archive" if files else "no_files", None, None, None
    contents = [
        (
            crypto.decrypt(content, sender, content[:1] < b"\x80")
            if name.endswith(("_pgp.txt", ".gpg"))
            else content
        )
        for members in extracted
        for name, content in members.items()
    ]
    if None in contents or not any(contents):
        return "bad_message" if None in contents else "zero_bytes", None, None, None
    digests = sorted(hashlib.sha256(content).hexdigest() for content in contents)
    return "ok", len(contents), sum(map(len, contents)), ",".join(digests)


@pytest.mark.usefixtures("query_paths")
def test_catalog_landing_run_matches_python_reference(spark, data_dir, tables, duck):
    inbound_files = dict(get_files_by_suffix(tables, ""))
    senders = {row["area_nm"]: row for row in tables["sender_keys"]}
    selected_files = duck.sql(
        f"SELECT job_nm, file_name FROM ({DATED_FILE_SELECT}) WHERE pos_dt = '{DAY}'"
    ).fetchall()
    expected = [
        (
            job["job_nm"],
            *delivery(
                [
                    (name, inbound_files[f"{job['source_dir']}/{name}"])
                    for job_nm, name in selected_files
                    if job_nm == job["job_nm"]
                ],
                senders.get(job["source_dir"].split("/")[0]),
            ),
        )
        for job in tables["job_configs"]
        if None not in (job["source_dir"], job["file_pattern"])
    ]
    assert_rows_equal(queries.catalog_landing_run(spark, data_dir), expected)


def test_publishing_is_all_or_nothing_per_job(spark, workspace, tables):
    sender = tables["sender_keys"][0] | {"area_nm": "area"}
    passphrase = base64.b64decode(sender["pass_enc"]).decode().strip()
    public_key_message = crypto.encrypt_for_key(b"for the key", sender["secret_key"])
    armored_message = crypto.armor(
        crypto.encrypt_with_passphrase(
            b"sealed" * 200, passphrase, partial=True, session_key=b"k" * 32
        )
    )
    files_by_job = {
        "ok": {
            "a.zip": make_zip(
                ("m.gpg", public_key_message),
                ("m_decrypted", b"plain"),
                ("in.zip", b"PK"),
            ),
            "b_pgp.txt": armored_message,
        },
        "bad_archive": {"a.zip": b"PK", "b.gpg": b"clear", "c": b"sound"},
        "bad_message": {"b.gpg": public_key_message[:-1], "c": b"sound"},
        "zero_bytes": {"a.zip": make_zip(("only a folder/", b""))},
        "no_files": {},
    }
    landing_dir, staging_dir, target_dir = map(
        workspace.path, ("in", "staging", "target")
    )
    existing_files = {f"{job}/{DAY}/earlier": b"old" for job in files_by_job}
    for job, files in files_by_job.items():
        write_test_files(f"{landing_dir}/area/{job}", files)
    write_test_files(target_dir, existing_files)
    jobs_df = create_literal_df(
        spark,
        [(job, "area", 1, f"area/{job}", "*") for job in files_by_job],
        SCHEMAS["job_configs"],
    )
    senders_df = create_literal_df(
        spark, [tuple(sender.values())], SCHEMAS["sender_keys"]
    )
    catalog_run = CatalogRun(
        workspace, staging_dir, target_dir, RunLog(workspace, workspace.path("log"))
    )
    results_df = catalog_run.run(
        selection.build_dated_rules(jobs_df, [DAY]),
        list_files(spark, landing_dir),
        senders_df,
    )

    assert_rows_equal(
        results_df.select("job_nm", "status"), [(job, job) for job in files_by_job]
    )
    published_files = read_folder_contents(target_dir)
    new_contents = [
        published_files.pop(name)
        for name in list(published_files)
        if name.startswith("ok/")
    ]
    assert sorted(new_contents) == sorted(
        [b"for the key", b"plain", b"PK", b"sealed" * 200]
    )
    assert published_files == {
        name: data
        for name, data in existing_files.items()
        if not name.startswith("ok/")
    }
    expected_log_rows = [
        (job, "SUCCESS" if job == "ok" else "FAILED") for job in files_by_job
    ]
    assert_rows_equal(
        catalog_run.run_log.load().select("job_nm", "job_status"), expected_log_rows
    )
