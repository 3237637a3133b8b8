"""Listing, reading, writing and copying files."""

import itertools
import json
import os
import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import cluster, storage
from quayside.errors import BadFileError, ForeignFileError, TransferError
from quayside.functions.delimited import Dialect
from quayside.functions.paths import safe_join
from quayside.inbound.delimited import check_files, parse_quoted_files
from quayside.operators.ordering import number_rows
from quayside.operators.per_row import apply_values, map_batches
from quayside.sinks import files as file_sinks
from quayside.sinks.files import FileCopier, require_copied
from quayside.sinks.parts import (
    JSON_ARRAY,
    LINES,
    Framing,
    write_delimited,
    write_parts,
)
from quayside.sinks.tables import save_with_quarantine
from quayside.sources import listing, records
from quayside.sources.datasets import create_literal_df
from quayside.sources.fixed_width import Field, Layout
from quayside.sources.listing import find_files, list_files
from quayside.workspace import Workspace
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    local,
    get_executed_plan,
    write_test_files,
)

TREE = {
    "a.csv": b"1",
    ".hidden": b"",
    "_x/b.csv": b"22",
    "_x/deep/c.csv": b"333",
    "y [1]:%20/d.txt.gz": b"4",
}


@pytest.mark.parametrize("walk_seconds", [0, 60])
def test_list_files_returns_all_files(spark, tmp_path, monkeypatch, walk_seconds):
    monkeypatch.setattr(listing, "WALK_SECONDS", walk_seconds)
    write_test_files(tmp_path, TREE)
    expected = [
        (f"file:{tmp_path}/{name}", name, len(content))
        for name, content in TREE.items()
    ]
    assert_rows_equal(
        list_files(spark, f"file:{tmp_path}/").drop("modified_at"), expected
    )


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("*.csv", ["a.csv"]),
        ("*/?.csv", ["_x/b.csv"]),
        ("_x/**", ["b.csv", "deep/c.csv"]),
        ("absent/*", []),
    ],
)
def test_find_files_matches_glob_patterns(spark, tmp_path, pattern, names):
    write_test_files(tmp_path, TREE)
    assert_rows_equal(
        find_files(spark, f"{tmp_path}/{pattern}").select("file_path"),
        [(name,) for name in names],
    )


def test_find_files_waits_until_file_sizes_are_stable(spark, tmp_path, monkeypatch):
    sizes = iter([1, 2])
    monkeypatch.setattr(
        listing,
        "sleep",
        lambda _: (size := next(sizes, 0))
        and write_test_files(tmp_path, {"a": b"x" * size}),
    )
    assert_rows_equal(
        find_files(spark, f"{tmp_path}/*", quiet_seconds=1).select("size_bytes"), [(2,)]
    )


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
@pytest.mark.parametrize("quote", [None, '"'])
def test_records_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, quote
):
    monkeypatch.setattr(records, "SPLIT_BYTES", split_bytes)
    rng = random.Random(2)
    contents = {
        f"{size}": bytes(rng.choices(b'aaab"\r\n\n', k=size)) for size in range(60)
    }
    contents |= {"one line": b"x" * 30, "long head": b"h" * 5000 + b"\nsecond\r\n"}
    write_test_files(tmp_path, contents)
    record_pattern = rb'(?:[^"\n]|"[^"]*"?)+\n?|\n' if quote else rb"[^\n]+\n?|\n"

    def strip_line_ending(raw):
        has_unclosed_quote = quote and raw.count(b'"') % 2
        return raw if has_unclosed_quote else re.sub(rb"\r?\n\Z", b"", raw)

    records_by_file = {
        name: [strip_line_ending(raw) for raw in re.findall(record_pattern, content)]
        for name, content in contents.items()
    }
    files_df = list_files(spark, str(tmp_path))
    assert_rows_equal(
        records.read_records(files_df, ["file_path"], quote),
        [
            (name, record_no, len(file_records) - record_no, raw)
            for name, file_records in records_by_file.items()
            for record_no, raw in enumerate(file_records, 1)
        ],
    )
    assert_rows_equal(
        records.with_record_at(
            records.with_record_count(files_df, quote), 2, quote
        ).select("file_path", "record_count", "raw"),
        [
            (name, len(file_records[1:]), next(iter(file_records[1:]), None))
            for name, file_records in records_by_file.items()
        ],
    )


def test_fixed_width_utf8_uses_character_offsets(spark, tmp_path):
    write_test_files(
        tmp_path, {"a": "head\r\nhead\r\nไทย1e3\r\nNA x\r\nfoot\r\nfoot".encode()}
    )
    layout = Layout(
        (Field("word", 1, 3), Field("number", 4, 4, "double")),
        header_lines=2,
        footer_lines=2,
        crlf=True,
    )
    assert_rows_equal(
        layout.read(list_files(spark, str(tmp_path)), []),
        [(3, "ไทย", 1000.0, 0), (4, None, None, 1)],
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("batch_size", "encoding"), [(7, "utf-8"), (60, "utf-16"), (None, "tis-620")]
)
def test_part_files_are_independent_of_partition_boundaries(
    spark, tmp_path, batch_size, encoding
):
    group_sizes = {"hot": 120, "one": 1, "none": 0}
    df = create_literal_df(
        spark,
        [(key, n) for key, size in group_sizes.items() for n in reversed(range(size))],
        "key string, n int",
    )
    written_df = write_parts(
        number_rows(df, ["key"], ["n"]),
        ["key"],
        safe_join(str(tmp_path), F.concat_ws("-", "key", "part_number")),
        F.concat(F.lit("ก"), "n"),
        Framing.delimited(Dialect(encoding=encoding), ["head"]),
        batch_size,
        expected=create_literal_df(
            spark, [(key,) for key in group_sizes], "key string"
        ),
    )
    rows_per_part = batch_size or 1000
    parts = {
        f"{key}-{start // rows_per_part}": range(
            start, min(start + rows_per_part, size)
        )
        for key, size in group_sizes.items()
        for start in range(0, max(size, 1), rows_per_part)
    }
    contents = {
        name: "".join(["head\r\n", *(f"ก{n}\r\n" for n in part)]).encode(encoding)
        for name, part in parts.items()
    }
    assert read_folder_contents(tmp_path) == contents
    expected = [
        (f"{tmp_path}/{name}", len(part), len(contents[name]))
        for name, part in parts.items()
    ]
    assert_rows_equal(written_df.select("path", "record_count", "size_bytes"), expected)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("count", [0, 50_000])
def test_json_arrays_are_valid_across_batches(spark, tmp_path, count):
    numbered_df = number_rows(spark.range(count), [], ["id"])
    write_parts(
        numbered_df,
        [],
        F.lit(f"{tmp_path}/a.json"),
        F.col("id").cast("string"),
        JSON_ARRAY,
        expected=spark.range(1),
    )
    assert json.loads((tmp_path / "a.json").read_text()) == list(range(count))


@pytest.mark.usefixtures("many_slices")
def test_crashed_tasks_leave_no_partial_output(spark, tmp_path):
    def format_or_crash(number):
        if number % 25_000 == 23_000 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"died at {number}").touch()
            os._exit(1)
        return str(number)

    numbered_df = number_rows(spark.range(100_000), [], ["id"])
    path = safe_join(f"{tmp_path}/out", "part_number")
    write_parts(
        numbered_df,
        [],
        path,
        apply_values(format_or_crash, "string", "id"),
        LINES,
        batch_size=7000,
    )
    assert list(tmp_path.glob("died at *"))
    parts = enumerate(itertools.batched(range(100_000), 7000))
    assert read_folder_contents(tmp_path / "out") == {
        str(part): b"".join(b"%d\n" % n for n in numbers) for part, numbers in parts
    }


def test_write_parts_yields_file_metadata_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    def map_batches_with_size_limit(df, func, *columns):
        def check_batch_sizes(batches, schema):
            for batch in func(batches, schema):
                if len(batch) > 300:
                    raise MemoryError(f"{len(batch)} files were described at once")
                yield batch

        return map_batches(df, check_batch_sizes, *columns)

    monkeypatch.setattr("quayside.sinks.parts.map_batches", map_batches_with_size_limit)
    numbered_df = number_rows(spark.range(0, 600, 1, 1), [], [])
    path = safe_join(str(tmp_path), "part_number")
    assert (
        write_parts(
            numbered_df, [], path, F.col("id").cast("string"), LINES, batch_size=1
        ).count()
        == 600
    )
    assert read_folder_contents(tmp_path) == {
        str(number): b"%d\n" % number for number in range(600)
    }


def test_unordered_write_applies_header_and_encoding(spark, tmp_path):
    df = create_literal_df(spark, [("é;", 1)], "a string, b int")
    write_delimited(
        df, f"{tmp_path}/out", Dialect(delimiter=";", quote="'", encoding="cp1252")
    )
    assert read_folder_contents(tmp_path) == {"out/part-0.csv": b"a;b\r\n'\xe9;';1\r\n"}


def test_failed_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("lost")

    write_test_files(tmp_path, {"a": b"earlier"})
    with pytest.raises(OSError, match="lost"):
        storage.write_file(f"{tmp_path}/a", failing_chunks())
    assert read_folder_contents(tmp_path) == {"a": b"earlier"}


@pytest.mark.parametrize(("pauses_until_present", "arrives"), [(4, True), (5, False)])
def test_copy_makes_five_attempts_with_exponential_backoff(
    tmp_path, monkeypatch, pauses_until_present, arrives
):
    delays = []

    def fake_sleep(seconds):
        delays.append(seconds)
        if len(delays) == pauses_until_present:
            write_test_files(tmp_path, {"source": b"x"})

    monkeypatch.setattr(file_sinks, "sleep", fake_sleep)
    _, error = FileCopier().copy(f"{tmp_path}/source", f"{tmp_path}/target", 1)
    assert delays == [1, 2, 4, 8]
    assert (error is None) == (tmp_path / "target").exists() == arrives


def test_copy_fails_if_file_changed_after_listing(spark, tmp_path):
    write_test_files(tmp_path, {"in/a": b"1"})
    files_df = list_files(spark, f"{tmp_path}/in")
    write_test_files(tmp_path, {"in/a": b"12"})
    with pytest.raises(TransferError, match="changed"):
        require_copied(
            FileCopier(attempts=1).copy_all(
                files_df, safe_join(f"{tmp_path}/out", "file_path")
            )
        )


def test_retire_deletes_current_run_files_and_archives_others(spark, tmp_path):
    workspace = Workspace(spark, archive_folder=f"{tmp_path}/archive")
    write_test_files(workspace.path("own"), {"a": b"own"})
    write_test_files(tmp_path, {"other/b": b"foreign"})
    workspace.retire(
        create_literal_df(
            spark, [(workspace.path("own/a"),), (f"{tmp_path}/other/b",)], "path string"
        )
    )
    assert (
        read_folder_contents(workspace.path("own"))
        == read_folder_contents(tmp_path / "other")
        == {}
    )
    assert list(read_folder_contents(tmp_path / "archive").values()) == [b"foreign"]


def test_retire_keeps_every_version_inside_archive_folder(spark, tmp_path, monkeypatch):
    retirement = Workspace(spark, archive_folder=f"{tmp_path}/archive").retirement
    (tmp_path / "a/b").mkdir(parents=True)
    monkeypatch.chdir(tmp_path / "a/b")
    for content in (b"first", b"second"):
        write_test_files(tmp_path, {"file": content})
        retirement.retire("../../file")
    assert sorted(read_folder_contents(tmp_path / "archive").values()) == [
        b"first",
        b"second",
    ]


def test_file_system_is_resolved_from_uri_scheme():
    storage.write_file("mock:///in/a b%20", [b"12", b"3"])
    storage.move_file("mock:///in/a b%20", "mock:///out/sub/a")
    assert [entry[:3] for entry in storage.entries("mock:///out", recursive=True)] == [
        ("sub", True, None),
        ("sub/a", False, 3),
    ]
    assert storage.read_range("mock:///out/sub/a", 1, 3) == b"23"


def test_retire_rejects_external_files_without_archive_folder(spark, workspace):
    external_path = workspace.path("../neighbour")
    local(external_path).write_bytes(b"foreign")
    with pytest.raises(ForeignFileError, match="neighbour is not from this run"):
        workspace.retire(create_literal_df(spark, [(external_path,)], "path string"))
    assert local(external_path).read_bytes() == b"foreign"


def test_workspace_is_under_checkpoint_dir(spark, workspace):
    assert local(workspace.path("a")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_results_cleanup_preserves_earlier_results(spark):
    earlier_df = cluster.pin(spark.range(3))
    with cluster.temporary_results(spark):
        cluster.store(spark.range(3))
        temp_dir = cluster.get_shared_folder(spark)
        assert read_folder_contents(temp_dir)
    assert not local(temp_dir).exists()
    assert earlier_df.count() == cluster.pin(earlier_df).count() == 3


def test_stray_quote_record_in_split_file_is_counted_and_quarantined_without_loading(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "SPLIT_BYTES", 64)
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 256)
    write_test_files(
        tmp_path,
        {
            "to the end": b'n\n1\n"' + b"2\n" * 500,
            "closed": b'n\n"' + b"2\n" * 500 + b'"\n3\n4',
        },
    )
    files_df = list_files(spark, str(tmp_path))
    counts_df = records.with_record_count(files_df, '"')
    assert_rows_equal(
        counts_df.select("file_path", "record_count"),
        [("to the end", 2), ("closed", 3)],
    )
    parsed_df = parse_quoted_files(files_df, StructType.fromDDL("n int")).select(
        "record_no", "n", "status"
    )
    rejected = [(record_no, None, "bad_field_count") for record_no in (1, 2)]
    assert_rows_equal(parsed_df, [(1, 1, "ok"), (2, 3, "ok"), (3, 4, "ok"), *rejected])
    with pytest.raises(BadFileError, match="too long"):
        cluster.pin(records.read_records(files_df, [], '"'))


def test_oversized_record_is_quarantined_with_byte_range(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "SPLIT_BYTES", 64)
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 256)
    # The stray quotes are synthetic test data.
    closed = b'"' + b"2\n" * 500 + b'"\r\n'
    unclosed = b'"' + b"4\n" * 500
    write_test_files(tmp_path, {"file": b"n\n1\n" + closed + b"3\n" + unclosed})
    parsed_df = parse_quoted_files(
        list_files(spark, str(tmp_path)), StructType.fromDDL("n int")
    )
    saved_rows = (
        save_with_quarantine(workspace, parsed_df, workspace.path("t"), [])
        .orderBy("record_no")
        .collect()
    )
    assert [
        row.oversized and storage.read_range(*row.oversized) for row in saved_rows
    ] == [None, closed, None, unclosed]


def test_head_readers_skip_or_raise_on_oversized_record(spark, tmp_path):
    write_test_files(
        tmp_path,
        {"file": b"first\n" + b"x" * (records.MAX_RECORD_BYTES + 1) + b"\nlast\n"},
    )
    files_df = list_files(spark, str(tmp_path))
    assert records.with_record_at(files_df, 1, followed_by=2).first().raw == b"first"
    assert records.with_record_at(files_df, 2, first_bytes=3).first().raw == b"xxx"
    assert records.with_record_at(files_df, 3).first().raw == b"last"
    for full_record_df in (
        records.with_record_at(files_df, 2),
        check_files(files_df, ["first"], "first"),
    ):
        with pytest.raises(BadFileError, match="record 2 of .* too long"):
            cluster.pin(full_record_df)


def test_iter_records_reads_file_lazily(tmp_path, monkeypatch):
    write_test_files(tmp_path, {"cards": b"line\n" * 100_000})
    end_offsets, read_range = [], storage.read_range
    monkeypatch.setattr(
        storage,
        "read_range",
        lambda *args: end_offsets.append(args[-1]) or read_range(*args),
    )
    assert (
        list(itertools.islice(records.iter_records(f"{tmp_path}/cards", 500_000), 2))
        == [b"line"] * 2
    )
    assert max(end_offsets) <= 4096
    assert (
        list(records.iter_records(f"{tmp_path}/cards", 500_000)) == [b"line"] * 100_000
    )


def test_unordered_rows_are_numbered_without_shuffle(spark, monkeypatch):
    pinned_dfs = []
    monkeypatch.setattr(
        "quayside.operators.ordering.pin",
        lambda df: pinned_dfs.append(df) or cluster.pin(df),
    )
    numbered_df = number_rows(
        spark.range(0, 20, 1, 3).selectExpr("id", "id % 2 AS day"),
        ["day"],
        [],
        few_groups=True,
    )
    assert_rows_equal(
        numbered_df.select("id", "_row_no"),
        [(number, number // 2 + 1) for number in range(20)],
    )
    assert len(pinned_dfs) == 1 and "Exchange" not in get_executed_plan(pinned_dfs[0])
