"""Check the queries on landed files against SQL or a pure Python reference run over all files."""

import hashlib
import posixpath
import re
import tracemalloc
from datetime import date

import pytest

from quayside.inbound import openpgp, queries
from quayside.sinks.tables import Table
from tests.support import crypto
from tests.support.checks import assert_rows_equal
from tests.support.landed import get_files_by_suffix, read_archive_members

pytestmark = pytest.mark.usefixtures("query_paths")


def split_lines(content):
    *lines, remainder = re.split(r"\r?\n", content.decode(errors="replace"))
    return lines + [remainder] * bool(remainder)


def size_and_sha256(content):
    return len(content), hashlib.sha256(content).hexdigest()


def unpacked_path(archive, member):
    folder, name = posixpath.split(archive)
    return f"{folder}/_tmp_{name.removesuffix('.zip')}/{member}"


def cast_fields(fields, expected_count):
    def parse_int(text, bits):
        if (
            not re.fullmatch(r"[+-]?[0-9]+", text)
            or not -(2**bits) <= int(text) < 2**bits
        ):
            raise ValueError(text)
        return int(text)

    if len(fields) != expected_count:
        return *[None] * expected_count, "bad_field_count"
    parsers = [
        lambda text: date.fromisoformat(text if text[4::3] == "--" else ""),
        lambda text: parse_int(text, 31),
    ]
    parsers += [lambda text: parse_int(text, 63), str]
    try:
        return (
            *[parse(text) if text else None for parse, text in zip(parsers, fields)],
            "ok",
        )
    except ValueError:
        return *[None] * expected_count, "bad_value"


def parse_quoted_records(text):
    """Yield the fields of each quoted, pipe-delimited record, parsing one character at a time."""
    fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "\n" and not in_quotes:
            yield [*fields[:-1], fields[-1].removesuffix("\r")]
            fields = [""]
        elif character == "|" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if fields != [""]:
        yield fields


def expected_decryption_result(tables, path, message, out_path, armored):
    sender = next(
        (row for row in tables["sender_keys"] if row["area_nm"] == path.split("/")[0]),
        None,
    )
    plaintext = crypto.decrypt(message, sender, armored)
    return (
        ("failed", None, None, None)
        if plaintext is None
        else ("ok", out_path, *size_and_sha256(plaintext))
    )


def test_delimited_file_checks(spark, data_dir, tables):
    def check_file(lines):
        header = lines[0] if lines else ""
        first_record = next(filter(None, lines[1:]), None)
        card_id_indexes = [
            index for index, name in enumerate(header.split("|")) if name == "card_id"
        ]
        card_id = (
            dict(enumerate(first_record.split("|"))).get(card_id_indexes[-1])
            if first_record and card_id_indexes
            else None
        )
        return header == "pos_dt|transactions|card_id", len(lines), card_id

    expected = [
        (path, *check_file(split_lines(content)))
        for path, content in get_files_by_suffix(tables, ".csv")
    ]
    assert_rows_equal(queries.delimited_file_checks(spark, data_dir), expected)


def test_delimited_files_load(spark, data_dir, tables, workspace, monkeypatch):
    monkeypatch.setattr(queries, "Workspace", lambda _: workspace)
    expected = []
    for path, content in get_files_by_suffix(tables, ".csv"):
        lines = split_lines(content.removeprefix(b"\xef\xbb\xbf"))
        for line_no, line in enumerate(lines[1:], 2):
            if line and lines[0] != "pos_dt|transactions|card_id":
                expected.append((path, line_no, None, None, None, "bad_header"))
            elif line:
                expected.append(
                    (
                        path,
                        line_no,
                        *cast_fields(
                            [field.strip(" ") for field in line.split("|")], 3
                        ),
                    )
                )
    assert_rows_equal(queries.delimited_files_load(spark, data_dir), expected)

    lines = {
        path: split_lines(content)
        for path, content in get_files_by_suffix(tables, ".csv")
    }
    rejected = [
        (lines[path][line_no - 1], status)
        for path, line_no, *_, status in expected
        if status != "ok"
    ]
    stored_df = Table(workspace, workspace.path("card_activity")).read()
    assert_rows_equal(
        stored_df.filter("status <> 'ok'").select("text", "status"), rejected
    )


def test_quoted_files_load(spark, data_dir, tables):
    def unquote(field):
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        return (
            (field[1:-1] if is_quoted else field)
            .replace('""', '"')
            .replace("\\\\", "\\")
        )

    expected = [
        (path, record_no, *cast_fields(list(map(unquote, fields)), 4))
        for path, content in get_files_by_suffix(tables, ".dat")
        for record_no, fields in enumerate(
            parse_quoted_records(content.decode(errors="replace"))
        )
        if record_no
    ]
    assert_rows_equal(queries.quoted_files_load(spark, data_dir), expected)


def test_archive_unpack(spark, data_dir, tables):
    expected = []
    for path, content in get_files_by_suffix(tables, ".zip"):
        members = read_archive_members(content)
        if members is None:
            expected.append((path, "", None, None, None, "bad"))
        else:
            expected += [
                (path, name, unpacked_path(path, name), *size_and_sha256(data), "ok")
                for name, data in members.items()
            ]
    assert_rows_equal(queries.archive_unpack(spark, data_dir), expected)


def test_nested_archive_unpack(spark, data_dir, tables):
    def walk_archive(parents, content):
        members = read_archive_members(content) if len(parents) < 16 else None
        if members is None:
            yield "!".join(parents), len(parents), "bad", None, None
        for name, data in (members or {}).items():
            if name.endswith(".zip"):
                yield from walk_archive([*parents, name], data)
            else:
                yield "!".join([*parents, name]), len(
                    parents
                ) + 1, "ok", *size_and_sha256(data)

    expected = [
        (path, *row)
        for path, content in get_files_by_suffix(tables, ".zip")
        for row in walk_archive([], content)
    ]
    assert_rows_equal(queries.nested_archive_unpack(spark, data_dir), expected)


def test_public_key_decryption(spark, data_dir, tables):
    expected = [
        (
            path,
            *expected_decryption_result(
                tables, path, content, path[:-4] + "_decrypted.txt", armored=True
            ),
        )
        for path, content in get_files_by_suffix(tables, "_pgp.txt")
    ]
    assert {row[1] for row in expected} == {"ok", "failed"}
    assert_rows_equal(queries.pgp_file_decrypt(spark, data_dir), expected)


def test_passphrase_decryption(spark, data_dir, tables):
    expected = [
        (
            path,
            *expected_decryption_result(
                tables,
                path,
                content,
                "_decrypted".join(posixpath.splitext(path[:-4])),
                armored=False,
            ),
        )
        for path, content in get_files_by_suffix(tables, ".gpg")
    ]
    assert {row[1] for row in expected} == {"ok", "failed"}
    assert_rows_equal(queries.gpg_file_decrypt(spark, data_dir), expected)


def test_archive_unpack_decrypt(spark, data_dir, tables):
    expected = [
        (
            path,
            name,
            *expected_decryption_result(
                tables,
                path,
                data,
                unpacked_path(path, name[:-4] + "_decrypted.txt"),
                armored=True,
            ),
        )
        for path, content in get_files_by_suffix(tables, ".zip")
        for name, data in (read_archive_members(content) or {}).items()
        if name.endswith("_pgp.txt")
    ]
    assert_rows_equal(queries.archive_unpack_decrypt(spark, data_dir), expected)


def test_key_derivation_at_max_s2k_count_uses_bounded_memory():
    # Synthetic passphrase and message: an AES-256 key derived with SHA-1 at the maximum S2K count.
    passphrase = "made-up words"
    salt = b"8 octets"
    s2k_count = 65_011_712
    message = [b"\xc3\x0d\x04\x09\x03\x02", salt, b"\xff", b"\xd2\x02\x01\x00"]
    tracemalloc.start()
    ((key, *_),) = openpgp.iter_cipher_chunks(message, passphrase, [])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hash_input = ((salt + passphrase.encode()) * (s2k_count // 20))[:s2k_count]
    assert (
        key
        == (
            hashlib.sha1(hash_input).digest()
            + hashlib.sha1(b"\0" + hash_input).digest()
        )[:32]
    )
    assert peak_bytes < 1 << 20
