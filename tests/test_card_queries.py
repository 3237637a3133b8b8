"""Test the card queries against SQL or pure-Python reference implementations over all input lines."""

import hashlib
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.cards import queries
from quayside.streaming.queries import stream_key_files
from tests.support import crypto
from tests.support.checks import assert_rows_equal
from tests.support.landed import get_files_by_suffix, read_archive_members

pytestmark = pytest.mark.usefixtures("query_paths")

NULL_MARKERS = "NA,N/A,n/a,NULL,null,NaN,nan,-NaN,-nan,None,<NA>,#NA,#N/A,#N/A N/A,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN"


@pytest.fixture(scope="module")
def files(tables):
    """Map (feed, date, file number) to the file's lines keyed by line number, with both levels sorted."""
    lines_by_file = defaultdict(dict)
    for *file_key, line_no, line in sorted(
        tuple(row.values()) for row in tables["card_lines"]
    ):
        lines_by_file[tuple(file_key)][line_no] = line
    return lines_by_file


@pytest.fixture(scope="module")
def device(tables):
    return defaultdict(
        bytes,
        {
            row["wrapped_key"]: (row["clear_key"] or "").encode()
            for row in tables["hsm_keys"]
        },
    )


def field(line, start, end, strip_chars=" \t"):
    return line[start - 1 : end].decode("cp1252", "replace").strip(strip_chars)


def encrypt_with_date_key(plaintext, day):
    return crypto.encrypt_ecb_hex(hashlib.sha256(str(day).encode()).digest(), plaintext)


def group_lines_by_delivery(files, feed_prefix, line_slice):
    lines_by_delivery = defaultdict(list)
    for (feed, day, _), lines in files.items():
        if feed.startswith(feed_prefix):
            lines_by_delivery[feed, day] += list(lines.values())[line_slice]
    return lines_by_delivery


def expected_key_rows(lines, day, hsm_keys):
    wrapped_keys = dict.fromkeys(
        filter(None, (field(line, 1501, 1532) for line in lines))
    )
    return [
        (
            key_no,
            key,
            str(day),
            str(date.today()),
            encrypt_with_date_key(hsm_keys[key], day),
        )
        for key_no, key in enumerate(wrapped_keys, 1)
    ]


def expected_card_numbers(files, hsm_keys):
    for (feed, day, file_no), lines in files.items():
        for line_no, line in lines.items():
            if not line.startswith(b"02"):
                continue
            first_line = next(iter(lines.values()))
            key = hsm_keys[
                (
                    field(line, 1501, 1532, " ")
                    if feed.startswith("cardtxn_")
                    else field(first_line, 66, 97, " ")
                )
            ]
            if len(key) != 32:
                status, card_number = "no_key", None
            elif not re.fullmatch(rb"[0-9a-fA-F]{32}", line[14:46]):
                status, card_number = "bad_cipher", None
            else:
                plaintext = crypto.decrypt_block(
                    key, bytes.fromhex(line[14:46].decode())
                )
                status, card_number = (
                    ("ok", plaintext) if plaintext.isdigit() else ("bad_number", None)
                )
            yield (feed, day, file_no, line_no), status, card_number


def test_fixed_width_load(spark, data_dir, files):
    layout = [
        (3, 14, r"[+-]?\d+", int),
        (47, 76, r".*", str),
        (77, 84, r"\d{8}", date.fromisoformat),
        (85, 97, r"[+-]?\d+(\.\d\d?)?", Decimal),
        (98, 101, r"[+-]?\d+", int),
        (102, 102, r"[YN]", "Y".__eq__),
    ]

    def parse_line(line):
        values, error_count = [], 0
        for start, end, pattern, convert in layout:
            text = field(line, start, end)
            try:
                is_missing = not text or text in NULL_MARKERS.split(",")
                values.append(
                    None
                    if is_missing
                    else convert(re.fullmatch(pattern, text, re.ASCII | re.DOTALL)[0])
                )
            except (TypeError, ValueError):
                values.append(None)
                error_count += 1
        return *values, error_count

    expected = [
        (*file_key, line_no, *parse_line(line))
        for file_key, lines in files.items()
        for line_no, line in [*lines.items()][1:-1]
    ]
    assert_rows_equal(queries.fixed_width_load(spark, data_dir), expected)


def test_legacy_charset_convert(spark, data_dir, files):
    expected = []
    for delivery_key, lines in group_lines_by_delivery(files, "", slice(1, -1)).items():
        text = "".join(line.decode("cp1252", "replace") + "\n" for line in lines)
        non_ascii_count = len(text) - len(text.encode("ascii", "ignore"))
        content = text.encode()
        expected.append(
            (
                *delivery_key,
                len(lines),
                non_ascii_count,
                text.count("\ufffd"),
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert_rows_equal(queries.legacy_charset_convert(spark, data_dir), expected)


def test_key_file_from_header(spark, data_dir, files, device):
    expected = []
    for (feed, day), lines in group_lines_by_delivery(
        files, "cardmst_", slice(None, -1)
    ).items():
        key = field(lines[0], 66, 97) if lines else ""
        encrypted = encrypt_with_date_key(device[key], day)
        status = "ok" if encrypted else "unusable" if key else "no_key"
        expected.append(
            (f"{feed}_{day:%Y%m%d}", str(day), str(date.today()), encrypted, status)
        )
    assert_rows_equal(queries.key_file_from_header(spark, data_dir), expected)


def test_key_file_from_body(spark, data_dir, files, device):
    expected = [
        (f"{feed}_{day:%Y%m%d}", *row)
        for (feed, day), lines in group_lines_by_delivery(
            files, "cardtxn_", slice(1, -1)
        ).items()
        for row in expected_key_rows(lines, day, device)
    ]
    assert_rows_equal(queries.key_file_from_body(spark, data_dir), expected)


def test_key_file_from_archive(spark, data_dir, tables, device):
    expected = []
    for path, content in get_files_by_suffix(tables, ".zip"):
        try:
            day = datetime.strptime(path[-13:], "_%Y%m%d.zip").date()
        except ValueError:
            continue
        members = sorted((read_archive_members(content) or {}).items())
        card_files = [
            data
            for name, data in members
            if re.fullmatch(r"(.*/)?cardtxn_[^/]*\.txt", name)
        ]
        lines = [
            line
            for data in card_files
            for line in data.removesuffix(b"\n").split(b"\n")[1:-1]
        ]
        expected += [(path, *row) for row in expected_key_rows(lines, day, device)]
    assert_rows_equal(queries.key_file_from_archive(spark, data_dir), expected)


def test_key_file_handover(spark, data_dir, files, device):
    decryption_results = defaultdict(list)
    for (feed, day, _), lines in files.items():
        for line in lines.values():
            key, ciphertext = field(line, 1501, 1532), field(line, 15, 46)
            clear_key = device.get(key) or b""
            if (
                feed.startswith("cardtxn_")
                and line.startswith(b"02")
                and key
                and len(clear_key) == 32
            ):
                is_hex = re.fullmatch("[0-9a-fA-F]{32}", ciphertext)
                card_number = (
                    crypto.decrypt_block(clear_key, bytes.fromhex(ciphertext))
                    if is_hex
                    else b""
                )
                decryption_results[feed, day, key].append(card_number.isdigit())
    header = "'KEY_DATE';'MADE_ON';'KEY';'WRAPPED';'FILE'"
    expected = [
        (
            feed,
            day,
            key,
            encrypt_with_date_key(device[key], day),
            header,
            len(results),
            sum(results),
        )
        for (feed, day, key), results in decryption_results.items()
    ]
    assert_rows_equal(queries.key_file_handover(spark, data_dir), expected)


def test_stream_key_files(spark, data_dir, files, device):
    expected = [
        (feed, key_date, key, encrypted)
        for (feed, day), lines in group_lines_by_delivery(
            files, "cardtxn_", slice(None)
        ).items()
        for _, key, key_date, _, encrypted in expected_key_rows(
            [line for line in lines if line[:2] == b"02"], day, device
        )
    ]
    assert_rows_equal(stream_key_files(spark, data_dir), expected)


def test_card_number_decrypt_mask(spark, data_dir, files, device):
    expected = [
        (
            *line_key,
            status,
            card_number
            and (
                b"%s-%s**-****-%s"
                % (card_number[:4], card_number[4:6], card_number[12:])
            ).decode(),
        )
        for line_key, status, card_number in expected_card_numbers(files, device)
    ]
    assert_rows_equal(queries.card_number_decrypt_mask(spark, data_dir), expected)


def test_card_number_rekey(spark, data_dir, files, device):
    expected = [
        (*line_key, encrypt_with_date_key(card_number, line_key[1]))
        for line_key, _, card_number in expected_card_numbers(files, device)
    ]
    assert_rows_equal(queries.card_number_rekey(spark, data_dir), expected)


def test_field_pad_encrypt(spark, data_dir, tables):
    def pad_and_encrypt(code):
        if code is None:
            return None, None, "missing"
        padded = code.rjust(16).replace(" ", "0")
        ciphertext = crypto.encrypt_ecb_hex(
            queries.EXAMPLE_KEY.encode(), padded.encode()
        )
        return padded, ciphertext, "ok" if ciphertext else "bad_length"

    results = {
        code: pad_and_encrypt(code)
        for code in {row["debtor_code"] for row in tables["purchase_refs"]}
    }
    expected = [
        (row["pur_ref_no"], row["version_no"], *results[row["debtor_code"]])
        for row in tables["purchase_refs"]
    ]
    assert_rows_equal(queries.field_pad_encrypt(spark, data_dir), expected)
