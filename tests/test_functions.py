"""Check column expressions against known values and the standard library."""

import csv
import io
import posixpath
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.errors import ConfigError
from quayside.functions import ciphers, dates, paths, text
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect
from quayside.schedule.holidays import BusinessCalendar
from quayside.schedule.placeholders import DatedQuery, date_context, fill_placeholders
from quayside.sources.datasets import create_literal_df
from tests.support import crypto
from tests.support.checks import get_executed_plan


@pytest.fixture
def apply(spark):
    def evaluate(func, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(func(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize("quoting", ["minimal", "all", "nonnumeric", "none"])
@pytest.mark.parametrize(
    ("delimiter", "quote", "escape"),
    [("|", '"', "\\"), ("\t", "'", "$"), (":", '"', "\\")],
)
def test_record_formatting_matches_csv_module(spark, quoting, delimiter, quote, escape):
    rows = [
        (
            "a|b\t'\"\\$\r\n:",
            1,
            Decimal("1.50"),
            True,
            datetime(2025, 3, 30, 2, 30, 0, 100),
            date(2025, 1, 2),
        ),
        (" ไทย ", -1, Decimal("0.00"), False, datetime(2025, 1, 1), None),
        ("", None, None, None, None, None),
    ]
    df = create_literal_df(
        spark,
        rows,
        "`a.b` string, n int, d decimal(9,2), b boolean, t timestamp_ntz, day date",
    )
    dialect = Dialect(delimiter, quote, quoting, escape)
    expected = io.StringIO()
    quoting_mode = getattr(csv, f"QUOTE_{quoting.upper()}")
    csv.writer(
        expected,
        delimiter=delimiter,
        quotechar=quote,
        escapechar=escape,
        quoting=quoting_mode,
    ).writerows([df.columns, *rows])
    records = [
        row[0] + "\r\n" for row in df.select(dialect.record(df.schema)).collect()
    ]
    assert dialect.header_line(df.columns) + "".join(records) == expected.getvalue()


def test_single_empty_field_is_quoted(apply):
    assert apply(
        lambda value: Dialect().record_of_texts(F.array(value)), ["", None, "a"]
    ) == ['""', '""', "a"]


def test_quoted_fields_round_trip(apply):
    values = ["", '"', '"|"', "\\", '\\"\\\\', "a\r\nb", '""' * 20_000]

    def format_record(value):
        return QUOTED_PIPE_DIALECT.record_of_texts(F.array_repeat(value, 3))

    assert (
        apply(
            lambda value: QUOTED_PIPE_DIALECT.field_at(format_record(value), 1), values
        )
        == values
    )
    parsed_fields = apply(
        lambda value: F.transform(
            QUOTED_PIPE_DIALECT.split(format_record(value)), QUOTED_PIPE_DIALECT.unquote
        ),
        values,
    )
    assert parsed_fields == [[value] * 3 for value in values]


@pytest.mark.parametrize(
    "settings",
    [{"delimiter": "||"}, {"quote": ","}, {"quoting": "some"}, {"encoding": "none"}],
)
def test_rejects_invalid_dialects(settings):
    with pytest.raises(ConfigError):
        Dialect(**settings)


def test_aes_matches_fips_197_vector(apply):
    key = bytes(range(32))
    plaintext = bytes(range(0, 256, 17))
    ciphertext = "8ea2b7ca516745bfeafc49904b496089"
    assert crypto.encrypt_ecb_hex(key, plaintext) == ciphertext
    hex_key = ciphers.aes_key(key.hex(), "hex")
    encrypted = apply(
        lambda value: ciphers.encrypt_to_hex(value, hex_key),
        [plaintext * 2, plaintext[1:], b""],
        "binary",
    )
    assert encrypted == [ciphertext * 2, None, None]
    assert apply(
        lambda value: ciphers.decrypt_blocks(F.unhex(value), hex_key), [ciphertext * 2]
    ) == [plaintext * 2]


# Known test vectors for the key-file format. The keys and the card number are test values, not real secrets.
@pytest.mark.parametrize(
    ("plain", "key", "key_type", "cipher"),
    [
        (
            "4124660900004114",
            "20240207125139000000000000000000",
            "text",
            "5d7a0d73e5e769d5651ea51ab0038dce",
        ),
        (
            "20240207125139000000000000000000",
            "c3b16720310a8735859e16cc2857aa75b3e7b6ac46174cf4a61447ca0cb25de1",
            "hex",
            "25eb494fc0b43f5c30d414a95ad09114f19f184d624ce372b38d2948318426df",
        ),
    ],
)
def test_encrypts_with_text_and_hex_keys(apply, plain, key, key_type, cipher):
    assert apply(
        lambda value: ciphers.encrypt_to_hex(value, ciphers.aes_key(key, key_type)),
        [plain],
    ) == [cipher]


@pytest.mark.parametrize(
    ("key", "key_type"), [("0" * 32, "base64"), ("x" * 32, "hex"), ("short", "text")]
)
def test_rejects_invalid_aes_keys(key, key_type):
    with pytest.raises(ConfigError):
        ciphers.aes_key(key, key_type)


@pytest.mark.parametrize("charset", ["cp1252", "tis-620", "latin-1", "cp037", "utf-8"])
def test_decode_matches_python_codecs(apply, charset):
    samples = [bytes(range(256)), bytes(range(128)), "é".encode(), b"\x80", b""]
    decoded = apply(lambda value: text.decode(value, charset), samples, "binary")
    assert decoded == [raw.decode(charset, "replace") for raw in samples]


def test_mask_inserts_literals_without_consuming_input(apply):
    assert apply(lambda value: text.mask(value, "(%%) **-%"), ["12345", None]) == [
        "(12) **-5",
        None,
    ]


def test_extension_matches_posixpath_splitext(apply):
    names = ["a.csv", "a", ".a", "..a", "..a.b", "a.", "a..b", "...", "x.y/a", "a.b\n"]
    assert apply(paths.extension, names) == [
        posixpath.splitext(name)[1] for name in names
    ]


def test_path_segment_escaping_round_trips(apply):
    values = ["plain", "", ".", "..", "a/b", "%2F", "%", "%.."]
    segments = apply(paths.segment, values)
    assert not any("/" in segment or segment in ("", ".", "..") for segment in segments)
    assert apply(paths.segment_value, segments) == values


def test_safe_join_rejects_path_traversal(apply):
    with pytest.raises(SparkRuntimeException, match="leads outside"):
        apply(lambda value: paths.safe_join("/folder", value), ["a/../../b"])


def test_format_date_uses_job_date_format(apply):
    formats = [None, "YYYY-M-D", "D.M.YYYY", "YYYY-MM", "DDMMYYYY"]
    formatted = apply(
        lambda value: dates.format_date(F.lit(date(2025, 4, 1)), value), formats
    )
    assert formatted == ["20250401", "2025-4-1", "1.4.2025", "2025-04", "01042025"]


@pytest.mark.parametrize(
    "value", ["2025-4-1", "20250401", "2025-02-30", "2025-04-01 ", datetime(2025, 4, 1)]
)
def test_rejects_invalid_business_dates(value):
    with pytest.raises(ConfigError):
        dates.parse_business_date(value)


def test_placeholders_match_date_columns(apply):
    day = date(2023, 10, 31)
    assert (
        fill_placeholders("{{pos_dt}} {{ ptn_qtr }} {{ptn_yyyy_be}}", day)
        == "2023-10-31 04 2566"
    )
    parts = apply(
        lambda value: F.array(*dates.date_parts(value).values()), [day], "date"
    )
    assert parts == [list(date_context(day).values())[1:]]
    with pytest.raises(ConfigError, match="typo"):
        fill_placeholders("{{ typo }}", day)


@pytest.mark.parametrize("given", [{}, {"text": "SELECT 1", "file": "query.sql"}])
def test_dated_query_requires_exactly_one_of_text_or_file(given):
    with pytest.raises(ConfigError):
        DatedQuery(**given)


@pytest.mark.parametrize("offset", [-23, -1, 0, 1, 7])
@pytest.mark.parametrize("closed", [[], [0, 1, 4, 5, 5, 7, 8, 9, 10, 11, 14, 30]])
def test_business_day_shift_matches_numpy(apply, offset, closed):
    monday = date(2024, 8, 19)
    holidays, days = (
        [monday + timedelta(n) for n in day_offsets]
        for day_offsets in (closed, range(-10, 45))
    )
    expected = np.busday_offset(
        days, offset, roll="backward" if offset > 0 else "forward", holidays=holidays
    )
    assert (
        apply(lambda day: BusinessCalendar(holidays).shift(day, offset), days, "date")
        == expected.tolist()
    )


def test_aes_key_is_not_exposed_in_query_plan(spark):
    # Dummy key for this test.
    key = "k" * 32
    df = spark.range(3).select(
        ciphers.encrypt_to_hex(F.lpad("id", 16, "0"), ciphers.aes_key(key))
    )
    plans = get_executed_plan(df) + df._jdf.queryExecution().toString()
    assert "6b6b6b6b" not in plans.lower() and "kkkk" not in plans


def test_double_formatting_matches_csv_module(spark):
    rng = np.random.default_rng(0)
    numbers = [
        12345678.9,
        1e-4,
        2.5e-5,
        1e-6,
        1.0,
        100.0,
        0.0,
        -0.0,
        1e15,
        1e16,
        1e23,
        2e23,
        5e-324,
        2.0**-44,
    ]
    numbers += [
        0.1 + 0.2,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
        *(np.arange(1, 2000) / 118_803).tolist(),
    ]
    numbers += (
        rng.normal(size=20_000) * 10.0 ** rng.integers(-30, 30, 20_000)
    ).tolist()
    df = create_literal_df(spark, enumerate(numbers), "id int, number double")
    expected = io.StringIO()
    csv.writer(expected).writerows(enumerate(numbers))
    actual = [row[0] for row in df.select(Dialect().record(df.schema)).collect()]
    assert [
        pair
        for pair in zip(actual, expected.getvalue().splitlines(), strict=True)
        if pair[0] != pair[1]
    ] == []
