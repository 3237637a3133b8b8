"""Check every query that has a SQL equivalent against DuckDB."""

import csv
import importlib
import io

import pytest

from quayside.plans.queries import control_file_from_query
from tests.support.checks import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("query_paths")

PACKAGES = "cards control extracts inbound plans publishing runs schedule streaming transfers".split()


def iter_queries_with_sql():
    for package in PACKAGES:
        queries_module, sql_module = (
            importlib.import_module(f"quayside.{package}.{name}")
            for name in ("queries", "expected_sql")
        )
        for name, query in vars(queries_module).items():
            if (
                callable(query)
                and hasattr(sql_module, name.upper())
                and not name.startswith("_")
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)


def test_control_file_from_query_matches_csv_writer_output(spark, data_dir, duck):
    def format_csv_row(fields) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            delimiter="|",
            quoting=csv.QUOTE_ALL,
            escapechar="\\",
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    totals = duck.sql("""
        SELECT trns_date, client_code, count(*), sum(fac_fee_amt), count(*) / sum(count(*)) OVER ()
        FROM purchase_refs WHERE trns_date <= '2025-04-18' GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
    """)
    rows = [
        ("pos_date", "client", "record_count", "fee_total", "share"),
        *totals.fetchall(),
    ]
    assert_rows_equal(
        control_file_from_query(spark, data_dir), enumerate(map(format_csv_row, rows))
    )
