"""Test helpers for DataFrame assertions, local file access and query plan inspection."""

import json
import re
from collections import Counter
from pathlib import Path


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(map(_to_hashable, df.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {str(unexpected[:4])[:900]}\nmissing: {str(missing[:4])[:900]}"


def assert_matches_sql(df, connection, sql):
    relation = connection.sql(sql)
    expected = relation.fetchall()
    assert expected, "the data gives this query nothing to do"
    assert df.columns == relation.columns
    assert_rows_equal(df, expected)


def local(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def write_test_files(folder, contents):
    for name, content in contents.items():
        path = local(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def read_folder_contents(folder) -> dict[str, bytes]:
    root = local(folder)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_report(workspace, name) -> list[dict]:
    part_files = (local(workspace.report_folder) / name).rglob("part-*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle. The DataFrame must not have been executed yet."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput(.*)", plan)
    ]
