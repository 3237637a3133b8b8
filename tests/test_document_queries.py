"""Compare the document queries with pure-Python reference implementations over all documents."""

import base64
import csv
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quayside.documents import queries
from quayside.documents.tiers import TIER_FIELDS
from quayside.runs.log import RunLog
from quayside.schedule.period import PERIOD
from quayside.sinks.tables import Table
from tests.support.checks import assert_rows_equal, read_folder_contents

pytestmark = pytest.mark.usefixtures("query_paths")

BATCH_SIZE = 50


@pytest.fixture(autouse=True)
def small_files_in_a_known_workspace(monkeypatch, workspace):
    monkeypatch.setattr(queries, "BATCH_SIZE", BATCH_SIZE)
    monkeypatch.setattr(queries, "Workspace", lambda _: workspace)


@dataclass
class RawJsonValue:
    text: str


def refuse(constant):
    raise ValueError(constant)


@pytest.fixture(scope="module")
def documents(tables):
    parsed = {}
    for row in sorted(tables["campaign_docs"], key=lambda row: row["doc_seq"]):
        try:
            value = json.loads(
                row["doc_json"],
                parse_int=RawJsonValue,
                parse_float=RawJsonValue,
                parse_constant=refuse,
            )
        except ValueError:
            continue
        if isinstance(value, dict):
            parsed[row["doc_seq"]] = value
    return parsed


def text_at(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def parse_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?Z", text or "", re.ASCII
    )
    try:
        return match and datetime(
            *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0")[:6])
        )
    except ValueError:
        return None


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, RawJsonValue)
        else json.dumps(value, ensure_ascii=False)
    )


def cell(value):
    if timestamp := parse_timestamp(text_at(value, "$date")):
        return str(timestamp)
    return text_at(value, "$oid") or (
        ""
        if value is None
        else str(value) if isinstance(value, str | bool) else compact(value)
    )


def plain(value):
    if isinstance(value, list):
        return list(map(plain, value))
    if not isinstance(value, dict):
        return value
    if timestamp := parse_timestamp(text_at(value, "$date")):
        return timestamp.isoformat()
    if "$timestamp" in value:
        return "Timestamp({t.text}, {i.text})".format(**value["$timestamp"])
    if "$binary" in value:
        return base64.b64decode(value["$binary"]["base64"]).decode(errors="ignore")
    return text_at(value, "$oid") or {key: plain(item) for key, item in value.items()}


def assign_batch_positions(documents):
    return [
        (index // BATCH_SIZE, index % BATCH_SIZE + 1, doc)
        for index, doc in enumerate(documents.values())
    ]


def get_latest_documents(documents):
    return {
        doc_id: document
        for document in documents.values()
        if (doc_id := text_at(document, "_id", "$oid"))
    }


def step(key):
    return "/" + key.replace("~", "~0").replace("/", "~1")


def test_json_extract(spark, data_dir, documents, tables, workspace):
    expected = [
        (part, row_no, compact(plain(document)))
        for part, row_no, document in assign_batch_positions(documents)
    ]
    assert_rows_equal(queries.document_extract_json(spark, data_dir), expected)
    rejected = [
        tuple(row.values())
        for row in tables["campaign_docs"]
        if row["doc_seq"] not in documents
    ]
    assert_rows_equal(Table(workspace, workspace.path("quarantine")).read(), rejected)


def test_incremental_extract(spark, data_dir, documents, workspace):
    dated_docs = [
        (updated_at.date(), doc)
        for doc in documents.values()
        if (updated_at := parse_timestamp(text_at(doc, "updated_at", "$date")))
    ]
    expected, received_total = [], 0
    for day in PERIOD:
        count = (
            0
            if day == date(2025, 4, 8)
            else sum(updated_date == day for updated_date, _ in dated_docs)
        )
        file_count = 0 if day == date(2025, 4, 8) else max(-(-count // 100), 1)
        source_total = sum(updated_date <= day for updated_date, _ in dated_docs)
        received_total = received_total + count
        expected.append(
            (
                day,
                file_count,
                count,
                source_total,
                received_total,
                source_total - received_total,
            )
        )
    assert_rows_equal(queries.document_incremental_extract(spark, data_dir), expected)

    lines = [
        compact(plain(doc))
        for updated_date, doc in dated_docs
        if updated_date == date(2025, 4, 1)
    ][:100]
    published = read_folder_contents(workspace.path("campaigns/target"))
    assert published[
        "campaigns_20250401_part-0.json"
    ].decode() == "[\n%s\n]\n" % ",\n".join(lines)
    log_df = RunLog(workspace, workspace.path("campaigns/run_log")).load()
    assert_rows_equal(
        log_df.select("pos_dt", "job_status"), [(str(day), "SUCCESS") for day in PERIOD]
    )


def test_sparse_extract(spark, data_dir, documents):
    def format_record(cells):
        return "|".join(
            '"' + text.replace("\\", "\\\\").replace('"', '""') + '"' for text in cells
        )

    columns = list(
        dict.fromkeys(key for document in documents.values() for key in document)
    )
    expected = [
        (part, row_no, format_record(cell(doc.get(name)) for name in columns))
        for part, row_no, doc in assign_batch_positions(documents)
    ]
    headers = {(part, 0, format_record(columns)) for part, _, _ in expected}
    assert_rows_equal(
        queries.document_extract_sparse_csv(spark, data_dir), [*expected, *headers]
    )


def test_leading_tier_extract(spark, data_dir, documents):
    def format_cells(document):
        tiers = [tier for tier in document.get("tiers") or [] if isinstance(tier, dict)]
        top_level_values = [
            text_at(document, "_id", "$oid"),
            *map(document.get, ("campaign_id", "cis_id", "campaign_name")),
        ]
        return map(
            cell,
            top_level_values
            + [
                next((tier[name] for tier in tiers if name in tier), None)
                for name in TIER_FIELDS
            ],
        )

    expected = [
        (part, row_no, *format_cells(document))
        for part, row_no, document in assign_batch_positions(documents)
    ]
    assert_rows_equal(queries.document_extract_tiers_csv(spark, data_dir), expected)


def test_time_window(spark, data_dir, documents, workspace):
    expected = [
        (
            seq,
            text_at(document, "_id", "$oid"),
            text_at(document, "campaign_id"),
            updated_at,
            "2025-04-01",
        )
        for seq, document in documents.items()
        if (updated_at := parse_timestamp(text_at(document, "updated_at", "$date")))
        and datetime(2025, 4, 1)
        <= updated_at
        <= datetime(2025, 4, 1, 23, 59, 59, 999_000)
    ]
    assert_rows_equal(queries.document_extract_time_window(spark, data_dir), expected)
    columns = ["_id", "campaign_id", "updated_at"]
    published = read_folder_contents(workspace.path("campaigns/target"))
    records = [
        [*(cell(documents[seq].get(name)) for name in columns), "2025-04-01"]
        for seq, *_ in expected
    ]
    first_file = published["campaign_changes_20250401_part-0.csv"].decode().splitlines()
    assert list(csv.reader(first_file, delimiter="|")) == [
        [*columns, "pos_date"],
        *records[:BATCH_SIZE],
    ]


def test_control_totals(spark, data_dir, documents):
    days = [
        updated_at.date()
        for doc in documents.values()
        if (updated_at := parse_timestamp(text_at(doc, "updated_at", "$date")))
    ]
    totals_df = queries.document_control_totals(spark, data_dir)
    control_time = totals_df.first().control_time
    assert_rows_equal(
        totals_df,
        [
            (str(day), days.count(day), control_time, f"campaigns_{day:%Y%m%d}.ctl")
            for day in set(days)
        ],
    )


def test_field_order(spark, data_dir, documents):
    occurrences_by_field = defaultdict(list)
    for seq, document in documents.items():
        for name, value in document.items():
            occurrences_by_field[name].append((seq, value is None))
    expected = [
        (
            name,
            position,
            occurrences[0][0],
            len(occurrences),
            sum(is_null for _, is_null in occurrences),
        )
        for position, (name, occurrences) in enumerate(occurrences_by_field.items(), 1)
    ]
    assert_rows_equal(queries.document_field_order(spark, data_dir), expected)


def test_iso_timestamps(spark, data_dir, documents):
    def find_timestamps(path, fields):
        for key, value in fields.items():
            if isinstance(value, str) and parse_timestamp(value):
                yield path + step(key), parse_timestamp(value)
            elif isinstance(value, dict):
                yield from find_timestamps(path + step(key), value)
            elif isinstance(value, list):
                for index, item in enumerate(value):
                    yield from find_timestamps(
                        f"{path}{step(key)}/{index}",
                        item if isinstance(item, dict) else {},
                    )

    expected = [
        (seq, *match)
        for seq, document in documents.items()
        for match in find_timestamps("", document)
    ]
    assert_rows_equal(queries.document_iso_timestamps(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, documents):
    type_names = {
        type(None): "null",
        bool: "boolean",
        RawJsonValue: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    types_by_path = defaultdict(lambda: defaultdict(list))

    def collect_types(seq, path, value):
        bson_types = [
            bson_type
            for bson_type in ("ref", "oid", "date", "timestamp", "binary")
            if isinstance(value, dict) and f"${bson_type}" in value
        ]
        value_type = bson_types[0] if bson_types else type_names[type(value)]
        types_by_path[path][value_type].append(seq)
        children = (
            value.items()
            if value_type == "object"
            else [("*", item) for item in value] if value_type == "array" else []
        )
        for key, item in children:
            collect_types(seq, path + step(key), item)

    for seq, document in documents.items():
        for key, value in document.items():
            collect_types(seq, step(key), value)
    expected = [
        (
            path,
            value_type,
            len(seqs),
            len(set(seqs)),
            min(seqs),
            max(seqs),
            len(seqs_by_type.keys() - {"null"}) > 1,
        )
        for path, seqs_by_type in types_by_path.items()
        for value_type, seqs in seqs_by_type.items()
    ]
    assert_rows_equal(queries.document_schema_drift(spark, data_dir), expected)


def test_tier_rows(spark, data_dir, documents):
    def parse_long(value):
        is_integer = (
            isinstance(value, RawJsonValue) and value.text.lstrip("-").isdigit()
        )
        return (
            int(value.text)
            if is_integer and -(2**63) <= int(value.text) < 2**63
            else None
        )

    def parse_amount(value):
        in_range = isinstance(value, RawJsonValue) and abs(Decimal(value.text)) < 10**16
        return (
            Decimal(value.text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else None
        )

    parsers = {
        "tier_id": text_at,
        "tier_name": text_at,
        "start_progress": parse_long,
        "end_progress": parse_long,
    }
    parsers |= {"point_amount": parse_amount, "remain": parse_long}
    expected = [
        (
            doc_id,
            index,
            text_at(document, "campaign_id"),
            *(parse(tier.get(name)) for name, parse in parsers.items()),
        )
        for doc_id, document in get_latest_documents(documents).items()
        for index, tier in enumerate(document.get("tiers") or [])
        if isinstance(tier, dict)
    ]
    assert_rows_equal(queries.document_tier_rows(spark, data_dir), expected)


def test_reference_roots(spark, data_dir, documents):
    parents = {
        doc_id: text_at(document, "renews", "$id", "$oid")
        for doc_id, document in get_latest_documents(documents).items()
    }

    def resolve_root(node):
        visited = {node}
        while parents[node] in parents:
            node = parents[node]
            if node in visited:
                return "cycle", None, None
            visited.add(node)
        return "rooted" if parents[node] is None else "dangling", node, len(visited) - 1

    assert_rows_equal(
        queries.document_reference_roots(spark, data_dir),
        [(node, *resolve_root(node)) for node in parents],
    )
