"""Tests for stored document queries."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from quayside.cluster import pin
from quayside.documents import profile, tiers, values
from quayside.documents.extract import build_document_records
from quayside.documents.queries import CHANGED_ON_DATE
from quayside.documents.selection import Selection
from quayside.errors import ConfigError
from quayside.sources.datasets import SCHEMAS, create_literal_df, load_table
from tests.support.checks import assert_rows_equal, get_executed_plan
from tests.support.odd_rows import DAY

DOCUMENTS = [
    '{"_id":{"$oid":"a"},"n":7,"on":true,"items":[{"x":1.10},{},{"x":null}]}',
    '{"_id":{"$oid":"b"},"n":"7","at":{"$date":"2025-04-01T00:00:00.000Z"}}',
    '{"n":7.5,"at":"2025-04-01T00:00:00Z","sub":{"n":null}}',
    '{"n":9007199254740993}',
    "no document",
]


@pytest.fixture
def collection(spark):
    return create_literal_df(spark, enumerate(DOCUMENTS), SCHEMAS["campaign_docs"])


@pytest.mark.parametrize(
    ("conditions", "selected"),
    [
        ({}, [0, 1, 2, 3]),
        ({"n": 7}, [0]),
        ({"n": "7"}, [1]),
        ({"n": {"$gt": 7, "$lte": 9007199254740992}}, [2]),
        ({"n": {"$nin": [7, 7.5]}}, [1, 3]),
        ({"at": "2025-04-01T00:00:00Z"}, [1]),
        ({"at": None}, [0, 3]),
        ({"sub.n": {"$exists": True}}, [2]),
        ({"$or": [{"on": True}, {"_id": {"$oid": "b"}}]}, [0, 1]),
    ],
)
def test_match_conditions_respect_types(collection, conditions, selected):
    df = Selection.of(collection, json.dumps([{"$match": conditions}])).rows
    assert_rows_equal(df.select("doc_seq"), [(seq,) for seq in selected])


def test_pipeline_stages_apply_in_order(collection):
    stages = [
        {"$limit": 3},
        {
            "$project": {
                "n": 1,
                "all": "$items.x",
                "last": {"$arrayElemAt": ["$items.x", -1]},
            }
        },
        {"$addFields": {"price": {"$literal": "$5"}}},
        {"$match": {"n": {"$ne": "7"}}},
        {"$project": {"_id": 0}},
    ]
    selection = Selection.of(collection, json.dumps(stages))
    assert selection.fields == ["n", "all", "last", "price"]
    assert_rows_equal(
        selection.rows,
        [
            (0, '{"n":7,"all":[1.10,null],"last":null,"price":"$5"}'),
            (2, '{"n":7.5,"price":"$5"}'),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        "[{'$limit': 1}]",
        "{}",
        '[{"$group": {}}]',
        '[{"$match": {"n": {"$near": 1}}}]',
        '[{"$set": {"a": "$$NOW"}}]',
    ],
)
def test_rejects_invalid_or_unsupported_queries(collection, query):
    with pytest.raises(ConfigError):
        Selection.of(collection, query)


def test_plain_json_handles_deep_nesting_lone_surrogates_and_malformed_extended_json():
    nested_json = '{"a":[' * 490 + "]}" * 490
    assert values.plain_json(nested_json) == nested_json
    assert values.plain_json(r'{"a":"\ud83d"}') == '{"a":"\ufffd"}'
    malformed = '{"a":{"$date":"2025-02-30T00:00:00Z"},"b":{"$oid":7},"c":{"$binary":{"base64":"a"}}}'
    assert values.plain_json(malformed) == malformed


def test_set_replaces_fields_in_place_and_drops_fields_set_to_missing_values(spark):
    text = r' {"a" : 1e3, "b\"":{"z":-0,"y":"\\"},"c":3, "d":[[1]]}'
    query = r'[{"$set": {"a": "$b\".z", "c": "$absent", "e": {"$literal": [1.0, null]}, "f": "$d.x"}}]'
    [row] = Selection.of(
        create_literal_df(spark, [(1, text)], SCHEMAS["campaign_docs"]), query
    ).rows.collect()
    assert (
        values.plain_json(row.doc_json)
        == r'{"a":-0,"b\"":{"z":-0,"y":"\\"},"d":[[1]],"e":[1.0,null],"f":[]}'
    )


OVERSIZED = {
    "deep": lambda: '{"a":' * 1100 + "1" + "}" * 1100,
    "long string": lambda: '{"a":"%s"}' % ("x" * 20_000_001),
    "long number": lambda: '{"a":%s}' % ("7" * 1100),
    "long key": lambda: '{"%s":1}' % ("k" * 50_001),
}


@pytest.mark.parametrize("kind", OVERSIZED)
def test_document_exceeding_parser_limits_is_extracted_but_fails_profiling(spark, kind):
    text = OVERSIZED[kind]()
    malformed = [text[:-1], text.replace(":", ",", 1), text + "}"]
    df = create_literal_df(
        spark, enumerate([text, *malformed]), SCHEMAS["campaign_docs"]
    )
    selection, rejected_df = Selection.snapshot(df)
    records = build_document_records(selection, DAY, "json")
    assert [row[0] == text for row in records.rows.select(records.text).collect()] == [
        True
    ]
    assert_rows_equal(rejected_df.select("doc_seq"), [(1,), (2,), (3,)])
    with pytest.raises(SparkRuntimeException, match="exceeds the limits"):
        profile.field_order(selection.rows).collect()


@pytest.mark.parametrize(
    ("query", "then"),
    [
        (CHANGED_ON_DATE.bind(DAY), lambda selection: selection),
        ("[]", tiers.leading_tiers),
    ],
    ids=["stored query", "leading tiers"],
)
def test_extract_plan_has_one_source_scan_and_one_python_eval(
    spark, data_dir, monkeypatch, query, then
):
    plans = []
    monkeypatch.setattr(
        "quayside.documents.selection.pin",
        lambda df: plans.append(get_executed_plan(df)) or pin(df),
    )
    selection, rejected_df = Selection.snapshot(
        load_table(spark, data_dir, "campaign_docs"), query
    )
    records = build_document_records(then(selection), DAY, "csv")
    plan = "".join(
        [
            *plans,
            get_executed_plan(rejected_df),
            get_executed_plan(records.rows.select(records.text)),
        ]
    )
    assert (
        plan.count("FileScan")
        == plan.count("parseJson")
        == plan.count("EvalPython")
        == 1
    )
