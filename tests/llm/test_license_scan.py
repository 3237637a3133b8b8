"""Tests for license detection using templates embedded in synthetic text."""

import textwrap

from quayside.llm import queries
from quayside.llm.license_scan import find_licenses
from quayside.llm.license_templates import build_standard_templates
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(spark, texts) -> list[dict]:
    return [
        row
        for _, row in sorted(
            index_by_id(find_licenses(documents(spark, texts))).items()
        )
    ]


def test_identifies_each_template_when_rewrapped_as_comment(spark):
    templates = build_standard_templates()
    comments = [
        textwrap.fill(template.text, 50, initial_indent="# ", subsequent_indent="# ")
        for template in templates
    ]
    texts = [
        f"{prose(300, seed)}\n{comment}\n{prose(300, -seed - 1)}"
        for seed, comment in enumerate(comments)
    ]
    for template, comment, row in zip(templates, comments, scan(spark, texts)):
        [finding] = row["license_findings"]
        assert (finding["license_id"], finding["similarity"]) == (
            template.license_id,
            1,
        )
        assert row["text"][finding["start"] : finding["end"]] == comment.strip("# .")
        assert finding["saved_bytes"] > 0


def test_detects_short_notices_regardless_of_surrounding_text(spark):
    texts = [
        f"{prose(seed, seed)}\n{notice}\n{prose(seed, -seed)}"
        for seed in range(100)
        for notice in NOTICES
    ]
    assert [row["licenses"] for row in scan(spark, texts)] == [
        [license_id] for license_id in NOTICES.values()
    ] * 100


def test_reports_missing_and_added_words(spark):
    modified_text = build_standard_templates()[0].text.replace(
        "any person", "any kind user"
    )
    [finding] = scan(spark, [modified_text])[0]["license_findings"]
    assert (finding["license_id"], finding["missing"], finding["added"]) == (
        "MIT",
        ["person"],
        ["kind", "user"],
    )


def test_ignores_mentions_negations_and_edge_case_texts(spark):
    texts = [
        "My driving license expired, and the MIT campus is under the bridge.",
        "This is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        build_standard_templates()[0].text.replace(
            "hereby granted", "hereby not granted"
        ),
    ]
    assert all(row["licenses"] == [] for row in scan(spark, texts + EDGE_CASE_TEXTS))


def test_detects_all_licenses_in_long_document(spark):
    [row] = scan(
        spark, [" ".join(f"{notice} {prose(20, 0)}" for notice in NOTICES) * 8]
    )
    assert [finding["license_id"] for finding in row["license_findings"]] == list(
        NOTICES.values()
    ) * 8


def test_query_matches_notices_in_corpus(spark, corpus_dir, corpus_texts):
    actual = {
        doc_id: row["licenses"]
        for doc_id, row in index_by_id(queries.license_scan(spark, corpus_dir)).items()
    }
    assert actual == {
        doc_id: sorted(NOTICES[n] for n in NOTICES if n in text)
        for doc_id, text in corpus_texts.items()
    }
    assert any(actual.values())
