"""Tests for license scanning. The modified license texts in this file are synthetic."""

import re
from collections import Counter

import pytest

from purser.llm import queries
from purser.llm.license_scan import LicenseMatcher, scan_licenses
from purser.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    standard_templates,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_pandas, table

FILLER_TEXT = " ".join(prose(1, 400))


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(standard_templates())


def get_findings(matcher, text):
    fields = "license", "confirmed", "missing_words", "added_words"
    return [
        tuple(finding[name] for name in fields) for finding in matcher.findings(text)
    ]


@pytest.mark.parametrize(
    "frame", ["{}", f"{FILLER_TEXT} {{}} {FILLER_TEXT}"], ids=["alone", "buried"]
)
def test_distinguishes_each_template_from_similar_licenses(matcher, frame):
    findings = {
        text: get_findings(matcher, frame.format(text))
        for _, text in standard_templates()
    }
    assert findings == {
        text: [(name, True, [], [])] for name, text in standard_templates()
    }


def test_detects_each_template_regardless_of_next_sentence_length(matcher):
    missed = [
        (text, n_words)
        for name, text in standard_templates()
        for n_words in range(41)
        if get_findings(
            matcher, f"{text.rstrip('.')}. {' '.join(prose(n_words, n_words))}."
        )
        != [(name, True, [], [])]
    ]
    assert len(missed) == 0, missed[:5]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "MIT",
            "Released under the MIT License. See the file in the project root for more details.",
        ),
        (
            ALL_RIGHTS_RESERVED,
            "All rights reserved. No part of this page may be copied without our consent.",
        ),
    ],
)
def test_detects_poorly_compressible_notice(matcher, name, text):
    assert get_findings(matcher, text) == [(name, True, [], [])]


def test_ignores_comment_markers_case_and_line_wrapping(matcher):
    header = (
        f"/* ALL RIGHTS\n * RESERVED. {FILLER_TEXT}. And. More.\n * "
        + LICENSE_TEXTS["BSD-3-Clause"]
    )
    findings = get_findings(matcher, header.replace("\n", "\r\n * "))
    assert findings == [
        (ALL_RIGHTS_RESERVED, True, [], []),
        ("BSD-3-Clause", True, [], []),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            LICENSE_TEXTS["MIT"].replace("person ", "party "),
            [("MIT", True, ["person"], ["party"])],
        ),
        (
            LICENSE_TEXTS["MIT"].replace("hereby", "hereby not"),
            [("MIT", False, [], ["not"])],
        ),
        (
            LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1"),
            [("Apache-2.0", False, ["2.0"], ["1.1"])],
        ),
        ("This is not released under the MIT License.", [("MIT", False, [], ["not"])]),
        ("Believe it or not. Released under the MIT licence.", [("MIT", True, [], [])]),
        ("My driving license needs the permission of MIT.", []),
    ],
    ids=[
        "harmless",
        "negated grant",
        "other version",
        "denied",
        "unrelated not",
        "chatter",
    ],
)
def test_wording_differences_determine_whether_match_is_confirmed(
    matcher, text, expected
):
    assert get_findings(matcher, text) == expected


def test_detects_each_statement_once_in_long_block(matcher):
    names = [
        "MIT",
        "ISC",
        "BSD-3-Clause",
        ALL_RIGHTS_RESERVED,
        "Apache-2.0",
        "BSD-2-Clause",
    ] * 25
    findings = get_findings(matcher, "\n".join(LICENSE_TEXTS[name] for name in names))
    assert findings == [(name, True, [], []) for name in names]


def test_reports_offsets_with_custom_templates_and_edge_case_rows(spark):
    rows = [(1, "é🙂 Use it freely, friend!")] * 2 + [(None, "use it freely friend")]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *rows).union(documents(spark, EDGE_CASE_TEXTS))
    )
    result = scan_licenses(docs, [("Own", "use it freely friend")], cues="freely")
    assert_rows(
        result.select("doc_id", "start", "end", "license"), [(1, 3, 24, "Own")] * 2
    )
    assert_rows(scan_licenses(table(spark, DOCS_SCHEMA)), [])


def test_license_statements_query_finds_expected_licenses(spark, data_dir):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0-only",
    }
    license_by_keyword |= {
        "BY-NC": "CC-BY-NC-4.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    docs = read_pandas(data_dir, "documents")
    expected = [
        (doc_id, license_by_keyword[keyword], True)
        for doc_id, text in zip(docs.doc_id, docs.text)
        for keyword in re.findall("|".join(license_by_keyword), text)
    ]
    result = queries.license_statements(spark, data_dir).select(
        "doc_id", "license", "confirmed"
    )
    assert expected and Counter(map(tuple, result.collect())) == Counter(expected)
