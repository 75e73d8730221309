"""Tests for license notices, SPDX identifier tags and expressions. All notices are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quaytally.llm.license_expressions import evaluate_expression, get_restriction_level
from quaytally.llm.licenses import scan_licenses
from quaytally.llm.queries import document_licenses, read_corpus
from quaytally.operators.frames import union_all
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

LEVELS = {
    "cc0-1.0": 0.0,
    "mit": 0.2,
    "lgpl-2.1+": 0.4,
    "gpl-3.0-only": 0.6,
    "cc-by-nc-4.0": 0.8,
}
BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def combined(operands):
    def build_expression(left, operator, right):
        level = (min if operator == "or" else max)(left[1], right[1])
        return f"({left[0]}) {operator} ({right[0]})", level

    return st.builds(
        build_expression, operands, st.sampled_from(["and", "or"]), operands
    )


@given(st.recursive(st.sampled_from(list(LEVELS.items())), combined))
def test_evaluates_nested_parenthesized_expressions(case):
    text, level = case
    assert evaluate_expression(text) == (
        {name for name in LEVELS if name in text},
        level,
    )


@pytest.mark.parametrize(
    "text, level",
    [
        ("mit or gpl-2.0 and cc-by-nc-4.0", 0.2),
        ("cc-by-nc-4.0 and gpl-2.0 or mit", 0.2),
        ("(mit or gpl-2.0) and cc-by-nc-4.0", 0.8),
        ("mit and gpl-2.0 with classpath-exception-2.0", 0.4),
        ("apache-2.0 with llvm-exception", 0.2),
        ("licenseref-own", 0.5),
        ("mit. and gpl-2.0", 0.2),
        ("mit\nand gpl-2.0", 0.2),
        ("mit) */", 0.2),
        pytest.param("(" * 5_000 + "mit" + ")" * 5_000, 0.2, id="deep"),
    ],
)
def test_respects_operator_precedence_and_ignores_trailing_text(text, level):
    assert evaluate_expression(text)[1] == level


@pytest.mark.parametrize(
    "text",
    ["", "()", "or mit", "mit and", "(mit", "mit and or isc", "(mit or isc) with x"],
)
def test_malformed_expressions_return_none(text):
    assert evaluate_expression(text) is None


def test_license_family_matches_whole_identifier_segments():
    assert [
        get_restriction_level(name) for name in ("mit-0", "mitre", "cc-by-sa-4.0")
    ] == [0.0, 0.5, 0.6]


def test_detects_notices_and_tags_in_edge_case_rows(spark):
    cases = {
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0+) */": (["gpl-2.0+", "mit"], 0.2),
        "é SPDX-License-Identifier: MIT\n# spdx-license-identifier:": (
            ["malformed", "mit"],
            0.5,
        ),
        "GNU Lesser General\nPublic   License": (["gpl", "lgpl"], 0.4),
        "CC BY-NC 4.0; tous droits réservés": (["cc-by", "cc-by-nc", "reserved"], 1.0),
        "acc by, cc bye, cc by, permit license": ([], 0.0),
        generate_text(1, 200_000) + " (MIT License)": (["mit"], 0.2),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], 0.0)),
    }
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in [*cases, *cases]])
    )
    actual = scan_licenses(docs).collect()
    assert len(actual) == 2 * len(cases)
    assert all((row.labels, row.score) == cases[row.text] for row in actual)
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_custom_notices_report_overlapping_matches(spark):
    [row] = scan_licenses(
        make_documents(spark, ["No, no, NO ai"]), notices={"no no": "x"}
    ).collect()
    assert [tuple(match) for match in row.matches] == [
        (0, "no no", ["x"]),
        (1, "no no", ["x"]),
    ]


def test_base_phrase_positions_match_naive_search(spark, tiny_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *BASE,
        "CC-BY",
        "All Rights",
        "reserved",
        "cc",
        "É",
        "_",
        " ",
        " ",
        ". ",
        "\n",
        "4",
    ]
    synthetic_rows = [
        (-n, "".join(rng.choices(fragments, k=12))) for n in range(1, 300)
    ]
    docs = union_all(
        [
            read_corpus(spark, tiny_dir),
            make_documents(spark, [*synthetic_rows, (-999, None)]),
        ]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(document_licenses(spark, str(tmp_path)))
    for doc_id, text in collect_rows(docs, "doc_id", "text"):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = {
            i: label
            for i in range(len(words))
            for phrase, label in BASE.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        labels = sorted(set(matches.values()))
        bounds = min(matches, default=None), max(matches, default=None)
        assert actual[doc_id][1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(actual[doc_id].labels.split(","))
