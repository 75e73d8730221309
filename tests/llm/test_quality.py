"""Tests for document quality metrics, quality rules and host-level filtering."""

import random
import re
from collections import Counter

import pytest

from quaytally.llm.quality import apply_rules, evaluate_hosts, add_quality_metrics
from quaytally.llm.queries import document_quality, read_corpus
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_host_verdicts(spark, **counts_by_host):
    rows = [
        (host, n < failed)
        for host, (failed, total) in counts_by_host.items()
        for n in range(total)
    ]
    outcomes_df = literal_frame(
        spark, [*rows, (None, True)], "host string, failed boolean"
    )
    return {row.host: row for row in evaluate_hosts(outcomes_df, 0.5).collect()}


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#é   \n\r", k=rng.randrange(80))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_text(1, 100_000),
        "a b " * 50_000,
    ]
    metrics_df = add_quality_metrics(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert not uses_python_udf(metrics_df)
    expected = [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == expected


def test_rules_flag_violations_and_accept_values_at_threshold(spark):
    clean = generate_text(1, 100)
    cases = {
        clean: [],
        generate_text(2, 50): [],
        generate_text(2, 49): ["too_short"],
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}": [],
        f"{generate_text(3, 25)} {generate_text(4, 49)} {generate_text(3, 25)}": [
            "repetitive"
        ],
        clean + "#" * 25: [],
        clean + "#" * 26: ["symbols"],
        clean + "x" * 1_000: ["word_length"],
        clean.upper(): ["capitals"],
        clean + "\nmenu" * 10: ["duplicate_lines"],
    }
    actual = collect_by_id(
        apply_rules(add_quality_metrics(make_documents(spark, list(cases))))
    )
    assert [actual[doc_id].failed_rules for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(row.kept == (not row.failed_rules) for row in actual.values())


def test_small_host_failure_rates_shrink_toward_corpus_mean(spark):
    typical_hosts = {f"host{n}": (2 + n % 4, 30) for n in range(60)}
    actual = collect_host_verdicts(
        spark, **typical_hosts, farm=(36, 40), unlucky=(2, 2), lucky=(0, 1)
    )
    assert {host for host, row in actual.items() if row.host_rejected} == {"farm"}
    rates = [actual[host].host_rate for host in ("lucky", "unlucky", "farm")]
    assert 0.1 < rates[0] < rates[1] < 0.5 < rates[2] < 0.9


def test_prior_is_estimated_from_between_host_dispersion(spark):
    # With mean 0.5 and chi-square 7.2, the correlation is 6.2 / 9, giving the minimum prior weight.
    assert collect_host_verdicts(spark, a=(2, 10), b=(8, 10))[
        "b"
    ].host_rate == pytest.approx(9 / 12)
    # A chi-square of 3.2 gives a correlation of 2.2 / 9, or a prior weight of 34 / 11 documents.
    assert collect_host_verdicts(spark, a=(3, 10), b=(7, 10))[
        "b"
    ].host_rate == pytest.approx(94 / 144)


@pytest.mark.parametrize(
    "hosts", [{"a": (9, 10), "b": (90, 100)}, {"a": (5, 5)}, {"a": (0, 1)}]
)
def test_no_host_is_rejected_when_failure_rates_are_equal(spark, hosts):
    assert not any(
        row.host_rejected for row in collect_host_verdicts(spark, **hosts).values()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_host_rejection_also_excludes_passing_documents(spark, broadcast_bytes):
    valid_rows = [(n, generate_text(n, 60), None, f"host{n % 5}") for n in range(50)]
    spam_host_rows = [
        (50, generate_text(50, 60), None, "farm"),
        *[(51, "buy now", None, "farm")] * 30,
    ]
    edge_cases = [
        (None, generate_text(1, 60)),
        (60, None),
        (61, "", None, "host0"),
        valid_rows[0],
    ]
    docs = with_conflicting_columns(
        make_documents(spark, valid_rows + spam_host_rows + edge_cases)
    )
    result_df = apply_rules(add_quality_metrics(docs), broadcast_bytes=broadcast_bytes)
    assert not uses_python_udf(result_df)
    actual = collect_rows(result_df, "doc_id", "kept", "host_rejected", "host")
    assert len(actual) == 85 and (50, False, True, "extra") in actual
    assert [doc_id for doc_id, kept, *_ in actual if kept] == [None, 0, *range(50)]


def test_apply_rules_returns_no_rows_for_empty_input(spark):
    assert apply_rules(add_quality_metrics(make_documents(spark, []))).isEmpty()


def test_sample_corpus_quality_matches_reference_metrics_and_labels(spark, sample_dir):
    actual = collect_by_id(document_quality(spark, sample_dir))
    for doc_id, text in collect_rows(read_corpus(spark, sample_dir), "doc_id", "text"):
        n_words, *_, n_repeat_words = expected = reference_metrics(text)
        assert actual[doc_id][1:7] == (
            *expected,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    for doc_id, label in collect_rows(
        read_corpus(spark, sample_dir, "labels"), "doc_id", "quality"
    ):
        assert actual[doc_id].kept == (label == 1 and not actual[doc_id].base_failed)
