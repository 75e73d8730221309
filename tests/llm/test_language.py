"""Tests for language identification using n-gram profiles and the out-of-place distance."""

import re
from collections import Counter

import pytest

from quaytally.llm.language import identify_language, train_language_profiles
from quaytally.llm.queries import document_languages, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

NORTH = ("sk", "ø", "ve", "nd", "er", "lig")
SOUTH = ("ci", "ón", "ma", "do", "er", "as")
TRAINING_DOCS = [
    *((n, generate_text(n, 60, NORTH), "north") for n in range(5)),
    *((n, generate_text(n, 60, SOUTH), "south") for n in range(5, 10)),
    (10, "zzz zzz", None),
    (11, None, "north"),
    (None, "123", "digits"),
]


def top_ngrams(texts, limit):
    ngram_counts = Counter()
    for text in texts:
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        ngram_counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:limit]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        with_conflicting_columns(make_documents(spark, TRAINING_DOCS)),
        size=50,
        longest=3,
    )


def test_scores_match_out_of_place_distances(spark, profiles):
    expected_profiles = {
        lang: top_ngrams(
            [text for _, text, label in TRAINING_DOCS if label == lang and text], 50
        )
        for lang in ("north", "south")
    }
    texts = [
        generate_text(20, 30, NORTH),
        generate_text(21, 3, SOUTH).upper(),
        "Er, 5 er!",
        generate_text(22, 40),
    ]
    predictions = collect_by_id(
        identify_language(make_documents(spark, texts), profiles, document_grams=20)
    )
    assert set(profiles.ranked) == set(expected_profiles)
    for doc_id, text in enumerate(texts):
        doc_ngrams = top_ngrams([text], 20)
        distances = {
            lang: sum(
                abs(profile.index(g) - rank) if g in profile else 50
                for rank, g in enumerate(doc_ngrams)
            )
            for lang, profile in expected_profiles.items()
        }
        nearest, second_nearest = sorted(distances.values())
        assert predictions[doc_id].lang_pred == min(distances, key=distances.get)
        assert predictions[doc_id].score == pytest.approx(
            1 - nearest / (50 * len(doc_ngrams))
        )
        assert predictions[doc_id].margin == pytest.approx(
            (second_nearest - nearest) / (50 * len(doc_ngrams))
        )


def test_edge_case_texts_get_valid_predictions(spark, profiles):
    mixed_text = (
        generate_text(1, 40_000, NORTH) + " " + generate_text(2, 160_000, SOUTH)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "привет"),
        (20, "привет"),
        (None, mixed_text),
    ]
    predictions = identify_language(
        with_conflicting_columns(make_documents(spark, rows)), profiles
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 20] == [
        ("north", 0)
    ] * 2
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["south"]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(make_documents(spark, []))
    predictions_df = identify_language(make_documents(spark, ["word"]), empty_profiles)
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_language(make_documents(spark, []), profiles).isEmpty()


def test_held_out_documents_are_identified(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    held_out = collect_rows(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert len(held_out) > 200 and sum(
        label == pred for label, pred in held_out
    ) >= 0.99 * len(held_out)
