"""Tests for the conditional random field (CRF), its training labels, and toxicity scoring.

The insults in these tests are made-up words.
"""

import random
from itertools import product

import numpy as np
import pytest

from quaytally.llm.crf import ChainCrf, fit_crf
from quaytally.llm.queries import document_toxicity, read_corpus
from quaytally.llm.toxicity import (
    ToxicityModel,
    find_cues,
    fit_tagger,
    score_toxicity,
    train_toxicity,
)
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

INSULTS = ("gruzzle", "wumpkin", "wumpish")


def generate_toxic_text(seed, num_words=60):
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n < 30 else generate_text(n, 60) for n in range(200)
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (200, None), (201, "")]
    )
    labels = [(n, int(n < 30)) for n in range(201)] + [
        (0, 0),
        (None, 1),
        (201, None),
        (999, 1),
    ]
    return train_toxicity(with_conflicting_columns(docs), make_labels(spark, labels))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_crf_marginals_match_brute_force(coupling):
    weights = np.random.default_rng(1).normal(0, 2, 12)
    crf = ChainCrf(weights, -1.0, coupling)
    token_probs, pair_probs = crf.marginals(
        np.arange(12)[None], np.isin(np.arange(12), [0, 1, 8])
    )
    for start, stop in ((0, 1), (1, 8), (8, 12)):
        tag_sequences = np.array(list(product((0, 1), repeat=stop - start)))
        adjacent = tag_sequences[:, :-1] * tag_sequences[:, 1:]
        potentials = np.exp(
            tag_sequences @ (weights[start:stop] - 1) + coupling * adjacent.sum(axis=1)
        )
        assert token_probs[start:stop] == pytest.approx(
            potentials @ tag_sequences / potentials.sum()
        )
        assert pair_probs[start:stop] == pytest.approx(
            [*(potentials @ adjacent / potentials.sum()), 0]
        )


def test_crf_tag_depends_on_adjacent_token():
    # Token 1 is always tagged positive; token 2 only when it follows token 1.
    tokens = [0, 1, 2, 0, 0, 2, 0, 0] * 100
    tags = [0, 1, 1, 0, 0, 0, 0, 0] * 100
    features = np.array([tokens])
    is_start = np.arange(800) % 4 == 0
    crf = fit_crf(features, is_start, np.array(tags, bool), 3)
    assert crf.coupling > 1
    assert crf.marginals(features, is_start)[0] == pytest.approx(tags, abs=0.1)


def test_tagger_learns_spans_from_labelled_tokens(spark):
    rows = [
        (
            [*generate_text(n, 4).split(), "utter", "wumpkin", None],
            [False] * 4 + [True, True, None],
        )
        for n in range(50)
    ]
    rows += [(None, None), (["unequal"], []), ([], [])]
    tagger = fit_tagger(
        literal_frame(spark, rows, "tokens array<string>, tags array<boolean>")
    )
    text = "İ 😀 ther, UTTER  wumpkin! onan"
    [row] = score_toxicity(
        make_documents(spark, [text]), ToxicityModel(tagger, np.ones(4))
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["UTTER  wumpkin"]
    assert row.toxic_tokens == pytest.approx(2, abs=0.3)


def test_cues_exclude_words_from_single_duplicated_or_long_document(spark):
    rows = [(generate_toxic_text(n), True) for n in range(30)]
    rows += [(generate_text(n, 60), False) for n in range(30, 200)]
    rows += [(generate_toxic_text(0) + " quokka", True)] * 100
    rows += [(generate_text(999, 40).replace(" ", " numbat "), True)]
    cues = find_cues(literal_frame(spark, rows, "text string, toxic boolean"))
    assert {"gruzzle ", "wump"} <= set(cues)
    assert all(any(f"{word} ".startswith(cue) for word in INSULTS) for cue in cues)


def test_detects_insults_at_any_position_in_unseen_text(spark, model):
    long_clean_text = generate_text(1, 200_000)
    toxic_texts = [
        generate_toxic_text(500),
        f"{long_clean_text} Gruzzle, ther wumpkin.",
    ]
    rows = [
        *enumerate([*toxic_texts, long_clean_text, *EDGE_CASE_TEXTS]),
        (None, toxic_texts[0]),
        (None, toxic_texts[0]),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        assert (row.score >= 0.3) == bool(row.spans) == (row.text in toxic_texts)
    [long_doc] = [row for row in scored_rows if row.doc_id == 1]
    assert [long_doc.text[span.start : span.end] for span in long_doc.spans] == [
        "Gruzzle",
        "wumpkin",
    ]
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_labels_flags_nothing(spark, labels):
    docs = make_documents(spark, [generate_toxic_text(0), None])
    scored_df = score_toxicity(docs, train_toxicity(docs, make_labels(spark, labels)))
    assert all(
        row.score < 0.1 and not row.spans for row in collect_by_id(scored_df).values()
    )


def test_held_out_predictions_meet_recall_and_false_positive_thresholds(
    spark, sample_dir
):
    labels = read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        document_toxicity(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    outcomes = collect_rows(held_out_df, "toxic", "predicted")
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.75 * (true_pos + false_neg) and false_pos <= 0.02 * len(
        outcomes
    )
