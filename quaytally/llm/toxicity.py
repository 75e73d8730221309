"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Document scores are computed from the CRF's marginals. `fit_tagger` trains on token-level labels.
When only document-level labels are available, `train_toxicity` first derives weak token labels: in
a toxic document, a token is labelled toxic if it starts with a *cue*, a word or stem that is far
more frequent in toxic documents than in clean ones.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    xxhash64,
)

from quaytally.functions.text import literal
from quaytally.llm.batches import make_slice_udf
from quaytally.llm.columns import named, text_of, with_struct_fields
from quaytally.llm.crf import ChainCrf, fit_crf
from quaytally.operators.frames import union_all
from quaytally.session import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_FEATURE_BITS = 20
_STEMS_SQL = f"""array(word || ' ', {", ".join(f"left(word || ' ', {n})" for n in STEM_LENGTHS)})"""
_EXCERPT_RADIUS = 6
_NUM_PEAKS = 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPAN_SCHEMA = "struct<start: long, end: long, probability: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the logistic regression weights that map its marginals to a score."""

    tagger: ChainCrf
    calibration: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_toxic: int = 3_000,
    max_clean: int = 9_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of up to `max_toxic` documents labelled 1 and `max_clean` labelled 0.

    Documents are sampled by id hash. Rows with a null id or label are ignored, ids are
    deduplicated, and conflicting labels resolve to toxic. If no cues are found (e.g. no labels or
    only one class), the model tags nothing and scores stay close to the toxic base rate.
    """
    labels_df = labels.filter(named(id_col).isNotNull()).groupBy(
        named(id_col).alias("id")
    )
    labels_df = materialize(
        labels_df.agg(F.max(named(label_col).cast("int") == 1).alias("toxic"))
    )
    limits = {True: max_toxic, False: max_clean}
    class_samples = [
        labels_df.filter(col("toxic") == is_toxic).orderBy(xxhash64("id")).limit(limit)
        for is_toxic, limit in limits.items()
    ]
    texts_df = docs.select(named(id_col).alias("id"), text_of(text_col).alias("text"))
    sample = texts_df.join(broadcast(union_all(class_samples)), "id").groupBy(
        "id", "toxic"
    )
    sample = materialize(sample.agg(F.max("text").alias("text")))
    tagger = fit_tagger(label_tokens(sample, find_cues(sample)))

    def make_batch_fn():
        featurizer = _TokenFeaturizer()
        return lambda batches: (
            list(_tag_texts(tagger, featurizer, b).evidence()) for b in batches
        )

    features_col = make_slice_udf(make_batch_fn, "array<double>")(col("text")).alias(
        "evidence"
    )
    train_rows = sorted(sample.select(features_col, "toxic").collect())
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    # Weight by each class's inverse sampling rate so that scores are calibrated to the full corpus.
    weights = [
        max(1.0, class_counts[row.toxic] / limits[row.toxic]) for row in train_rows
    ]
    features = np.array([row.evidence for row in train_rows]).reshape(
        -1, _NUM_PEAKS + 1
    )
    targets = np.array([row.toxic for row in train_rows], bool)
    return ToxicityModel(tagger, _fit_logistic(features, targets, np.array(weights)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add each document's `score`, its toxic `spans` and their expected count of `toxic_tokens`.

    `score` estimates the probability of a toxic label from the top three token marginals. A span is
    a run of consecutive tokens with marginals above 0.5. It has `start` and `end` (0-based code
    point offsets, end exclusive) and the maximum token `probability`.

    Null or empty text gets no spans and the baseline (intercept-only) score. Rows are scored
    independently, without truncation. Output columns overwrite any with the same name.
    """

    def make_batch_fn():
        featurizer = _TokenFeaturizer()

        def score_batch(texts: pa.Array) -> list[tuple]:
            tagged = _tag_texts(model.tagger, featurizer, texts)
            scores = _sigmoid(tagged.evidence() @ model.calibration)
            span_probs = np.where(tagged.toxic > 0.5, tagged.toxic, 0.0)
            expected_counts = np.bincount(tagged.tokens.text, span_probs, len(texts))
            return list(zip(scores, expected_counts, tagged.spans()))

        return lambda batches: map(score_batch, batches)

    score_udf = make_slice_udf(
        make_batch_fn, f"score double, toxic_tokens double, spans array<{_SPAN_SCHEMA}>"
    )
    return with_struct_fields(docs, score_udf(text_of(text_col)))


def find_cues(
    sample: DataFrame,
    *,
    min_lift: float = 12.0,
    min_support: float = 0.005,
    max_cues: int = 5_000,
) -> list[str]:
    """Return the words (with a trailing space) and stems in `text` that predict the `toxic` label.

    A word is counted once per distinct pair of neighbouring tokens, so duplicate documents and
    repeated passages don't inflate counts. A cue must be at least `min_lift` times as frequent in
    toxic texts, and the difference must be statistically significant. Its toxic count and document
    frequency must both reach `min_support` times the number of toxic documents (minimum two), so
    the topic of one long document can't become a cue. Only the top `max_cues` candidates by
    log-likelihood ratio are considered.
    """
    tokens_df = sample.select("toxic", _tokenize(col("text")).alias("tokens"))
    contexts_sql = """inline(transform(tokens, (word, at) -> struct(
        word, hash(get(tokens, at - 1), get(tokens, at + 1)) AS neighbours)))"""
    word_counts_df = materialize(
        tokens_df.selectExpr("toxic", contexts_sql)
        .distinct()
        .groupBy("word")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
    )
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    toxic_rate = total_toxic / (total_toxic + total_clean)
    min_count = max(2, min_support * sample.filter("toxic").count())
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    log_likelihood_ratio = sum(
        observed
        * log(greatest(observed, lit(1)) / ((toxic_count + clean_count) * rate))
        for observed, rate in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    )
    cues_df = (
        word_counts_df.withColumn("cue", expr(f"explode(array_distinct({_STEMS_SQL}))"))
        .groupBy("cue")
        .agg(F.sum(toxic_count).alias("in_toxic"), F.sum(clean_count).alias("in_clean"))
        .filter(toxic_count >= min_count)
        .filter(toxic_count / total_toxic >= min_lift * clean_count / total_clean)
        .filter(log_likelihood_ratio >= math.log(total_toxic))
        .orderBy(log_likelihood_ratio.desc(), "cue")
    )
    stems_sql = f"explode(array_distinct(flatten(transform(array_distinct(tokens), word -> {_STEMS_SQL}))))"
    stems_df = tokens_df.filter("toxic").selectExpr(f"{stems_sql} AS cue")
    doc_freq_df = (
        stems_df.join(broadcast(cues_df.limit(max_cues)), "cue").groupBy("cue").count()
    )
    return sorted(cue for cue, count in doc_freq_df.collect() if count >= min_count)


def label_tokens(sample: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Return `tokens` and `tags` for a window around each cue. Clean texts get all-false tags."""
    has_cue = f"exists({_STEMS_SQL}, stem -> stem IN ({', '.join(map(literal, ['', *cues]))}))"
    indices = f"array_compact(transform(all, (word, at) -> IF({has_cue}, at, NULL)))"
    window = f"transform(sequence(at - {_EXCERPT_RADIUS}, at + {_EXCERPT_RADIUS}), n -> get(all, n))"
    return (
        sample.select("toxic", _tokenize(col("text")).alias("all"))
        .selectExpr(
            "toxic",
            f"explode(transform({indices}, at -> array_compact({window}))) tokens",
        )
        .distinct()
        .selectExpr("tokens", f"transform(tokens, word -> toxic AND {has_cue}) AS tags")
    )


def fit_tagger(labelled_df: DataFrame, *, max_sequences: int = 20_000) -> ChainCrf:
    """Fit the CRF on up to `max_sequences` rows of `tokens` and `tags`, sampled by hash.

    Each row is a sentence or excerpt, with an array of words and a parallel array of toxicity
    labels. Rows with null arrays or mismatched lengths are dropped. Null words are skipped and null
    tags are treated as non-toxic. If there are no toxic tokens, the returned model tags nothing.
    """
    valid_df = labelled_df.select("tokens", "tags").filter(
        "array_size(tokens) = array_size(tags)"
    )
    rows = valid_df.orderBy(xxhash64("tokens", "tags")).limit(max_sequences).collect()
    words = pa.array([word or "" for row in rows for word in row.tokens], pa.string())
    tokens = _TokenFeaturizer().read(words)
    tags = np.array([bool(tag) for row in rows for tag in row.tags], bool)[tokens.text]
    if not tags.any():
        return ChainCrf(np.zeros(1 << _FEATURE_BITS, np.float32), -math.inf, 0.0)
    sequence_ids = np.repeat(np.arange(len(rows)), [len(row.tags) for row in rows])[
        tokens.text
    ]
    return fit_crf(
        tokens.features, _change_mask(sequence_ids), tags, 1 << _FEATURE_BITS
    )


class _TokenBatch(NamedTuple):
    """Per-token arrays for a batch of texts: text index, offsets and feature indices."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


class _TokenFeaturizer:
    """Splits text into lowercase alphanumeric tokens and hashes each token and its stems."""

    def __init__(self) -> None:
        self._in_token = np.char.isalnum(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def read(self, texts: pa.Array) -> _TokenBatch:
        # Arrow lowercases code points one-to-one, so offsets stay valid.
        lowered = pc.utf8_lower(texts).to_pylist()
        codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le"), "<u4")
        start, end = (
            (np.flatnonzero(np.diff(self._in_token[codes])) + 1).reshape(-1, 2).T
        )
        # Prefix sums and inverse powers give the polynomial hash of any substring in constant time.
        sums = np.cumsum(codes * _powers(_HASH_MULTIPLIER, len(codes)))
        inv_powers = _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(codes))[start - 1]
        base = sums[start - 1]
        features = np.empty((1 + len(STEM_LENGTHS), len(start)), np.int32)
        for idx, length in enumerate((len(codes), *STEM_LENGTHS)):
            key = (
                sums[np.minimum(start + length, end) - 1] - base
            ) * inv_powers + np.uint64(idx)
            features[idx] = (key * np.uint64(_HASH_MULTIPLIER)) >> np.uint64(
                64 - _FEATURE_BITS
            )
        offsets = np.cumsum([1, *(len(text) + 1 for text in lowered)])
        text_idx = np.repeat(
            np.arange(len(lowered)), np.diff(np.searchsorted(start, offsets))
        )
        return _TokenBatch(
            text_idx, start - offsets[text_idx], end - offsets[text_idx], features
        )


class _TaggedBatch(NamedTuple):
    """The tokens of `count` texts, with each token's marginal probability of being toxic."""

    count: int
    tokens: _TokenBatch
    toxic: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return calibration features for each text: an intercept and its top marginals.

        Marginals are log-transformed to spread out probabilities close to 1.
        """
        features = np.zeros((self.count, _NUM_PEAKS + 1))
        features[:, 0] = 1
        above_cutoff = self.toxic > 0.01
        text_idx = self.tokens.text[above_cutoff]
        probs = self.toxic[above_cutoff]
        probs = probs[np.lexsort((-probs, text_idx))]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        is_top_k = rank < _NUM_PEAKS
        features[text_idx[is_top_k], 1 + rank[is_top_k]] = -np.log1p(
            -0.999 * probs[is_top_k]
        )
        return features

    def spans(self) -> list[list[tuple]]:
        spans_by_text = [[] for _ in range(self.count)]
        text_idx, start, end, _ = self.tokens
        for i in np.flatnonzero(self.toxic > 0.5):
            text_spans = spans_by_text[text_idx[i]]
            span_start = start[i]
            max_prob = self.toxic[i]
            if text_spans and text_spans[-1][1] == end[i - 1]:
                span_start, _, prev_prob = text_spans.pop()
                max_prob = max(max_prob, prev_prob)
            text_spans.append((span_start, end[i], max_prob))
        return spans_by_text


def _tag_texts(
    tagger: ChainCrf, featurizer: _TokenFeaturizer, texts: pa.Array
) -> _TaggedBatch:
    tokens = featurizer.read(texts)
    return _TaggedBatch(
        len(texts),
        tokens,
        tagger.marginals(tokens.features, _change_mask(tokens.text))[0],
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, with a prior that defaults to non-toxic."""
    prior = np.array([-3.0] + [1.0] * _NUM_PEAKS)
    coefs = np.zeros_like(prior)
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + coefs - prior
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        coefs -= np.linalg.solve(hessian, gradient).clip(-1, 1)
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _change_mask(sequence_ids: np.ndarray) -> np.ndarray:
    return np.diff(sequence_ids, prepend=-1) != 0


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
