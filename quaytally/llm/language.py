"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the character n-grams of a language or document in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, log2, row_number

from quaytally.llm.batches import map_slices, make_slice_udf
from quaytally.llm.columns import named, text_of, with_struct_fields
from quaytally.operators.frames import literal_frame
from quaytally.session import materialize

UNDETERMINED = "und"
_SPACE_CODE_POINT = ord(" ")
# Exceeds every code point, so n-grams of up to three characters get unique keys; longer ones overflow.
_RADIX = 2_097_143
_MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Keys of the `size` most frequent n-grams per language, for n from 1 to `longest`."""

    ranked: dict[str, list[int]]
    size: int
    longest: int


def train_language_profiles(
    docs: DataFrame,
    *,
    size: int = 1000,
    longest: int = 4,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over the full texts and keep the `size` most frequent for each language.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    Frequency ties are broken by n-gram key.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        extractor, pending = _NgramExtractor(longest), []
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                all_ngrams = np.concatenate([extractor.grams(text) for text in texts])
                ngrams, counts = np.unique(all_ngrams, return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                pending.append(pa.table({"lang": langs, "gram": ngrams, "n": counts}))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield _merge_ngram_counts(pending)
                pending = []
        if pending:
            yield _merge_ngram_counts(pending)

    lang = named(lang_col).cast("string")
    labeled_df = docs.filter(lang.isNotNull()).select(
        lang.alias("lang"), text_of(text_col).alias("text")
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    grouped_counts = map_slices(
        labeled_df, count_ngrams, "lang string, gram long, n long"
    ).groupBy("lang", "gram")
    top_ngrams_df = (
        _prune_rare_ngrams(materialize(grouped_counts.agg(F.sum("n").alias("n"))), size)
        .select("lang", row_number().over(rank_window).alias("rank"), "gram")
        .filter(col("rank") <= size)
    )
    ranked = defaultdict(list)
    for language, _, ngram in sorted(top_ngrams_df.collect()):
        ranked[language].append(ngram)
    return LanguageProfiles(dict(ranked), size, longest)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    document_grams: int = 400,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `margin`, based on the most frequent n-grams of each full text.

    An n-gram's distance is the difference between its ranks in the document and language profiles,
    or the profile size if the language lacks it. `score` is 1 - mean distance / profile size: 1 for
    identical rankings, 0 for no overlap. `margin` is the difference between the top two scores.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` is
    empty. Ties are broken by language name. Rows are classified independently and without
    truncation. Existing columns with the same names are overwritten.
    """

    def init_matcher():
        matcher = _ProfileMatcher(profiles, min(document_grams, profiles.size))
        return lambda batches: (
            list(map(matcher.nearest, texts.to_pylist())) for texts in batches
        )

    predict_udf = make_slice_udf(
        init_matcher, "lang_pred string, score double, margin double"
    )
    return with_struct_fields(docs, predict_udf(text_of(text_col)))


class _NgramExtractor:
    """Extracts n-grams as integer keys, lowercasing and collapsing non-letter runs to one space."""

    def __init__(self, longest: int):
        self._longest = longest
        self._is_letter = np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def grams(self, text: str) -> np.ndarray:
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        is_letter = self._is_letter[codes]
        ngrams = [codes[is_letter]]
        keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
        keys = codes = np.where(is_letter, codes, _SPACE_CODE_POINT)[keep_mask]
        for offset in range(1, self._longest):
            keys = keys[:-1] * _RADIX + codes[offset:]
            ngrams.append(keys)
        return np.concatenate(ngrams)


class _ProfileMatcher:
    """Scores a text against all language profiles in one vectorized pass."""

    def __init__(self, profiles: LanguageProfiles, document_grams: int):
        self._reader = _NgramExtractor(profiles.longest)
        self._languages = sorted(profiles.ranked)
        self._size = profiles.size
        self._document_grams = document_grams
        self._known = np.array(sorted(set().union(*profiles.ranked.values())), np.int64)
        self._ranks = np.full((len(self._languages), len(self._known)), -1, np.int32)
        for ranks, language in zip(self._ranks, self._languages):
            ngrams = profiles.ranked[language]
            ranks[np.searchsorted(self._known, ngrams)] = np.arange(len(ngrams))

    def nearest(self, text: str) -> tuple[str, float, float]:
        ngrams, counts = np.unique(self._reader.grams(text), return_counts=True)
        if not ngrams.size or not self._languages:
            return UNDETERMINED, 0.0, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        indices = np.searchsorted(self._known, top_ngrams) % len(self._known)
        ranks = self._ranks[:, indices]
        in_profile = (ranks >= 0) & (self._known[indices] == top_ngrams)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(top_ngrams))), self._size
        ).sum(axis=1)
        best, second, *_ = sorted(
            [*(1 - distances / (len(top_ngrams) * self._size)), 0.0], reverse=True
        )
        return self._languages[distances.argmin()], best, best - second


def _prune_rare_ngrams(counts_df: DataFrame, size: int) -> DataFrame:
    """Keep a small superset of each language's top `size` n-grams, so that ranking them is cheap.

    The cutoff comes from a log-scale histogram of the counts, with at most about 1000 buckets.
    """
    bucketed_df = counts_df.withColumn("step", floor(16 * log2("n")))
    histogram = bucketed_df.groupBy("lang", "step").count().collect()
    n_selected = Counter()
    cutoffs = {}
    for language, bucket, count in sorted(histogram, reverse=True):
        if n_selected[language] < size:
            n_selected[language] += count
            cutoffs[language] = bucket
    cutoffs_df = literal_frame(
        counts_df.sparkSession, list(cutoffs.items()), "lang string, lowest long"
    )
    return bucketed_df.join(broadcast(cutoffs_df), "lang").filter("step >= lowest")


def _merge_ngram_counts(tables: list[pa.Table]) -> list[pa.Array]:
    groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
    totals = groups.aggregate([("n", "sum")])
    return [totals[name].combine_chunks() for name in ("lang", "gram", "n_sum")]
