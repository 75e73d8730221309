"""Build word shingle sets and select similarity join candidates, with rarest shingles first."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from quaytally.llm.batches import make_slice_udf
from quaytally.llm.phases import checkpoint_and_release_shuffles
from quaytally.operators.frames import broadcast_if_small, union_all
from quaytally.session import materialize

# The prefix filter extends the minimum prefix by one shingle per this many shingles in the set.
_SHINGLES_PER_EXTRA = 25


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity for two texts to match.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    `shingle_words` produces one shingle, and a text with no words produces the empty set. Shingles
    are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold lies above 0 and up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes
        for offset in range(1, width):
            mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
            hashes = (mixed ^ (mixed >> np.uint64(29))) + word_hashes[offset:]
        hashes = np.sort(hashes.view(np.int64))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the shingle set `size`, `digest` and `prefix` for each `id` and binary `text`.

    The prefix holds the set's smallest hashes: as many as a matching set could be missing, plus a
    margin. The prefixes of two matching sets share at least `needed` hashes.
    """
    threshold = config.ratio

    def summarize(text: bytes) -> tuple:
        hashes = config.shingles(text)
        min_overlap = math.ceil(threshold * len(hashes))
        prefix = hashes[
            : len(hashes) - min_overlap + 1 + len(hashes) // _SHINGLES_PER_EXTRA
        ]
        min_prefix_overlap = 1 + min_overlap // _SHINGLES_PER_EXTRA
        return len(hashes), xxhash.xxh3_128_digest(hashes), prefix, min_prefix_overlap

    summary = _apply_text_udf(
        summarize, "size long, digest binary, prefix array<long>, needed long"
    )
    return materialize(texts.select("id", summary.alias("set")).select("id", "set.*"))


def ordered_candidates(
    texts: DataFrame,
    summaries: DataFrame,
    representatives: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return globally ordered shingle sets for the ids in `representatives` that may have a match.

    The output has `id`, `version` (distinguishes texts with the same id), `size`, the `shingles`
    shared with other candidates, and their count, `stored`. Shingles are sorted by log-scaled
    `frequency`, so boilerplate sorts last and generates no candidates. A matching set must contain
    one of the first `leading` shingles. `anchor` is the smallest id that contains one, and is the
    same for most near-duplicates.
    """
    candidate_ids = broadcast_if_small(
        checkpoint_and_release_shuffles(
            _apply_prefix_filter(summaries, representatives)
        )
    )
    hashes = _apply_text_udf(config.shingles, "array<long>").alias("all")
    sets_df = checkpoint_and_release_shuffles(
        texts.join(candidate_ids, "id", "left_semi")
        .select("id", hashes)
        .selectExpr(
            "id", "xxhash64(all) AS version", "bigint(size(all)) AS size", "all"
        )
    )
    postings_df = sets_df.select(
        "id", "version", "size", explode("all").alias("shingle")
    )
    shared_shingles_df = checkpoint_and_release_shuffles(
        postings_df.groupBy("shingle")
        .agg(
            expr("tinyint(2 * log2(count(*))) AS frequency"),
            F.min("id").alias("first_holder"),
        )
        .filter("frequency > 0")
    )
    p, q = config.ratio.as_integer_ratio()
    return checkpoint_and_release_shuffles(
        postings_df.join(shared_shingles_df, "shingle")
        .groupBy("id", "version", "size")
        .agg(
            expr(
                "sort_array(collect_set(struct(frequency, shingle, first_holder))) AS ordered"
            )
        )
        .withColumn(
            "leading", expr(f"int(size(ordered) - ({p} * size + {q - 1}) div {q} + 1)")
        )
        .filter("leading > 0")
        .selectExpr(
            "id",
            "version",
            "size",
            "leading",
            "size(ordered) AS stored",
            "ordered.shingle AS shingles",
            "ordered.frequency AS frequency",
            "array_min(slice(ordered.first_holder, 1, leading)) AS anchor",
        )
    )


def _apply_prefix_filter(summaries: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the ids of representatives that share enough prefix shingles with other prefixes.

    Most texts have no near-duplicate. Counting the shingles unique to each prefix prunes them with
    no false negatives, using one aggregation over the prefixes and no join on shingles.
    """
    singletons_df = (
        summaries.select("id", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter("holders = 1")
    )
    counts = [
        summaries.selectExpr("id", "size(prefix) AS shared", "needed"),
        singletons_df.selectExpr("id", "-1 AS shared"),
        representatives.selectExpr("id", "true AS represents"),
    ]
    passes = expr("any(represents) AND sum(shared) >= min(needed)")
    return (
        union_all(counts)
        .groupBy("id")
        .agg(passes.alias("passes"))
        .filter("passes")
        .select("id")
    )


def _apply_text_udf(func, return_type: str) -> Column:
    def map_batches(batches):
        return (list(map(func, texts.to_pylist())) for texts in batches)

    return make_slice_udf(lambda: map_batches, return_type)(col("text"))
