"""Tests for one-permutation MinHash fingerprints and their Jaccard similarity estimates."""

import statistics

import pytest
from pyspark.sql.functions import col, expr, lit

from quaytally.llm.fingerprints import MinHashScheme, add_fingerprints, fingerprint_hex
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_rows


def exact_jaccard(*texts):
    left, right = ({*zip(*(text.split()[i:] for i in range(5)))} for text in texts)
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, scheme=MinHashScheme()):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = literal_frame(spark, indexed_pairs, "n int, a string, b string")
    for column in "ab":
        df = add_fingerprints(df, scheme, text_col=column, fingerprint_col=column)
    similarities = df.select("n", scheme.similarity(col("a"), col("b")))
    return [value for _, value in collect_rows(similarities)]


def test_bins_use_min_hash_or_densify_from_first_nonempty_probe(spark):
    seeds = collect_rows(
        spark.range(64).selectExpr("id", "shiftrightunsigned(xxhash64(int(id)), 16)")
    )
    docs = make_documents(
        spark, [generate_text(num_words, num_words) for num_words in (1, 2, 9, 60, 500)]
    )
    hashes = (
        "array_distinct(transform(split(text, ' '), word -> xxhash64(xxhash64(word))))"
    )
    rehashes = f"transform({hashes}, own -> transform(sequence(0, 63), bin -> xxhash64(own, bin)))"
    fingerprinted = add_fingerprints(
        docs, MinHashScheme(shingle_words=1, bins=64, bits=8)
    ).select(
        expr(f"map_from_arrays({hashes}, {rehashes})"),
        fingerprint_hex(col("fingerprint")),
    )
    for rehash_map, actual in fingerprinted.collect():
        min_hashes = {
            shingle >> 58 & 63: shingle for shingle in sorted(rehash_map, reverse=True)
        }
        expected = ""
        for bin_no, seed in seeds:
            probes = ((seed + (seed >> 24 | 1) * attempt) % 64 for attempt in range(64))
            source_hash = next(
                min_hashes[probe] for probe in probes if probe in min_hashes
            )
            expected += (
                f"{min_hashes.get(bin_no, rehash_map[source_hash][bin_no]) & 255:02x}"
            )
        assert actual == expected


def test_distinct_words_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(200)]))
        < 0.1
    )


@pytest.mark.parametrize("bits, spread", [(1, 0.07), (4, 0.045)])
@pytest.mark.parametrize("words", [20, 600])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, spread, words):
    pairs = [
        (
            generate_text(n, words),
            replace_random_words(generate_text(n, words), n, n * words // 600),
        )
        for n in range(150)
    ]
    estimates = estimate_similarities(spark, pairs, MinHashScheme(bits=bits))
    errors = [
        estimate - exact_jaccard(*pair) for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.012 and statistics.stdev(errors) < spread


def test_similarity_handles_edge_case_texts(spark):
    long_text = generate_text(1, 60_000)
    equivalent = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (None, " "),
        ("One  TWO\n", "one two"),
    ]
    dissimilar = [
        ("", "x"),
        ("a b", "b a"),
        ("a b", "ab"),
        (generate_text(1, 300), generate_text(2, 300)),
    ]
    *estimates, half_overlap = estimate_similarities(
        spark,
        [
            *equivalent,
            *dissimilar,
            (long_text, f"{long_text} {generate_text(2, 60_000)}"),
        ],
    )
    assert estimates[: len(equivalent)] == [1.0] * len(equivalent)
    assert all(0 <= value < 0.06 for value in estimates[len(equivalent) :])
    assert half_overlap == pytest.approx(0.5, abs=0.1)


def test_fingerprints_every_row_without_python_udfs(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    fingerprinted = add_fingerprints(docs)
    assert fingerprinted.columns == docs.columns and not uses_python_udf(fingerprinted)
    assert [len(row.fingerprint) for row in fingerprinted.collect()] == [16] * 3
    null_similarity = MinHashScheme().similarity(
        col("fingerprint"), lit(None).cast("array<long>")
    )
    assert collect_rows(fingerprinted.select(null_similarity)) == [(None,)] * 3
    assert add_fingerprints(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="powers of two"):
        MinHashScheme(bins=100)
