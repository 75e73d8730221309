"""Tests for the Jaccard similarity join and connected components against a brute-force reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaytally.llm import jaccard
from quaytally.llm.components import connected_components
from quaytally.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from quaytally.llm.prefix_tree import PrefixTree
from quaytally.llm.queries import near_duplicate_components, read_corpus
from quaytally.llm.shingles import SimilarityConfig
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

# Each set is a pair: its stored elements and the count of additional elements unique to it.
SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


def shingle_set(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    for (a, left), (b, right) in combinations(sorted(sets.items()), 2):
        if left & right and len(left & right) >= threshold * len(left | right):
            yield a, b, len(left & right) / len(left | right)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_components(rows, similarity):
    sets = {
        doc_id: shingle_set(text, similarity.shingle_words) for doc_id, text in rows
    }
    component_ids = reference_connected_components(
        sets, brute_force_similar_pairs(sets, similarity.ratio)
    )
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sorted(sets)
    ]


def make_near_duplicate_corpus(seed):
    """Return duplicates, a large cluster, a chain, shared passages and short texts with random IDs."""
    rng = random.Random(seed)
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    texts = [replace_random_words(base, n, n % 6) for n in range(90)] + [
        base.upper(),
        base.replace(" ", "\n"),
    ]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 200, 4)]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(120)]
    texts += (
        [generate_text(200 + n, 50) for n in range(20)]
        + 2 * EDGE_CASE_TEXTS
        + ["É a", "é a"]
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, max_examples=300)
@given(
    SETS,
    SETS,
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_exactly_the_pairs_meeting_threshold(
    stored, probes, threshold
):
    def to_arrays(sets):
        return [np.array(sorted(elements)) for elements, _ in sets], np.array(
            [len(a) + b for a, b in sets]
        )

    actual = PrefixTree(*to_arrays(stored), 10, threshold).search(*to_arrays(probes))
    assert sorted(
        (stored_idx, *pair) for stored_idx, *matches in actual for pair in zip(*matches)
    ) == [
        (stored_idx, probe_idx, len(left & right))
        for stored_idx, (left, left_extra) in enumerate(stored)
        for probe_idx, (right, right_extra) in enumerate(probes)
        if len(left & right)
        >= threshold * (len(left | right) + left_extra + right_extra)
    ]


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    shuffled = random.Random(1).sample(range(1_000, 1_100), 100)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled),
        *((n, 2_500) for n in range(2_000, 2_400)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7_000, 7_000)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        literal_frame(spark, [*edges, (None, 5)], "a long, b long")
    )
    assert collect_rows(components_df) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(SimilarityConfig(4, 0.85), 7), (SimilarityConfig(2, 0.5), 16)],
)
def test_components_match_brute_force(spark, similarity, block_sets):
    rows = make_near_duplicate_corpus(block_sets)
    components_df = jaccard_components(
        make_documents(spark, rows), similarity, block_sets=block_sets
    )
    assert collect_rows(components_df) == expected_components(rows, similarity)


def test_links_between_distinct_shingle_sets_match_brute_force(spark):
    rows = make_near_duplicate_corpus(1)
    sets = {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    canonical_ids = {
        n: min(m for m in sets if m == n or shingles and sets[m] == shingles)
        for n, shingles in sets.items()
    }
    links_df, membership_df = jaccard_links(make_documents(spark, rows), block_sets=9)
    assert dict(collect_rows(membership_df)) == canonical_ids
    distinct_sets = {n: sets[n] for n in canonical_ids.values()}
    assert_same_rows(
        collect_rows(links_df), brute_force_similar_pairs(distinct_sets, Fraction(4, 5))
    )
    degrees = Counter(
        node
        for *endpoints, _ in brute_force_similar_pairs(sets, Fraction(4, 5))
        for node in endpoints
    )
    link_counts = collect_rows(
        count_links(links_df, membership_df), "doc_id", "n_links"
    )
    assert link_counts == [(doc_id, degrees[doc_id]) for doc_id in sorted(sets)]


def test_null_ids_and_empty_texts_have_no_links(spark):
    rows = [(None, "a"), (1, "a"), (2, "A"), (2, "A"), (3, None), (4, "")]
    link_counts_df = count_links(*jaccard_links(make_documents(spark, rows)))
    expected = [(None, 0), (1, 2), (2, 2), (2, 2), (3, 0), (4, 0)]
    assert collect_rows(link_counts_df, "doc_id", "n_links") == expected


def quoted_group(copies):
    """Build near-duplicates preceded by quotes from across their text, giving them many anchors."""
    words = generate_text(1, 150).split()
    quotes = [
        f"{' '.join(words[i : i + 5])} {generate_text(1_000 + i, 30)}"
        for i in range(145)
    ]
    near_duplicates = [
        replace_random_words(" ".join(words), n, 1 + n % 2) for n in range(copies)
    ]
    return [*quotes, *(f"{quote} more" for quote in quotes), *near_duplicates], len(
        quotes
    ) + 1


def two_groups_with_one_anchor(copies):
    """Build near-duplicates of two texts, preceded by a document that contains both."""
    texts = generate_text(1, 150), generate_text(2, 150)
    near_duplicates = [replace_random_words(texts[n % 2], n, 1) for n in range(copies)]
    return [" ".join(texts), " ".join([*texts, "more"]), *near_duplicates], 3


@pytest.mark.parametrize("corpus", [quoted_group, two_groups_with_one_anchor])
def test_large_clusters_need_few_block_probes_per_document(spark, monkeypatch, corpus):
    original_search = jaccard._SimilarityJoin.search
    probe_counts = []

    def search_spy(join, indexed_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(join, indexed_df, probes_df, *args)

    monkeypatch.setattr(jaccard._SimilarityJoin, "search", search_spy)
    texts, expected_count = corpus(3_000)
    components_df = jaccard_components(make_documents(spark, texts), block_sets=32)
    assert components_df.select("component_id").distinct().count() == expected_count
    # Probing all other blocks would take over 40 probes per near-duplicate.
    assert sum(probe_counts) < 5 * len(texts)


def test_deduplication_handles_edge_cases_exact_threshold_and_long_texts(spark):
    long_text = generate_text(1, 150_000)
    boundary_words = generate_text(2, 24).split()
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 1, 2_000)),
        (3, f"{long_text[:500_000]} {generate_text(3, 75_000)}"),
        # Sharing 16 of 20 shingles meets the threshold exactly; 15 of 20 is below it.
        *(
            (4, " ".join(boundary_words)),
            (5, " ".join(boundary_words[:20])),
            (6, " ".join(boundary_words[5:])),
        ),
        *((7, "one"), (8, "two"), (9, "one"), (9, "two"), (None, "one")),
        *(
            (10, generate_text(4, 30)),
            (10, generate_text(4, 30)),
            (11, None),
            (12, None),
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [n for (n,) in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        6,
        7,
        10,
        10,
        11,
        12,
    ]


def test_components_handle_null_ids_empty_texts_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (2, "b c"),
        (3, "A"),
        (3, "b  c"),
        (4, None),
        (5, " "),
    ]
    assert collect_rows(
        jaccard_components(with_conflicting_columns(make_documents(spark, rows)))
    ) == [
        (None, 1, None),
        *((doc_id, 1, 1) for doc_id in (1, 2, 3, 3)),
        (4, 0, 4),
        (5, 0, 5),
    ]


def test_empty_input_has_no_components_and_invalid_threshold_raises(spark):
    assert jaccard_components(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_sample_corpus_components_match_brute_force(spark, tiny_dir):
    rows = collect_rows(read_corpus(spark, tiny_dir), "doc_id", "text")
    expected = expected_components(rows, SimilarityConfig(4, 0.85))
    assert collect_rows(near_duplicate_components(spark, tiny_dir)) == expected
