"""Tests for the balanced tree, best-fit decreasing bin packing and shard assignment."""

import bisect
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quaytally.llm.balanced_tree import BalancedTree
from quaytally.llm.queries import document_shards, read_corpus
from quaytally.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    plan_for_shards,
    write_shards,
)
from tests.llm.corpus import collect_by_id, make_documents, with_conflicting_columns
from tests.support import collect_rows

SIZES = st.lists(st.integers(1, 30), max_size=60)


def get_shard_contents(plan):
    shards = defaultdict(list)
    for run in plan:
        for offset in range(run.stop - run.start):
            shards[run.first_shard + offset // run.per_shard].append(run.size)
    return [shards[shard_id] for shard_id in range(len(shards))]


def get_shard_sizes(assigned_df):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes = defaultdict(list)
    for shard_id, slot, size in collect_rows(assigned_df, "shard", "slot", "size"):
        assert slot == len(sizes[shard_id])
        sizes[shard_id].append(size)
    return [sum(sizes[shard_id]) for shard_id in range(len(sizes))]


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 20))))
def test_tree_behaves_like_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            bisect.insort(keys, key)
        else:
            idx = bisect.bisect_left(keys, key)
            assert tree.pop_at_least(key) == (
                keys.pop(idx) if idx < len(keys) else None
            )


def test_tree_stays_balanced_for_sorted_keys():
    tree = BalancedTree()
    for key in range(1023):
        tree.add(key)
    assert tree.height == 10
    assert [tree.pop_at_least(100) for _ in range(900)] == list(range(100, 1000))
    assert tree.height <= 9


@given(SIZES, st.integers(1, 50))
def test_count_based_plan_matches_naive_best_fit_decreasing(sizes, capacity):
    shards = []
    for size in sorted(sizes, reverse=True):
        candidates = [shard for shard in shards if sum(shard) + size <= capacity]
        if not candidates:
            shards.append([])
        max(candidates or shards[-1:], key=sum).append(size)
    assert get_shard_contents(best_fit_decreasing(Counter(sizes), capacity)) == shards


@given(SIZES, st.integers(1, 8))
def test_plan_respects_shard_count_and_bounds_skew(sizes, num_shards):
    shards = get_shard_contents(plan_for_shards(Counter(sizes), num_shards))
    assert len(shards) <= num_shards and sorted(sum(shards, [])) == sorted(sizes)
    assert all(sum(shard) <= sum(sizes) / num_shards + max(sizes) for shard in shards)


def test_hot_group_gets_dedicated_shard_and_other_shards_are_balanced(spark):
    texts = ["the same text"] * 300 + [f"{number:09d}" for number in range(90)]
    assert get_shard_sizes(assign_shards(make_documents(spark, texts), shards=4)) == [
        4200,
        300,
        300,
        300,
    ]


def test_source_groups_are_written_to_minimum_number_of_shards(spark, out):
    doc_counts = {"a": 7, "b": 6, "c": 4, "d": 2, None: 1}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = make_documents(
        spark,
        [(doc_id, "123456789", None, source) for doc_id, source in enumerate(sources)],
    )
    write_shards(assign_shards(docs, capacity=100, group_col="source"), out)
    written_df = spark.read.parquet(out)
    assert get_shard_sizes(written_df) == [100, 100]
    assignments = set(collect_rows(written_df, "source", "shard"))
    assert assignments == {("a", 0), ("d", 0), (None, 0), ("b", 1), ("c", 1)}


def test_large_groups_that_fit_exactly_share_a_shard(spark):
    docs = make_documents(spark, ["a" * 50_000, "b" * 49_998])
    assert get_shard_sizes(assign_shards(docs, capacity=100_000)) == [100_000]
    assert get_shard_sizes(assign_shards(docs, capacity=99_999)) == [50_001, 49_999]


def test_edge_case_rows_are_all_assigned_a_slot(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x" * 3_000_000)]
    assigned_df = assign_shards(
        with_conflicting_columns(make_documents(spark, rows)), shards=16
    )
    assert get_shard_sizes(assigned_df) == [3_000_001, 6, 2]
    assert set(collect_rows(assigned_df, "group", "salt")) == {("extra", "extra")}
    assert assign_shards(make_documents(spark, []), shards=16).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []), shards=2, capacity=5)


def test_sample_corpus_splits_into_sixteen_balanced_shards(spark, sample_dir):
    assigned_df = document_shards(spark, sample_dir)
    sizes = get_shard_sizes(assigned_df)
    rows = collect_by_id(assigned_df)
    shard_by_text = {}
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)
    for doc_id, text in collect_rows(read_corpus(spark, sample_dir), "doc_id", "text"):
        row, text_bytes = rows[doc_id], text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
        )
        assert shard_by_text.setdefault(text, row.shard) == row.shard
