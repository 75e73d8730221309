"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaytally.llm.packing import assemble_sequences, pack_sequences, plan_sequences
from quaytally.llm.queries import packed_sequences, read_corpus, get_tokenizer_path
from quaytally.llm.tokens import tokenize_into_pieces
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def expected_pieces(rows, tokenizer_file, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = ids[start : start + max_tokens]
            yield doc_id, piece_idx, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequence_tokens(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pieces(spark, *rows):
    return literal_frame(spark, rows, "doc_id long, piece int, length long")


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    rng = random.Random(1)
    characters = [*map(chr, range(0x530)), *"abcsé'.,!<   " * 100]
    random_text = "".join(rng.choices(characters, k=100_000))
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "a " * 63, random_text]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    pieces_df = tokenize_into_pieces(docs, get_tokenizer_path(name), max_tokens=64)
    assert collect_rows(pieces_df) == sort_rows(expected_pieces(rows, name, 64))


def test_plan_fills_remaining_capacity_with_up_to_three_available_pieces():
    assert plan_sequences({70: 3, 30: 1, 15: 3, 10: 3}, 100) == [
        ({70: 1, 30: 1}, 1),
        ({70: 1, 15: 2}, 1),
        ({70: 1, 10: 3}, 1),
        ({15: 1}, 1),
    ]


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {51: 60, 27: 60, 26: 60, 23: 120}
    assert sum(repeats for _, repeats in plan_sequences(counts, 100)) == 90
    assert reference_best_fit(Counter(counts).elements(), 100) == 110


@pytest.mark.parametrize("copied_length", [None, 300, 700, 1100])
def test_skewed_lengths_pack_as_efficiently_as_best_fit(copied_length):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(10_000)]
    lengths += [copied_length] * 5_000 if copied_length else []
    num_sequences = sum(
        repeats for _, repeats in plan_sequences(Counter(lengths), 2048)
    )
    assert num_sequences <= 1.002 * reference_best_fit(lengths, 2048)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for layout, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and sum(layout.elements()) <= 40
        assigned_counts.update({length: n * repeats for length, n in layout.items()})
    assert assigned_counts == counts


def test_packing_handles_duplicate_null_empty_and_oversized_pieces(spark):
    rows = [
        (1, 0, 5),
        (1, 0, 5),
        (None, None, 5),
        (2, 0, 5),
        (3, 0, 10),
        (4, 0, None),
        (5, 0, 0),
    ]
    packed_df = pack_sequences(with_conflicting_columns(pieces(spark, *rows)), 10)
    assert count_sequence_tokens(packed_df) == [10, 10, 10]
    assert collect_rows(packed_df, "doc_id", "salt") == [
        (n, "extra") for n in (None, 1, 1, 2, 3)
    ]
    assert pack_sequences(pieces(spark), 10).isEmpty()
    with pytest.raises(ValueError, match="2 pieces are longer than 10"):
        pack_sequences(pieces(spark, (1, 0, 11), (2, 0, 99)), 10)


def test_layout_is_independent_of_row_order(spark):
    rows = [(n, 0, 3 + n % 4) for n in range(60)]
    assert collect_rows(pack_sequences(pieces(spark, *rows), 16)) == collect_rows(
        pack_sequences(pieces(spark, *rows[::-1]), 16)
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(spark, [generate_text(n, 3 * n) for n in range(20)])
    packed_df = pack_sequences(
        tokenize_into_pieces(
            docs, get_tokenizer_path(WORD_TOKENIZER_FILE), max_tokens=64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    texts = collect_rows(read_corpus(spark, sample_dir), "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(texts, WORD_TOKENIZER_FILE, 2048)
    ]
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    token_counts = count_sequence_tokens(packed_df)
    assert (
        max(token_counts) == 2048
        and len(token_counts) <= -(-sum(token_counts) // 2048) + 1
    )
