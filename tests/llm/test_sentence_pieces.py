"""Tests that encoding and decoding match the sentencepiece library."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quaytally.llm.queries import piece_round_trip, read_corpus, get_tokenizer_path
from quaytally.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    round_trip,
)
from quaytally.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model_file):
    return Codec(Path(model_file).read_bytes())


class Codec:
    """Compares our encoder and decoder with the sentencepiece library for a given model."""

    def __init__(self, model):
        self.library = SentencePieceProcessor(model_proto=model)
        self.encoder = PieceEncoder(model)
        self.decoder = PieceDecoder(model)

    def check_texts(self, texts):
        [encoded] = self.encoder.encode([pa.array(texts, pa.string())])
        assert [ids.tolist() for ids in encoded] == [
            self.library.encode(text) for text in texts
        ]

    def check_ids(self, ids):
        [decoded] = self.decoder.decode([pa.array([ids], pa.list_(pa.int32()))])
        assert decoded == [self.library.decode(ids)]


def make_small_model(seed):
    """Build a three-symbol BPE model with random scores, giving many ties and unreachable pieces."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.normalizer_spec.add_dummy_prefix = seed % 2 == 0
    model.normalizer_spec.remove_extra_whitespaces = seed % 3 == 0
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    merged_pieces = {
        "".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(40)
    }
    for piece in ["a", "b", "▁", *sorted(merged_pieces)]:
        model.pieces.add(piece=piece, score=-rng.randrange(6))
    return model


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the rn.▁\n"), min_size=1, max_size=5))
def test_encoding_matches_library_for_arbitrary_text(codec, texts):
    codec.check_texts(texts)


def test_encoding_matches_library_for_concatenated_pieces_and_repeated_spaces(codec):
    rng = random.Random(1)
    pieces = codec.library.id_to_piece(list(range(259, 32_000)))
    codec.check_texts(["".join(rng.choices(pieces, k=6)) for _ in range(3_000)])
    codec.check_texts([f"a{' ' * count}b{'=' * count}" for count in range(70)])


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 270) | st.sampled_from([35, 28_705]) | st.integers(0, 31_999)
    )
)
def test_decoding_matches_library_for_arbitrary_ids(codec, ids):
    codec.check_ids(ids)


@pytest.mark.parametrize("seed", range(12))
def test_matches_library_with_tied_scores_and_no_byte_fallback(seed):
    rng = random.Random(seed)
    codec = Codec(make_small_model(seed).SerializeToString())
    texts = ["".join(rng.choices("aaaabb  ?", k=rng.randrange(25))) for _ in range(300)]
    codec.check_texts(texts)
    for text in texts:
        codec.check_ids(codec.library.encode(text))


def test_rejects_non_bpe_models(spark, tmp_path):
    model = make_small_model(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="no BPE model"):
        encode_pieces(make_documents(spark, []), str(tmp_path / "unigram.model"))


def encode_then_decode(docs, model_file):
    return decode_pieces(encode_pieces(docs, model_file), model_file)


@pytest.mark.parametrize("both_ways", [encode_then_decode, round_trip])
def test_round_trip_handles_edge_case_rows(spark, model_file, codec, both_ways):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "ab" * 50_000]),
        (3, "x"),
        (None, "no id"),
    ]
    actual = both_ways(
        with_conflicting_columns(make_documents(spark, rows)), model_file
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == codec.library.encode(row.text or "")
        assert row.decoded == codec.library.decode(row.ids)
    assert both_ways(make_documents(spark, []), model_file).isEmpty()


def test_decoding_handles_null_and_out_of_vocabulary_ids(spark, model_file, codec):
    ids_df = literal_frame(
        spark, [(1, None), (2, [None, -1, 32_000])], "n int, ids array<int>"
    )
    expected = [(1, ""), (2, codec.library.decode([0, 0, 0]))]
    assert collect_rows(decode_pieces(ids_df, model_file), "n", "decoded") == expected


def test_sample_corpus_digests_match_library(spark, tiny_dir, codec):
    def compute_digests(text):
        ids = codec.library.encode(text)
        outputs = ",".join(map(str, ids)), codec.library.decode(ids)
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    texts = collect_rows(read_corpus(spark, tiny_dir), "doc_id", "text")
    assert collect_rows(piece_round_trip(spark, tiny_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    ]
