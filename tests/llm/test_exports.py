"""Tests for the CLI commands that export a training corpus."""

import struct

import pytest
from tokenizers import Tokenizer

from quaytally.cli import main
from quaytally.llm.__main__ import COMMANDS
from quaytally.llm.exports import training_sequences
from quaytally.llm.queries import read_corpus, get_tokenizer_path
from quaytally.sinks.outputs import read_published
from tests.llm.corpus import make_documents
from tests.support import collect_rows


@pytest.fixture
def command(spark, tiny_dir, out, monkeypatch):
    monkeypatch.setattr("quaytally.cli.build_session", lambda: spark)
    return lambda *args: main([*args, "--data", tiny_dir, "--output", out], COMMANDS)


def test_exported_sequences_contain_all_document_tokens(spark, tiny_dir, out, command):
    command("training_sequences_job")
    actual = []
    for row in read_published(spark, f"{out}/sequences").collect():
        token_ids = [token_id for (token_id,) in struct.iter_unpack("<I", row.ids)]
        assert len(token_ids) <= 2048
        spans = zip(row.doc_ids, row.offsets, [*row.offsets[1:], None])
        actual += [(doc_id, token_ids[start:stop]) for doc_id, start, stop in spans]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in collect_rows(read_corpus(spark, tiny_dir), "doc_id", "text"):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, token_ids[i : i + 2048]) for i in range(0, len(token_ids), 2048)
        ]
    assert sorted(actual) == sorted(expected)


def test_empty_corpus_produces_no_sequences(spark):
    assert training_sequences(make_documents(spark, [])).isEmpty()


def test_exported_shards_contain_all_documents(spark, tiny_dir, out, command):
    command("sharded_corpus_job", "--shards", "3")
    docs = read_corpus(spark, tiny_dir)
    exported = read_published(spark, f"{out}/shards")
    assert collect_rows(exported, *docs.columns) == collect_rows(docs)
    assert set(collect_rows(exported, "shard")) == {(0,), (1,), (2,)}
