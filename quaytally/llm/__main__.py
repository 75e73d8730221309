"""Corpus CLI. Run with `python -m quaytally.llm`, or pass this file to spark-submit."""

from quaytally.cli import main
from quaytally.llm import exports, queries

COMMANDS = {
    command.__name__: command
    for command in (
        queries.document_languages,
        queries.document_quality,
        queries.document_toxicity,
        queries.document_licenses,
        queries.near_duplicate_components,
        queries.piece_round_trip,
        queries.packed_sequences,
        queries.document_shards,
        exports.training_sequences_job,
        exports.sharded_corpus_job,
    )
}

if __name__ == "__main__":
    main(catalog=COMMANDS, program="quaytally.llm")
