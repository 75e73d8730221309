"""Jobs that export a corpus for model training, as packed token sequences or text shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaytally.llm.packing import assemble_sequences, pack_sequences
from quaytally.llm.queries import SEQUENCE_TOKENS, SHARDS, read_corpus, sequence_pieces
from quaytally.llm.sharding import assign_shards
from quaytally.sinks.outputs import publish_table


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents into sequences of up to 2048 tokens (see `assemble_sequences`).

    A null or empty text yields only the end token, and long texts are split. Every row is included,
    and other columns are ignored. Empty input produces no sequences.
    """
    return assemble_sequences(
        pack_sequences(sequence_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def training_sequences_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to the `sequences` table as token ids and document start offsets."""
    sequences = training_sequences(read_corpus(spark, data_dir), tokenizer_dir)
    return publish_table(sequences, f"{output_dir}/sequences")


def sharded_corpus_job(
    spark: SparkSession, data_dir: str, output_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Write the corpus to the `shards` table, in partitions of nearly equal byte size."""
    sharded_df = assign_shards(read_corpus(spark, data_dir), shards=shards)
    partitioned_df = sharded_df.repartitionByRange("shard", "slot")
    return publish_table(
        partitioned_df, f"{output_dir}/shards", "shard", sort_by=["slot"]
    )
