"""Queries that run each operator on a data directory's corpus tables with production settings.

Long outputs such as token ids are returned as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from quaytally.files import get_file_size
from quaytally.llm.columns import text_of
from quaytally.llm.jaccard import jaccard_components
from quaytally.llm.language import identify_language, train_language_profiles
from quaytally.llm.licenses import scan_licenses
from quaytally.llm.packing import pack_sequences
from quaytally.llm.quality import apply_rules, add_quality_metrics
from quaytally.llm.sentence_pieces import round_trip
from quaytally.llm.sharding import assign_shards
from quaytally.llm.shingles import SimilarityConfig
from quaytally.llm.tokens import tokenize_into_pieces
from quaytally.llm.toxicity import score_toxicity, train_toxicity
from quaytally.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
SEQUENCE_TOKENS = 2048
SHARDS = 16
TOXICITY_THRESHOLD = 0.3
BASE_RULES = ("too_short", "repetitive")
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
_BYTES_PER_CORE = 8 * 1024 * 1024
_BYTES_PER_TASK = 512 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning for parallelism if it has only a few small files."""
    df = read_table(spark, data_dir, name, SCHEMAS[name])
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= n_cores:
        return df
    total_bytes = sum(get_file_size(spark, file) for file in files)
    n_partitions = min(n_cores, total_bytes // _BYTES_PER_TASK)
    should_repartition = (
        n_partitions > len(files) and total_bytes < n_cores * _BYTES_PER_CORE
    )
    return df.repartition(n_partitions, df.columns[0]) if should_repartition else df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that each fit in a training sequence."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(docs, tokenizer_path, max_tokens=SEQUENCE_TOKENS)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces_df = sequence_pieces(docs, tokenizer_dir)
    return pack_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece."""
    return packing_manifest(read_corpus(spark, data_dir), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles built from the training split."""
    docs = read_corpus(spark, data_dir)
    predictions_df = identify_language(
        docs, train_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, from a model fit on the training split."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, "toxic_tokens", "spans"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in one shard."""
    checksum = crc32(text_of("text").cast("binary"))
    docs = read_corpus(spark, data_dir).withColumn("text_crc32", checksum)
    sharded_df = assign_shards(docs, shards=SHARDS, keep=["doc_id", "text_crc32"])
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded_df.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through SentencePiece and return digests of the ids and decoded text."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return round_trip(read_corpus(spark, data_dir), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host result and `kept` flag."""
    metrics_df = add_quality_metrics(read_corpus(spark, data_dir)).drop(
        "text", "lang", "n_chars"
    )
    return apply_rules(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_rejected",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, restriction score and a summary of `BASE_PHRASES` matches."""
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(read_corpus(spark, data_dir))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(flatten(base.labels))), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir), SimilarityConfig(4, 0.85))
