"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). All but the last are filters: they return a subset of the
rows of `docs` and pass every column through unchanged, regardless of its name. Empty input
produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaytally.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from quaytally.llm.exports import training_sequences
from quaytally.llm.jaccard import drop_near_duplicates
from quaytally.llm.language import identify_language, train_language_profiles
from quaytally.llm.quality import drop_rejected
from quaytally.llm.queries import packing_manifest, read_corpus
from quaytally.session import build_session, materialize_as_table
from quaytally.sinks.outputs import Output, publish_table, read_published

MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are trained on the labeled documents; unlabeled documents are scored like any
    other. If none is labeled, every text containing a letter is kept. Texts that match several
    profiles equally are also kept: two labels may refer to the same language, and a text may quote
    another language.
    """
    profiles = train_language_profiles(docs)
    if not profiles.ranked:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs.select(pack_passthrough_columns(docs.columns), "text"), profiles
    )
    return unpack_passthrough_columns(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a low-quality source.

    Null and empty texts fail. A document without a source is evaluated on its text alone, and
    duplicate rows are kept or dropped together.
    """
    return drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group.

    Uses 5-word shingles and a Jaccard threshold of 0.8. Rows with a null id or no words are kept,
    as are all rows that share a retained id.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk.

    A null or empty text yields only its end token. Long texts are split, and other columns are
    ignored.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def publish_corpus(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but publish each filter's output, then the token ids as `sequences`.

    Stages already published in `output_dir` are skipped, so an interrupted job resumes where it
    stopped. Use a separate output directory for each corpus.
    """
    *filter_stages, _ = STAGES
    docs = read_corpus(spark, data_dir)
    for name, stage in [
        *filter_stages,
        ("sequences", lambda spark, docs, _: training_sequences(docs)),
    ]:
        path = f"{output_dir}/{name}"
        if Output(spark, path).last_run() is None:
            publish_table(stage(spark, docs, data_dir), path)
        docs = read_published(spark, path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaytally").setLevel(logging.INFO)
    publish_corpus(build_session(), *sys.argv[1:])
