"""Tests that compare queries expressible in plain SQL with their reference SQL definitions."""

import pytest
from pyspark.sql.functions import length

from quaytally.llm.queries import document_quality, near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_definition


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write a corpus of edge cases, near-duplicates around the threshold and a mostly spam source."""
    edge_cases = [(text, None) for text in 2 * EDGE_CASE_TEXTS]
    near_duplicates = [
        (replace_random_words(generate_text(1, 100), n, n % 5), f"host{n % 4}")
        for n in range(60)
    ]
    spam = [
        (generate_text(2, 60), "farm"),
        *((f"BUY NOW ${n}\n" * n, "farm") for n in range(30)),
    ]
    rows = [
        (n, text, None, source)
        for n, (text, source) in enumerate(edge_cases + near_duplicates + spam)
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", [document_quality, near_duplicate_components])
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_definition(
        query(spark, data_dir).toArrow(), data_dir, query.__name__
    )
