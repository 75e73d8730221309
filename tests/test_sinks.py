"""Tests for output publishing, table merges and shared directory configuration."""

from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from quaytally.operators.frames import broadcast_if_small, literal_frame, sum_columns
from quaytally.session import get_shared_folder
from quaytally.sinks import formats
from quaytally.sinks.merge_table import MergeTable
from quaytally.sinks.outputs import (
    MissingOutputError,
    Output,
    publish_table,
    read_published,
)
from tests.support import collect_rows


def with_failing_column(df):
    return df.withColumn("n", expr("IF(n IS NULL, n, raise_error('lost'))"))


def added(rows):
    return rows.groupBy("part").agg(*sum_columns("n"))


@pytest.fixture
def counts(spark):
    return lambda *rows: literal_frame(spark, rows, "part int, n bigint").repartition(2)


def test_readers_see_only_latest_successful_run(spark, counts, out):
    with pytest.raises(MissingOutputError):
        read_published(spark, out)
    publish_table(counts((1, 1), (2, 2)), out, "part")
    with pytest.raises(PySparkException, match="lost"):
        publish_table(with_failing_column(counts((3, 3))), out, "part")
    assert collect_rows(read_published(spark, out)) == [(1, 1), (2, 2)]
    publish_table(counts((2, 5)), out, "part")
    assert collect_rows(read_published(spark, out)) == [(2, 5)]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, counts, out):
    table = MergeTable(spark, out, "part")
    table.merge(counts((1, 1), (2, 2)), added, "first")
    with pytest.raises(PySparkException, match="lost"):
        table.merge(with_failing_column(counts((2, 10))), added, "second")
    for _ in range(2):
        MergeTable(spark, out, "part").merge(counts((2, 10), (3, 3)), added, "second")
    assert collect_rows(table.read()) == [(1, 1), (2, 12), (3, 3)]
    assert table.applied_batches() == ["first", "second"]
    assert table.partitions() == {
        "1": "run=000001",
        "2": "run=000003",
        "3": "run=000003",
    }

    table.replace_partitions(counts(), replaced=["2"])
    assert collect_rows(table.read()) == [(1, 1), (3, 3)]
    assert Output(spark, out).superseded_folders() == [f"{out}/run=000002"]


def test_csv_round_trip_preserves_text(spark, out):
    fragments = ["", " ", "é", '"', ",", "\\", "\n", "\r", "\t", "#", "\0", "null"]
    texts = [
        None,
        "x" * 50_000,
        *{"".join(parts) for parts in product(fragments, repeat=3)},
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    schema = "first string, at int, last string"
    formats.write_csv(literal_frame(spark, rows, schema), out)
    assert set(collect_rows(formats.read_csv(spark, out, schema))) == set(rows)
    assert all(
        path.read_text().startswith("first,at,last\n")
        for path in Path(out).glob("*.csv")
    )


def test_dashboard_records_have_no_nulls(spark):
    rows = [(datetime(2026, 6, 11, 12), "a", 1), (None, None, None)]
    filled_df = formats.fill_nulls_for_dashboard(
        literal_frame(spark, rows, "at timestamp_ntz, name string, n int")
    )
    assert collect_rows(filled_df) == [("0", "0", 0), ("2026-06-11 12:00:00", "a", 1)]


def test_broadcast_hint_respects_size_threshold(spark, capsys):
    for max_bytes, expect_hint in ((10_000, True), (100, False)):
        broadcast_if_small(spark.range(100), max_bytes).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_numbered_batches_are_deduplicated_by_high_water_mark(spark, counts, out):
    table = MergeTable(spark, out, "part")
    for batch_id in (0, 1, 1, 0, 2):
        table.merge(counts((1, 1)), added, batch_id)
    assert collect_rows(table.read()) == [(1, 3)] and table.applied_batches() == []
