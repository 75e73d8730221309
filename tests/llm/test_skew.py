"""Tests for salted row numbering and salted joins on skewed keys."""

from pyspark.sql.functions import col, collect_list, expr

from quaytally.llm.skew import salted_row_number, salted_join
from quaytally.operators.frames import literal_frame
from tests.support import collect_rows


def make_skewed_df(spark, num_partitions):
    return spark.range(0, 1_000, 1, num_partitions).selectExpr(
        "id", "IF(id < 900, 0, id % 7) AS key"
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        salted_row_number(make_skewed_df(spark, n), "key", col("id"), "n")
        for n in (1, 5)
    )
    assert collect_rows(single_partition_df) == collect_rows(multi_partition_df)
    for _, row_numbers in (
        single_partition_df.groupBy("key").agg(collect_list("n")).collect()
    ):
        assert sorted(row_numbers) == list(range(len(row_numbers)))


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = make_skewed_df(spark, 3).withColumn("key", expr("nullif(key, 3)"))
    lookup_df = literal_frame(
        spark, [(0, "hot"), (1, "cold"), (99, "unused")], "key long, name string"
    )
    for how in ("inner", "left"):
        joined_df = salted_join(skewed_df, lookup_df, "key", col("id"), how)
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(lookup_df, "key", how)
        )
