"""The bridge to the few per-row helpers that Spark has no built-in function for.

Rows cross over in Arrow batches. A helper's module travels with the tasks, so executors don't need
this library installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 10_000


def make_row_udf(helper: Callable, returns: str) -> Callable[..., Column]:
    """Turn a function of plain Python values into a column function."""
    spark_type, arrow_type = _prepare_udf(helper, returns)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(helper, *(column.to_pylist() for column in columns)), arrow_type
        )

    on_batch.__name__ = helper.__name__
    return arrow_udf(on_batch, spark_type)


def flat_map_rows(
    df: DataFrame, helper: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Replace each row by those that `helper(*row)` yields, without holding them all at once."""
    spark_type, arrow_type = _prepare_udf(helper, schema)

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = chain.from_iterable(map(helper, *batch.to_pydict().values()))
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(on_partition, spark_type)


def _prepare_udf(helper: Callable, ddl: str) -> tuple[DataType, pa.DataType]:
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    spark_type = DataType.fromDDL(ddl)
    return spark_type, to_arrow_type(spark_type)
