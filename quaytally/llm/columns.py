"""Column expressions and helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

from quaytally.functions.text import quoted


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    An expression used inside an array function's lambda is otherwise re-evaluated for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def pack_passthrough_columns(columns: Sequence[str]) -> Column:
    """Pack the caller's columns into a `carried` struct to avoid clashes with internal columns."""
    return F.struct(*map(named, columns)).alias("carried")


def unpack_passthrough_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of `carried`, then `added_cols`, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in passthrough_cols), *added_cols
    )
