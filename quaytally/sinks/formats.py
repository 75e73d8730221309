"""JSON and CSV readers and writers for dashboard exports that preserve text values exactly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quaytally import files
from quaytally.functions.text import quoted

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 1_000_000

# JSON repeats the field names in every record, so it is many times larger than the source tables.
MAX_UNCOMPRESSED_RECORDS = 100_000
# Gzip files are not splittable either.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def fill_nulls_for_dashboard(df: DataFrame) -> DataFrame:
    """Cast dates and timestamps to strings and fill nulls with 0 or '0', as dashboards expect."""
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    string_casts = {
        field.name: df[quoted(field.name)].cast("string")
        for field in df.schema
        if isinstance(field.dataType, temporal_types)
    }
    return df.withColumns(string_casts).na.fill(0).na.fill("0")


def write_json_datasets(
    df: DataFrame,
    folder: str,
    partition_col: str,
    dataset_names: Sequence[str],
    max_uncompressed_records: int = MAX_UNCOMPRESSED_RECORDS,
) -> dict[str, int]:
    """Write UTF-8 JSON Lines, with one `<partition_col>=<name>` dataset per partition value.

    Null fields are omitted, so datasets with different schemas can share one write. A folder is
    created for each of `dataset_names`, even if it has no rows. Datasets exceeding
    `max_uncompressed_records` are written as `.json.gz`. Returns the record count per dataset.
    """
    counts = dict.fromkeys(dataset_names, 0) | dict(
        df.groupBy(partition_col).count().collect()
    )
    large_datasets = [
        name for name, count in counts.items() if count > max_uncompressed_records
    ]
    small_df = df.filter(~col(partition_col).isin(large_datasets))
    small_df.write.mode("append").partitionBy(partition_col).json(
        folder, ignoreNullFields=True
    )
    # Write large datasets separately: a partitioned write sorts full rows and would spill to disk.
    for name in large_datasets:
        writer = (
            df.filter(col(partition_col) == name)
            .drop(partition_col)
            .write.mode("append")
            .options(**_GZIP_OPTIONS)
        )
        writer.json(f"{folder}/{partition_col}={name}", ignoreNullFields=True)
    for name in dataset_names:
        files.make_folder(df.sparkSession, f"{folder}/{partition_col}={name}")
    return counts


def read_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    records = spark.read.schema(schema).json(folder, mode="FAILFAST")
    return records.select(*StructType.fromDDL(schema).names)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV with a header. Nulls are empty fields, '' is quoted and arrays are JSON."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = df.withColumns({name: to_json(quoted(name)) for name in array_cols})
    serialized_df.write.options(
        maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_OPTIONS
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read `write_csv` output with an explicit schema, failing on malformed rows."""
    # Unquoted empty fields are always null. A unique `nullValue` sentinel keeps quoted '' non-null.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")
