"""Declared schemas and batch and streaming readers for the raw tables.

A table called `name` is the Parquet file or directory at `<data_dir>/name.parquet`.
A directory of landed tables resolves to the raw directory they were built from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BinaryType, StringType, StructType

from quaytally.files import is_folder, get_modification_time
from quaytally.functions.text import literal, contains_any, quoted
from quaytally.session import get_task_count
from quaytally.sources.landed import resolve_raw_folder

SCHEMAS = {
    "official_imports": """port string, period_date string, product string, volume string,
        n string, p2o5 string, k2o string, importer_id bigint, origin string,
        received_at timestamp_ntz""",
    "freight_quotes": "quote_time string, close_price double",
    "fx_responses": """response_id bigint, fetched_at timestamp_ntz, http_status int,
        payload string""",
    "market_lines": "file_name string, line_no int, line_text string",
    "rain_responses": """response_id bigint, station string, port string, start_day date,
        end_day date, fetched_at timestamp_ntz, http_status int, payload string""",
    "crop_estimates": """region_id bigint, region_name string, crop string, season_year int,
        survey_no int, published_on date, planted_area double, production double""",
    "report_rows": """doc_id bigint, page_no int, row_no int, cells array<string>,
        file_name string, url string, port string, report_month date""",
    "port_pages": """page_id bigint, url string, page_kind string, fetched_at timestamp_ntz,
        html_bytes binary""",
}
_BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

# Sentinel defaults, by data type, for columns missing from a file. They never occur in real data.
_MISSING_SENTINELS = {
    "string": "'\uffff(absent)'",
    "array<string>": "array('\uffff(absent)')",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.797693134862E308D",
    "date": "DATE '1583-01-02'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1583-01-02 03:04:05'",
}


class SourceError(ValueError):
    """Raised when an input is missing or lacks required columns or data."""


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    mentions: Mapping[str, Sequence[str]] | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a raw table with its declared schema, optionally restricted to `files`.

    Spark reads a column missing from a Parquet file as null, which would silently turn quantities
    into 0. This reader raises instead: immediately if the table's first file is missing a column,
    or at execution time when a task reads a file missing a column that the query uses.

    `mentions` filters to rows where each listed column contains one of its substrings. Unlike
    a filter on the result, it is always pushed down to the scan.
    """
    table = _RawTable(spark, data_dir, name, schema)
    reader = spark.read.schema(table.schema)
    if files is not None and table.is_folder:
        reader = reader.option("basePath", table.path)
    df = reader.parquet(*([table.path] if files is None else files))
    for column, substrings in (mentions or {}).items():
        df = df.filter(contains_any(column, substrings) | expr(table.is_absent(column)))
    return table.guarded(df)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a file stream, with the same schema validation as `read_table`.

    A backlog is split into micro-batches of `files_per_batch` files. If unset, batches are limited
    by a byte size that scales with the cluster's parallelism.
    """
    table = _RawTable(spark, data_dir, name, schema)
    return table.guarded(table.stream(files_per_batch))


def stream_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream only the `table` name and source `file` URI for each row of a raw table."""
    df = _RawTable(spark, data_dir, name, schema).stream(files_per_batch)
    return df.select(lit(name).alias("table"), col("_metadata.file_path").alias("file"))


class _RawTable:
    """A raw table, validated to exist and to have the declared columns in its first file."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, schema: str | None
    ) -> None:
        self._spark = spark
        self._name = name
        self._folder = data_dir
        version = get_modification_time(spark, self.path)
        if version is None:
            self._folder = resolve_raw_folder(spark, data_dir)
            version = get_modification_time(spark, self.path)
        if version is None:
            raise SourceError(f"Table {name} was not found at {self.path}.")
        self.schema = StructType.fromDDL(schema or SCHEMAS[name])
        self.is_folder, file_columns, first_file = _inspect_layout(
            spark, self.path, version
        )
        if missing_columns := [
            column for column in self.schema.names if column.lower() not in file_columns
        ]:
            raise SourceError(
                f"Table {name} lacks the columns {missing_columns}; it has {sorted(file_columns)}."
            )
        self._absent, self._binary = {}, set()
        for field in self.schema if self.is_folder else ():
            if field.dataType == BinaryType():
                # The reader doesn't support binary defaults; reading as string preserves the bytes.
                self._binary.add(field.name)
                field.dataType = StringType()
            if f"/{field.name}=" not in first_file:
                self._absent[field.name] = _MISSING_SENTINELS[
                    field.dataType.simpleString()
                ]
                field.metadata = {"EXISTS_DEFAULT": self._absent[field.name]}

    @property
    def path(self) -> str:
        return f"{self._folder}/{self._name}.parquet"

    def is_absent(self, column: str) -> str:
        """Return a SQL predicate that is true when `column` is missing from a row's source file."""
        return (
            f"{quoted(column)} = {self._absent[column]}"
            if column in self._absent
            else "false"
        )

    def guarded(self, df: DataFrame) -> DataFrame:
        """Wrap each column in a check that raises if it is missing from the source file."""

        def build_guard_expr(column: str) -> str:
            message = literal(f"Table {self._name} lacks the column {column} in ")
            error_expr = f"raise_error({message} || _metadata.file_path)"
            value_expr = (
                f"binary({quoted(column)})"
                if column in self._binary
                else quoted(column)
            )
            return f"IF({self.is_absent(column)}, {error_expr}, {value_expr}) AS {quoted(column)}"

        return (
            df.selectExpr(*map(build_guard_expr, self.schema.names))
            if self.is_folder
            else df
        )

    def stream(self, files_per_batch: int | None) -> DataFrame:
        # Partition columns come last in a scan, and the streaming schema must match that order.
        fields = sorted(self.schema, key=lambda field: field.name not in self._absent)
        # The default maxFileAge would skip new files with a modification time over a week old.
        reader = self._spark.readStream.schema(StructType(fields)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            max_bytes = get_task_count(self._spark) * _BATCH_BYTES_PER_TASK
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # A file stream requires a directory or a glob; braces turn a single file path into a glob.
        glob_pattern = f"{self._folder}/{{{self._name}.parquet}}"
        return reader.parquet(self.path if self.is_folder else glob_pattern)


@lru_cache(maxsize=64)
def _inspect_layout(
    spark: SparkSession, path: str, version: int
) -> tuple[bool, frozenset[str], str]:
    """Return whether the table is a directory, plus its first file's columns and relative path.

    Results are cached; `version` is part of the cache key, so changing it forces a new lookup.
    """
    try:
        df = spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError) as error:
        raise SourceError(f"{path} holds no readable Parquet files.") from error
    first_file = df._jdf.inputFiles()[0].partition(path.rpartition("/")[2])[2]
    return is_folder(spark, path), frozenset(map(str.lower, df.columns)), first_file
