"""A Parquet table that merges batches by rewriting only the affected partitions.

Each merge is one `Output` run. The run stores the rewritten partitions, and its metadata maps every
partition to its run and tracks the applied batches. Rows and their batch ID are therefore committed
atomically, so a job that fails at any point neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quaytally import files
from quaytally.sinks.outputs import Output

# Integer IDs (e.g. streaming micro-batches) arrive in order, so only the latest is stored. String
# IDs may arrive in any order, so all are stored. A batch without an ID is always applied.
BatchId = int | str | None


class MergeTable:
    """A stored table with one partition column.

    The column must be a non-null date or integer with bounded cardinality, such as a day, month
    or year. `sort_by` orders the rows within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._output = Output(spark, path)

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return self._output.last_run() is not None

    def applied_batches(self) -> list[str]:
        """Return the applied string batch IDs in commit order."""
        return self._state()["batches"]

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied."""
        if isinstance(batch_id, int):
            return batch_id <= self._state()["last_batch"]
        return batch_id is not None and batch_id in self.applied_batches()

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to the run that last wrote it."""
        return self._state()["partitions"]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        values = df.select(col(self.partition_by).cast("string")).distinct()
        return {row[0] for row in values.collect()}

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return existing partitions affected by `df`, skipping the scan if the table is empty."""
        existing_partitions = set(self.partitions())
        return existing_partitions and existing_partitions & self.partitions_of(df)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        state = self._output.current().details
        schema = StructType.fromJson(state["schema"])
        folders = [
            f"{self.path}/{run}/{self.partition_by}={value}"
            for value, run in state["partitions"].items()
            if partitions is None or value in partitions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId = None,
    ) -> None:
        """Merge `changes` into the table, unless the batch has already been applied.

        `merge_fn` receives the union of `changes` and the existing rows of the affected partitions,
        and returns those partitions' new contents. `changes` may be evaluated twice.
        """
        if self.has_batch(batch_id):
            return
        affected_partitions = self.touched_by(changes)
        if affected_partitions:
            changes = changes.unionByName(
                self.read(affected_partitions).select(changes.columns)
            )
        self.replace_partitions(merge_fn(changes), affected_partitions, batch_id)

    def append(self, df: DataFrame, batch_id: BatchId = None) -> None:
        """Append `df` as the next numbered partition, unless the batch has already been applied."""
        if not self.has_batch(batch_id):
            partition_df = df.withColumn(
                self.partition_by, lit(len(self.partitions()) + 1)
            )
            self.replace_partitions(partition_df, (), batch_id)

    def replace_partitions(
        self, df: DataFrame, replaced: Collection[str] = (), batch_id: BatchId = None
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `replaced`."""
        state = self._state()
        retained_partitions = {
            value: run
            for value, run in state["partitions"].items()
            if value not in replaced
        }
        prefix = f"{self.partition_by}="
        with self._output.new_run() as run:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            output_df = df.hint("rebalance", self.partition_by)
            output_df = output_df.sortWithinPartitions(
                self.partition_by, *self._sort_by
            )
            output_df.write.mode("append").partitionBy(self.partition_by).parquet(
                run.folder
            )
            written_folders = files.list_names(self.spark, run.folder, prefix)
            run.details = {
                "schema": df.schema.jsonValue(),
                "partitions": retained_partitions
                | {name.removeprefix(prefix): run.name for name in written_folders},
                "batches": state["batches"]
                + ([batch_id] if isinstance(batch_id, str) else []),
                "last_batch": (
                    batch_id if isinstance(batch_id, int) else state["last_batch"]
                ),
            }

    def _state(self) -> dict:
        run = self._output.last_run()
        return {"partitions": {}, "batches": [], "last_batch": -1} | (
            run.details if run else {}
        )
