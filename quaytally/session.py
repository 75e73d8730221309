"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Performance and housekeeping settings only; results do not depend on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A stored page or response can reach 100 KB, too large for the default batch size of 4096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("quaytally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        spark.conf.set(_SHUFFLE_PARTITIONS, get_task_count(spark))
    return spark


def get_task_count(spark: SparkSession) -> int:
    """Return the task count: one per core, and on a cluster at least one per shuffle partition."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="quaytally-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    ).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that downstream plans get accurate size statistics.

    A checkpoint retains the optimizer's size estimate, which iterative joins square at every step.
    """
    path = f"{get_shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
