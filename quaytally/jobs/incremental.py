"""Tables that are updated incrementally, one batch of deliveries at a time.

Each run uses a file stream to discover the files added since the previous run, so earlier
deliveries are never reread and out-of-order files are not missed. Each micro-batch is merged
exactly once. The table records applied batches, so an interrupted run resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, to_date

from quaytally.functions.dates import month_index, readable_date
from quaytally.functions.numbers import reported_tonnes, exact_sum
from quaytally.functions.text import clean_name
from quaytally.operators.frames import (
    broadcast_if_small,
    drop_incomplete,
    require_clean_names,
    sum_columns,
    totals,
    with_clean_names,
    with_rounded_tonnes,
)
from quaytally.session import materialize, resolve_output_folder
from quaytally.settings import AGENTS, Agent
from quaytally.sinks.merge_table import BatchId, MergeTable
from quaytally.sources.lineups import agent_schema, read_raw_lineups, parse_lineups
from quaytally.sources.official import OFFICIAL_TABLE, parse_lots
from quaytally.sources.tables import SCHEMAS
from quaytally.streaming.runner import run_on_new_files

# Number of `received_at` intervals that a replay splits the history into.
REPLAY_BATCHES = 3

_SLOT_KEY = ["agent", "position_date", "port"]
_DELIVERY_KEY = [*_SLOT_KEY, "received_at"]
_MONTHLY_KEY = ["month_start", "port", "product"]


class LineupHistory:
    """Line-up rows for every position date, upserted so a re-sent delivery replaces the original.

    A slot is keyed by agent, position date and normalized port, and holds the rows of its latest
    delivery. Rows with an incomplete slot key are stored unchanged in `quarantine`.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.rows = MergeTable(spark, f"{output_dir}/lineup_history", "position_date")
        self.quarantine = MergeTable(
            spark, f"{output_dir}/lineup_quarantine", "batch_no"
        )

    def load(self, raw_df: DataFrame, batch_id: BatchId) -> None:
        """Load one batch of `read_raw_lineups` rows. Loads are idempotent and order-independent."""
        self.set_aside(raw_df, batch_id)
        self.merge(raw_df, batch_id)

    def set_aside(self, raw_df: DataFrame, batch_id: BatchId) -> None:
        """Quarantine the rows of a batch that lack a parseable position date or a port."""
        invalid_df = raw_df.filter(
            readable_date("position_date").isNull() | clean_name("port").isNull()
        )
        self.quarantine.append(invalid_df, batch_id)

    def merge(self, raw_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert the valid rows of a batch into their position date partitions."""
        if self.rows.has_batch(batch_id):
            return
        # Identify superseded deliveries from one key-only row per delivery. The full rows are then
        # shuffled only for the write, and no slot is ever sorted in a single task.
        rows = drop_incomplete(
            with_clean_names(parse_lineups(raw_df), "port"), "position_date", "port"
        )
        deliveries_df = materialize(rows.select(*_DELIVERY_KEY).distinct())
        affected_partitions = self.rows.touched_by(deliveries_df)
        if affected_partitions:
            existing_df = self.rows.read(affected_partitions)
            rows = rows.unionByName(existing_df)
            deliveries_df = deliveries_df.unionByName(
                existing_df.select(*_DELIVERY_KEY).distinct()
            )
        latest_df = deliveries_df.groupBy(*_SLOT_KEY).agg(
            F.max("received_at").alias("received_at")
        )
        superseded_df = deliveries_df.join(latest_df, _DELIVERY_KEY, "left_anti")
        current_df = rows.join(
            broadcast_if_small(superseded_df), _DELIVERY_KEY, "left_anti"
        )
        self.rows.replace_partitions(current_df, affected_partitions, batch_id)

    def slots(self) -> DataFrame:
        """Return the delivery timestamp, row count and total tonnes for each slot."""
        by_delivery = self.rows.read().groupBy(*_DELIVERY_KEY)
        return by_delivery.agg(
            count("*").alias("row_count"),
            reported_tonnes(exact_sum("tonnes")).alias("tonnes"),
        )


class MonthlyTotals:
    """Official monthly totals by normalized port and product, updated by late-arriving lots."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.rows = MergeTable(spark, f"{output_dir}/official_monthly", "month_start")

    def load(self, raw_df: DataFrame, batch_id: BatchId) -> None:
        """Merge one batch of raw official rows, unless its batch ID has already been applied."""
        if self.rows.has_batch(batch_id):
            return
        months_late = month_index(to_date("received_at")) - month_index("month_start")
        batch_totals_df = (
            require_clean_names(parse_lots(raw_df), "port", "product")
            .withColumn("months_late", months_late)
            .groupBy(*_MONTHLY_KEY)
            .agg(
                count("*").alias("lots"),
                *totals("tonnes"),
                exact_sum("tonnes", where="months_late >= 2").alias("late_tonnes"),
                F.max("received_at").alias("last_received"),
            )
        )
        self.rows.merge(
            materialize(batch_totals_df), _aggregate_monthly_totals, batch_id
        )

    def totals(self) -> DataFrame:
        """Return the stored totals; `late_tonnes` covers lots two or more calendar months late."""
        return with_rounded_tonnes(self.rows.read(), "tonnes", "late_tonnes")


def lineup_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    batches: int = 1,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Upsert new line-up deliveries into `LineupHistory` and return its slots.

    When a few files hold a long history, use `batches` to split each micro-batch by `received_at`
    so that an interrupted run loses less work.
    """
    history = LineupHistory(spark, resolve_output_folder(spark, output_dir))

    def process_batch(reader: Callable[..., DataFrame], batch_no: int) -> None:
        raw_df = read_raw_lineups(spark, data_dir, agents, reader)
        history.set_aside(raw_df, batch_no)
        for batch_id, batch_df in _pending_batches(
            raw_df, batch_no, history.rows, batches
        ):
            history.merge(batch_df, batch_id)

    schemas = {agent.table: agent_schema(agent) for agent in agents}
    run_on_new_files(
        spark, data_dir, schemas, history.rows.path, process_batch, files_per_batch
    )
    return history.slots()


def official_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    batches: int = 1,
) -> DataFrame:
    """Merge new official deliveries into `MonthlyTotals` and return the updated totals.

    `batches` splits each micro-batch by `received_at`, as in `lineup_delivery_upsert`.
    """
    monthly_totals = MonthlyTotals(spark, resolve_output_folder(spark, output_dir))
    schemas = {OFFICIAL_TABLE: SCHEMAS[OFFICIAL_TABLE]}

    def process_batch(reader: Callable[..., DataFrame], batch_no: int) -> None:
        raw_df = reader(spark, data_dir, OFFICIAL_TABLE, schemas[OFFICIAL_TABLE])
        for batch_id, batch_df in _pending_batches(
            raw_df, batch_no, monthly_totals.rows, batches
        ):
            monthly_totals.load(batch_df, batch_id)

    run_on_new_files(
        spark,
        data_dir,
        schemas,
        monthly_totals.rows.path,
        process_batch,
        files_per_batch,
    )
    return monthly_totals.totals()


def replay_lineup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the line-up history in a new directory, in `received_at` order."""
    return lineup_delivery_upsert(spark, data_dir, batches=REPLAY_BATCHES)


def replay_official_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly totals in a new directory, in `received_at` order."""
    return official_monthly_merge(spark, data_dir, batches=REPLAY_BATCHES)


def _pending_batches(
    raw_df: DataFrame, batch_no: int, table: MergeTable, max_splits: int
) -> Iterator[tuple[BatchId, DataFrame]]:
    """Yield a micro-batch's unapplied rows, split into up to `max_splits` equal time intervals.

    The last interval completes the micro-batch and uses `batch_no` as its batch ID. Earlier
    intervals use `<batch_no>/<received_at upper bound>`.
    """
    if table.has_batch(batch_no):
        return
    applied_id_parts = (batch_id.partition("/") for batch_id in table.applied_batches())
    start_ts = max(
        (end_ts for prefix, _, end_ts in applied_id_parts if prefix == str(batch_no)),
        default=None,
    )
    if max_splits > 1:
        pending_df = raw_df.filter(_received_after(start_ts))
        min_ts, max_ts = pending_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        for step in range(1, max_splits if min_ts != max_ts else 1):
            end_ts = (min_ts + (max_ts - min_ts) * step / max_splits).isoformat(
                " ", "microseconds"
            )
            yield f"{batch_no}/{end_ts}", raw_df.filter(
                _received_after(start_ts) & ~_received_after(end_ts)
            )
            start_ts = end_ts
    yield batch_no, raw_df.filter(_received_after(start_ts))


def _received_after(timestamp: str | None) -> Column:
    return (
        expr(f"received_at > TIMESTAMP_NTZ '{timestamp}'") if timestamp else lit(True)
    )


def _aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MONTHLY_KEY).agg(
        *sum_columns("lots"),
        *totals("tonnes", "late_tonnes"),
        F.max("last_received").alias("last_received"),
    )
