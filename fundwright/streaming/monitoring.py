"""Streaming jobs that monitor open runs and queue load from the workspace logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import timestamp_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.sequences import latest_per_key
from fundwright.plans.events.telemetry import over_limit
from fundwright.plans.runs.history import IS_OPEN, LOG_ORDER, filter_status_logs
from fundwright.plans.runs.load import STALE_RUN_TIMEOUT
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import filter_by_kind
from fundwright.streaming.copies import deduplicate_stream
from fundwright.streaming.job import ForeachBatchJob, UpsertJob


class ActiveRunsJob(ForeachBatchJob):
    """Maintain a table of queued and in-progress runs.

    Finished runs are removed from the table but kept in state, so a late log cannot reopen them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = (
            "run_id string, job_name string, run_status string, last_updated timestamp"
        )
        self._open = Table(spark, f"{root}/open_runs", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        logs = filter_status_logs(stream).select(
            "run_id", "job_name", "run_status", *LOG_ORDER
        )
        latest_logs = latest_per_key(logs, ["run_id"], LOG_ORDER)
        return latest_logs.withColumnRenamed("logged_at", "last_updated").drop("log_id")

    def write(self, batch: DataFrame, label: str) -> None:
        updates = materialize(batch)
        unchanged = self._open.read().join(updates, "run_id", "left_anti")
        self._open.replace(unchanged.unionByName(updates.filter(IS_OPEN)), label)

    def result(self) -> DataFrame:
        return self._open.read()

    def as_counted(self, as_of: datetime) -> DataFrame:
        """Return open runs, flagging as `counted` those that count toward the limit at `as_of`."""
        stale_cutoff = timestamp_literal(as_of.astimezone(UTC) - STALE_RUN_TIMEOUT)
        return self.result().selectExpr(
            "*",
            f"last_updated BETWEEN {stale_cutoff} AND {timestamp_literal(as_of)} AS counted",
        )


class QueueLoadSummaryJob(UpsertJob):
    """Aggregate the queue handler's load samples into 15-minute tumbling windows."""

    table = "periods"
    schema = """period_start timestamp, samples bigint, deferred_samples bigint, peak_running int,
                mean_active_messages double"""
    keys = ("period_start",)

    def transform(self, stream: DataFrame) -> DataFrame:
        samples = filter_by_kind(stream, "telemetry").select(
            "log_id", "logged_at", "running_count", "run_limit", "active_messages"
        )
        periods = aggregate(
            deduplicate_stream(samples, "log_id"),
            ["window(logged_at, '15 minutes')"],
            samples="count(*)",
            deferred_samples=f"count_if({over_limit()})",
            peak_running="max(running_count)",
            mean_active_messages="avg(active_messages)",
        )
        return periods.selectExpr("window.start AS period_start", "* EXCEPT (window)")
