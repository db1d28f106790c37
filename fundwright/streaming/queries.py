"""Entry points that run each streaming job over all available data in a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import EVENT_TOPIC, MONITOR_AS_OF, RUN_LIMIT, TIME_ZONE
from fundwright.plans.events.routing import RoutingRules
from fundwright.plans.events.telemetry import TelemetryLog
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse
from fundwright.streaming.loads import FileStagingJob, FundDimensionLoadJob
from fundwright.streaming.messages import (
    EventRoutingJob,
    DuplicateMessagesJob,
    ThrottledDispatchJob,
)
from fundwright.streaming.money import PolicyInflowsJob, SwitchPairingJob
from fundwright.streaming.monitoring import ActiveRunsJob, QueueLoadSummaryJob
from fundwright.streaming.reconciliation import EventReconciliationJob


def stream_event_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route each queue message once and return both outbox and rejected records."""
    warehouse = Warehouse(spark, folder)
    root = new_scratch_path(spark, "routing")
    job = EventRoutingJob(
        spark, root, warehouse.lookups("route"), RoutingRules(EVENT_TOPIC)
    )
    return job.catch_up(warehouse.stream("queue_messages"))


def throttled_event_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch routed events, throttled by the run limit, and return their dispatch records."""
    warehouse = Warehouse(spark, folder)
    root = new_scratch_path(spark, "dispatch")
    job = ThrottledDispatchJob(
        spark,
        root,
        warehouse.lookups("route"),
        RoutingRules(EVENT_TOPIC),
        read_logs=lambda: Warehouse(spark, folder).table("workspace_logs"),
        run_limit=RUN_LIMIT,
        wake_on=warehouse.stream("workspace_logs"),
        telemetry=TelemetryLog(spark, f"{root}/telemetry", TIME_ZONE),
    )
    return job.catch_up(warehouse.stream("queue_messages"))


def stream_resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that were resent with a new message ID."""
    job = DuplicateMessagesJob(spark, new_scratch_path(spark, "resent"))
    return job.catch_up(Warehouse(spark, folder).stream("queue_messages"))


def stream_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each emitted event has a matching run within 24 hours."""
    warehouse = Warehouse(spark, folder)
    root = new_scratch_path(spark, "verdicts")
    job = EventReconciliationJob(spark, root, warehouse.lookups("trigger"))
    job.start(warehouse.stream("workspace_logs")).awaitTermination()
    job.finish()
    return job.result()


def stream_open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return queued and in-progress runs, and whether each counts toward the run limit."""
    job = ActiveRunsJob(spark, new_scratch_path(spark, "open-runs"))
    job.start(Warehouse(spark, folder).stream("workspace_logs")).awaitTermination()
    return job.as_counted(MONITOR_AS_OF)


def stream_queue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue handler's load per 15-minute window."""
    job = QueueLoadSummaryJob(spark, new_scratch_path(spark, "queue-load"))
    return job.catch_up(Warehouse(spark, folder).stream("workspace_logs"))


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each landed extract once and return the staging table."""
    job = FileStagingJob(spark, new_scratch_path(spark, "landing"))
    return job.catch_up(Warehouse(spark, folder).stream("api_extracts"))


def stream_fund_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged fund batches as they arrive and return the full dimension table."""
    warehouse = Warehouse(spark, folder)
    job = FundDimensionLoadJob(
        spark, new_scratch_path(spark, "funds"), warehouse.table("fund_attrs")
    )
    # A size limit could split a staged batch across micro-batches.
    return job.catch_up(warehouse.stream("fund_stage", bytes_per_batch=None))


def stream_switch_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of opposite switch legs, regardless of how far apart they were loaded."""
    warehouse = Warehouse(spark, folder)
    job = SwitchPairingJob(
        spark, new_scratch_path(spark, "pairs"), warehouse.lookups("tx_type")
    )
    return job.catch_up(warehouse.stream("fund_tx"))


def stream_policy_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's all-time inflow totals and in-house share."""
    job = PolicyInflowsJob(spark, new_scratch_path(spark, "inflows"))
    return job.catch_up(Warehouse(spark, folder).stream("monthly_tx"))
