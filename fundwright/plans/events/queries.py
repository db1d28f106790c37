"""Entry points that run the event jobs on a warehouse directory. Writes use a new scratch path."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import EVENT_TOPIC, MONITOR_AS_OF, RUN_LIMIT, TIME_ZONE
from fundwright.plans.events import (
    admission,
    logs,
    queues,
    reconciliation,
    routing,
    telemetry,
)
from fundwright.plans.events.outbox import Outbox
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse, filter_by_kind

ROUTING_RULES = routing.RoutingRules(EVENT_TOPIC)
REPORT_TIME = datetime(2024, 10, 30, 23, 30, tzinfo=UTC)


def trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse emitted events from the trace logs, marking malformed lines as rejects."""
    return logs.parse_trace_events(_read_logs(spark, data_dir))


def trigger_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event from each event trigger run, marking malformed ones as rejects."""
    return logs.parse_trigger_run_events(_read_logs(spark, data_dir))


def event_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report of which emitted events started a run."""
    reports = reconciliation.ReconciliationReports(
        spark, new_scratch_path(spark, "reconciliation")
    )
    return reports.publish(
        _read_logs(spark, data_dir), _triggers(spark, data_dir), REPORT_TIME, TIME_ZONE
    )


def write_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reconciliation reports for two consecutive days and read their CSV files back."""
    reports = reconciliation.ReconciliationReports(
        spark, new_scratch_path(spark, "reconciliation")
    )
    for as_of in (REPORT_TIME - timedelta(days=1), REPORT_TIME):
        reports.publish(
            _read_logs(spark, data_dir), _triggers(spark, data_dir), as_of, TIME_ZONE
        )
    return reports.reports.read()


def reconciliation_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of events that started a run, per subject and local date."""
    triggers = _triggers(spark, data_dir)
    return reconciliation.daily_pass_rates(
        _read_logs(spark, data_dir), triggers, TIME_ZONE
    )


def orphan_trigger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigger runs with no matching emitted event in the logs."""
    return reconciliation.find_orphan_runs(_read_logs(spark, data_dir))


def event_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emitted event with the outcome of the run it started."""
    return reconciliation.event_outcomes(_read_logs(spark, data_dir))


def trigger_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the delay from event to trigger run, per subject."""
    return reconciliation.trigger_delays(_read_logs(spark, data_dir))


def queue_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each active message to the outbox or rejects, and log one load sample."""
    root = new_scratch_path(spark, "routing")
    outbox = Outbox(spark, root, _routes(spark, data_dir), ROUTING_RULES)
    telemetry_log = telemetry.TelemetryLog(spark, f"{root}/telemetry", TIME_ZONE)
    outbox.drain(
        _read_messages(spark, data_dir),
        _read_logs(spark, data_dir),
        telemetry_log,
        RUN_LIMIT,
        MONITOR_AS_OF,
    )
    return outbox.outcomes()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead-lettered messages, with a reject reason for those that still fail."""
    outbox = Outbox(
        spark,
        new_scratch_path(spark, "routing"),
        _routes(spark, data_dir),
        ROUTING_RULES,
    )
    return outbox.replay_dead_letters(_read_messages(spark, data_dir))


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dead-lettered message with its enqueue time, reason and subject."""
    return queues.dead_letter_report(_read_messages(spark, data_dir))


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active and dead-lettered messages in each queue."""
    return queues.queue_depth(_read_messages(spark, data_dir))


def route_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending file event's folder and file name, and the folder's route, if any."""
    return queues.get_pending_files(
        _read_messages(spark, data_dir), _routes(spark, data_dir), ROUTING_RULES
    )


def route_trigger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending subjects have no started trigger, and which routes and triggers are idle."""
    return queues.subject_coverage(
        _read_messages(spark, data_dir),
        _routes(spark, data_dir),
        _triggers(spark, data_dir),
        ROUTING_RULES,
    )


def queue_admission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the run limit would have deferred each active message on arrival."""
    return admission.check_admission(
        _read_messages(spark, data_dir), _read_logs(spark, data_dir)
    )


def queue_telemetry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the handler's load samples to daily CSV files and read them back."""
    telemetry_log = telemetry.TelemetryLog(
        spark, new_scratch_path(spark, "telemetry"), TIME_ZONE
    )
    telemetry_log.append(
        filter_by_kind(_read_logs(spark, data_dir), "telemetry"), "logged"
    )
    return telemetry_log.read()


def over_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which the handler continuously deferred messages."""
    return telemetry.over_limit_episodes(
        filter_by_kind(_read_logs(spark, data_dir), "telemetry")
    )


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("workspace_logs")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("queue_messages")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lookups("route")


def _triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lookups("trigger")
