"""Run monitoring jobs that read a warehouse folder. Loads write to a new scratch folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import LAST_MERGE, MONITOR_AS_OF
from fundwright.functions.dates import timestamp_literal
from fundwright.plans.runs import anomalies, history, load, reliability
from fundwright.plans.runs.export import RunLogArchive
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2024, 10, 30, tzinfo=UTC)


def run_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all run logs by day, load them into the reporting table and return its contents."""
    archive = RunLogArchive(spark, new_scratch_path(spark, "run-logs"))
    archive.refresh(_read_logs(spark, folder))
    return archive.reporting.read()


def run_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the run history as of the last merge, merge in later logs and return all runs."""
    logs = _read_logs(spark, folder)
    table = history.RunHistoryTable(spark, new_scratch_path(spark, "run-history"))
    table.merge(logs.filter(f"ingested_at < {timestamp_literal(LAST_MERGE)}"))
    table.merge(logs.filter(f"ingested_at >= {timestamp_literal(LAST_MERGE)}"))
    return table.read()


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many runs count towards the concurrency limit at the end of the monitored week."""
    return load.running_count(_read_logs(spark, folder), MONITOR_AS_OF)


def running_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count running and stale runs at every hour of the monitored week."""
    return load.hourly_run_counts(
        _read_logs(spark, folder), MONITOR_AS_OF, hours=7 * 24
    )


def run_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrently executing runs per day."""
    return load.daily_peak_concurrency(_read_logs(spark, folder))


def job_reliability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's daily run and failure counts, mean duration and most frequent error."""
    return reliability.daily_reliability(_read_logs(spark, folder))


def run_retry_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every run back to its first attempt."""
    return reliability.resolve_retry_chains(_read_logs(spark, folder))


def run_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent run's predicted failure risk alongside its actual outcome."""
    return anomalies.score_failure_risk(_read_logs(spark, folder), TRAINING_CUTOFF)


def slow_run_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent successful runs, flagging those that were abnormally slow for their job."""
    return anomalies.detect_slow_runs(_read_logs(spark, folder), TRAINING_CUTOFF)


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("workspace_logs")
