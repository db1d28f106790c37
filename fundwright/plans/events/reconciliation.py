"""Event-to-run reconciliation: the daily report and metrics over the full log history."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import local_date, micros_between, seconds_between
from fundwright.operators.grouping import aggregate, aggregate_with_quantiles
from fundwright.operators.intermediate import broadcast_if_small, materialize
from fundwright.operators.joins import BY_PARTITION, lookup_join
from fundwright.operators.sequences import latest_per_key
from fundwright.operators.skew import key_sample
from fundwright.plans.events.logs import (
    EVENT_KEY,
    event_triggers,
    filter_valid_events,
    union_trace_and_run_events,
)
from fundwright.plans.runs.history import (
    LOG_ORDER,
    filter_recent_logs,
    filter_status_logs,
)
from fundwright.sources.tables import CSV_OPTIONS, Table
from fundwright.sources.warehouse import filter_by_kind

LOOK_BACK = timedelta(hours=24)


class ReconciliationReports:
    """CSV reconciliation reports and rejected log records, partitioned by local date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.reports = Table(
            spark,
            f"{root}/reports",
            """eventTime string, triggerTime string, eventType string, subject string,
               Passed boolean, day date""",
            partition="day",
            file_format="csv",
            options={**CSV_OPTIONS, "multiLine": "true"},
        )
        reject_schema = (
            "log_id bigint, logged_at timestamp, is_run boolean, reject_reason string"
        )
        self.unreadable = Table(
            spark, f"{root}/unreadable", f"{reject_schema}, day date", "day"
        )

    def publish(
        self, logs: DataFrame, triggers: DataFrame, as_of: datetime, zone: str
    ) -> DataFrame:
        """Reconcile the 24 hours up to `as_of` and overwrite the partition for its date in `zone`.

        Returns the report rows. Read in name order, the part files are sorted by event time.
        """
        report_date = as_of.astimezone(ZoneInfo(zone)).date()
        recent_events = materialize(
            union_trace_and_run_events(filter_recent_logs(logs, as_of, LOOK_BACK))
        )
        self.unreadable.replace_partition(
            report_date, recent_events.filter("reject_reason IS NOT NULL")
        )
        reconciled = match_events_to_runs(filter_valid_events(recent_events), triggers)
        report = reconciled.select(
            "event_time", "trigger_time", "event_type", "subject", "passed"
        )
        # The last sort key is a salt, so heavily duplicated rows can be split across files.
        salted = report.selectExpr("*", f"{BY_PARTITION} AS part")
        sorted_report = salted.orderBy(*salted.columns).drop("part")
        self.reports.replace_partition(
            report_date, sorted_report.toDF(*self.reports.schema.names[:-1])
        )
        return report


def filter_events_with_trigger(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Keep events whose subject matches a trigger in the config table, started or not."""
    return events.join(
        broadcast_if_small(event_triggers(triggers)), "subject", "left_semi"
    )


def match_events_to_runs(
    log_events: DataFrame, triggers: DataFrame, condition: str | None = None
) -> DataFrame:
    """Left join events that have a trigger to their runs, setting `passed` where a run matches.

    `log_events` holds the valid rows of `union_trace_and_run_events`. `condition` is an optional
    join predicate on the event's `logged_at` and the run's `run_logged_at`. Keys that are skewed
    on either or both sides are spread across tasks.
    """
    events = filter_events_with_trigger(
        log_events.filter("NOT is_run"), triggers
    ).selectExpr(*EVENT_KEY, "log_id AS event_log_id", "logged_at", "event_type")
    runs = log_events.filter("is_run").selectExpr(
        *EVENT_KEY, "log_id AS run_log_id", "logged_at AS run_logged_at", "trigger_time"
    )
    key_samples = {
        "sample": key_sample(log_events.filter("NOT is_run")),
        "lookup_sample": key_sample(runs),
    }
    joined = lookup_join(events, runs, EVENT_KEY, "left", condition, **key_samples)
    return joined.selectExpr("*", "run_log_id IS NOT NULL AS passed")


def daily_pass_rates(logs: DataFrame, triggers: DataFrame, zone: str) -> DataFrame:
    """Return distinct, missed and multi-run event counts and pass rate by local day and subject."""
    events = aggregate(
        filter_events_with_trigger(
            filter_valid_events(union_trace_and_run_events(logs)), triggers
        ),
        EVENT_KEY,
        emitted_at="min(IF(is_run, NULL, logged_at))",
        first_run="min(IF(is_run, log_id, NULL))",
        last_run="max(IF(is_run, log_id, NULL))",
    )
    return aggregate(
        events.filter("emitted_at IS NOT NULL"),
        [f"{local_date('emitted_at', zone)} AS log_day", "subject"],
        emitted="count(*)",
        missed="count_if(first_run IS NULL)",
        doubled="count_if(first_run != last_run)",
        pass_rate="count(first_run) / count(*)",
    )


def find_orphan_runs(logs: DataFrame) -> DataFrame:
    """Return trigger runs whose event was never logged, or only with `Z` instead of `+00:00`."""
    log_events = materialize(
        filter_valid_events(union_trace_and_run_events(logs)).drop(
            "logged_at", "event_type"
        )
    )
    # Emit each trace's original and normalized timestamp to detect format-only mismatches.
    time_variants = log_events.filter("NOT is_run").selectExpr(
        "subject",
        r"stack(2, event_time, true, regexp_replace(event_time, r'Z\z', '+00:00'), false)"
        " AS (event_time, is_exact)",
    )
    trace_keys = aggregate(time_variants, EVENT_KEY, is_exact="bool_or(is_exact)")
    runs = log_events.filter("is_run").select(
        "log_id", "run_id", "trigger_time", *EVENT_KEY
    )
    orphans = lookup_join(runs, trace_keys, EVENT_KEY, "left").filter(
        "is_exact IS NOT TRUE"
    )
    reason_expr = "IF(is_exact IS NULL, 'no_event', 'time_format') AS reason"
    return orphans.selectExpr(*runs.columns, reason_expr).distinct()


def event_outcomes(logs: DataFrame) -> DataFrame:
    """Return each distinct event with its first triggered run and that run's latest status."""
    events = aggregate(
        filter_valid_events(union_trace_and_run_events(logs)),
        EVENT_KEY,
        emitted_at="min(IF(is_run, NULL, logged_at))",
        first_run="min(IF(is_run, struct(logged_at, log_id, run_id), NULL))",
    )
    emitted_events = events.filter("emitted_at IS NOT NULL").selectExpr(
        *EVENT_KEY,
        "emitted_at",
        "first_run.logged_at AS triggered_at",
        "first_run.run_id",
    )
    statuses = filter_status_logs(logs).select("run_id", "run_status", *LOG_ORDER)
    latest_statuses = latest_per_key(statuses, ["run_id"], LOG_ORDER).selectExpr(
        "run_id", "run_status", "logged_at AS last_updated"
    )
    sample = key_sample(filter_by_kind(logs, "trigger_run"))
    elapsed_expr = seconds_between("emitted_at", "last_updated")
    return lookup_join(
        emitted_events, latest_statuses, ["run_id"], "left", sample=sample
    ).selectExpr(
        "*", f"IF(run_status = 'Succeeded', {elapsed_expr}, NULL) AS seconds_to_success"
    )


def trigger_delays(logs: DataFrame) -> DataFrame:
    """Summarize the latency from event to first trigger run per subject, in microseconds."""
    delay_expr = micros_between(
        "min(IF(is_run, NULL, logged_at))", "min(IF(is_run, logged_at, NULL))"
    )
    delays = aggregate(
        filter_valid_events(union_trace_and_run_events(logs)),
        EVENT_KEY,
        delay=delay_expr,
    )
    return aggregate_with_quantiles(
        delays.filter("delay IS NOT NULL"),
        ["subject"],
        "delay",
        (50, 95, 99),
        matched_events="count(*)",
        max_delay="max(delay)",
    )
