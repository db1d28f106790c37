"""Run concurrency metrics.

A run counts towards the concurrency limit while its latest status is open, for at most 24 hours
after that status was logged. After that it is stale: still open, but no longer counted as running.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fundwright.functions.dates import (
    MICROS_PER_SECOND,
    timestamp_literal,
    local_date,
    to_micros,
    micros_between,
)
from fundwright.operators.grouping import aggregate
from fundwright.operators.sequences import (
    latest_per_key,
    with_previous,
    with_running_aggregates,
)
from fundwright.plans.runs.history import (
    HAS_ENDED,
    IS_OPEN,
    LOG_ORDER,
    filter_recent_logs,
    filter_status_logs,
)

STALE_RUN_TIMEOUT = timedelta(hours=24)

_HOUR_MICROS = to_micros(timedelta(hours=1))


def running_count(logs: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the `running_count` at `as_of`, reading only the preceding 24 hours."""
    recent_logs = filter_recent_logs(filter_status_logs(logs), as_of, STALE_RUN_TIMEOUT)
    statuses = recent_logs.select("run_id", "run_status", *LOG_ORDER)
    latest_statuses = latest_per_key(statuses, ["run_id"], LOG_ORDER)
    return latest_statuses.selectExpr(f"count_if({IS_OPEN}) AS running_count")


def compute_concurrency_deltas(logs: DataFrame) -> DataFrame:
    """Emit a `change` of 1 or -1 at each `instant` a run enters or leaves the running count.

    `is_observed` is false when a run goes stale, which can happen after the last log.
    """
    return _get_open_status_intervals(logs).selectExpr("""stack(2, opened_at, 1, true,
                    least(closed_at, stale_at), -1, (closed_at <= stale_at) IS TRUE)
           AS (instant, change, is_observed)""")


def hourly_run_counts(logs: DataFrame, last_hour: datetime, hours: int) -> DataFrame:
    """Count running and stale runs at each of `hours` hourly timestamps ending at `last_hour`."""
    deltas = _get_open_status_intervals(logs).selectExpr(
        """stack(3, opened_at, 1, 0, least(closed_at, stale_at), -1, 1, closed_at, 0, -1)
           AS (instant, running, stale)"""
    )
    end_ts = timestamp_literal(last_hour)
    # Round each delta up to the next grid hour; deltas before the grid fall into its first hour.
    hours_back = (
        f"least({micros_between('instant', end_ts)} DIV {_HOUR_MICROS}, {hours - 1})"
    )
    binned_deltas = deltas.filter(f"instant <= {end_ts}").selectExpr(
        hours_back, "running", "stale"
    )
    grid = logs.sparkSession.range(hours, numPartitions=1).selectExpr(
        "id AS hours_back", "0 AS running", "0 AS stale"
    )
    hourly_deltas = aggregate(
        grid.union(binned_deltas),
        ["hours_back"],
        running="sum(running)",
        stale="sum(stale)",
    )
    # This unpartitioned window holds only `hours` rows, regardless of log volume.
    cumulative_window = "OVER (ORDER BY hours_back DESC)"
    return hourly_deltas.selectExpr(
        f"timestamp_micros(unix_micros({end_ts}) - hours_back * {_HOUR_MICROS}) AS as_of",
        f"sum(running) {cumulative_window} AS running_runs",
        f"sum(stale) {cumulative_window} AS stale_runs",
    )


def daily_peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return the peak number of concurrently executing runs per UTC day, for ended runs only."""
    runs = aggregate(
        filter_status_logs(logs),
        ["run_id"],
        started_at="min(IF(run_status = 'InProgress', logged_at, NULL))",
        ended_at=f"max(IF({HAS_ENDED}, logged_at, NULL))",
    )
    deltas = runs.filter("ended_at > started_at").selectExpr(
        "stack(2, started_at, 1, ended_at, -1) AS (instant, step)"
    )
    timeline = aggregate(
        deltas, ["instant"], change="sum(step)", starts="count_if(step = 1)"
    )
    concurrency = with_running_aggregates(
        timeline, [], ["instant"], executing=("sum", "change")
    )
    return aggregate(
        concurrency.filter("starts > 0"),
        [f"{local_date('instant')} AS log_day"],
        runs_started="sum(starts)",
        peak_runs="max(executing)",
        peak_at="min_by(instant, struct(-executing, instant))",
    )


def _get_open_status_intervals(logs: DataFrame) -> DataFrame:
    """Return when each open status was logged, goes stale and is superseded (null if never)."""
    statuses = filter_status_logs(logs).selectExpr(
        "run_id",
        "-unix_micros(logged_at) AS backwards",
        "log_id",
        f"{IS_OPEN} AS is_open",
    )
    # Break timestamp ties by taking the highest log id.
    states = aggregate(
        statuses,
        ["run_id", "backwards"],
        is_open="max(log_id) <=> max(IF(is_open, log_id, NULL))",
    )
    time_buckets = [
        f"backwards DIV {width}" for width in (_HOUR_MICROS, MICROS_PER_SECOND)
    ]
    states_with_next = with_previous(
        states, ["run_id"], ["backwards"], time_buckets, "backwards", "following"
    )
    return states_with_next.filter("is_open").selectExpr(
        "timestamp_micros(-backwards) AS opened_at",
        f"timestamp_micros({to_micros(STALE_RUN_TIMEOUT) + 1} - backwards) AS stale_at",
        "timestamp_micros(-following) AS closed_at",
    )
