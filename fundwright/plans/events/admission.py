"""Admission control: whether the run limit would defer pending messages, and until when.

Messages and concurrency deltas are merged into one timeline and scanned once, which avoids a range
join between messages and runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.dates import timestamp_literal, to_micros
from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.operators.sequences import with_running_aggregates
from fundwright.plans.events.queues import active_messages
from fundwright.plans.events.telemetry import over_limit
from fundwright.plans.runs.load import STALE_RUN_TIMEOUT, compute_concurrency_deltas
from fundwright.sources.warehouse import filter_by_kind


def check_admission(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare the in-flight runs with the last logged limit at each active message's arrival."""
    arrivals = active_messages(messages).selectExpr(
        "enqueued_time AS instant", "message_id"
    )
    limits = (
        filter_by_kind(logs, "telemetry")
        .filter("run_limit IS NOT NULL")
        .selectExpr(
            "logged_at AS instant", "struct(logged_at, log_id, run_limit) AS setting"
        )
    )
    entries = arrivals
    for df in (limits, compute_concurrency_deltas(logs)):
        entries = entries.unionByName(df, allowMissingColumns=True)
    # Logs have a null message ID and nulls sort first, so logs at a message's timestamp apply to it.
    order_by = ["instant", "message_id"]
    timeline = aggregate(
        entries, order_by, change="sum(change)", setting="max(setting)"
    )
    cumulative = with_running_aggregates(
        timeline,
        [],
        order_by,
        running_runs=("sum", "change"),
        latest=("max", "setting"),
    )
    return cumulative.filter("message_id IS NOT NULL").selectExpr(
        "message_id",
        "instant AS enqueued_time",
        "running_runs",
        "latest.run_limit",
        f"{over_limit('running_runs', 'latest.run_limit')} AS is_deferred",
    )


def with_release_time(
    events: DataFrame, logs: DataFrame, run_limit: int, as_of: datetime | None = None
) -> DataFrame:
    """Add `released_at`: the first time at or after `enqueued_time` with runs within the limit.

    It is null if there is no such time by `as_of`, which defaults to the latest status log or
    arrival. Runs started by released events are only counted once they are logged.
    """
    arrivals = events.selectExpr(
        "enqueued_time AS instant", "0 AS change", "true AS is_observed"
    )
    # Skip logs from more than a day before the first arrival, as they are stale by then.
    first_arrival = events.selectExpr("unix_micros(min(enqueued_time))").first()[0]
    cutoff = F.timestamp_micros(
        F.lit(first_arrival).cast("long") - to_micros(STALE_RUN_TIMEOUT)
    )
    timeline = aggregate(
        arrivals.unionByName(
            compute_concurrency_deltas(logs.filter(F.col("logged_at") >= cutoff))
        ),
        ["instant"],
        change="sum(change)",
        is_observed="bool_or(is_observed)",
    )
    concurrency = with_running_aggregates(
        timeline, [], ["instant"], running=("sum", "change")
    )
    lookahead = with_running_aggregates(
        concurrency.selectExpr("*", "-unix_micros(instant) AS backwards"),
        [],
        ["backwards"],
        next_calm=("min", f"IF(running <= {int(run_limit)}, instant, NULL)"),
        last_seen=("max", "IF(is_observed, instant, NULL)"),
    )
    as_of_sql = "last_seen" if as_of is None else timestamp_literal(as_of)
    release_times = lookahead.selectExpr(
        "instant AS enqueued_time",
        f"IF(next_calm <= {as_of_sql}, next_calm, NULL) AS released_at",
    )
    return lookup_join(events, release_times, ["enqueued_time"])
