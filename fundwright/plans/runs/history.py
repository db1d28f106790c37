"""Build one row per run from status logs that may be late, duplicated or out of order."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import timestamp_literal, seconds_between
from fundwright.operators.grouping import aggregate
from fundwright.sources.tables import KeyedTable
from fundwright.sources.warehouse import filter_by_kind

LOG_ORDER = ["logged_at", "log_id"]
IS_OPEN = "run_status IN ('Queued', 'InProgress')"
HAS_ENDED = "run_status IN ('Succeeded', 'Failed', 'Cancelled')"

_TIMESTAMPED_VALUE_TYPE = "struct<logged_at: timestamp, log_id: bigint, value: string>"
_STATE_SCHEMA = f"""run_id string, status {_TIMESTAMPED_VALUE_TYPE}, job {_TIMESTAMPED_VALUE_TYPE}, retry {_TIMESTAMPED_VALUE_TYPE},
             queued_at timestamp, started_at timestamp"""


def filter_status_logs(logs: DataFrame) -> DataFrame:
    """Return run status logs with a non-null `run_id`."""
    return filter_by_kind(logs, "run").filter("run_id IS NOT NULL")


def filter_recent_logs(
    logs: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return logs between `as_of - lookback` and `as_of`, inclusive."""
    since = timestamp_literal(as_of.astimezone(UTC) - lookback)
    return logs.filter(
        f"logged_at >= {since} AND logged_at <= {timestamp_literal(as_of)}"
    )


def run_history(logs: DataFrame) -> DataFrame:
    """Return each run's job, latest status and timings."""
    return _states_to_history(_merge_states(_logs_to_states(logs)))


class RunHistoryTable:
    """A persisted `run_history` that is updated incrementally from new logs.

    Every stored value is a minimum or maximum that includes its log timestamp, so merges are
    idempotent and order-independent, and a late log never overwrites a newer status.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, _STATE_SCHEMA, ["run_id"])

    def merge(self, logs: DataFrame) -> None:
        """Upsert the runs that appear in `logs` without rewriting other runs."""
        incoming = _logs_to_states(logs)
        run_ids = incoming.select("run_id").distinct()
        existing = self._table.read().join(run_ids, "run_id", "left_semi")
        self._table.upsert(_merge_states(existing.unionByName(incoming)))

    def read(self) -> DataFrame:
        """Return the `run_history` of all logs merged so far."""
        return _states_to_history(self._table.read())


def _logs_to_states(logs: DataFrame) -> DataFrame:
    def timestamped_expr(column: str) -> str:
        return f"struct(logged_at, log_id, {column} AS value)"

    return filter_status_logs(logs).selectExpr(
        "run_id",
        f"{timestamped_expr('run_status')} AS status",
        f"IF(job_name IS NULL, NULL, {timestamped_expr('job_name')}) AS job",
        f"IF(retry_of IS NULL, NULL, {timestamped_expr('retry_of')}) AS retry",
        "IF(run_status = 'Queued', logged_at, NULL) AS queued_at",
        "IF(run_status = 'InProgress', logged_at, NULL) AS started_at",
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return aggregate(
        states,
        ["run_id"],
        status="max(status)",
        job="max(job)",
        retry="max(retry)",
        queued_at="min(queued_at)",
        started_at="min(started_at)",
    )


def _states_to_history(states: DataFrame) -> DataFrame:
    runs = states.selectExpr(
        "run_id",
        "job.value AS job_name",
        "retry.value AS retry_of",
        "status.value AS run_status",
        "status.logged_at AS last_updated",
        "queued_at",
        "started_at",
    ).selectExpr("*", f"IF({HAS_ENDED}, last_updated, NULL) AS ended_at")
    return runs.selectExpr(
        "*", f"{seconds_between('started_at', 'ended_at')} AS duration_seconds"
    )
