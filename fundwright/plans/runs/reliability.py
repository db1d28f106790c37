"""Job reliability metrics: failure counts, common errors and retry chains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.dates import local_date, seconds_between
from fundwright.operators.graphs import trace_roots
from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.plans.runs.history import run_history, filter_status_logs


def daily_reliability(logs: DataFrame) -> DataFrame:
    """Return outcome counts, mean duration and the most frequent error per job and day.

    Each run is attributed to the UTC day of its last log.
    """
    error_expr = (
        r"IF(run_status = 'Failed', substring_index(message, '\n', 1), NULL) AS error"
    )
    runs = aggregate(
        filter_status_logs(logs),
        ["run_id"],
        final=f"max(struct(logged_at, log_id, job_name, run_status, {error_expr}))",
        started_at="min(IF(run_status = 'InProgress', logged_at, NULL))",
    ).selectExpr("final.*", "started_at")
    duration_expr = f"IF(run_status = 'Succeeded', {seconds_between('started_at', 'logged_at')}, NULL)"
    count_aggs = {
        "runs": "count(*)",
        "succeeded": "count_if(run_status = 'Succeeded')",
        "failed": "count_if(run_status = 'Failed')",
        "cancelled": "count_if(run_status = 'Cancelled')",
    }
    stats_by_error = aggregate(
        runs,
        [f"{local_date('logged_at')} AS log_day", "job_name", "error"],
        **count_aggs,
        timed=f"count({duration_expr})",
        seconds=f"sum({duration_expr})",
    )
    return aggregate(
        stats_by_error,
        ["log_day", "job_name"],
        **{name: f"sum({name})" for name in count_aggs},
        mean_seconds="try_divide(sum(seconds), sum(timed))",
        top_error="min_by(error, IF(error IS NULL, NULL, struct(-failed, error)))",
    )


def resolve_retry_chains(logs: DataFrame) -> DataFrame:
    """Return each run's root run (first attempt), attempt number and retry chain size.

    All three are null for a run whose retry chain contains a cycle.
    """
    roots = trace_roots(
        run_history(logs).selectExpr("run_id AS node", "retry_of AS parent")
    )
    chain_sizes = aggregate(roots, ["root"], chain_runs="count(*)")
    return lookup_join(roots, chain_sizes, ["root"], "left").selectExpr(
        "node AS run_id",
        "root AS root_run_id",
        "INT(steps + 1) AS attempt",
        "chain_runs",
    )
