"""Failure risk scoring and slow run detection based on historical runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fundwright.functions.dates import timestamp_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.plans.runs.history import run_history, filter_status_logs

# Pseudo-count of runs used to smooth a group's failure rate towards its parent group's rate.
PRIOR_RUNS = 20

# Minimum sample size and standard deviation (on the log scale) for a job's duration baseline.
MIN_BASELINE_RUNS = 5
MIN_STDDEV = 0.01
SLOW_Z_SCORE_THRESHOLD = 3


def score_failure_risk(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Score finished runs that began at or after `cutoff`, training on runs that ended before it.

    The model is a hierarchy of smoothed failure rates: overall, per job, and per job and attempt
    type (first attempt or retry). Unseen jobs fall back to the overall rate. The `failed` label is
    returned alongside `risk` for model evaluation.
    """
    is_before_cutoff = f"logged_at < {timestamp_literal(cutoff)}"
    runs = aggregate(
        filter_status_logs(logs),
        ["run_id"],
        opening="min(struct(logged_at, log_id, job_name, retry_of IS NOT NULL AS is_retry))",
        at_cutoff=f"max(IF({is_before_cutoff}, struct(logged_at, log_id, run_status), NULL)).run_status",
        at_end="max(struct(logged_at, log_id, run_status)).run_status",
    )
    runs = materialize(runs.selectExpr("run_id", "opening.*", "at_cutoff", "at_end"))
    train_runs = _filter_finished_runs(runs, "at_cutoff")
    test_runs = _filter_finished_runs(runs.filter(f"NOT {is_before_cutoff}"), "at_end")
    overall_rate = train_runs.selectExpr(
        "(count_if(failed) + 1) / (count(*) + 2)"
    ).scalar()
    job_stats = aggregate(
        train_runs,
        ["job_name"],
        runs="count(*)",
        failures="count_if(failed)",
        retries="count_if(is_retry)",
        failed_retries="count_if(is_retry AND failed)",
    )
    job_rate = _smoothed_rate_expr("failures", "runs", "overall")
    risk = _smoothed_rate_expr(
        "IF(is_retry, failed_retries, failures - failed_retries)",
        "IF(is_retry, retries, runs - retries)",
        job_rate,
    )
    runs_with_stats = lookup_join(test_runs, job_stats, ["job_name"], "left")
    return runs_with_stats.withColumn("overall", overall_rate).selectExpr(
        "run_id", "job_name", "failed", f"coalesce({risk}, overall) AS risk"
    )


def detect_slow_runs(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare successful runs that ended at or after `cutoff` with their job's earlier baseline.

    Durations are assumed to be log-normal; `deviation` is the z-score of the log duration.
    """
    runs = materialize(
        run_history(logs)
        .filter(
            "run_status = 'Succeeded' AND job_name IS NOT NULL AND duration_seconds > 0"
        )
        .select("run_id", "job_name", "duration_seconds", "ended_at")
    )
    baselines = aggregate(
        runs.filter(f"ended_at < {timestamp_literal(cutoff)}"),
        ["job_name"],
        runs="count(*)",
        centre="avg(ln(duration_seconds))",
        spread=f"greatest(stddev_samp(ln(duration_seconds)), {MIN_STDDEV}D)",
    ).filter(f"runs >= {MIN_BASELINE_RUNS}")
    recent_runs = runs.filter(f"ended_at >= {timestamp_literal(cutoff)}")
    z_score = "(ln(duration_seconds) - centre) / spread"
    return lookup_join(recent_runs, baselines, ["job_name"], "left").selectExpr(
        "run_id",
        "job_name",
        "duration_seconds",
        "exp(centre) AS expected_seconds",
        f"{z_score} AS deviation",
        f"coalesce({z_score} > {SLOW_Z_SCORE_THRESHOLD}, false) AS is_slow",
    )


def _filter_finished_runs(runs: DataFrame, status_col: str) -> DataFrame:
    finished_runs = runs.filter(f"{status_col} IN ('Succeeded', 'Failed')")
    return finished_runs.selectExpr("*", f"{status_col} = 'Failed' AS failed")


def _smoothed_rate_expr(failures: str, runs: str, prior_rate: str) -> str:
    return f"(({failures} + {PRIOR_RUNS} * {prior_rate}) / ({runs} + {PRIOR_RUNS}))"
