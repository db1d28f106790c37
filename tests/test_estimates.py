"""Validate approximate aggregates against exact results and risk scores against actual outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from fundwright.catalog import load_expected_sql
from fundwright.plans.channels.change_risk import change_risk
from fundwright.plans.channels.queries import broker_change_risk
from fundwright.plans.events.queries import trigger_delay_quantiles
from fundwright.plans.flows.queries import (
    active_unit_holders_approx,
    policy_flow_segments,
)
from fundwright.plans.flows.segments import cluster_flow_profiles
from fundwright.plans.runs.anomalies import score_failure_risk
from fundwright.plans.runs.queries import run_failure_risk
from fundwright.plans.transactions.queries import transaction_size_quantiles
from fundwright.sources.warehouse import Warehouse
from tests.support import assert_rows_close, day, make_df, instant, log, rows, run_sql


def compute_auc(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def assert_quantiles(values, estimates):
    values = sorted(values)
    tolerance = 0.001 * len(values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_approx_holder_counts_are_within_five_percent(spark, data_folder):
    exact_sql = """
        WITH active AS (
            SELECT DISTINCT product_id, last_day(effective_date) AS month_end, unit_holder_id
            FROM monthly_tx WHERE unit_holder_id IS NOT NULL AND contribution_type IN ('C', 'W'))
        SELECT cell.*, count(*) FILTER (active.month_end = cell.month_end) AS in_month,
               count(DISTINCT unit_holder_id) AS in_year
        FROM (SELECT DISTINCT product_id, month_end FROM active) cell
        JOIN active ON active.product_id IS NOT DISTINCT FROM cell.product_id
         AND date_diff('month', active.month_end, cell.month_end) BETWEEN 0 AND 11
        GROUP BY ALL"""
    estimates = rows(active_unit_holders_approx(spark, data_folder))
    for estimate, expected in zip(
        estimates, rows(run_sql(data_folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_size_quantiles_are_within_rank_tolerance(spark, data_folder):
    exact_sql = """SELECT last_day(price_date), transaction_type_code, list(abs(net_amount))
               FROM fund_tx WHERE price_date IS NOT NULL AND net_amount IS NOT NULL GROUP BY ALL"""
    estimates = rows(transaction_size_quantiles(spark, data_folder))
    for row, (*group_key, sizes) in zip(
        estimates, rows(run_sql(data_folder, exact_sql)), strict=True
    ):
        assert row[:3] == (*group_key, len(sizes))
        assert_quantiles(sizes, dict(zip((0.5, 0.9, 0.99), row[3:])))


def test_delay_quantiles_are_within_rank_tolerance(spark, data_folder):
    exact_sql = f"""SELECT subject, list(epoch_us(triggered_at) - epoch_us(emitted_at))
                FROM ({load_expected_sql("event_run_outcomes")})
                WHERE triggered_at IS NOT NULL GROUP BY ALL"""
    estimates = rows(trigger_delay_quantiles(spark, data_folder))
    for row, (subject, delays) in zip(
        estimates, rows(run_sql(data_folder, exact_sql)), strict=True
    ):
        assert row[:3] == (subject, len(delays), max(delays))
        assert_quantiles(delays, dict(zip((0.5, 0.95, 0.99), row[3:])))


def test_policies_are_assigned_to_nearest_segment_centroid(spark, data_folder):
    profiles_sql = """
        SELECT policy_id,
               ln(1 + coalesce(sum(abs(gross_amount)) FILTER (transaction_type = 'LS'), 0)),
               ln(1 + coalesce(sum(abs(gross_amount)) FILTER (transaction_type = 'DO'), 0)),
               ln(1 + coalesce(sum(abs(gross_amount)) FILTER (contribution_type = 'W'), 0))
        FROM monthly_tx WHERE year(effective_date) = 2024 GROUP BY ALL"""
    result = rows(policy_flow_segments(spark, data_folder))
    assert_rows_close(
        [row[:4] for row in result], rows(run_sql(data_folder, profiles_sql))
    )
    points = np.array([row[1:4] for row in result])
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.98


def test_identical_profiles_share_segment_with_fewer_distinct_profiles_than_clusters():
    flows_df = make_df(
        "monthly_tx", [(policy, None, None, "2024-05-01", None) for policy in range(9)]
    )
    assert (
        rows(cluster_flow_profiles(flows_df, day("2024-12-31"), 5), "segment")
        == [(0,)] * 9
    )


def test_broker_risk_meets_baseline_auc_without_data_leakage(spark, data_folder):
    outcomes_sql = """
        WITH brokers AS (
            SELECT policy_id, min(start_date) AS arrived,
                   max(start_date) FILTER (start_date <= '2024-09-30') AS latest
            FROM policy_broker WHERE broker_id IS NOT NULL GROUP BY policy_id, broker_id)
        SELECT policy_id, DATE '2024-09-30' - max(latest),
               bool_or(arrived BETWEEN '2024-10-01' AND '2024-12-31')
        FROM brokers GROUP BY ALL HAVING count(latest) > 0"""
    predictions = rows(broker_change_risk(spark, data_folder))
    assert [row[:3] for row in predictions] == rows(run_sql(data_folder, outcomes_sql))
    _, tenure_days, labels, risks = zip(*predictions)
    assert all(0 <= risk <= 1 for risk in risks)
    assert (
        compute_auc(risks, labels)
        >= compute_auc([-d for d in tenure_days], labels) - 0.03
    )

    warehouse = Warehouse(spark, data_folder)
    assignments_df = warehouse.table("policy_broker").filter(
        "start_date <= '2024-09-30'"
    )
    flows_df = warehouse.table("monthly_tx").filter("effective_date <= '2024-09-30'")
    as_of_predictions = rows(
        change_risk(assignments_df.drop("end_date"), flows_df, day("2024-09-30"))
    )
    assert [row[3] for row in as_of_predictions] == pytest.approx(risks, rel=1e-9)


def test_broker_risk_is_low_constant_without_historical_changes():
    assignments_df = make_df(
        "policy_broker", [(1, 7, "2020-01-01"), (2, None, "2020-01-01")]
    )
    predictions_df = change_risk(
        assignments_df, make_df("monthly_tx"), day("2024-09-30")
    )
    assert rows(predictions_df, "policy_id", "risk") == [(1, 1 / 6)]


def test_failure_risk_meets_auc_of_per_job_failure_rate(spark, data_folder):
    finished_runs_sql = """
        SELECT run_id, first(job_name ORDER BY logged_at, log_id) AS job,
               last(run_status ORDER BY logged_at, log_id) AS outcome,
               max(logged_at) < '2024-10-30' AS is_past, min(logged_at) >= '2024-10-30' AS is_new
        FROM workspace_logs WHERE kind = 'run' AND run_id IS NOT NULL
        GROUP BY run_id HAVING outcome IN ('Succeeded', 'Failed')"""
    runs = rows(run_sql(data_folder, finished_runs_sql))
    history_by_job = defaultdict(list)
    for _, job, outcome, is_past, _ in runs:
        for group_key in {job, None} if is_past else ():
            history_by_job[group_key].append(outcome == "Failed")
    predictions = rows(run_failure_risk(spark, data_folder))
    assert [row[:3] for row in predictions] == [
        (*r[:2], r[2] == "Failed") for r in runs if r[4]
    ]
    _, jobs, labels, risks = zip(*predictions)
    baseline = [np.mean(history_by_job.get(job, history_by_job[None])) for job in jobs]
    assert all(0 <= risk <= 1 for risk in risks)
    assert compute_auc(risks, labels) >= compute_auc(baseline, labels) - 0.02


def test_failure_risk_ignores_outcomes_after_cutoff_and_scores_unseen_jobs():
    runs = [
        ("2024-01-01", "shaky", "Failed"),
        ("2024-01-01", "solid", "Succeeded"),
        ("2024-01-03", "shaky", "Succeeded"),
        ("2024-01-03", "shaky", "Failed"),
        ("2024-01-03", "unseen", "Failed"),
        ("2024-01-03", None, "Failed"),
        ("2024-01-03", "solid", "Failed"),
    ]
    logs = [
        log(n, "run", logged_at, run_id=f"r{n}", job_name=job, run_status=status)
        for n, (logged_at, job, status) in enumerate(runs)
    ]
    predictions = rows(
        score_failure_risk(make_df("workspace_logs", logs), instant("2024-01-02"))
    )
    risks = [row[3] for row in predictions]
    assert risks[0] == risks[1] > risks[2] == risks[3] == 0.5 > risks[4]
