import random
from datetime import timedelta

import pytest

from fundwright import catalog
from fundwright.plans.runs.export import RunLogArchive
from fundwright.plans.runs.history import RunHistoryTable
from tests.samples import message, status
from tests.support import (
    assert_tables_equal,
    day,
    make_df,
    instant,
    log,
    rows,
    run_sql,
    write_warehouse,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Generate logs and messages with coarse timestamps, so ties and exact 24h gaps are common."""
    rng = random.Random(6)

    def random_timestamp():
        offset = timedelta(
            hours=6 * rng.randrange(-6, 32), microseconds=rng.randrange(2)
        )
        return instant("2024-10-25") + offset

    statuses = [
        "Queued",
        "InProgress",
        "Succeeded",
        "Failed",
        "Cancelled",
        "failed",
        None,
    ]
    logs = [
        status(
            n,
            random_timestamp(),
            rng.choice(["busy", None, *(f"r{rng.randrange(60)}" for _ in range(2))]),
            rng.choice(statuses),
            job_name=rng.choice(["a", "b", None]),
            message=rng.choice(["lock\nagain", "lock", "disk", "", None]),
        )
        for n in range(500)
    ]
    for n in range(500, 800):
        metrics = {
            name: rng.choice([None, 5, 6, 7]) for name in ("running_count", "run_limit")
        }
        logs.append(log(n, "telemetry", random_timestamp(), **metrics))
    messages = [message(n, None, random_timestamp()) for n in range(200)]
    return write_warehouse(
        tmp_path_factory.mktemp("crowded"),
        workspace_logs=logs + logs[::7],
        queue_messages=messages + messages[::7],
    )


@pytest.mark.parametrize(
    "name",
    [
        "running_run_counts",
        "running_count",
        "run_peak_concurrency",
        "queue_admission_check",
        "over_limit_episodes",
        "job_reliability_daily",
    ],
)
def test_queries_match_reference_sql_on_ties_and_boundaries(
    spark, crowded, as_if_large, name
):
    expected = run_sql(crowded.folder, catalog.load_expected_sql(name))
    assert_tables_equal(catalog.queries()[name](spark, crowded.folder), expected)


def test_merge_is_order_independent_and_idempotent(spark, crowded, tmp_path):
    table = RunHistoryTable(spark, tmp_path)
    logs = crowded.table("workspace_logs")
    for predicate in (
        "logged_at >= '2024-10-28'",
        "logged_at < '2024-10-28'",
        "log_id < 200",
    ):
        table.merge(logs.filter(predicate))
    assert_tables_equal(
        table.read(),
        run_sql(crowded.folder, catalog.load_expected_sql("run_history_merge")),
    )


def test_reexport_overwrites_only_the_requested_day(spark, tmp_path):
    initial = [
        status(1, "2024-10-25 23:59:59.999999", "a", "Failed", message=' "x",\r\ny '),
        status(2, "2024-10-26", "b", "Queued", message=""),
    ]
    late = [
        status(3, "2024-10-26 23:59:59.999999", None, None),
        status(4, "2024-10-27", "c", None),
    ]
    archive = RunLogArchive(spark, tmp_path)
    archive.refresh(make_df("workspace_logs", initial))
    archive.refresh(
        make_df("workspace_logs", (initial[1:] + late) * 2), (day("2024-10-26"),) * 2
    )
    assert rows(archive.reporting.read(), "log_id", "log_day", "message") == [
        (1, day("2024-10-25"), ' "x",\r\ny '),
        (2, day("2024-10-26"), ""),
        (3, day("2024-10-26"), None),
    ]
