"""Tests for reporting tables that dashboards query by name from separate Spark sessions."""

from unittest.mock import patch

import pytest

from fundwright.functions.dates import OPEN_START
from fundwright.plans.funds.expenses import ExpenseLedger
from fundwright.plans.reporting.tables import ReportingTables
from fundwright.plans.runs.export import RunLogArchive
from fundwright.plans.transactions.summary import merge_late_legs, summary_table
from tests.samples import status
from tests.support import (
    SimulatedCrash,
    assert_rows_close,
    day,
    make_df,
    rows,
    count_rows_written,
    stopping_before_commit,
    write_warehouse,
)


def legs(*records):
    columns = ("policy_id", "fund_id", "price_date", "net_amount")
    return [dict(zip(columns, record), loaded_at="2024-12-31") for record in records]


def crash_before_view_creation():
    return patch("fundwright.sources.tables.define_view", side_effect=SimulatedCrash)


def test_views_recover_after_crash_and_reflect_writes_from_other_sessions(
    spark, tmp_path
):
    booked = legs(*((1, 1, f"2024-0{month}-01", 5) for month in (1, 2, 3)))
    logs = [status(1, "2024-10-25", "r", "Queued")]
    warehouse = write_warehouse(
        tmp_path / "in", fund_tx=booked[:2], workspace_logs=logs
    )
    tables = ReportingTables(spark, tmp_path / "out", warehouse.table("fund_attrs"))
    reader = spark.newSession()
    writer = spark.newSession()

    def count_view_rows():
        return [
            reader.table(name).count() for name in ("transaction_summary", "run_logs")
        ]

    with crash_before_view_creation():
        with pytest.raises(SimulatedCrash):
            tables.refresh(warehouse)
        with pytest.raises(SimulatedCrash):
            tables.run_logs.catch_up(warehouse.table("workspace_logs"))
    rows_written = count_rows_written(tmp_path / "out")
    assert count_view_rows() == [0, 0]
    tables.refresh(warehouse)
    assert (
        count_view_rows() == [2, 1]
        and count_rows_written(tmp_path / "out") == rows_written
    )

    folder = write_warehouse(tmp_path / "later", fund_tx=booked).folder
    fact, types = (
        writer.read.parquet(f"{folder}/{name}.parquet")
        for name in ("fund_tx", "lookups")
    )
    merge_late_legs(fact, types, summary_table(writer, tmp_path / "out" / "summary"))
    totals = tables.control_totals().filter("table_name = 'transaction_summary'")
    assert count_view_rows() == [3, 1] and rows(totals, "net_total") == [(5,)] * 3


def test_only_changed_log_days_are_rewritten(spark, tmp_path):
    logs = [status(n, f"2024-10-{25 + n % 3} 10:00", "r", "Queued") for n in range(30)]
    archive = RunLogArchive(spark, tmp_path)
    archive.catch_up(make_df("workspace_logs", logs))
    with_late_log = make_df(
        "workspace_logs", [*logs, status(30, "2024-10-26", "r", "Failed")]
    )
    with stopping_before_commit("reporting"):
        archive.catch_up(with_late_log)
    archive.catch_up(with_late_log)
    assert rows(archive.reporting.read(), "log_id") == [(n,) for n in range(31)]
    assert count_rows_written(tmp_path / "export") == 30 + 11


def test_expenses_accrue_on_positive_holdings_and_rerun_overwrites_its_months(
    spark, tmp_path
):
    columns = (
        "version_id",
        "start_date",
        "end_date",
        "asset_manager_number",
        "total_expense_ratio",
    )
    terms = [(1, OPEN_START, "2024-01-05", "A", "0.365")]
    terms += [(2, "2024-01-21", "2024-02-09", "B", None)]
    versions = make_df(
        "fund_attrs", [dict(zip(columns, row), fund_id=7) for row in terms]
    )
    # The second policy is overdrawn until 11 January, and then holds 100.
    booked = legs(
        (1, 7, "2020-05-05", 1000), (2, 7, "2024-01-02", -50), (2, 7, "2024-01-11", 150)
    )
    booked += legs(
        (1, 7, "2024-01-15", None), (1, None, "2024-01-01", 9), (1, 7, None, 9)
    )
    january = day("2024-01-31")
    february = day("2024-02-29")
    ledger = ExpenseLedger(spark, tmp_path / "ledger", "expenses")
    reader = spark.newSession()

    for _ in range(2):
        ledger.accrue(make_df("fund_tx", booked), versions, january, february)
    expected = [
        (january, 7, "A", 20, 0, 21_000 / 31, 21.0),
        (january, 7, "B", 11, 11, 12_100 / 31, 0.0),
        (february, 7, None, 20, 20, 22_000 / 29, 0.0),
        (february, 7, "B", 9, 9, 9_900 / 29, 0.0),
    ]
    with stopping_before_commit("ledger"):
        ledger.accrue(make_df("fund_tx"), versions, february, february)
    assert_rows_close(rows(reader.table("expenses")), expected)
    ledger.accrue(make_df("fund_tx"), versions, february, february)
    assert_rows_close(rows(reader.table("expenses")), expected[:2])
