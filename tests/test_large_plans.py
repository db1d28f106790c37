"""Tests for the scans, shuffles and writes in query plans for large tables."""

import re
from collections import Counter

import pytest

from fundwright import catalog
from fundwright.defaults import EXITED_CHANNEL, REPORT_DATE
from fundwright.operators import joins
from fundwright.operators.intermediate import is_file_scan, materialize
from fundwright.plans.channels.transfers import transfer_report
from fundwright.plans.events.reconciliation import match_events_to_runs
from fundwright.sources.warehouse import Warehouse
from tests.samples import make_triggers_df
from tests.support import (
    LARGE_TABLE_CONF,
    assert_tables_equal,
    configured,
    executed_plans,
    rows,
    run_sql,
)


@pytest.mark.parametrize(
    "name", ["transfer_flows", "transactions_as_of", "resolve_portfolios"]
)
def test_reports_are_built_lazily(spark, data_folder, as_if_large, name):
    with executed_plans() as plans:
        catalog.queries()[name](spark, data_folder)
    assert all("CreateViewCommand" in plan for plan in plans)


def test_switch_fact_scans_legs_once_and_samples_only_file_scans(
    spark, tangled_folder, as_if_large, monkeypatch
):
    samples, original_fn = [], joins.pieces_of_key
    monkeypatch.setattr(
        joins,
        "pieces_of_key",
        lambda df, key: samples.append(df) or original_fn(df, key),
    )
    with executed_plans() as plans:
        catalog.queries()["portfolio_switch_fact"](spark, tangled_folder)
    [scan_plan] = [plan for plan in plans if "fund_tx.parquet" in plan]
    assert scan_plan.partition("Initial Plan")[0].count("fund_tx.parquet") == 1
    assert samples and all(map(is_file_scan, samples))
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in plans) == 5


def test_as_of_enrichment_shuffles_legs_twice(spark, data_folder, as_if_large, capsys):
    catalog.queries()["transactions_as_of"](spark, data_folder).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("transaction_reference_number" in columns for columns in exchange_inputs)
        == 2
    )


def test_transfer_report_accepts_union_inputs(spark, data_folder, as_if_large):
    def split_and_union(df):
        return df.filter("xxhash64(*) < 0").union(df.filter("xxhash64(*) >= 0"))

    warehouse = Warehouse(spark, data_folder)
    names = ("monthly_tx", "policy_broker")
    unions = {name: split_and_union(warehouse.table(name)) for name in names}
    report = transfer_report(
        warehouse.with_tables(**unions), REPORT_DATE, EXITED_CHANNEL
    )
    assert_tables_equal(
        report,
        run_sql(data_folder, catalog.load_expected_sql("channel_transfer_report")),
    )


def test_transfer_report_runs_fewer_than_sixty_jobs(spark, data_folder):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    with configured(LARGE_TABLE_CONF):
        assert rows(
            transfer_report(Warehouse(spark, data_folder), REPORT_DATE, EXITED_CHANNEL)
        )
    assert scheduler.numTotalJobs() - jobs_before < 60


def test_skewed_runs_are_spread_across_partitions_and_unmatched_events_fail_once(spark):
    logs = spark.range(41_000).selectExpr(
        "id AS log_id",
        "timestamp_seconds(id) AS logged_at",
        "id >= 1000 AS is_run",
        "STRING(IF(id < 1000, id, 0)) AS event_time",
        *(f"'load' AS {name}" for name in ("subject", "event_type", "trigger_time")),
    )
    with configured(LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        matched = match_events_to_runs(materialize(logs), make_triggers_df())
        results = rows(
            matched.selectExpr("passed", "event_log_id", "spark_partition_id()")
        )
    assert [event_id for passed, event_id, _ in results if not passed] == list(
        range(1, 1000)
    )
    partition_sizes = Counter(
        partition_id for passed, _, partition_id in results if passed
    )
    assert (
        partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 40_000 / 4
    )
