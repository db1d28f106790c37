"""Test streaming jobs with shuffled input batches, job restarts and micro-batch replays."""

import os
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from fundwright.catalog import load_expected_sql
from fundwright.defaults import EVENT_TOPIC, RUN_LIMIT
from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.plans.events.routing import RoutingRules
from fundwright.plans.events.telemetry import TelemetryLog
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import Warehouse
from fundwright.streaming.copies import deduplicate_locally
from fundwright.streaming.loads import FileStagingJob, FundDimensionLoadJob
from fundwright.streaming.messages import (
    EventRoutingJob,
    DuplicateMessagesJob,
    ThrottledDispatchJob,
)
from fundwright.streaming.money import PolicyInflowsJob, SwitchPairingJob
from fundwright.streaming.monitoring import ActiveRunsJob, QueueLoadSummaryJob
from fundwright.streaming.queries import throttled_event_dispatch
from fundwright.streaming.reconciliation import EventReconciliationJob
from tests.samples import (
    make_file_event,
    message,
    make_routes_df,
    status,
    trace,
    trigger_run,
    make_triggers_df,
)
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    configured,
    executed_plans,
    make_df,
    instant,
    rows,
    count_rows_written,
    run_sql,
)

RULES = RoutingRules(EVENT_TOPIC)


class FileStreamSource:
    """A streaming source that adds one file at a time, each with an mtime a year before the last."""

    def __init__(self, spark, base_dir, table_name):
        self.files = base_dir / f"{table_name}.parquet"
        self.files.mkdir(parents=True)
        self.stream = Warehouse(spark, base_dir).stream(table_name)

    def add(self, batch):
        file_index = len(list(self.files.iterdir()))
        pq.write_table(batch, self.files / f"{file_index}.parquet")
        os.utime(
            self.files / f"{file_index}.parquet",
            (time.time() - file_index * 365 * 86_400,) * 2,
        )
        return self.stream


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash right after a micro-batch write."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "table", "job", "lookup", "settings"),
    [
        ("stream_event_routing", "queue_messages", EventRoutingJob, "route", [RULES]),
        ("stream_resent_messages", "queue_messages", DuplicateMessagesJob, None, []),
        (
            "stream_event_reconciliation",
            "workspace_logs",
            EventReconciliationJob,
            "trigger",
            [],
        ),
        ("stream_open_runs", "workspace_logs", ActiveRunsJob, None, []),
        ("stream_queue_load", "workspace_logs", QueueLoadSummaryJob, None, []),
        ("stream_landed_files", "api_extracts", FileStagingJob, None, []),
        ("stream_switch_pairing", "fund_tx", SwitchPairingJob, "tx_type", []),
        ("stream_policy_inflows", "monthly_tx", PolicyInflowsJob, None, []),
    ],
)
def test_results_are_unaffected_by_restarts_and_out_of_order_input(
    spark, data_folder, tmp_path, name, table, job, lookup, settings
):
    lookups = [Warehouse(spark, data_folder).lookups(lookup)] if lookup else []
    input_table = run_sql(data_folder, f"FROM {table}")
    job_dir = tmp_path / "job"
    shuffled_indices = random.Random(7).sample(
        range(len(input_table)), len(input_table)
    )
    source = FileStreamSource(spark, tmp_path / "source", table)

    job(spark, job_dir, *lookups, *settings).catch_up(
        source.add(input_table.take(shuffled_indices[::2]))
    )
    delete_last_commit(job_dir)
    restarted_job = job(spark, job_dir, *lookups, *settings)
    restarted_job.catch_up(source.add(input_table.take(shuffled_indices[1::2])))
    if job is EventReconciliationJob:
        restarted_job.finish()
    result_df = restarted_job.result()
    assert_tables_equal(
        result_df,
        run_sql(data_folder, load_expected_sql(name)).select(result_df.columns),
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    duplicates_df = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id < 5, id, NULL) AS key"
    )
    assert rows(deduplicate_locally(duplicates_df)) == [(None,)] * 3 + [
        (n,) for n in range(5)
    ]


def test_pending_event_times_out_then_passes_when_late_run_arrives(spark, tmp_path):
    job = EventReconciliationJob(spark, tmp_path / "job", make_triggers_df())
    source = FileStreamSource(spark, tmp_path / "source", "workspace_logs")

    def reconcile_logs(*logs):
        result_df = job.catch_up(source.add(make_arrow_table("workspace_logs", logs)))
        return rows(result_df, "event_log_id", "run_log_id", "passed")

    assert reconcile_logs(status(0, "2024-10-25", "no event here", "Queued")) == []
    assert reconcile_logs(trace(1, "2024-10-25 10:00", "a")) == []
    assert reconcile_logs(trace(2, "2024-10-30 10:00", "b")) == [(1, None, False)]
    at_deadline = "2024-10-26 10:00"
    after_deadline = "2024-10-26 10:00:00.000001"
    runs = (trigger_run(3, at_deadline, "a"), trigger_run(4, after_deadline, "a"))
    assert reconcile_logs(*runs) == [(1, 3, True)]
    job.finish()
    assert rows(job.result(), "event_log_id", "passed") == [(1, True), (2, False)]


def test_fund_batch_with_null_hash_is_idempotent(spark, tmp_path):
    job = FundDimensionLoadJob(spark, tmp_path / "job", make_df("fund_attrs"))
    source = FileStreamSource(spark, tmp_path / "source", "fund_stage")
    batch = make_arrow_table("fund_stage", [(1, "B", True, 7, "2024-03-01")])
    job.catch_up(source.add(batch))
    delete_last_commit(tmp_path / "job")
    versions_df = job.catch_up(source.add(batch))
    assert rows(versions_df, "fund_id", "start_date", "end_date") == [
        (7, OPEN_START, OPEN_END)
    ]
    assert rows(job.loader.audit.read(), "batch_id", "added") == [("B", 1)]
    assert job.loader.staged().isEmpty()


def test_events_are_deferred_until_logs_show_available_capacity(spark, tmp_path):
    logs = [status(n, "2024-10-30 10:00", f"r{n}", "InProgress") for n in (1, 2)]
    job = ThrottledDispatchJob(
        spark,
        tmp_path / "job",
        make_routes_df({"raw/": "load"}),
        RULES,
        read_logs=lambda: spark.createDataFrame(
            make_arrow_table("workspace_logs", logs)
        ),
        run_limit=1,
    )
    body = make_file_event("raw/a.csv")
    messages = [
        message(1, body, "2024-10-30 09:00"),
        message(2, body, "2024-10-30 11:00"),
    ]
    source = FileStreamSource(spark, tmp_path / "source", "queue_messages")
    columns = ("message_id", "released_at", "was_deferred")
    immediate_release = (1, instant("2024-10-30 09:00"), False)

    job.catch_up(
        source.add(
            make_arrow_table("queue_messages", [*messages, message(3, "unreadable")])
        )
    )
    assert rows(job.result(), *columns) == [immediate_release, (2, None, True)]
    logs.append(status(3, "2024-10-30 12:00", "r1", "Succeeded"))
    delete_last_commit(tmp_path / "job")
    job.catch_up(source.stream)
    job.release_held(now=instant("2024-10-30 12:05"))
    assert rows(job.result(), *columns) == [
        immediate_release,
        (2, instant("2024-10-30 12:00"), True),
    ]


def test_new_logs_trigger_release_and_backlog_is_not_rewritten(spark, tmp_path):
    message_source, log_source = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("queue_messages", "workspace_logs")
    )
    telemetry_log = TelemetryLog(spark, tmp_path / "telemetry", "UTC")
    job = ThrottledDispatchJob(
        spark,
        tmp_path / "job",
        make_routes_df({"raw/": "load"}),
        RULES,
        read_logs=lambda: Warehouse(spark, tmp_path).table("workspace_logs"),
        run_limit=0,
        wake_on=log_source.stream,
        telemetry=telemetry_log,
    )

    def send_messages(ids, enqueued_time):
        messages = [
            message(n, make_file_event("raw/a.csv"), f"2024-10-30 {enqueued_time}")
            for n in ids
        ]
        job.catch_up(message_source.add(make_arrow_table("queue_messages", messages)))

    log_source.add(
        make_arrow_table(
            "workspace_logs", [status(1, "2024-10-30 10:00", "r", "InProgress")]
        )
    )
    send_messages(range(500), "10:30")
    send_messages([500], "11:00")
    assert count_rows_written(tmp_path / "job") == 501
    log_source.add(
        make_arrow_table(
            "workspace_logs", [status(2, "2024-10-30 12:00", "r", "Failed")]
        )
    )
    release_times = rows(job.catch_up(message_source.stream), "released_at")
    assert release_times == [(instant("2024-10-30 12:00"),)] * 501
    send_messages([501], "13:00")
    assert rows(job.result().filter("NOT was_deferred"), "message_id") == [(501,)]
    assert count_rows_written(tmp_path / "job") == 2 * 502
    samples = rows(telemetry_log.read(), "running_count", "active_messages")
    assert {(1, 500), (1, 501), (0, 1)} <= set(samples)


def get_last_progress(job, stream):
    query = job.start(stream)
    query.awaitTermination()
    return query.lastProgress


def test_single_row_micro_batch_cost_is_independent_of_state_size(spark, tmp_path):
    job = EventReconciliationJob(spark, tmp_path / "job", make_triggers_df())
    source = FileStreamSource(spark, tmp_path / "source", "workspace_logs")
    state_read_counts = []
    for ids in (range(300), range(300, 30_000)):
        events = [trace(n, f"2024-10-{25 + n % 3} 10:00", str(n)) for n in ids]
        job.catch_up(source.add(make_arrow_table("workspace_logs", events)))
        rows_written = count_rows_written(tmp_path / "job" / "verdicts")
        late_run = trigger_run(-1 - ids[0], "2024-10-25 11:00", str(ids[0]))
        with executed_plans() as plans:
            progress = get_last_progress(
                job, source.add(make_arrow_table("workspace_logs", [late_run]))
            )
        assert count_rows_written(tmp_path / "job" / "verdicts") == rows_written + 1
        assert not any(re.search(r"FileIndex.*job/verdicts", plan) for plan in plans)
        state_read_counts.append(
            [op.customMetrics["rocksdbGetCount"] for op in progress.stateOperators]
        )
    assert (
        state_read_counts[0] == state_read_counts[1]
        and 0 < sum(state_read_counts[0]) < 30
    )
    assert rows(job.result(), "passed") == [(False,)] * 9998 + [(True,)] * 2


def test_state_reads_do_not_grow_across_micro_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "workspace_logs")
    for file_index in range(12):
        event = trace(
            file_index,
            f"2024-10-{25 if file_index == 0 else 28} 10:00",
            str(file_index),
        )
        pq.write_table(
            make_arrow_table("workspace_logs", [event]),
            source.files / f"{file_index}.parquet",
        )
    rate_limited_stream = Warehouse(spark, tmp_path).stream(
        "workspace_logs", bytes_per_batch=1
    )
    job = EventReconciliationJob(spark, tmp_path / "job", make_triggers_df())
    with configured({"spark.sql.shuffle.partitions": "1"}):
        query = job.start(rate_limited_stream)
        query.awaitTermination()
        state_read_counts = {
            progress.batchId: [
                op.customMetrics["rocksdbGetCount"] for op in progress.stateOperators
            ]
            for progress in query.recentProgress
        }
        assert (
            state_read_counts[11] == state_read_counts[1]
            and 0 < sum(state_read_counts[1]) < 30
        )
        assert rows(job.result(), "event_log_id", "passed") == [(0, False)]

        late_run = make_arrow_table(
            "workspace_logs", [trigger_run(100, "2024-10-25 11:00", "0")]
        )
        pq.write_table(late_run, source.files / "late.parquet")
        assert rows(job.catch_up(rate_limited_stream), "event_log_id", "passed") == [
            (0, True)
        ]


def test_skewed_event_runs_are_reconciled_across_multiple_tasks(spark, tmp_path):
    runs = (trigger_run(n, "2024-10-25 11:00", "a") for n in range(1, 4001))
    logs = make_arrow_table(
        "workspace_logs", [trace(0, "2024-10-25 10:00", "a"), *runs]
    )
    job = EventReconciliationJob(spark, tmp_path / "job", make_triggers_df())
    assert (
        job.catch_up(
            FileStreamSource(spark, tmp_path, "workspace_logs").add(logs)
        ).count()
        == 4000
    )
    files = tmp_path.glob("job/verdicts/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2400


def make_switch_leg(policy_id, transaction_number, fund_id, net):
    codes = ("40A", "SW", "S")
    return (
        policy_id,
        2,
        fund_id,
        3,
        "2024-03-12",
        transaction_number,
        None,
        net,
        net,
        *codes,
        "2024-03-13",
    )


def test_bulk_switches_are_salted_and_regular_legs_are_stored_once(spark, tmp_path):
    def run_pairing_job(legs, **job_options):
        tx_types_df = make_df(
            "lookups", [("switch", "tx_type", "40A", "SW", "S", "Switches")]
        )
        job = SwitchPairingJob(spark, tmp_path / "job", tx_types_df, **job_options)
        existing_files = set(tmp_path.glob("job/pairs/*.parquet"))
        progress = get_last_progress(job, source.add(make_arrow_table("fund_tx", legs)))
        [join_operator] = [
            op for op in progress.stateOperators if "Join" in op.operatorName
        ]
        new_files = set(tmp_path.glob("job/pairs/*.parquet")) - existing_files
        return join_operator.numRowsUpdated, [
            pq.read_metadata(file).num_rows for file in new_files
        ]

    def make_bulk_switch(policy_id):
        return [
            make_switch_leg(policy_id, "bulk", n, 5 if n else -5) for n in range(2001)
        ]

    source = FileStreamSource(spark, tmp_path, "fund_tx")
    regular_legs = [
        make_switch_leg(policy_id, "one", 1, -5) for policy_id in range(10, 110)
    ]
    state_rows, rows_per_task = run_pairing_job(
        [*make_bulk_switch(1), *regular_legs], bulk_policies=[2]
    )
    assert (
        state_rows == 2000 + 8 + 100
        and sum(rows_per_task) == 2000
        and max(rows_per_task) < 1200
    )

    # Existing salting is preserved across restarts, even if bulk_policies changes.
    state_rows, rows_per_task = run_pairing_job(
        [*make_bulk_switch(2), make_switch_leg(10, "one", 2, 5)], bulk_policies=[10]
    )
    assert (
        state_rows == 2000 + 8 + 1
        and sum(rows_per_task) == 2001
        and max(rows_per_task) < 1200
    )

    # New bulk switches are salted too. One whose out-leg is already in state must keep its join key.
    late_legs = [make_switch_leg(11, "one", fund_id, 5) for fund_id in range(300)]
    state_rows, rows_per_task = run_pairing_job([*make_bulk_switch(3), *late_legs])
    assert (
        state_rows == 2000 + 8 + 300
        and sum(rows_per_task) == 2300
        and max(rows_per_task) < 1500
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_job_without_initial_skew_salts_hot_key_on_restart(
    spark, tmp_path, broadcast_bytes
):
    tx_types_df = make_df(
        "lookups", [("switch", "tx_type", "40A", "SW", "S", "Switches")]
    )
    job = SwitchPairingJob(spark, tmp_path / "job", tx_types_df)
    source = FileStreamSource(spark, tmp_path, "fund_tx")
    job.catch_up(
        source.add(make_arrow_table("fund_tx", [make_switch_leg(1, "one", 1, -5)]))
    )

    # Simulate salted keys accumulated over many restarts, none of which appear in the input again.
    salts_table = Table(
        spark, f"{job.checkpoint}/salts", "hash bigint, pieces array<int>"
    )
    salts_table.replace(
        spark.range(50_000, numPartitions=1).selectExpr("id hash", "array(8, 1) pieces")
    )
    bulk_legs = [make_switch_leg(2, "bulk", n, 5 if n else -5) for n in range(2001)]
    legs = make_arrow_table("fund_tx", [*bulk_legs, make_switch_leg(1, "one", 2, 5)])
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        pairs_df = job.catch_up(source.add(legs))
    assert rows(pairs_df, "policy_id", "in_fund_id") == [
        (1, 2),
        *((2, n) for n in range(1, 2001)),
    ]
    files = tmp_path.glob("job/pairs/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 1200
    assert salts_table.read().count() == 50_001


def test_events_are_released_as_soon_as_capacity_is_available(spark, data_folder):
    earliest_release_sql = f"""
        WITH states AS ({load_expected_sql("run_states")}),
        events AS (SELECT DISTINCT message_id, enqueued_time
                   FROM ({load_expected_sql("routed_messages")})
                   WHERE message_state = 'active' AND reject_reason IS NULL),
        observed (moment) AS (SELECT logged_at FROM states UNION SELECT enqueued_time FROM events),
        calm AS (
            SELECT moment
            FROM (FROM observed UNION SELECT stale_at FROM states)
            LEFT JOIN (FROM states WHERE run_status IN ('Queued', 'InProgress'))
              ON moment >= logged_at AND moment < least(superseded_at, stale_at)
            WHERE moment <= (SELECT max(moment) FROM observed)
            GROUP BY moment HAVING count(run_id) <= {RUN_LIMIT})
        SELECT message_id, moment FROM events ASOF LEFT JOIN calm ON enqueued_time <= moment"""
    release_times = rows(
        throttled_event_dispatch(spark, data_folder), "message_id", "released_at"
    )
    assert release_times == rows(run_sql(data_folder, earliest_release_sql))
