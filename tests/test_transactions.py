from unittest.mock import patch

from fundwright.catalog import load_expected_sql
from fundwright.operators.loading import Lineage
from fundwright.plans.transactions.mart import Mart
from fundwright.plans.transactions.quality import count_orphan_keys
from fundwright.plans.transactions.statistics import (
    find_frequent_ids,
    forecast_inflows,
    loading_delays,
)
from fundwright.plans.transactions.summary import (
    load_summary,
    merge_late_legs,
    summary_table,
)
from fundwright.sources.retries import Retries
from fundwright.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    day,
    make_entity,
    make_df,
    rows,
    run_sql,
    stopping_before_commit,
    write_warehouse,
)

JANUARY = day("2024-01-31")
FEBRUARY = day("2024-02-29")
MARCH = day("2024-03-31")
COMPARED_COLUMNS = ("month_end", "legs", "policies", "net_total")


def legs(*records):
    columns = ("policy_id", "price_date", "loaded_at", "net_amount")
    return make_df("fund_tx", [dict(zip(columns, record)) for record in records])


INITIAL_TRANSACTIONS = [
    (1, "2024-01-05", "2024-01-06", 10),
    (1, "2024-02-05", "2024-02-06", 20),
]
LATE_TRANSACTIONS = [
    (1, "2024-01-09", "2024-03-02", 1),
    (2, "2024-01-09", "2024-03-02", None),
    (2, "2024-03-01", "2024-03-02", 5),
    (2, None, "2024-03-09", 99),
]


def test_late_leg_merge_is_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    table = summary_table(spark, tmp_path / "summary")
    tx_types_df = make_df("lookups")
    load_summary(legs(*INITIAL_TRANSACTIONS), tx_types_df, table)
    february_files = [
        path for path in table.read().inputFiles() if str(FEBRUARY) in path
    ]
    with stopping_before_commit("summary"):
        merge_late_legs(
            legs(*INITIAL_TRANSACTIONS, *LATE_TRANSACTIONS), tx_types_df, table
        )
    assert rows(table.read(), *COMPARED_COLUMNS) == [
        (JANUARY, 1, 1, 10),
        (FEBRUARY, 1, 1, 20),
    ]
    for _ in range(2):
        merge_late_legs(
            legs(*INITIAL_TRANSACTIONS, *LATE_TRANSACTIONS), tx_types_df, table
        )
    expected = [(JANUARY, 3, 2, 11), (FEBRUARY, 1, 1, 20), (MARCH, 1, 1, 5)]
    assert rows(table.read(), *COMPARED_COLUMNS) == expected
    assert february_files and set(february_files) < set(table.read().inputFiles())


def test_legs_with_same_load_timestamp_are_counted_once_across_merges(spark, tmp_path):
    table = summary_table(spark, tmp_path)
    tx_types_df = make_df("lookups")
    nightly_batch = [
        (1, "2024-01-05", "2024-01-06", 10),
        (1, "2024-01-05", "2024-01-06", 99),
    ]
    for loaded_count in (1, 2, 2):
        merge_late_legs(legs(*nightly_batch[:loaded_count]), tx_types_df, table)
    assert rows(table.read(), *COMPARED_COLUMNS) == [(JANUARY, 2, 1, 109)]


def test_retried_load_replaces_only_requested_month(spark, tmp_path):
    table = summary_table(spark, tmp_path)
    tx_types_df = make_df("lookups")
    load_summary(legs(*INITIAL_TRANSACTIONS), tx_types_df, table)
    original_mark = table._mark
    failures = [OSError("storage is away")]

    def fail_once(commit):
        if failures:
            raise failures.pop()
        original_mark(commit)

    with patch.object(table, "_mark", fail_once):
        load_summary(
            legs(*LATE_TRANSACTIONS),
            tx_types_df,
            table,
            [JANUARY],
            Retries(wait_seconds=0),
        )
    assert rows(table.read(), *COMPARED_COLUMNS) == [
        (JANUARY, 2, 2, 1),
        (FEBRUARY, 1, 1, 20),
    ]


def test_rebuilding_one_month_does_not_skip_late_legs_in_other_months(spark, tmp_path):
    table = summary_table(spark, tmp_path)
    tx_types_df = make_df("lookups")
    merge_late_legs(legs(*INITIAL_TRANSACTIONS), tx_types_df, table)
    load_summary(
        legs(*INITIAL_TRANSACTIONS, *LATE_TRANSACTIONS), tx_types_df, table, [MARCH]
    )
    merge_late_legs(legs(*INITIAL_TRANSACTIONS, *LATE_TRANSACTIONS), tx_types_df, table)
    assert rows(table.read(), "month_end", "legs") == [
        (JANUARY, 3),
        (FEBRUARY, 1),
        (MARCH, 1),
    ]


def test_mart_sync_inserts_missing_entities_and_is_idempotent(
    spark, data_folder, tmp_path
):
    warehouse = Warehouse(spark, data_folder)
    mart = Mart(spark, tmp_path)
    mart.sync_entities(warehouse.entities(), warehouse.entities("mart"))
    synced_df = mart.entities.read()
    masked_df = synced_df.selectExpr(
        "IF(is_new, NULL, entity_id) AS entity_id", "* EXCEPT (entity_id)"
    )
    assert_tables_equal(
        masked_df, run_sql(data_folder, load_expected_sql("synced_mart_entities"))
    )
    entity_ids = rows(synced_df, "entity_id") + rows(warehouse.entities(), "entity_id")
    assert len(set(entity_ids) - {(None,)}) == len(entity_ids)

    mart.sync_entities(warehouse.entities(), warehouse.entities("mart"))
    assert_tables_equal(mart.entities.read().drop("is_new"), synced_df.drop("is_new"))


def test_interrupted_mart_load_does_not_duplicate_loaded_or_quarantined_rows(
    spark, tmp_path
):
    entity_kinds = dict(
        enumerate(["policy", "product", "fund", "unit_holder"], start=1)
    )
    source_df = make_df(
        "entities", [make_entity(n, kind, "K") for n, kind in entity_kinds.items()]
    )
    target_df = make_df(
        "entities", [make_entity(n + 10, kind, "K") for n, kind in entity_kinds.items()]
    )
    load_args = (
        make_df("fund_tx", [(1, 2, 3, 4), (1, 2, 9, None)]),
        source_df,
        target_df,
    )
    mart = Mart(spark, tmp_path)
    lineage = Lineage("B", "provider", "source")
    with stopping_before_commit("legs"):
        mart.load_transactions(*load_args, lineage)
    for _ in range(2):
        mart.load_transactions(*load_args, lineage)
    loaded_rows = rows(
        mart.transactions(), "batch_id", "provider", "data_source", "fund_id"
    )
    assert loaded_rows == [("B", "provider", "source", 13)]
    assert rows(mart.quarantine(), "fund_id", "missing_kind") == [(9, "fund")]


def test_orphan_key_counts_are_zero_for_empty_tables(tmp_path):
    audit_rows = rows(count_orphan_keys(write_warehouse(tmp_path)))
    assert len(audit_rows) == 11 and {row[2:] for row in audit_rows} == {(0, 0, 0, 0)}


def test_legs_loaded_after_close_date_are_late():
    columns = ("price_date", "loaded_at", "gross_amount")
    records = [
        ("2024-01-30", "2024-02-05 23:59:59", 100),
        ("2024-01-30", "2024-02-06", -40),
        ("2024-01-01", "2024-02-11", None),
        (None, "2024-03-01", 7),
    ]
    legs_df = make_df("fund_tx", [dict(zip(columns, record)) for record in records])
    assert rows(loading_delays(legs_df, days_to_close=5)) == [
        (JANUARY, 3, 18.0, 41, 2, 40)
    ]


def test_frequent_id_threshold_is_inclusive_and_nulls_are_excluded():
    policy_ids = [1] * 20 + [2] * 19 + list(range(100, 261))
    legs_df = make_df(
        "fund_tx",
        [(policy_id, None, None if policy_id > 1 else 9) for policy_id in policy_ids],
    )
    frequent_ids_df = find_frequent_ids(legs_df, ("policy", "fund"), share=0.1)
    assert rows(frequent_ids_df) == [("fund", 9, 20), ("policy", 1, 20)]


def test_forecast_treats_months_without_inflows_as_zero():
    def make_contribution(price_date, gross):
        return (1, 2, 9, 3, price_date, None, None, gross, gross, "10", "C", "LS")

    tx_types_df = make_df(
        "lookups", [("in", "tx_type", "10", "C", "LS", "Contributions")]
    )
    payments = [
        ("2023-12-31", 999),
        ("2024-02-01", 4),
        ("2024-02-29", 6),
        ("2024-03-31", 20),
    ]
    legs_df = make_df("fund_tx", [make_contribution(*payment) for payment in payments])
    assert rows(forecast_inflows(legs_df, tx_types_df, MARCH, months=3)) == [
        (9, 2, 10.0, 10.0, 30.0)
    ]
