"""Test the switch fact table against hand-calculated results for a single policy."""

from datetime import timedelta

import pytest

from fundwright.catalog import load_expected_sql
from fundwright.functions.dates import OPEN_END, OPEN_START, month_ends_of
from fundwright.plans.funds.queries import fund_dimension_load
from fundwright.plans.switches import queries
from fundwright.plans.switches.analysis import allocate_unpaired_legs
from fundwright.plans.switches.fact import (
    FactSettings,
    control_totals,
    stage_switch_fact,
    staging_table,
)
from fundwright.plans.switches.restatement import SwitchLedger
from tests.support import (
    day,
    make_entity,
    make_df,
    rows,
    run_sql,
    stopping_before_commit,
    write_warehouse,
)

OUTSIDE, OTHER_OUTSIDE, IN_HOUSE, OTHER_IN_HOUSE = FUNDS = (41, 42, 43, 44)
FEBRUARY = day("2024-02-29")
MARCH = day("2024-03-31")
APRIL = day("2024-04-30")


def make_switch_leg(
    transaction_number, fund_id, net, gross=None, loaded_at="2024-03-13"
):
    codes = ("40A", "SW", "S")
    return (
        1,
        2,
        fund_id,
        3,
        "2024-03-12",
        transaction_number,
        None,
        gross or net,
        net,
        *codes,
        loaded_at,
    )


LEGS = [
    make_switch_leg("plain", OUTSIDE, -500, gross=-505),
    make_switch_leg("plain", IN_HOUSE, 500),
    make_switch_leg("split", OUTSIDE, -300),
    make_switch_leg("split", IN_HOUSE, 100),
    make_switch_leg("split", OTHER_IN_HOUSE, 200),
    make_switch_leg("internal", OTHER_IN_HOUSE, -50),
    make_switch_leg("internal", IN_HOUSE, 50),
    make_switch_leg("twin", OUTSIDE, -40),
    make_switch_leg("twin", OTHER_OUTSIDE, -40),
    make_switch_leg("twin", IN_HOUSE, 40),
    make_switch_leg("twin", OTHER_IN_HOUSE, 40),
]


@pytest.fixture
def warehouse(tmp_path):
    entity_kinds = {
        1: "policy",
        2: "product",
        3: "unit_holder",
        **dict.fromkeys(FUNDS, "fund"),
    }
    calendar_dates = [day("2024-02-01") + timedelta(n) for n in range(60)]
    in_house_attrs = dict(
        start_date=OPEN_START, end_date=OPEN_END, asset_manager_number="OURS"
    )
    return write_warehouse(
        tmp_path / "in",
        fund_tx=LEGS * 2,
        entities=[
            *(make_entity(n, kind, f"K{n}") for n, kind in entity_kinds.items()),
            *(
                make_entity(n + 1000, kind, f"K{n}", db_name="mart")
                for n, kind in entity_kinds.items()
            ),
            make_entity(4, "broker", "not in the mart"),
            make_entity(5, "portfolio", "H1", manager_code="US"),
            make_entity(6, "portfolio", "E1", manager_code="THEM"),
        ],
        policy_attrs=[
            (1, 1, None, "Old (E1)", "2023-01-01", "2024-03-08"),
            (2, 1, None, "For one day (H1)", "2024-03-09", "2024-03-09"),
            (3, 1, None, "New ( H1 )", "2024-03-10", OPEN_END),
        ],
        policy_broker=[(1, 4, "2024-03-31", OPEN_END)],
        fund_attrs=[
            {"fund_id": fund_id, **in_house_attrs}
            for fund_id in (IN_HOUSE, OTHER_IN_HOUSE)
        ],
        lookups=[
            ("switch", "tx_type", "40A", "SW", "S", "Switches"),
            *(
                {"lookup_key": str(d), "kind": "calendar", "full_date": d}
                for d in calendar_dates
            ),
        ],
    )


def test_staging_is_idempotent_and_skips_months_missing_from_calendar(
    spark, warehouse, tmp_path
):
    staging = staging_table(spark, tmp_path / "out")
    settings = FactSettings("US", "OURS", "provider", "source")
    batch_ids = {FEBRUARY: "feb", MARCH: "mar", APRIL: "apr"}

    def stage_months(months):
        stage_switch_fact(
            warehouse, warehouse.entities("mart"), months, settings, staging
        )

    stage_months({APRIL: "apr"})
    assert not staging.exists()
    for months in ({MARCH: "mar"}, batch_ids, batch_ids):
        stage_months(months)

    fact_table = staging.read().toArrow()
    amount_columns = ("switch_gross_amount", "switch_net_amount")
    assert rows(
        fact_table, "policy_transaction_number", "fund_id", *amount_columns
    ) == [
        ("internal", 1043, 0, 0),
        ("plain", 1043, 505, 500),
        ("twin", 1043, 40, 40),
        ("twin", 1044, 40, 40),
    ]
    policy_columns = (
        "policy_id",
        "broker_id",
        "portfolio_switch_date",
        "switch_out_manager_code",
    )
    assert set(rows(fact_table, *policy_columns)) == {
        (1001, None, day("2024-03-10"), "THEM")
    }
    assert staging.partitions(with_empty=True) == ["feb", "mar"]
    assert rows(control_totals(staging.read(), batch_ids)) == [
        (FEBRUARY, "feb", 0, 0, 0, 0),
        (MARCH, "mar", 4, 1, 585, 580),
        (APRIL, "apr", 0, 0, 0, 0),
    ]


def test_unpaired_legs_are_allocated_until_one_side_is_exhausted():
    amounts = {OUTSIDE: -70, OTHER_OUTSIDE: -30, IN_HOUSE: 20, OTHER_IN_HOUSE: 79}
    legs_df = make_df(
        "fund_tx",
        LEGS
        + [make_switch_leg("short", fund_id, net) for fund_id, net in amounts.items()],
    )
    assert rows(allocate_unpaired_legs(legs_df).drop("policy_id")) == [
        ("short", OUTSIDE, IN_HOUSE, 20),
        ("short", OUTSIDE, OTHER_IN_HOUSE, 50),
        ("short", OTHER_OUTSIDE, OTHER_IN_HOUSE, 29),
        ("split", OUTSIDE, IN_HOUSE, 100),
        ("split", OUTSIDE, OTHER_IN_HOUSE, 200),
    ]


def test_allocates_only_between_distinct_non_null_funds():
    amounts = [(OUTSIDE, -100), (OUTSIDE, 30), (IN_HOUSE, 60), (None, 10)]
    legs = [make_switch_leg("partly back", *fund_amount) for fund_amount in amounts]
    legs += [make_switch_leg("all back", OUTSIDE, net) for net in (-10, 4, 6)]
    assert rows(allocate_unpaired_legs(make_df("fund_tx", legs)).drop("policy_id")) == [
        ("partly back", OUTSIDE, IN_HOUSE, 60)
    ]


def test_restatement_interrupted_at_each_commit_posts_adjustment_once(
    spark, warehouse, tmp_path
):
    before_cutoff = "2024-04-01 23:59:59.999999"
    at_cutoff = "2024-04-02"
    legs = [
        make_switch_leg("early", OUTSIDE, -7),
        make_switch_leg("early", IN_HOUSE, 7, loaded_at=before_cutoff),
    ]
    legs += [
        make_switch_leg("late", OUTSIDE, -20, gross=-21),
        make_switch_leg("late", IN_HOUSE, 20, loaded_at=at_cutoff),
    ]
    sources = (
        warehouse.with_tables(fund_tx=make_df("fund_tx", legs)),
        warehouse.entities("mart"),
    )
    ledger = SwitchLedger(
        spark, tmp_path, {MARCH: "mar"}, FactSettings("US", "OURS", "p", "s")
    )
    ledger.close(*sources, days_to_close=1)
    for table_name in ("adjustments", "fact"):
        with stopping_before_commit(table_name):
            ledger.restate(*sources, "first")
        assert rows(ledger.fact.read(), "switch_net_amount") == [(7,)]
    ledger.restate(*sources, "second")
    assert rows(ledger.fact.read(), "switch_net_amount") == [(7,), (20,)]
    assert rows(ledger.adjustments.read()) == [
        ("first", MARCH, 1001, None, None, 1, 2, 7, 27, 20, 21, True)
    ]


def test_restatement_compares_each_month_end_close_with_current_fact(
    spark, data_folder, tmp_path
):
    comparison_df = queries.switch_fact_restatement(spark, data_folder)
    fund_dimension_load(spark, data_folder).write.parquet(str(tmp_path / "funds"))

    def compute_totals(override_cte, month_filter):
        query = f"""
            WITH {override_cte}
            SELECT last_day(price_date), policy_id, broker_id, investment_specialist_id,
                   count(*), coalesce(sum(switch_net_amount), 0)
            FROM ({load_expected_sql("monthly_switch_fact")}) WHERE {month_filter} GROUP BY ALL"""
        return rows(run_sql(data_folder, query))

    closed_totals = []
    for month_end in month_ends_of(2024):
        on_time_cte = (
            f"fund_tx AS (FROM main.fund_tx WHERE loaded_at < DATE '{month_end}' + 2)"
        )
        closed_totals += compute_totals(
            on_time_cte, f"last_day(price_date) = '{month_end}'"
        )
    restated_totals = compute_totals(
        f"fund_attrs AS (FROM '{tmp_path}/funds/*.parquet')", "true"
    )
    assert closed_totals != restated_totals
    for prefix, expected in (("closed", closed_totals), ("restated", restated_totals)):
        columns = (*comparison_df.columns[:4], f"{prefix}_rows", f"{prefix}_net")
        assert rows(comparison_df.filter(f"{prefix}_rows > 0"), *columns) == expected
