"""Test flow and unit holder queries against hand-calculated results."""

from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.plans.flows.inflows import first_withdrawals, inflow_shares
from fundwright.plans.flows.queries import linked_holder_groups
from fundwright.plans.flows.totals import top_brokers
from tests.support import day, make_df, rows, write_warehouse

YEAR_END = day("2024-12-31")


def test_holders_are_grouped_transitively_by_shared_policies(spark, tmp_path):
    holdings = [
        (1, 30),
        (1, 20),
        (1, 20),
        (2, 20),
        (2, 10),
        (3, 40),
        (4, 40),
        (4, None),
        (5, None),
    ]
    write_warehouse(tmp_path, monthly_tx=holdings)
    assert rows(linked_holder_groups(spark, str(tmp_path))) == [
        (10, 10, 3, 2),
        (20, 10, 3, 2),
        (30, 10, 3, 2),
        (40, 40, 1, 2),
    ]


def test_inflow_total_includes_other_managers_and_zero_total_gives_null_shares():
    inflows = [(1, 50, "MM"), (1, 25, "TP"), (1, 25, "OT"), (2, 9, "MM"), (2, -9, "TP")]
    flows = [
        (policy, 5, 6, "2024-01-01", gross, "C", "LS", manager)
        for policy, gross, manager in inflows
    ]
    prior_year_flow = (1, 5, 6, "2023-12-31", 999, "C", "LS", "MM")
    assert rows(
        inflow_shares(make_df("monthly_tx", [*flows, prior_year_flow]), YEAR_END)
    ) == [
        (1, 100, 50, 25, 0.5, 0.25),
        (2, 0, 9, -9, None, None),
    ]


def test_first_withdrawal_is_daily_total_for_lowest_product_id():
    withdrawals = [
        (6, "2024-03-31", -1),
        (8, "2024-04-01", -2),
        *[(7, "2024-04-01", -4)] * 2,
    ]
    flows_df = make_df("monthly_tx", [(1, 5, *row, "W", "WD") for row in withdrawals])
    assert rows(first_withdrawals(flows_df, YEAR_END)) == [
        (1, 7, day("2024-04-01"), -8)
    ]


def test_top_brokers_deduplicates_assignments_and_ranks_ties_equally():
    flows_df = make_df(
        "monthly_tx", [(n, 5, 6, "2024-02-01", 10 * n, "C", "LS", "TP") for n in (1, 2)]
    )
    assignments = [
        (*pair, OPEN_START, OPEN_END)
        for pair in [(1, 7), (1, 7), (1, 7), (2, 8), (2, 9)]
    ]
    ranked_df = top_brokers(flows_df, make_df("policy_broker", assignments), top=1)
    assert rows(ranked_df, "broker_id", "inflows", "broker_rank") == [
        (8, 20, 1),
        (9, 20, 1),
    ]
