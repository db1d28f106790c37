"""Monthly roll-forward of each broker's book, measured as net invested balance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from fundwright.functions.dates import is_effective_on, day_literal, end_of_month
from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate


def book_rollforward(
    legs: DataFrame, assignments: DataFrame, start: date, end: date
) -> DataFrame:
    """Return monthly opening balance, movements and closing balance per broker, `start` to `end`.

    A policy is included from its first priced leg. When it changes broker, its opening balance is
    transferred and that month's flows are attributed to the new broker. Unassigned policies are
    grouped under a null broker, so transfers net to zero in every month.
    """
    positions = _get_month_end_positions(
        legs, assignments, start.replace(day=1) - timedelta(days=1), end
    )
    broker_entries = positions.selectExpr(
        "month_end",
        "old_balance",
        "balance",
        "NOT old_broker <=> broker AS moved",
        "stack(2, old_broker, false, broker, true) AS (broker_id, is_new)",
    )
    return aggregate(
        broker_entries,
        ["month_end", "broker_id"],
        policies="count_if(is_new)",
        opening_balance=money_sum("old_balance", "NOT is_new"),
        transferred_in=money_sum("old_balance", "moved AND is_new"),
        transferred_out=money_sum("old_balance", "moved AND NOT is_new"),
        net_flow=money_sum("balance - old_balance", "is_new"),
        closing_balance=money_sum("balance", "is_new"),
    )


def _get_month_end_positions(
    legs: DataFrame, assignments: DataFrame, opening_date: date, end_date: date
) -> DataFrame:
    """Return each policy's current and prior broker and balance per month after `opening_date`."""
    start_sql = day_literal(opening_date)
    end_sql = day_literal(end_of_month(end_date))
    num_months = (
        (end_date.year - opening_date.year) * 12 + end_date.month - opening_date.month
    )
    month_end_exprs = (
        f"last_day(add_months({start_sql}, {n}))" for n in range(num_months + 1)
    )
    month_ends = f"array({', '.join(month_end_exprs)})"
    flows = aggregate(
        legs.filter(f"price_date <= {end_sql}"),
        ["policy_id", f"greatest(last_day(price_date), {start_sql}) AS month_end"],
        flow=money_sum("net_amount"),
    )
    assignment_months = assignments.selectExpr(
        "*", f"explode({month_ends}) AS month_end"
    )
    brokers = aggregate(
        assignment_months.filter(
            f"broker_id IS NOT NULL AND {is_effective_on('month_end')}"
        ),
        ["policy_id", "month_end"],
        broker="min(struct(-unix_date(start_date), broker_id)).broker_id",
    )
    # A policy has at most two rows per month here, however many legs and assignments it has.
    map_template = (
        "map_from_entries(collect_list(IF({0} IS NULL, NULL, struct(month_end, {0}))))"
    )
    policies = aggregate(
        flows.unionByName(brokers, allowMissingColumns=True),
        ["policy_id"],
        flows=map_template.format("flow"),
        brokers=map_template.format("broker"),
    )
    policy_months = policies.selectExpr(
        "*", f"explode({month_ends}) AS month_end"
    ).selectExpr(
        "policy_id",
        "month_end",
        "flows[month_end] AS flow",
        "brokers[month_end] AS broker",
    )
    window = "OVER (PARTITION BY policy_id ORDER BY month_end)"
    return policy_months.selectExpr(
        "month_end",
        "broker",
        f"lag(broker) {window} AS old_broker",
        f"sum(flow) {window} AS balance",
        f"sum(flow) {window} - coalesce(flow, 0) AS old_balance",
    ).filter(f"balance IS NOT NULL AND month_end > {start_sql}")
