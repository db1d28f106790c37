"""Compute inflows by manager class and the first withdrawal for each policy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal, in_lookback_window
from fundwright.functions.money import safe_divide, money_sum
from fundwright.operators.grouping import aggregate

FLOW_MONTHS = 12
WITHDRAWAL_MONTHS = 9

# Contributions and withdrawals, excluding fees and other postings.
IS_FLOW = "contribution_type IN ('C', 'W')"
# Transaction types that bring in new money.
IS_INFLOW = "transaction_type IN ('LS', 'DO')"
# Managers other than in-house (MM) and third-party (TP) count towards the total only.
_INFLOW_CONDITIONS = (
    ("total_inflows", IS_INFLOW),
    ("mm_flows", f"{IS_INFLOW} AND manco_type = 'MM'"),
    ("tp_flows", f"{IS_INFLOW} AND manco_type = 'TP'"),
)
INFLOW_TOTALS = {
    name: money_sum("gross_amount", condition) for name, condition in _INFLOW_CONDITIONS
}

_SHARE_EXPRS = [
    f"{safe_divide(f'{manager}_flows', 'total_inflows')} AS {manager}_flow_percentage"
    for manager in ("mm", "tp")
]
_FIRST_WITHDRAWAL_EXPR = "min(struct(withdrawal_date, product_id, withdrawal_amount))"


def monthly_inflows(monthly_tx: DataFrame, end_date: date) -> DataFrame:
    """Sum inflows per policy and month over the twelve months up to `end_date`."""
    eligible_tx = monthly_tx.filter(_is_inflow_eligible(day_literal(end_date)))
    group_keys = ["policy_id", "last_day(effective_date) AS month_end"]
    totals = aggregate(eligible_tx, group_keys, **INFLOW_TOTALS)
    return totals.select(
        "policy_id", "month_end", "mm_flows", "tp_flows", "total_inflows"
    )


def inflow_shares(monthly_tx: DataFrame, end_date: date) -> DataFrame:
    """Return each policy's twelve-month inflows and the fraction per manager class."""
    eligible_tx = monthly_tx.filter(_is_inflow_eligible(day_literal(end_date)))
    return aggregate(eligible_tx, ["policy_id"], **INFLOW_TOTALS).selectExpr(
        "*", *_SHARE_EXPRS
    )


def daily_withdrawals(monthly_tx: DataFrame, end_date: date) -> DataFrame:
    """Sum signed withdrawals per policy, product and day over the nine months up to `end_date`."""
    return aggregate(
        monthly_tx.filter(_is_recent_withdrawal(day_literal(end_date))),
        ["policy_id", "product_id", "effective_date AS withdrawal_date"],
        withdrawal_amount=money_sum("gross_amount"),
    )


def first_withdrawals(monthly_tx: DataFrame, end_date: date) -> DataFrame:
    """Return each policy's first daily withdrawal, ordered by date and product ID (nulls first)."""
    earliest = aggregate(
        daily_withdrawals(monthly_tx, end_date),
        ["policy_id"],
        earliest=_FIRST_WITHDRAWAL_EXPR,
    )
    fields = ("product_id", "withdrawal_date", "withdrawal_amount")
    return earliest.select("policy_id", *(f"earliest.{field}" for field in fields))


def shares_and_first_withdrawal_sql(end_expr: str, group_keys: Sequence[str]) -> str:
    """Build single-scan SQL for `inflow_shares` and `first_withdrawals` (as struct `earliest`).

    Intended for a SQL function body: `end_expr` is a SQL expression and `{monthly_tx}` is a table
    placeholder. `group_keys` holds the policy key and any additional grouping columns.
    """
    subtotal_exprs = (
        f"{money_sum('inflow', condition)} AS {name}"
        for name, condition in _INFLOW_CONDITIONS
    )
    total_exprs = (f"{money_sum(name)} AS {name}" for name, _ in _INFLOW_CONDITIONS)
    classified_sql = f"""
        SELECT *, IF({_is_inflow_eligible(end_expr)}, gross_amount, NULL) AS inflow,
               IF({_is_recent_withdrawal(end_expr)}, effective_date, NULL) AS withdrawal_date
        FROM {{monthly_tx}}
        WHERE {in_lookback_window("effective_date", end_expr, FLOW_MONTHS)}"""
    return f"""
        SELECT *, {", ".join(_SHARE_EXPRS)}
        FROM (SELECT {", ".join([*group_keys, *total_exprs])},
                     {_FIRST_WITHDRAWAL_EXPR} FILTER (WHERE withdrawal_date IS NOT NULL) AS earliest
              FROM (SELECT {", ".join([*group_keys, *subtotal_exprs])}, product_id, withdrawal_date,
                           {money_sum("gross_amount")} AS withdrawal_amount
                    FROM ({classified_sql})
                    GROUP BY ALL)
              GROUP BY ALL)"""


def _is_recent_withdrawal(end_expr: str) -> str:
    return f"contribution_type = 'W' AND {in_lookback_window('effective_date', end_expr, WITHDRAWAL_MONTHS)}"


def _is_inflow_eligible(end_expr: str) -> str:
    return f"transaction_type != 'X' AND {in_lookback_window('effective_date', end_expr, FLOW_MONTHS)}"
