"""Accrue monthly fund expenses from daily balances and expense ratios."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import day_literal, end_of_month
from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate
from fundwright.operators.repair import make_contiguous
from fundwright.sources.tables import Table

DAYS_PER_YEAR = 365

_ACCRUAL_SCHEMA = """month_end date, fund_id bigint, asset_manager_number string, held_days int,
              unrated_days int, average_balance double, accrued_expenses double"""


class ExpenseLedger:
    """Monthly `accruals` stored under `root` and registered as `name` for all catalog sessions."""

    def __init__(
        self, spark: SparkSession, root: str, name: str = "fund_expense_accrual"
    ) -> None:
        self.accruals = Table(spark, root, _ACCRUAL_SCHEMA, partition="month_end")
        self.name = self.accruals.publish(name)

    def accrue(
        self, legs: DataFrame, versions: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Recompute and overwrite only the monthly partitions that overlap the date range."""
        days = (
            start_date + timedelta(days=n)
            for n in range((end_date - start_date).days + 1)
        )
        accruals = accrued_expenses(
            legs, versions, start_date.replace(day=1), end_of_month(end_date)
        )
        self.accruals.replace_partitions(accruals, set(map(end_of_month, days)))


def accrued_expenses(
    legs: DataFrame, versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute positive-balance days, average balance and expenses per month, fund and manager.

    Each day's manager and annual rate come from the fund's repaired history, or are null if there
    is none. The average covers all days of the month. Balances and rates change infrequently, so
    sums run over the intervals between changes, and each fund's window partition has at most one
    row per day.
    """
    start = day_literal(start_date)
    end_exclusive = day_literal(end_date + timedelta(days=1))
    deltas = _compute_balance_deltas(legs, start, end_exclusive)
    term_changes = _get_term_changes(versions, start, end_exclusive)
    changes = aggregate(
        deltas.unionByName(term_changes, allowMissingColumns=True),
        ["fund_id", "day"],
        step=money_sum("step"),
        terms="max(terms)",
    )
    window = "OVER (PARTITION BY fund_id ORDER BY day)"
    intervals = changes.selectExpr(
        "fund_id",
        "day",
        f"date_sub(coalesce(lead(day) {window}, {end_exclusive}), 1) AS last_day",
        f"sum(step) {window} AS balance",
        f"last(terms, true) {window} AS terms",
    )
    months_expr = (
        "explode(sequence(trunc(day, 'MM'), last_day, INTERVAL 1 MONTH)) AS month"
    )
    days_expr = (
        "datediff(least(last_day, last_day(month)), greatest(day, month)) + 1 AS days"
    )
    totals = aggregate(
        intervals.filter("balance > 0")
        .selectExpr("*", months_expr)
        .selectExpr("*", days_expr, "terms.*"),
        ["last_day(month) AS month_end", "fund_id", "asset_manager_number"],
        held_days="INT(sum(days))",
        unrated_days="INT(sum(IF(rate IS NULL, days, 0)))",
        balance_days="DOUBLE(sum(balance * days))",
        yearly="sum(DOUBLE(balance * days) * DOUBLE(coalesce(rate, 0)))",
    )
    return totals.selectExpr(
        "* EXCEPT (balance_days, yearly)",
        "balance_days / dayofmonth(month_end) AS average_balance",
        f"yearly / {DAYS_PER_YEAR} AS accrued_expenses",
    )


def _compute_balance_deltas(
    legs: DataFrame, start: str, end_exclusive: str
) -> DataFrame:
    """Compute each fund's balance change per `day`, flooring negative holdings at 0."""
    priced_legs = legs.filter(f"fund_id IS NOT NULL AND price_date < {end_exclusive}")
    group_keys = ["policy_id", "fund_id", f"greatest(price_date, {start}) AS day"]
    daily_totals = aggregate(priced_legs, group_keys, net=money_sum("net_amount"))
    holding_expr = (
        "sum(net) OVER (PARTITION BY policy_id, fund_id ORDER BY day) AS holding"
    )
    delta_expr = money_sum("greatest(holding, 0) - greatest(holding - net, 0)")
    return aggregate(
        daily_totals.selectExpr("*", holding_expr), ["fund_id", "day"], step=delta_expr
    )


def _get_term_changes(versions: DataFrame, start: str, end_exclusive: str) -> DataFrame:
    """Return each fund's `terms` (manager and rate) effective from each `day` they change.

    A version's start takes precedence over another version's expiry on the same day.
    """
    columns = (
        "version_id",
        "start_date",
        "end_date",
        "asset_manager_number",
        "total_expense_ratio",
    )
    repaired = make_contiguous(versions.select("fund_id", *columns), ["fund_id"])
    boundaries_expr = f"""stack(2, greatest(start_date, {start}), true, asset_manager_number,
                         total_expense_ratio,
                         date_add(end_date, 1), false, NULL, NULL)
                AS (day, begins, asset_manager_number, rate)"""
    changes = repaired.filter(f"end_date >= {start}").selectExpr(
        "fund_id", boundaries_expr
    )
    return changes.filter(f"day < {end_exclusive}").selectExpr(
        "fund_id", "day", "struct(begins, asset_manager_number, rate) AS terms"
    )
