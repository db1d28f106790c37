"""Data quality checks for effective-dated tables and their impact on joined amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fundwright.functions.money import money_sum
from fundwright.functions.text import string_literal
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.intervals import compute_coverage
from fundwright.sources.warehouse import Warehouse

# Key column of each history table that should have exactly one effective row per key and day.
HISTORY_TABLE_KEYS = {
    "fund_attrs": "fund_id",
    "policy_attrs": "policy_id",
    "policy_broker": "policy_id",
}


def find_history_errors(warehouse: Warehouse) -> DataFrame:
    """Find keys with reversed dates, gaps or overlaps in the `HISTORY_TABLE_KEYS` tables.

    Gaps cause as-of joins to drop amounts.
    """
    keys = ["history_table", "owner_id"]
    histories = (
        warehouse.table(name).selectExpr(
            f"'{name}' AS history_table",
            f"{column} AS owner_id",
            "start_date",
            "end_date",
        )
        for name, column in HISTORY_TABLE_KEYS.items()
    )
    versions = reduce(DataFrame.unionByName, histories)
    combined = versions.unionByName(
        compute_coverage(versions, keys, depth="1"), allowMissingColumns=True
    )
    days_expr = "datediff(end_date, start_date) + 1"
    error_counts = aggregate(
        combined,
        keys,
        versions="count_if(depth IS NULL)",
        reversed_versions="count_if(end_date < start_date)",
        gap_days=f"sum(IF(depth = 0, {days_expr}, 0))",
        overlap_days=f"sum(IF(depth > 1, {days_expr}, 0))",
    )
    return error_counts.filter("reversed_versions + gap_days + overlap_days > 0")


def find_reclassified_legs(
    legs: DataFrame, before: DataFrame, after: DataFrame, house_asset_manager: str
) -> DataFrame:
    """Summarize legs whose in-house classification differs between two fund dimension snapshots.

    The snapshots are compared first, so the fact table is joined only to a small set of
    non-overlapping date intervals.
    """
    versions = before.selectExpr("*", "true AS is_old").unionByName(
        after.selectExpr("*", "false AS is_old")
    )
    in_house = versions.filter(
        f"asset_manager_number = {string_literal(house_asset_manager)}"
    )
    coverage = compute_coverage(
        in_house, ["fund_id"], old="INT(is_old)", new="INT(NOT is_old)"
    )
    changed_intervals = materialize(coverage.filter("(old > 0) != (new > 0)"))
    amounts = legs.select("fund_id", "policy_id", "price_date", "net_amount")
    return aggregate(
        as_of_join(amounts, changed_intervals, ["fund_id"], "price_date"),
        [
            "fund_id",
            "last_day(price_date) AS month_end",
            "IF(old > 0, 'MM', 'TP') AS class_before",
            "IF(new > 0, 'MM', 'TP') AS class_after",
        ],
        legs="count(*)",
        policies="count(DISTINCT policy_id)",
        net_total=money_sum("net_amount"),
    )
