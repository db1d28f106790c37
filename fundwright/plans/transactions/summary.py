"""The monthly management summary of the transaction fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import day_literal, end_of_month
from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate
from fundwright.plans.transactions.codes import with_type_summary
from fundwright.sources.retries import Retries
from fundwright.sources.tables import Table

SUMMARY_KEYS = ["month_end", "product_id", "group_name"]


def summary_table(spark: SparkSession, root: str) -> Table:
    """Return the month-partitioned summary table. `loaded_through` is a row's max `loaded_at`."""
    schema = """month_end date, product_id bigint, group_name string, legs bigint, policies bigint,
                gross_total decimal(28,2), net_total decimal(28,2), loaded_through timestamp"""
    return Table(spark, root, schema, partition="month_end")


def summarize_legs(legs: DataFrame, tx_types: DataFrame) -> DataFrame:
    """Aggregate priced legs by month, product and transaction group."""
    priced_legs = with_type_summary(
        _with_month_end(legs), tx_types, group_name="min(group_name)"
    )
    policy_totals = aggregate(
        priced_legs,
        [*SUMMARY_KEYS, "policy_id"],
        legs="count(*)",
        gross_total=money_sum("gross_amount"),
        net_total=money_sum("net_amount"),
        loaded_through="max(loaded_at)",
    )
    return aggregate(
        policy_totals,
        SUMMARY_KEYS,
        legs="sum(legs)",
        policies="count(*)",
        gross_total=money_sum("gross_total"),
        net_total=money_sum("net_total"),
        loaded_through="max(loaded_through)",
    )


def load_summary(
    legs: DataFrame,
    tx_types: DataFrame,
    table: Table,
    months: Sequence[date] | None = None,
    retry_policy: Retries = Retries(),
) -> None:
    """Rebuild the whole summary, or only the given months. A failed attempt commits nothing."""
    if months is None:
        retry_policy.run(lambda: table.replace(summarize_legs(legs, tx_types)))
    else:
        month_ends = [end_of_month(month) for month in months]
        summary = summarize_legs(
            legs.filter(_price_month_predicate(month_ends)), tx_types
        )
        retry_policy.run(lambda: table.replace_partitions(summary, month_ends))


def merge_late_legs(legs: DataFrame, tx_types: DataFrame, table: Table) -> None:
    """Recompute the months where the stored summary differs from `legs`, the full fact table.

    Months are compared by leg count and latest load time. Many legs share a load time, so that
    watermark alone would miss legs that arrive after a merge. Unchanged months are not rewritten,
    and the merge is idempotent.
    """
    source_stats = aggregate(
        _with_month_end(legs), ["month_end"], legs="count(*)", mark="max(loaded_at)"
    )
    target_stats = aggregate(
        table.read(), ["month_end"], legs="sum(legs)", mark="max(loaded_through)"
    )
    stale_months = [
        row[0]
        for row in source_stats.subtract(target_stats).select("month_end").collect()
    ]
    if stale_months:
        table.replace_partitions(
            summarize_legs(legs.filter(_price_month_predicate(stale_months)), tx_types)
        )
    else:
        table.refresh_views()


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the summary `after` a merge, with each row's previous totals and `merge_action`."""
    key_expr = f"struct({', '.join(SUMMARY_KEYS)}) AS cell"
    previous = before.selectExpr(
        key_expr, "legs AS previous_legs", "net_total AS previous_net_total"
    )
    action = """CASE WHEN previous_legs IS NULL THEN 'added'
                     WHEN legs > previous_legs THEN 'updated'
                     ELSE 'kept'
                END AS merge_action"""
    joined = after.selectExpr("*", key_expr).join(previous, "cell", "left")
    return joined.drop("cell", "loaded_through").selectExpr("*", action)


def _with_month_end(legs: DataFrame) -> DataFrame:
    return legs.filter("price_date IS NOT NULL").selectExpr(
        "*", "last_day(price_date) AS month_end"
    )


def _price_month_predicate(month_ends: Sequence[date]) -> str:
    """Build a filter on whole months, with explicit date bounds for predicate pushdown."""
    if not month_ends:
        return "false"
    start_date = min(month_ends).replace(day=1)
    end_date = max(month_ends)
    return (
        f"price_date >= {day_literal(start_date)} AND price_date <= {day_literal(end_date)} "
        f"AND last_day(price_date) IN ({', '.join(map(day_literal, month_ends))})"
    )
