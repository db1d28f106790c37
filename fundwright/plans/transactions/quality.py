"""Data quality checks on the fact tables: duplicate legs, mismatched totals and orphan keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.money import MONEY_TOTAL_TYPE
from fundwright.operators.grouping import aggregate
from fundwright.plans.flows.inflows import IS_FLOW
from fundwright.plans.transactions.codes import with_type_summary
from fundwright.sources.schemas import SCHEMAS
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import Warehouse

# The entity kinds that each table references through a `<kind>_id` column.
FOREIGN_KEYS = {
    "fund_tx": ("policy", "product", "fund", "unit_holder"),
    "monthly_tx": ("policy", "product", "unit_holder"),
    "policy_broker": ("policy", "broker"),
    "policy_attrs": ("policy",),
    "fund_attrs": ("fund",),
}


def deduplicated_fact_table(spark: SparkSession, root: str) -> Table:
    """Return the deduplicated transaction fact table, partitioned by price month."""
    leg_schema = SCHEMAS["fund_tx"].replace("loaded_at", "first_loaded_at")
    return Table(
        spark,
        root,
        f"{leg_schema}, copies bigint, price_month date",
        partition="price_month",
    )


def write_deduplicated_fact(legs: DataFrame, table: Table) -> None:
    """Deduplicate legs on every column except `loaded_at` and overwrite `table`."""
    dedup_keys = [column for column in legs.columns if column != "loaded_at"]
    deduplicated = aggregate(
        legs, dedup_keys, first_loaded_at="min(loaded_at)", copies="count(*)"
    )
    table.replace(
        deduplicated.selectExpr("*", "trunc(price_date, 'month') AS price_month")
    )


def find_aggregate_mismatches(
    monthly_tx: DataFrame, legs: DataFrame, tx_types: DataFrame
) -> DataFrame:
    """Return policy months whose contributions or withdrawals differ between the fact tables."""
    flow_types = """collect_set(CASE group_name WHEN 'Contributions' THEN 'C'
                                                WHEN 'Withdrawals' THEN 'W' END)"""
    detail = with_type_summary(
        legs.filter("price_date IS NOT NULL"), tx_types, flow_types=flow_types
    )
    detail = detail.selectExpr(
        "policy_id",
        "last_day(price_date) AS month_end",
        "explode(flow_types) AS contribution_type",
        "coalesce(gross_amount, 0) AS detail_amount",
    )
    summary = monthly_tx.filter(IS_FLOW).selectExpr(
        "policy_id",
        "last_day(effective_date) AS month_end",
        "contribution_type",
        "coalesce(gross_amount, 0) AS aggregate_amount",
    )
    # Union the two sides to compare them in one pre-aggregated shuffle, with no join.
    totals = aggregate(
        summary.unionByName(detail, allowMissingColumns=True),
        ["policy_id", "month_end", "contribution_type"],
        aggregate_total="sum(aggregate_amount)",
        detail_total="sum(detail_amount)",
    )
    return totals.filter("NOT aggregate_total <=> detail_total").selectExpr(
        "*",
        f"CAST(coalesce(aggregate_total, 0) - coalesce(detail_total, 0) AS {MONEY_TOTAL_TYPE}) AS difference",
        """CASE WHEN detail_total IS NULL THEN 'aggregate_only'
                WHEN aggregate_total IS NULL THEN 'detail_only'
                ELSE 'differs'
           END AS finding""",
    )


def count_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """For each `FOREIGN_KEYS` column, count rows whose id is null or has no warehouse entity."""
    id_counts = reduce(
        DataFrame.unionByName,
        (_count_rows_by_id(warehouse, name) for name in FOREIGN_KEYS),
    )
    known_ids = warehouse.entities().selectExpr("kind", "entity_id", "true AS known")
    is_orphan = "entity_id IS NOT NULL AND known IS NULL"
    return aggregate(
        id_counts.join(known_ids, ["kind", "entity_id"], "left"),
        ["table_name", "concat(kind, '_id') AS column_name"],
        total_rows="sum(uses)",
        null_rows="sum(IF(entity_id IS NULL, uses, 0))",
        orphan_rows=f"sum(IF({is_orphan}, uses, 0))",
        orphan_ids=f"count_if({is_orphan})",
    )


def _count_rows_by_id(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Count rows per foreign key value, adding a zero row per column so empty tables appear."""
    kinds = FOREIGN_KEYS[table_name]
    stack_args = ", ".join(f"'{kind}', {kind}_id" for kind in kinds)
    ids = warehouse.table(table_name).selectExpr(
        f"stack({len(kinds)}, {stack_args}) AS (kind, entity_id)"
    )
    zero_counts = warehouse.spark.sql(
        "VALUES " + ", ".join(f"('{kind}', NULL, 0)" for kind in kinds)
    )
    id_counts = aggregate(ids, ["kind", "entity_id"], uses="count(*)").union(
        zero_counts
    )
    return id_counts.selectExpr("*", f"'{table_name}' AS table_name")
