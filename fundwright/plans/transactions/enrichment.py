"""Enrich transaction legs and positions with point-in-time dimension attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal
from fundwright.functions.money import safe_divide, money_sum
from fundwright.operators.dated_joins import as_of_join, snapshot_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample
from fundwright.plans.transactions.codes import manager_class_expr
from fundwright.sources.warehouse import Warehouse


def enrich_legs_as_of(warehouse: Warehouse, house_asset_manager: str) -> DataFrame:
    """Enrich each leg with its broker, wrap fund and fund version as of the price date.

    Legs that fall in a history gap are kept. Overlapping history rows produce one row per match.
    """
    legs = warehouse.table("fund_tx").select(
        "policy_id",
        "fund_id",
        "price_date",
        "transaction_reference_number",
        "net_amount",
    )
    policies = warehouse.table("policy_attrs").selectExpr(
        "policy_id",
        "version_id AS policy_version_id",
        "wrap_fund_name",
        "start_date",
        "end_date",
    )
    funds = warehouse.table("fund_attrs").selectExpr(
        "fund_id",
        "version_id AS fund_version_id",
        "fund_category",
        "total_expense_ratio",
        "asset_manager_number",
        "start_date",
        "end_date",
    )
    brokers = warehouse.table("policy_broker")
    sample = key_sample(legs)
    enriched = as_of_join(
        legs, [brokers, policies], ["policy_id"], "price_date", "left", sample
    )
    enriched = as_of_join(enriched, funds, ["fund_id"], "price_date", "left", sample)
    classified = enriched.selectExpr(
        "*", f"{manager_class_expr(house_asset_manager)} AS mmtp_split"
    )
    return classified.drop("asset_manager_number")


def compute_holdings(
    legs: DataFrame, fund_versions: DataFrame, as_of: date
) -> DataFrame:
    """Compute positive net holdings per policy and fund on `as_of`, with that date's fund attributes."""
    totals = aggregate(
        legs.filter(f"fund_id IS NOT NULL AND price_date <= {day_literal(as_of)}"),
        ["policy_id", "fund_id"],
        net_invested=money_sum("net_amount"),
        last_price_date="max(price_date)",
    )
    positions = materialize(totals.filter("net_invested > 0"))
    policy_totals = aggregate(
        positions, ["policy_id"], policy_total="sum(net_invested)"
    )
    attributes = ["fund_status", "fund_category", "asset_manager_number"]
    funds = fund_versions.select(
        "fund_id", "version_id", *attributes, "start_date", "end_date"
    )
    holdings = lookup_join(positions, policy_totals, ["policy_id"])
    holdings = snapshot_join(
        holdings, funds, ["fund_id"], as_of, "left", key_sample(positions)
    )
    return holdings.selectExpr(
        "policy_id",
        "fund_id",
        "version_id",
        "net_invested",
        "last_price_date",
        f"{safe_divide('net_invested', 'policy_total')} AS policy_share",
        *attributes,
    )
