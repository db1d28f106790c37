"""Resolve each policy's model portfolio from its only reference, a code in the wrap fund name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.text import (
    extract_parenthesized_code,
    changed_to,
    string_literal,
)
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.intervals import VERSION_BLOCKS, VERSION_ORDER
from fundwright.operators.joins import lookup_join
from fundwright.operators.sequences import with_previous
from fundwright.operators.skew import key_sample
from fundwright.sources.warehouse import Warehouse, filter_by_kind

PORTFOLIO_CODE = f"{extract_parenthesized_code('wrap_fund_name')} AS portfolio_code"


def portfolios(warehouse: Warehouse) -> DataFrame:
    """Return the model portfolios. Portfolio codes are not guaranteed to be unique."""
    return filter_by_kind(warehouse.entities(), "portfolio").selectExpr(
        "entity_id AS portfolio_id", "natural_key AS portfolio_code", "manager_code"
    )


def model_funds(warehouse: Warehouse) -> DataFrame:
    """Return the funds in each model portfolio with their effective date ranges."""
    links = warehouse.links("model_funds")
    return links.select("portfolio_id", "fund_id", "start_date", "end_date")


def wrap_fund_codes(warehouse: Warehouse) -> DataFrame:
    """Return each wrap fund name with its code and counts of policy versions and matching portfolios."""
    named_versions = warehouse.table("policy_attrs").filter(
        "wrap_fund_name IS NOT NULL"
    )
    version_counts = aggregate(named_versions, ["wrap_fund_name"], versions="count(*)")
    portfolio_counts = aggregate(
        portfolios(warehouse), ["portfolio_code"], portfolios="count(*)"
    )
    wrap_funds = version_counts.selectExpr("wrap_fund_name", PORTFOLIO_CODE, "versions")
    return lookup_join(wrap_funds, portfolio_counts, ["portfolio_code"], "left").fillna(
        {"portfolios": 0}
    )


def portfolio_history(warehouse: Warehouse) -> DataFrame:
    """Return each policy version with its current and previous wrap fund name, code and manager.

    Single-day versions are corrections and are filtered out before finding the previous version.
    """
    versions = warehouse.table("policy_attrs").filter("start_date < end_date")
    matched_versions = lookup_join(
        versions, warehouse.ids("policy"), ["policy_id"], "left_semi"
    )
    history = with_previous(
        matched_versions,
        ["policy_id"],
        VERSION_ORDER,
        VERSION_BLOCKS,
        "wrap_fund_name",
        "name_before",
    ).selectExpr(
        "policy_id",
        "start_date",
        "end_date",
        "wrap_fund_name AS current_wrap_fund_name",
        "name_before AS previous_wrap_fund_name",
    )
    managers = portfolios(warehouse).drop("portfolio_id").distinct()
    code_sample = key_sample(versions).selectExpr(PORTFOLIO_CODE)
    for prefix in ("current", "previous"):
        code_column = f"{prefix}_portfolio_code"
        history = lookup_join(
            history.selectExpr(
                "*",
                f"{extract_parenthesized_code(f'{prefix}_wrap_fund_name')} AS {code_column}",
            ),
            managers.toDF(code_column, f"{prefix}_manager_code"),
            [code_column],
            "left",
            sample=code_sample.toDF(code_column),
        )
    return history


def get_moves_to_manager(warehouse: Warehouse, manager: str) -> DataFrame:
    """Return the policy versions whose manager changed to `manager` from another value or null."""
    is_move = changed_to(manager, "previous_manager_code", "current_manager_code")
    return portfolio_history(warehouse).filter(is_move)


def manager_switches(warehouse: Warehouse, manager: str) -> DataFrame:
    """Expand `get_moves_to_manager` to one row per fund in the new portfolio as of the move date."""
    managed_portfolios = (
        portfolios(warehouse)
        .filter(f"manager_code = {string_literal(manager)}")
        .selectExpr("portfolio_code AS current_portfolio_code", "portfolio_id")
    )
    moves = materialize(get_moves_to_manager(warehouse, manager).distinct())
    # Many policies move on the same date, so look up the model once per portfolio code and date.
    join_keys = ["current_portfolio_code", "start_date"]
    portfolio_dates = materialize(
        lookup_join(
            moves.select(*join_keys).distinct(), managed_portfolios, join_keys[:1]
        )
    )
    funds = model_funds(warehouse)
    models = as_of_join(
        portfolio_dates, funds, ["portfolio_id"], "start_date", "left"
    ).drop("portfolio_id")
    return lookup_join(moves, models.distinct(), join_keys).selectExpr(
        "policy_id",
        "start_date",
        "end_date",
        "current_wrap_fund_name",
        "current_portfolio_code",
        "fund_id AS current_fund_id",
        "previous_wrap_fund_name",
        "previous_portfolio_code",
        "previous_manager_code",
    )
