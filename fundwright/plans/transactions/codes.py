"""Classify transaction legs by their three type codes and their fund's asset manager.

The transaction type lookup may contain duplicates; the joins here never duplicate a leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.text import string_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import broadcast_if_small

# The Switches group has several subtypes; only 40A is an actual switch.
IS_SWITCH = "group_name = 'Switches' AND sub_type_code = '40A'"

_LEG_JOIN_KEYS = ["transaction_sub_type_code", "ref_type", "transaction_type_code"]
_TYPE_JOIN_KEY_EXPRS = [
    "sub_type_code AS transaction_sub_type_code",
    "type_code AS ref_type",
    "transaction_type_code",
]


def filter_legs_by_type(
    legs: DataFrame, transaction_types: DataFrame, condition: str
) -> DataFrame:
    """Return the legs whose transaction type matches the SQL `condition`."""
    matching_types = transaction_types.filter(condition).selectExpr(
        *_TYPE_JOIN_KEY_EXPRS
    )
    return legs.join(
        broadcast_if_small(matching_types), _LEG_JOIN_KEYS, "left_semi"
    ).select(*legs.columns)


def with_type_summary(
    legs: DataFrame, transaction_types: DataFrame, /, **measures: str
) -> DataFrame:
    """Add aggregates over each leg's matching transaction types, or nulls if none match."""
    summary = aggregate(transaction_types, _TYPE_JOIN_KEY_EXPRS, **measures)
    return legs.join(broadcast_if_small(summary), _LEG_JOIN_KEYS, "left")


def manager_class_expr(house_asset_manager: str) -> str:
    """Return SQL that yields `MM` for the in-house asset manager, or `TP` for any other or null."""
    return (
        f"IF(asset_manager_number = {string_literal(house_asset_manager)}, 'MM', 'TP')"
    )
