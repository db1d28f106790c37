"""Monetary arithmetic: sums use exact decimals and division uses doubles."""

from __future__ import annotations

MONEY_TOTAL_TYPE = "DECIMAL(28,2)"


def money_sum(amount: str, condition: str | None = None) -> str:
    """Sum `amount` over the rows matching `condition`. Nulls and empty sums are treated as 0."""
    filtered_amount = (
        f"CASE WHEN {condition} THEN {amount} END" if condition else amount
    )
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS {MONEY_TOTAL_TYPE})"


def safe_divide(part: str, whole: str) -> str:
    """Divide `part` by `whole`; null if `whole` is 0. Use doubles, as decimals keep only six places."""
    return f"try_divide(CAST({part} AS DOUBLE), CAST({whole} AS DOUBLE))"
