"""Operators on date intervals, which run from `start_date` to `end_date` inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundwright.operators.grouping import aggregate

# Sort order for an entity's versions, and blocks of it that stay small when start dates are skewed.
VERSION_ORDER = ("start_date", "version_id")
VERSION_BLOCKS = ("start_date", "shiftright(version_id, 16)")


def compute_coverage(
    history: DataFrame, keys: Sequence[str], /, **weights: str
) -> DataFrame:
    """Split each key's overall date range into disjoint intervals wherever a row starts or ends.

    Each interval has one column per entry in `weights`, holding the sum of that weight over the
    rows that cover it. Starts and ends are pre-aggregated by day, so each window partition has at
    most one row per calendar day, regardless of how many rows the key has.
    """
    boundaries = history.filter("start_date <= end_date").selectExpr(
        "*", "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (_day, _sign)"
    )
    deltas = {name: f"sum(_sign * ({weight}))" for name, weight in weights.items()}
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY _day)"
    intervals = aggregate(boundaries, [*keys, "_day"], **deltas).selectExpr(
        *keys,
        "_day AS start_date",
        f"date_sub(lead(_day) OVER {window}, 1) AS end_date",
        *(f"sum({name}) OVER {window} AS {name}" for name in weights),
    )
    return intervals.filter("end_date IS NOT NULL")


def remove_overlaps(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's covered dates as disjoint intervals, so temporal joins do not fan out."""
    return (
        compute_coverage(history, keys, _depth="1").filter("_depth > 0").drop("_depth")
    )
