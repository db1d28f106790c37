"""Repair gaps and overlaps in effective-dated history so lookups find one version per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.skew import key_sample


def make_contiguous(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adjust versions so that exactly one covers each day in a key's overall date range.

    Overlaps resolve to the version with the latest start date, then the highest `version_id`, so
    days covered by a single version are unaffected. Gaps are filled by extending the preceding
    version. Fully superseded versions and those with reversed dates are dropped.

    `repair` records whether a row was `shortened` or `extended`, or is a version `resumed` after a
    later one ended. A resumed row reuses its original `version_id`.
    """
    valid_versions = versions.filter("start_date <= end_date")
    priority_expr = "struct(start_date, version_id) AS claim"
    intervals = valid_versions.selectExpr(
        *keys, "start_date", "end_date", priority_expr
    )
    # The active version changes only after one ends, or when a new one starts and takes priority.
    starts = intervals.selectExpr(*keys, "start_date AS day", "claim")
    ends = intervals.selectExpr(*keys, "date_add(end_date, 1) AS day").distinct()
    active_after_end = as_of_join(
        ends, intervals, keys, "day", "left", key_sample(intervals)
    )
    candidates = starts.unionByName(active_after_end)
    boundaries = aggregate(candidates, [*keys, "day"], winner="max(claim).version_id")

    # Each window partition has at most one row per calendar day.
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    forward_filled = boundaries.selectExpr(
        *keys,
        "day",
        f"last(winner, true) {over_clause} AS version_id",
        f"max(day) OVER (PARTITION BY {', '.join(keys)}) AS beyond",
    )
    changes = forward_filled.selectExpr(
        "*", f"NOT version_id <=> lag(version_id) {over_clause} AS is_change"
    )
    repaired_intervals = changes.filter("is_change").selectExpr(
        "version_id",
        "day AS _start",
        f"date_sub(nvl(lead(day) {over_clause}, beyond), 1) AS _end",
    )
    date_exprs = {"start_date": "_start AS start_date", "end_date": "_end AS end_date"}
    return valid_versions.join(repaired_intervals, "version_id").selectExpr(
        *(date_exprs.get(column, column) for column in versions.columns),
        """CASE WHEN _start > start_date THEN 'resumed'
                WHEN _end < end_date THEN 'shortened'
                WHEN _end > end_date THEN 'extended'
           END AS repair""",
    )
