"""Build fund history from a change feed, compact versions and list attribute changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.dates import OPEN_END, OPEN_START, day_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intervals import VERSION_BLOCKS, VERSION_ORDER
from fundwright.operators.sequences import (
    latest_per_key,
    partition_into_blocks,
    with_previous,
)
from fundwright.sources.schemas import FUND_ATTRIBUTES

_ATTRIBUTES_STRUCT = f"struct({', '.join(FUND_ATTRIBUTES)}) AS attributes"


def build_history_from_changes(staging: DataFrame) -> DataFrame:
    """Build versions from staging rows alone, one per effective date on which the hash changes.

    Deduplicates per fund and day, whereas a batch load deduplicates per fund and batch.
    """
    valid_rows = staging.filter(
        "is_valid AND fund_id IS NOT NULL AND effective_date IS NOT NULL"
    )
    valid_rows = valid_rows.select(
        "stage_id", "fund_id", "effective_date", *FUND_ATTRIBUTES, "hash_key"
    )
    # One row per day keeps a fund's window partition small, however often it was staged.
    daily_latest = latest_per_key(
        valid_rows, ["fund_id", "effective_date"], ["stage_id"]
    )
    window = "OVER (PARTITION BY fund_id ORDER BY effective_date)"
    changes = daily_latest.selectExpr(
        "*", f"hash_key = lag(hash_key) {window} AS is_resent"
    )
    start_expr = (
        f"IF(row_number() {window} = 1, {day_literal(OPEN_START)}, effective_date)"
    )
    end_expr = (
        f"coalesce(date_sub(lead(effective_date) {window}, 1), {day_literal(OPEN_END)})"
    )
    return changes.filter("is_resent IS NOT TRUE").selectExpr(
        "stage_id",
        "fund_id",
        f"{start_expr} AS start_date",
        f"{end_expr} AS end_date",
        *(f"last({name}) IGNORE NULLS {window} AS {name}" for name in FUND_ATTRIBUTES),
        "hash_key",
    )


def compact_versions(versions: DataFrame) -> DataFrame:
    """Merge contiguous versions that have identical attributes."""
    rows = versions.selectExpr(
        "version_id", "fund_id", "start_date", "end_date", _ATTRIBUTES_STRUCT
    )
    # Versions with the same start date never merge, so no merged group spans window partitions.
    rows, window = partition_into_blocks(
        rows, ["fund_id"], VERSION_ORDER, VERSION_BLOCKS
    )
    merge_condition = f"""
        start_date <= end_date AND lag(start_date <= end_date) OVER {window}
        AND datediff(start_date, lag(end_date) OVER {window}) = 1
        AND attributes = lag(attributes) OVER {window}"""
    with_group_id = rows.selectExpr("*", f"{merge_condition} AS continues").selectExpr(
        "*",
        f"last(IF(continues, NULL, version_id)) IGNORE NULLS OVER {window} AS first_id",
    )
    compacted = aggregate(
        with_group_id,
        ["first_id AS version_id", "fund_id", "attributes"],
        start_date="min(start_date)",
        end_date="max(end_date)",
        merged_versions="count(*)",
    )
    return compacted.selectExpr("* EXCEPT (attributes)", "attributes.*")


def attribute_changes(versions: DataFrame) -> DataFrame:
    """Return one row per attribute changed since the previous version, with values as strings."""
    rows = versions.selectExpr(
        "version_id", "fund_id", "start_date", _ATTRIBUTES_STRUCT
    )
    rows = with_previous(
        rows, ["fund_id"], VERSION_ORDER, VERSION_BLOCKS, "attributes", "before"
    )
    stack_args = ", ".join(
        f"'{name}', STRING(before.{name}), STRING(attributes.{name})"
        for name in FUND_ATTRIBUTES
    )
    return (
        rows.filter("before IS NOT NULL")
        .selectExpr(
            "fund_id",
            "version_id",
            "start_date AS changed_on",
            f"stack({len(FUND_ATTRIBUTES)}, {stack_args}) AS (attribute_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )
