"""Ordered per-key operations that avoid sending all rows of a hot key to a single task.

`order_by` columns always sort ascending, nulls first, and must uniquely identify rows within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import has_small_sources, materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample

# SQL templates that combine the running aggregates of preceding partitions and the current one.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation before the shuffle."""
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = aggregate(
        df, keys, _row=f"max_by(struct({value_cols}), struct({', '.join(order_by)}))"
    )
    return latest.selectExpr(*keys, "_row.*")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[str],
    value_expr: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the previous row's `value_expr`, or null for a key's first row.

    `blocks` are expressions, from coarse to fine, that split a sequence into contiguous ranges,
    such as the hour and the second of an ordering timestamp. Unless the whole table is small,
    each finest-level block is processed independently. Only its first and last rows are promoted,
    level by level, to share a window with the boundary rows of adjacent blocks.
    """
    result = df.selectExpr("*", "true AS _opens", "true AS _closes", f"NULL AS {name}")
    for window in _build_block_windows(
        keys, order_by, () if has_small_sources(df) else blocks
    ):
        lag_expr = f"IF(_opens, lag({value_expr}) OVER {window}, {name}) AS {name}"
        result = result.selectExpr(*df.columns, *_boundary_flag_exprs(window), lag_expr)
    return result.drop("_opens", "_closes")


def partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], blocks: Sequence[str]
) -> tuple[DataFrame, str]:
    """Prepare for window functions that only compare adjacent rows from different coarse blocks.

    Returns the DataFrame with helper columns, and a SQL window spec in which such rows remain
    adjacent even though hot keys are split as in `with_previous`.
    """
    *lower_windows, top_window = _build_block_windows(
        keys, order_by, () if has_small_sources(df) else blocks
    )
    flagged = df.selectExpr("*", "true AS _opens", "true AS _closes")
    for window in lower_windows:
        flagged = flagged.selectExpr(*df.columns, *_boundary_flag_exprs(window))
    return flagged, top_window


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates through the current row, each given as `name=(function, expression)`.

    The function is `sum`, `max` or `min`, and `keys` may be empty to aggregate over the whole
    table. Rows are range-partitioned evenly regardless of key skew. Each partition is aggregated
    independently and then combined with the totals of the preceding partitions, whose number is
    bounded by the shuffle partition count.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _piece")
    )
    agg_exprs = {name: f"{func}({expr})" for name, (func, expr) in aggregates.items()}
    partition_keys = [*keys, "_piece"]
    join_key_expr = f"struct({', '.join(partition_keys)}) AS _piece_key"

    running_window = _build_window_spec(
        partition_keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    # Hash partitioning would assign several ranges to some tasks and leave others empty.
    local_aggs = materialized.repartitionById(
        len(materialized.inputFiles()) or 1, "_piece"
    ).selectExpr(
        "*",
        join_key_expr,
        *(
            f"{expr} OVER {running_window} AS {name}"
            for name, expr in agg_exprs.items()
        ),
    )

    prior_window = _build_window_spec(
        keys, ["_piece"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_aggs = aggregate(materialized, partition_keys, **agg_exprs).selectExpr(
        join_key_expr,
        f"count(*) OVER {prior_window} > 0 AS _continues",
        *(
            f"{func}({name}) OVER {prior_window} AS _prior_{name}"
            for name, (func, _) in aggregates.items()
        ),
    )
    # Safe to broadcast: only keys spanning a boundary carry over, so at most one row per partition.
    carryover = F.broadcast(prior_aggs.filter("_continues"))

    combined_exprs = (
        f"{_COMBINE_TEMPLATES[func].format(f'_prior_{name}', name)} AS {name}"
        for name, (func, _) in aggregates.items()
    )
    return local_aggs.join(carryover, "_piece_key", "left").selectExpr(
        *df.columns, *combined_exprs
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    unique_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name` with each row's rank in its key by descending `score`, as in SQL `rank`.

    `unique_cols` identify rows within a key, so even a large tie is distributed across many tasks.
    """
    scored = materialize(df).selectExpr("*", f"-({score}) AS _behind")
    scored = scored.selectExpr("*", f"struct({', '.join([*keys, '_behind'])}) AS _tie")
    numbered = with_running_aggregates(
        scored, keys, ["_behind", *unique_cols], _place=("sum", "1")
    )
    ranks = aggregate(numbered, ["_tie"], **{name: "CAST(min(_place) AS INT)"})
    ranked = lookup_join(numbered, ranks, ["_tie"], sample=key_sample(scored))
    return ranked.selectExpr(*df.columns, name)


def _build_block_windows(
    keys: Sequence[str], order_by: Sequence[str], blocks: Sequence[str]
) -> list[str]:
    """Build one window per level, finest first. Non-boundary rows stay in their finest block."""
    interior_block_expr = f"IF(_opens OR _closes, NULL, struct({', '.join(blocks)}))"
    upper_levels = (
        [*keys, *blocks[:depth], interior_block_expr]
        for depth in reversed(range(len(blocks)))
    )
    return [
        _build_window_spec(partition_keys, order_by)
        for partition_keys in ([*keys, *blocks], *upper_levels)
    ]


def _boundary_flag_exprs(window: str) -> list[str]:
    return [
        f"_opens AND lag(false, 1, true) OVER {window} AS _opens",
        f"_closes AND lead(false, 1, true) OVER {window} AS _closes",
    ]


def _build_window_spec(
    partition_keys: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    return f"({partition_clause} ORDER BY {', '.join(order_by)} {frame})"
