"""Surrogate key generation and ID mapping between two databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.text import string_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize_partitions
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample

NUM_ID_SEQUENCES = 4096


def with_surrogate_keys(
    df: DataFrame, id_col: str, unique_cols: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Set `id_col` to unique IDs greater than any in the same column of `existing_ids`.

    Rows are hashed by `unique_cols`, which must identify a row, into interleaved sequences that are
    numbered independently. The IDs are nearly dense, need no global sort, and are deterministic
    across retries.
    """
    columns = ", ".join(unique_cols)
    sequence_id = f"pmod(xxhash64({columns}), {NUM_ID_SEQUENCES})"
    row_number = f"CAST(row_number() OVER (PARTITION BY {sequence_id} ORDER BY {columns}) AS BIGINT)"
    max_id = existing_ids.selectExpr(f"coalesce(max({id_col}), 0)").scalar()
    return df.withColumn(
        id_col,
        max_id + F.expr(f"({row_number} - 1) * {NUM_ID_SEQUENCES} + {sequence_id} + 1"),
    )


def build_crosswalk(source: DataFrame, target: DataFrame) -> DataFrame:
    """Match entities between two databases on `kind` and `natural_key`.

    Returns `kind`, `source_id`, `target_id` and `is_first`, which is true for exactly one of an
    entity's matches.
    """
    keys = ["kind", "natural_key"]
    source_ids = source.selectExpr(*keys, "entity_id AS source_id")
    target_ids = target.selectExpr(*keys, "entity_id AS target_id")
    min_target_ids = aggregate(target_ids, keys, first_id="min(target_id)")
    matches = lookup_join(
        source_ids, lookup_join(target_ids, min_target_ids, keys), keys
    )
    return matches.selectExpr(
        "kind", "source_id", "target_id", "target_id = first_id AS is_first"
    )


def translate_ids(
    df: DataFrame,
    crosswalk: DataFrame,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Map source IDs to target IDs using the output of `build_crosswalk`.

    `required` and `optional` map each ID column to its entity kind.

    A row whose required IDs all match produces one row per combination of matches, with null
    `missing_kind`; its unmatched optional IDs become null. Any other row is returned once, with its
    original IDs and the first unmatched kind in `missing_kind`.
    """
    column_kinds = {**required, **(optional or {})}
    crosswalk_by_kind = materialize_partitions(
        crosswalk, "kind", set(column_kinds.values())
    )
    joined, sample = df, key_sample(df)
    for column, kind in column_kinds.items():
        id_lookup = crosswalk_by_kind[kind].selectExpr(
            f"source_id AS {column}",
            f"target_id AS _new_{column}",
            f"is_first AS _first_{column}",
        )
        joined = lookup_join(joined, id_lookup, [column], "left", sample=sample)

    missing_kind_cases = " ".join(
        f"WHEN _new_{c} IS NULL THEN {string_literal(k)}" for c, k in required.items()
    )
    is_first_combination = " AND ".join(
        f"coalesce(_first_{column}, true)" for column in column_kinds
    )
    output_exprs = [
        f"IF(missing_kind IS NULL, _new_{c}, {c}) AS {c}" if c in column_kinds else c
        for c in df.columns
    ]
    return (
        joined.selectExpr("*", f"CASE {missing_kind_cases} END AS missing_kind")
        .filter(f"missing_kind IS NULL OR ({is_first_combination})")
        .selectExpr(*output_exprs, "missing_kind")
    )
