"""Type-2 slowly changing dimensions: apply staged changes to effective-dated versions.

A dimension has `version_id`, `batch_id`, `load_action`, its key, `start_date`, `end_date`, origin
columns, attributes and `hash_key`. Staged rows have `stage_id`, `batch_id`, `is_valid`, the key,
`effective_date`, origin columns, attributes and `hash_key`. The hash is supplied by the source for
change detection and is never recomputed. A staged null keeps the existing value, so an attribute
cannot be reset to null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundwright.functions.dates import (
    OPEN_END,
    OPEN_START,
    is_effective_on,
    day_literal,
)
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.keys import with_surrogate_keys

ADDED = 1
UPDATED = 2

_EFFECT_SQL = """
    CASE WHEN start_date = staged_effective_date AND hash_key != staged_hash_key THEN 'correct'
         WHEN start_date < staged_effective_date AND staged_effective_date <= end_date
              AND (hash_key IS NULL OR hash_key != staged_hash_key) THEN 'split'
    END AS effect"""


@dataclass(frozen=True)
class DimensionSpec:
    """The key, attribute and origin columns of a dimension."""

    key: str
    attributes: tuple[str, ...]
    origin: tuple[str, ...] = ("provider", "data_source")

    @property
    def values(self) -> tuple[str, ...]:
        """The columns copied from a staged row to a version."""
        return (*self.origin, *self.attributes, "hash_key")


def get_latest_changes(staged_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the last valid row to arrive for each batch and key.

    Its non-key columns are prefixed with `staged_`. `superseded` counts the other valid rows,
    which the load ignores even if they have different effective dates.
    """
    fields = ", ".join(
        f"{c} AS staged_{c}" for c in ("stage_id", "effective_date", *spec.values)
    )
    latest = aggregate(
        staged_df.filter(f"is_valid AND {spec.key} IS NOT NULL"),
        ["batch_id AS staged_batch_id", spec.key],
        change=f"max_by(struct({fields}), stage_id)",
        superseded="count(*) - 1",
    )
    return latest.selectExpr("staged_batch_id", spec.key, "change.*", "superseded")


def classify_changes(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Join each existing version to its key's change and classify the change's `effect`.

    `correct` updates a version that starts on the effective date, `split` splits one that started
    earlier, and null leaves it unchanged. A version with a null hash can be split but is never
    corrected.
    """
    joined = lookup_join(dimension, changes, [spec.key], "left", spread_by="version_id")
    return joined.selectExpr("*", _EFFECT_SQL)


def revise_existing_versions(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return every existing version: corrected, closed the day before a split, or unchanged."""
    return classified.selectExpr("version_id", *_revised_version_exprs(spec))


def build_successor_versions(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the successor of each split version, with its predecessor's ID in `follows`."""
    splits = classified.filter("effect = 'split'")
    return splits.selectExpr("version_id AS follows", *_successor_version_exprs(spec))


def get_new_key_changes(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the changes whose key is not yet in the dimension."""
    return changes.join(dimension.select(spec.key).distinct(), spec.key, "left_anti")


def build_initial_versions(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Build one version per new key, with open start and end dates so older facts also match."""
    return get_new_key_changes(dimension, changes, spec).selectExpr(
        *_initial_version_exprs(spec)
    )


def merge_batch(
    dimension: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Merge one batch of staged rows into `dimension` and return the result.

    `dimension` may be a subset of the full dimension `whole`, provided it contains every version
    of the batch's keys.

    The upserts are computed once from the versions' dates and hashes, and materialized. A single
    pass over the full rows then applies them, emitting the closed version and its successor for
    each split.
    """
    version_metadata = dimension.select(
        "version_id", spec.key, "start_date", "end_date", "hash_key"
    )
    changes = get_latest_changes(batch, spec)
    updates = (
        classify_changes(version_metadata, changes, spec)
        .filter("effect IS NOT NULL")
        .drop(*version_metadata.columns[2:])
    )
    inserts = get_new_key_changes(dimension, changes, spec)
    upserts = updates.unionByName(inserts, allowMissingColumns=True)
    existing_ids = (dimension if whole is None else whole).selectExpr(
        "version_id AS new_id"
    )
    keyed_upserts = materialize(
        with_surrogate_keys(upserts, "new_id", [spec.key, "version_id"], existing_ids)
    )
    revised = f"struct(version_id, {', '.join(_revised_version_exprs(spec))})"
    successor = (
        f"struct(new_id AS version_id, {', '.join(_successor_version_exprs(spec))})"
    )
    versions_expr = (
        f"inline(IF(effect = 'split', array({revised}, {successor}), array({revised})))"
    )
    merged_versions = dimension.join(
        keyed_upserts.drop(spec.key), "version_id", "left"
    ).selectExpr(versions_expr)
    initial_versions = keyed_upserts.filter("version_id IS NULL").selectExpr(
        "new_id AS version_id", *_initial_version_exprs(spec)
    )
    return merged_versions.unionByName(initial_versions)


def preview_batches(
    dimension: DataFrame, staged_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the merge outcome for each batch and key, as if each batch were loaded on its own."""
    changes = get_latest_changes(staged_df, spec)
    effect_counts = aggregate(
        classify_changes(dimension, changes, spec),
        ["staged_batch_id", spec.key],
        corrections="count_if(effect = 'correct')",
        splits="count_if(effect = 'split')",
        covering=f"count_if({is_effective_on('staged_effective_date')})",
    )
    return changes.join(
        effect_counts, ["staged_batch_id", spec.key], "left"
    ).selectExpr(
        "staged_batch_id AS batch_id",
        spec.key,
        "staged_stage_id AS stage_id",
        "superseded",
        "coalesce(corrections, 0) AS corrections",
        "coalesce(splits, 0) AS splits",
        """CASE WHEN covering IS NULL THEN 'new'
                WHEN splits > 0 THEN 'split'
                WHEN corrections > 0 THEN 'correct'
                WHEN covering = 0 THEN 'uncovered'
                ELSE 'unchanged'
           END AS outcome""",
    )


def _revised_version_exprs(spec: DimensionSpec) -> list[str]:
    return [
        "IF(effect IS NULL, batch_id, staged_batch_id) AS batch_id",
        f"IF(effect IS NULL, load_action, {UPDATED}S) AS load_action",
        spec.key,
        "start_date",
        "IF(effect = 'split', date_sub(staged_effective_date, 1), end_date) AS end_date",
        *spec.origin,
        *(
            f"IF(effect = 'correct', coalesce(staged_{c}, {c}), {c}) AS {c}"
            for c in (*spec.attributes, "hash_key")
        ),
    ]


def _successor_version_exprs(spec: DimensionSpec) -> list[str]:
    value_exprs = (f"coalesce(staged_{c}, {c}) AS {c}" for c in spec.values)
    return [
        *_inserted_version_exprs(spec, "staged_effective_date", "end_date"),
        *value_exprs,
    ]


def _initial_version_exprs(spec: DimensionSpec) -> list[str]:
    value_exprs = (f"staged_{c} AS {c}" for c in spec.values)
    return [
        *_inserted_version_exprs(spec, day_literal(OPEN_START), day_literal(OPEN_END)),
        *value_exprs,
    ]


def _inserted_version_exprs(spec: DimensionSpec, start: str, end: str) -> list[str]:
    date_exprs = (f"{start} AS start_date", f"{end} AS end_date")
    return [
        "staged_batch_id AS batch_id",
        f"{ADDED}S AS load_action",
        spec.key,
        *date_exprs,
    ]
