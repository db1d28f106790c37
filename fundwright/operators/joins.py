"""Skew-tolerant joins between fact and lookup tables.

These joins never force a broadcast, trigger a job during planning, or write data. When one side is
read from small files, Spark broadcasts it based on its own size estimate and the other side is not
shuffled. Otherwise hot keys are salted: their fact rows are distributed across many tasks, and only
their lookup rows are replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import has_small_sources, is_file_scan
from fundwright.operators.skew import (
    key_hash,
    key_sample,
    get_split_count,
    pieces_of_key,
)

# The partition ID distinguishes duplicate fact rows when salting. This is safe under retries: a
# retried task receives the same rows, in any order, and so assigns them the same salts.
BY_PARTITION = "spark_partition_id()"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    when: str | Sequence[str] | None = None,
    sample: DataFrame | None = None,
    spread_by: str = BY_PARTITION,
    lookup_sample: DataFrame | None = None,
    salted: bool | None = None,
) -> DataFrame:
    """Equi-join on `keys`, named the same on both sides, and on the SQL condition `when`.

    All other columns pass through as in a regular join, regardless of their names.

    Args:
        lookup: One lookup table, or several that share a single shuffle of the facts. Each can
            have its own `when` condition.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        sample: A `key_sample` of the table that the keys come from. Pass it if `facts` is itself a
            join, to avoid computing that join twice.
        spread_by: An expression that distinguishes duplicate fact rows when salting. The default
            blocks pushdown of later filters, so pass a column if pushdown matters.
        lookup_sample: A `key_sample` of the lookup, if it can also be skewed. Its hot keys are then
            salted on both sides. Requires an inner or left join with a single lookup.
        salted: Whether to detect and salt hot keys, if the caller has already called `needs_salt`.
    """
    if not keys:
        raise ValueError("A join needs at least one key")
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    lookups = [lookup] if isinstance(lookup, DataFrame) else lookup
    if lookup_sample is not None and (how not in ("inner", "left") or len(lookups) > 1):
        raise ValueError("Only the one lookup of an inner or left join can be split")
    conditions = (
        when if isinstance(when, list | tuple) else [when or "true"] * len(lookups)
    )
    if not (needs_salt(facts, lookups) if salted is None else salted):
        return _join(facts, lookups, keys, how, conditions)

    num_salts = pieces_of_key(
        key_sample(facts) if sample is None else sample, key_hash(facts, keys)
    )
    if lookup_sample is not None:
        grid_shape = choose_salt_grid(
            num_salts, pieces_of_key(lookup_sample, key_hash(facts, keys))
        )
        return _salted_grid_join(
            facts, *lookups, keys, how, *conditions, *grid_shape, spread_by
        )
    salt_col = f"{unique_helper_prefix(facts, *lookups)}salt"
    replicated_lookups = [
        explode_salts(lookup_df, salt_col, num_salts) for lookup_df in lookups
    ]
    salted_facts = with_salt(
        facts,
        salt_col,
        _salt_null_keys(keys, num_salts, get_split_count(facts)),
        spread_by,
    )
    return _join(
        salted_facts, replicated_lookups, [*keys, salt_col], how, conditions
    ).drop(salt_col)


def needs_salt(facts: DataFrame, lookups: Sequence[DataFrame]) -> bool:
    """Return whether both sides of a join may be too large to broadcast."""
    return not (all(map(has_small_sources, lookups)) or has_small_sources(facts))


def unique_helper_prefix(*tables: DataFrame) -> str:
    """Return a helper column prefix that cannot collide with any column of `tables`."""
    names = (name for table in tables for name in table.columns)
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in names))


def with_row_index(df: DataFrame) -> DataFrame:
    """Add `row_index` for salting: the position in the source file, or 0 if not a file scan.

    With a constant index, the salt depends only on the row's values.
    """
    row_index = (
        df.metadataColumn("_metadata").row_index if is_file_scan(df) else F.lit(0)
    )
    return df.withColumn("row_index", row_index)


def with_salt(
    df: DataFrame, name: str, ways: Column, by: str = BY_PARTITION
) -> DataFrame:
    """Add salt column `name`, in the range [0, `ways`), from a hash of the row and `by`.

    Columns containing maps or variants are excluded because Spark cannot hash them.
    """
    unhashable_cols = ", ".join(
        f"`{column.replace('`', '``')}`"
        for column, dtype in df.dtypes
        if "map<" in dtype or "variant" in dtype
    )
    hash_cols = f"* EXCEPT ({unhashable_cols})" if unhashable_cols else "*"
    return df.select(
        "*",
        F.pmod(F.expr(f"xxhash64({hash_cols}, {by})"), ways).cast("int").alias(name),
    )


def explode_salts(df: DataFrame, name: str, ways: Column) -> DataFrame:
    """Replicate each row once per salt in [0, `ways`), storing the salt in column `name`."""
    return df.withColumn(name, ways.cast("int")).selectExpr(
        f"* EXCEPT ({name})", f"explode(sequence(0, {name} - 1)) AS {name}"
    )


def choose_salt_grid(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the salt grid dimensions that minimize replication for the larger split count."""
    num_cells = F.greatest(left, right)
    return F.ceil(F.sqrt(num_cells * left / right)), F.ceil(
        F.sqrt(num_cells * right / left)
    )


def _join(
    facts: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    conditions: Sequence[str],
) -> DataFrame:
    prefix = unique_helper_prefix(facts, *lookups)
    key_aliases = {key: prefix + key for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    for lookup, when in zip(lookups, conditions, strict=True):
        condition = F.expr(f"{key_condition} AND ({when})")
        facts = facts.join(lookup.withColumnsRenamed(key_aliases), condition, how)
        facts = facts.drop(*key_aliases.values())
    return facts


def _salted_grid_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    when: str,
    ways: Column,
    lookup_ways: Column,
    spread_by: str,
) -> DataFrame:
    """Salt facts into `ways` buckets and lookup rows into `lookup_ways`, and join every pair."""
    prefix, lookup_ways = unique_helper_prefix(facts, lookup), _salt_null_keys(
        keys, lookup_ways, 1
    )
    fact_salt, lookup_salt, match_col, partition_col = (
        prefix + name for name in ("salt", "lane", "found", "origin")
    )

    def join_on_grid(
        left_df: DataFrame, right_df: DataFrame, join_type: str
    ) -> DataFrame:
        salted_left = with_salt(
            left_df,
            fact_salt,
            _salt_null_keys(keys, ways, get_split_count(left_df)),
            spread_by,
        )
        replicated_right = explode_salts(
            with_salt(right_df, lookup_salt, lookup_ways), fact_salt, ways
        )
        replicated_left = explode_salts(salted_left, lookup_salt, lookup_ways)
        return _join(
            replicated_left,
            [replicated_right],
            [*keys, fact_salt, lookup_salt],
            join_type,
            [when],
        )

    if how == "inner":
        return join_on_grid(facts, lookup, how).drop(fact_salt, lookup_salt)
    joined = join_on_grid(facts, lookup.withColumn(match_col, F.lit(True)), how)
    resolved = joined.filter(F.col(match_col) | (lookup_ways == 1)).drop(
        fact_salt, lookup_salt, match_col
    )

    # A replicated fact row is unmatched only if it has no match in any lookup bucket. Duplicate
    # rows have the same matches, so they can be grouped and then restored from their count.
    hot_key_facts = facts.filter(lookup_ways > 1).withColumn(
        partition_col, F.spark_partition_id()
    )
    misses = join_on_grid(hot_key_facts, lookup.filter(lookup_ways > 1), "left_anti")
    bucket_misses = misses.selectExpr(
        f"struct(* EXCEPT ({lookup_salt})) AS fact", lookup_salt
    )
    bucket_misses = bucket_misses.groupBy("fact", lookup_salt).count()
    miss_counts = aggregate(
        bucket_misses, ["fact"], **{lookup_salt: "count(*)", match_col: "max(count)"}
    )
    unmatched_counts = miss_counts.select("fact.*", lookup_salt, match_col).filter(
        F.col(lookup_salt) == lookup_ways
    )
    unmatched = explode_salts(unmatched_counts, match_col, F.col(match_col)).drop(
        fact_salt, lookup_salt, match_col, partition_col
    )
    return resolved.unionByName(unmatched, allowMissingColumns=True)


def _salt_null_keys(keys: Sequence[str], ways: Column, null_key_ways: int) -> Column:
    """Return the salt count: `null_key_ways` if any join key is null, otherwise `ways`.

    Null keys never match, so they can be salted freely without replicating any rows.
    """
    return F.when(
        F.expr(" OR ".join(f"{key} IS NULL" for key in keys)), null_key_ways
    ).otherwise(ways)
