"""Detect hot keys that are too large for one task. Sampling affects query plans, never results.

Keys are counted in a scalar subquery, so building a plan triggers no job, and all joins in a plan
that use the same sample and key reuse one count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.operators.intermediate import has_small_sources, is_file_scan

SAMPLE_FRACTION = 0.01
# Keys beyond this limit each hold under 1% of the rows; adaptive execution handles their join skew.
MAX_HOT_KEYS = 100
# Hot key splits are smaller than a partition, so that two can share a task.
SPLITS_PER_PARTITION = 4


def key_sample(df: DataFrame, shared_by: Sequence[str] = ()) -> DataFrame:
    """Sample `df` for hot key detection. `_weight` is the number of rows each one represents.

    Both sides of a join must see the same sample, however often it is evaluated. Rows are therefore
    selected by a hash of their source file and row index, which is deterministic and unbiased by
    patterns in the data. Small tables and DataFrames that are not file scans are used in full.

    Args:
        shared_by: Several single-column keys to count in one pass, for joins on any of them.
    """
    sample_modulus = (
        None
        if has_small_sources(df) or not is_file_scan(df)
        else round(1 / SAMPLE_FRACTION)
    )
    if sample_modulus:
        metadata = df.metadataColumn("_metadata")
        df = df.filter(
            F.xxhash64(metadata.file_name, metadata.file_size, metadata.row_index)
            % sample_modulus
            == 0
        )
    sample = df.withColumn("_weight", F.lit(sample_modulus or 1))
    if shared_by:
        return sample.withColumn(
            "_keys", F.array(*(F.xxhash64(F.expr(key)) for key in shared_by))
        )
    return sample.drop("_keys")


def sample_key_expr(sample: DataFrame, key: str) -> str:
    """Return SQL for the hashes to count in a `key_sample`: its `shared_by` keys, or else `key`."""
    return "_keys" if "_keys" in sample.columns else f"array({key})"


def get_split_count(df: DataFrame) -> int:
    """Return the target number of equal-sized splits for a whole table."""
    return SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes `keys` after casting them to their types in `df`.

    Another table may have wider types. A value that fails the cast cannot match any row of `df`.
    """
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def pieces_of_key(sample: DataFrame, key: str) -> Column:
    """Estimate how many equal-sized splits of the sampled table each row's `key_hash` needs."""
    keys_expr = sample_key_expr(sample, key)
    weight_expr = "_weight" if "_weight" in sample.columns else "1"
    hashes = sample.selectExpr(
        f"posexplode({keys_expr}) AS (place, key)", f"{weight_expr} AS weight"
    )
    key_counts = hashes.rollup("key").agg(
        F.expr("sum(weight) AS count"), F.expr("sum(IF(place = 0, weight, 0)) AS rows")
    )
    top_keys = key_counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS + 1)
    key_stats = top_keys.selectExpr(
        "map_from_entries(collect_list(IF(key IS NULL, NULL, struct(key, count)))) AS counts",
        f"greatest(max(rows) / {get_split_count(sample)}, 1) AS piece",
    )
    splits_expr = "transform_values(map_filter(counts, (k, n) -> n > piece), (k, n) -> ceil(n / piece))"
    hot_key_splits = key_stats.selectExpr(splits_expr).scalar()
    return F.coalesce(F.try_element_at(hot_key_splits, F.expr(key)), F.lit(1))
