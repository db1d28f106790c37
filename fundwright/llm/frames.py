"""Helpers for small DataFrames, with size checks for broadcasting and collecting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import get_split_count

# Broadcast row limit. Assumes a few numeric columns, or tens of megabytes in total.
BROADCAST_ROWS = 2_000_000
# Merge fan-in: the number of a group's partial top-k lists that one task combines.
MERGED_LISTS = 64


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    records = pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow, materialized lookup table, broadcasting it if it is small enough.

    Otherwise use a shuffle join that salts skewed or null keys to spread them across tasks.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    return lookup_join(df, lookup_df, keys, how)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df`, raising if it has more than `limit` rows to protect driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def top_per_group(
    df: DataFrame, group: str, order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per `group` by the SQL `order_by` terms, with a 1-based `rank`.

    Takes the top `k` per hash bucket and merges in stages, so no task sorts an entire large group.
    """
    bucket_counts = [get_split_count(df)]
    while bucket_counts[-1] > 1:
        bucket_counts.append(-(-bucket_counts[-1] // MERGED_LISTS))
    columns = df.columns
    for num_buckets in bucket_counts:
        partition_by = f"{group}, pmod(xxhash64({', '.join(columns)}), {num_buckets})"
        rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}) AS rank"
        df = df.selectExpr(*columns, rank).where(f"rank <= {k:d}")
    return df
