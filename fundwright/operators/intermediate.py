"""Materialize and cache intermediate results for reuse. All of them tolerate executor loss."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.session import new_scratch_path, session_setting

BROADCAST_THRESHOLD_BYTES = 8 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write_to_scratch(df))


def materialize_partitions(
    df: DataFrame, column: str, values: Collection[str]
) -> dict[str, DataFrame]:
    """Materialize `df` partitioned by `column` in one pass, returning a DataFrame per value.

    `values` must be plain names that need no escaping in a partition path.
    """
    spark = df.sparkSession
    path = _write_to_scratch(df.filter(F.col(column).isin(*values)), column)
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    partitions = {file.split("/")[-2] for file in files}
    reader = spark.read.schema(df.drop(column).schema)
    return {
        value: reader.parquet(
            *(f"{path}/{part}" for part in partitions & {f"{column}={value}"})
        )
        for value in values
    }


def has_small_sources(df: DataFrame) -> bool:
    """Check whether every source table of `df` is within the session's broadcast threshold.

    This does not trigger a job. Use it only to choose between lazy plans that return the same rows.
    """
    return (
        largest_source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def largest_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of `df`'s largest source. PySpark has no public API for this."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    )


def is_file_scan(df: DataFrame) -> bool:
    """Check whether each row of `df` derives directly from a single row of a Parquet file."""
    plan = df._jdf.queryExecution().analyzed()
    metadata = plan.metadataOutput()
    if (
        metadata.isEmpty()
        or "row_index" not in metadata.head().dataType().catalogString()
    ):
        return False
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup or config table. Larger tables are left to Spark."""
    return (
        F.broadcast(df) if largest_source_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block, e.g. to write it to several tables."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_to_scratch(df: DataFrame, *partition_columns: str) -> str:
    """Write `df` to a new scratch path and return it. Shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.mode("append").partitionBy(*partition_columns).parquet(path)
    return path
