"""A hash-bucketed table, where updating a few keys rewrites only their buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.operators.intermediate import largest_source_bytes
from fundwright.sources.tables import Table

MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
# Rebucket the table once its average bucket exceeds this multiple of the target size.
REBUCKET_FACTOR = 4


class BucketedTable(Table):
    """A table hash-partitioned by `key` into buckets of about `bucket_bytes` each.

    Bucket names, such as `3-of-8`, encode the bucket count. A single commit marker covers all the
    buckets in a write, so readers never see a partial update.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        bucket_bytes: int = 128 * 2**20,
    ) -> None:
        super().__init__(spark, root, f"{schema}, bucket string", partition="bucket")
        self._key = f"CAST({key} AS {self.schema[key].dataType.simpleString()})"
        self._bucket_bytes = bucket_bytes

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Return the current rows, optionally only from buckets last written under `labels`."""
        return super().read(labels).drop("bucket")

    def append(
        self, df: DataFrame, label: str = "", partitions: Iterable[object] = ()
    ) -> None:
        """Append each row to the bucket for its key."""
        super().append(self._in_buckets(df, self._count()), label, partitions)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, deriving the bucket count from its largest source."""
        source_bytes = largest_source_bytes(df)
        # Spark reports Long.MaxValue for a source of unknown size.
        num_buckets = (
            source_bytes // self._bucket_bytes if source_bytes < 2**63 - 1 else 0
        )
        super().replace(
            self._in_buckets(df, min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS)), label
        )

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Rewrite the buckets that contain `keys` by applying `transform` to their rows.

        `transform` may insert, update or delete rows for those keys, and must preserve all others.
        """
        existing = super().read()
        num_buckets = self._count()
        if (
            num_buckets < MAX_BUCKETS
            and largest_source_bytes(existing)
            > REBUCKET_FACTOR * num_buckets * self._bucket_bytes
        ):
            self.replace(transform(existing.drop("bucket")), label)
            return
        affected_buckets = (
            self._in_buckets(keys, num_buckets)
            .selectExpr("collect_set(bucket)")
            .first()[0]
        )
        rows = existing.filter(F.col("bucket").isin(affected_buckets)).drop("bucket")
        self.replace_partitions(
            self._in_buckets(transform(rows), num_buckets), affected_buckets, label
        )

    def _count(self) -> int:
        bucket_names = self.partitions(with_empty=True)
        return int(bucket_names[0].rpartition("-")[2]) if bucket_names else MIN_BUCKETS

    def _in_buckets(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({self._key}), {num_buckets}) || '-of-{num_buckets}' bucket",
        )
