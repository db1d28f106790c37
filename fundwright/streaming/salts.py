"""Key salting for skewed stream-stream joins.

Rows in join state cannot move between partitions, so a key's salt bucket counts are fixed before
its first row is stored and are persisted with the checkpoint. On each start, a job counts its
backlog and salts any hot keys that the join has not seen yet. Salted keys accumulate over the
job's lifetime, so they are stored in a lookup table that both streams join against.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import has_small_sources
from fundwright.operators.joins import (
    choose_salt_grid,
    unique_helper_prefix,
    explode_salts,
    with_salt,
)
from fundwright.operators.skew import MAX_HOT_KEYS, key_hash, get_split_count
from fundwright.sources.tables import Table

# A key is hot if it has more than this many rows on either side in a single micro-batch.
ROWS_PER_SALT_BUCKET = 250
# An owner with one hot key may get more, so its other keys are salted up to this many buckets.
OWNER_SALT_BUCKETS = 8
# Maximum number of tasks that share one key's lookups when the salt table is shuffled.
LIST_REPLICATION_FACTOR = 64

# Maps a key hash or owner hash to its [left, right] salt bucket counts.
SaltBucketCounts = dict[int, list[int]]

_SALTS_SCHEMA = "hash bigint, pieces array<int>"


class StreamSalts:
    """Track per-side salt bucket counts for hot join `keys`. Supports one stream join per job.

    `owner` is a prefix of the key columns, such as a policy ID. If an owner has a hot key on the
    first start, all its later keys are salted too. Unsalted keys are stored once per side, in a
    single partition.
    """

    def __init__(
        self, checkpoint: str, keys: Sequence[str], owner: Sequence[str] = ()
    ) -> None:
        self._checkpoint = checkpoint
        self._keys = list(keys)
        self._owner = list(owner or keys)
        self._split: DataFrame | None = None

    def settle(
        self, left: DataFrame, right: DataFrame, foreseen: DataFrame | None = None
    ) -> None:
        """Load the persisted salt table and add new hot keys from both streams' backlog.

        `foreseen` is a small set of owners expected to become hot on the left side, regardless of
        the backlog. It only applies on the first start.
        """
        spark = left.sparkSession
        table = Table(spark, f"{self._checkpoint}/salts", _SALTS_SCHEMA)
        key_buckets, owner_buckets = self._of_backlog(left, right)
        if table.exists():
            existing = (
                table.read().filter(F.col("hash").isin(list(key_buckets))).collect()
            )
            unseen_keys = self._unmet(
                left, key_buckets.keys() - {row.hash for row in existing}
            )
            new_buckets = {key: key_buckets[key] for key in unseen_keys}
        else:
            if foreseen is not None:
                for (owner_hash,) in foreseen.selectExpr(
                    key_hash(left, self._owner)
                ).collect():
                    owner_buckets[owner_hash][0] = OWNER_SALT_BUCKETS
            new_buckets = owner_buckets | key_buckets
        if new_buckets or not table.exists():
            new_rows = pa.table(
                {"hash": list(new_buckets), "pieces": list(new_buckets.values())}
            )
            salts_df = table.read().union(
                spark.createDataFrame(new_rows, _SALTS_SCHEMA)
            )
            table.replace(salts_df.hint("rebalance"))
        self._split = None if table.read().isEmpty() else table.read()

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join the streams on a salt grid, matching each row pair in exactly one cell."""
        prefix = unique_helper_prefix(left, right)
        left_salt, right_salt, buckets_col = (
            prefix + name for name in ("salt", "lane", "pieces")
        )
        hash_exprs = list(
            dict.fromkeys(key_hash(left, cols) for cols in (self._keys, self._owner))
        )
        left, right = (
            self._with_pieces(side, buckets_col, hash_exprs) for side in (left, right)
        )
        left_buckets, right_buckets = choose_salt_grid(
            F.col(buckets_col)[0], F.col(buckets_col)[1]
        )
        left = explode_salts(
            with_salt(left, left_salt, left_buckets, by="0"), right_salt, right_buckets
        )
        right = explode_salts(
            with_salt(right, right_salt, right_buckets, by="0"), left_salt, left_buckets
        )
        # The cell is part of the state key, so its type must not change when a key is first salted.
        cell = F.coalesce(
            (F.col(left_salt) * right_buckets + F.col(right_salt)).cast("int"), F.lit(0)
        )
        left, right = (
            side.withColumn(left_salt, cell).drop(right_salt, buckets_col)
            for side in (left, right)
        )
        return left.join(right, [*self._keys, left_salt]).drop(left_salt)

    def _with_pieces(
        self, df: DataFrame, output_col: str, hash_exprs: Sequence[str]
    ) -> DataFrame:
        """Add `output_col` with the bucket counts of the first hash found in the salt table."""
        default_buckets = F.array(F.lit(1), F.lit(1))
        if self._split is None:
            return df.withColumn(output_col, default_buckets)
        # Replicate a salt table too large to broadcast, or each hot key would shuffle to one task.
        can_broadcast = has_small_sources(self._split)
        num_replicas = F.lit(
            1 if can_broadcast else min(get_split_count(df), LIST_REPLICATION_FACTOR)
        )
        hash_col, replica_col, salt_col = (
            f"{output_col}_{suffix}" for suffix in ("hash", "copy", "sent_to")
        )
        salts_df = explode_salts(self._split, replica_col, num_replicas)
        salts_df = F.broadcast(salts_df) if can_broadcast else salts_df
        df = with_salt(df, salt_col, num_replicas, by="1")
        lookup_cols = [f"{output_col}{i}" for i in range(len(hash_exprs))]
        for hash_expr, column in zip(hash_exprs, lookup_cols):
            condition = F.expr(
                f"{hash_expr} = {hash_col} AND {salt_col} = {replica_col}"
            )
            df = df.join(
                salts_df.toDF(hash_col, column, replica_col), condition, "left"
            ).drop(hash_col, replica_col)
        return df.withColumn(
            output_col, F.coalesce(*lookup_cols, default_buckets)
        ).drop(salt_col, *lookup_cols)

    def _of_backlog(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[SaltBucketCounts, SaltBucketCounts]:
        """Return bucket counts for the hottest keys since the last start, and for their owners."""
        hash_exprs = (
            f"{key_hash(left, self._keys)} AS key",
            f"{key_hash(left, self._owner)} AS owner",
        )
        hashes_df = left.selectExpr(*hash_exprs, "0 AS side").union(
            right.selectExpr(*hash_exprs, "1")
        )
        totals = Counter()

        def count_hot_keys(batch: DataFrame, _: int) -> None:
            counts = aggregate(batch, batch.columns, n="count(*)").filter(
                f"n > {ROWS_PER_SALT_BUCKET}"
            )
            for *hot_key, n in (
                counts.orderBy(F.desc("n"), "key").limit(MAX_HOT_KEYS).collect()
            ):
                totals[tuple(hot_key)] += n

        writer = hashes_df.writeStream.foreachBatch(count_hot_keys).trigger(
            availableNow=True
        )
        writer = writer.option("checkpointLocation", f"{self._checkpoint}/backlog")
        writer.start().awaitTermination()

        key_buckets = defaultdict(lambda: [1, 1])
        owner_buckets = defaultdict(lambda: [1, 1])
        for (key, owner, side), n in totals.most_common(MAX_HOT_KEYS):
            key_buckets[key][side] = min(
                -(-n // ROWS_PER_SALT_BUCKET), get_split_count(left)
            )
            owner_buckets[owner][side] = max(
                owner_buckets[owner][side],
                min(key_buckets[key][side], OWNER_SALT_BUCKETS),
            )
        return key_buckets, owner_buckets

    def _unmet(self, left: DataFrame, hashes: set[int]) -> set[int]:
        """Return the key `hashes` that have no rows in the join's committed state."""
        spark = left.sparkSession
        commits_glob = spark._jvm.org.apache.hadoop.fs.Path(
            f"{self._checkpoint}/commits/[0-9]*"
        )
        fs = commits_glob.getFileSystem(spark._jsc.hadoopConfiguration())
        if not (hashes and fs.globStatus(commits_glob)):
            return hashes
        operators = spark.read.format("state-metadata").load(self._checkpoint)
        operator_id = (
            operators.filter("operatorName = 'symmetricHashJoin'").first().operatorId
        )
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        seen = set()
        for side in ("left", "right"):
            state_df = (
                state_reader.option("joinSide", side)
                .load(self._checkpoint)
                .select("value.*")
            )
            keys = state_df.selectExpr(f"{key_hash(left, self._keys)} AS key")
            seen |= {
                row.key
                for row in keys.filter(keys.key.isin(*hashes)).distinct().collect()
            }
        return hashes - seen
