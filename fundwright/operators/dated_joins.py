"""Temporal joins to history tables, whose rows are valid from `start_date` to `end_date` inclusive.

A plain join compares each fact with every version of its key. To avoid this, long histories are
split into date buckets of a few versions each, and the bucket becomes an additional join key. Both
sides look up each key's bucket layout in the same small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.dates import OPEN_START, is_effective_on, day_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import has_small_sources, is_file_scan
from fundwright.operators.intervals import remove_overlaps
from fundwright.operators.joins import (
    BY_PARTITION,
    unique_helper_prefix,
    lookup_join,
    needs_salt,
    explode_salts,
    with_salt,
)
from fundwright.operators.skew import key_hash, key_sample, sample_key_expr

# The minimum version count for a key to be bucketed, and the target number of versions per bucket.
LONG_HISTORY, VERSIONS_PER_BUCKET = 256, 16
# Row limit for the broadcast layout table. Only the keys with the most versions are bucketed.
MAX_BUCKET_LAYOUTS = 1_000_000
# Overlapping versions cannot be split by date, so they are salted to about this many per task.
VERSIONS_PER_TASK = 100_000
# The duration in days assumed for an open-ended version when choosing the bucket width.
LONGEST_DAYS = 3650
# A history's span is measured in blocks of this many days, excluding those where no version starts.
SEASON_DAYS = 256


def as_of_join(
    facts: DataFrame,
    history: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    day: str,
    how: str = "inner",
    sample: DataFrame | None = None,
    spread_by: str = BY_PARTITION,
    history_sample: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to every `history` row valid on `day`. See `lookup_join` for most arguments.

    Long histories are detected from `history_sample`, a `key_sample` of the table that supplies the
    dates. If it is omitted, they are detected from `history`, provided that is a direct file scan.
    """
    histories = [history] if isinstance(history, DataFrame) else list(history)
    prefix = unique_helper_prefix(facts, *histories)
    salted = needs_salt(facts, histories)
    bucket_condition, filters = "true", ["true"]

    is_large = not all(map(has_small_sources, [facts, *histories]))
    scans = [n for n, df in enumerate(histories) if is_large and is_file_scan(df)]
    if scans or (is_large and history_sample is not None):
        sample = key_sample(facts) if sample is None else sample
        samples = {n: key_sample(histories[n]) for n in scans}
        to_salt = [
            n
            for n in scans
            if how in ("inner", "left") and not has_small_sources(samples[n])
        ]
        if history_sample is not None:
            samples = dict.fromkeys(range(len(histories)), history_sample)
        layouts = _BucketLayouts(samples, facts, keys, prefix, to_salt)
        facts = layouts.place_facts(facts, day)
        histories = [
            layouts.place_versions(df, n, how) for n, df in enumerate(histories)
        ]
        bucket_condition = (
            f"{prefix}bucket = {prefix}bucket{{0}} AND {prefix}cell = {prefix}cell{{0}}"
        )
        filters += map(layouts.is_result, to_salt)

    lookups, conditions = [], []
    for n, df in enumerate(histories):
        start = f"{prefix}start{n}"
        end = f"{prefix}end{n}"
        lookups.append(df.withColumnsRenamed({"start_date": start, "end_date": end}))
        conditions.append(
            f"{day} >= {start} AND {day} <= {end} AND {bucket_condition.format(n)}"
        )
    joined = lookup_join(
        facts, lookups, keys, how, conditions, sample, spread_by, salted=salted
    )
    return _drop_helper_columns(joined.filter(" AND ".join(filters)), prefix)


def snapshot_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    day: date,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a snapshot of `history` as of a fixed date."""
    as_of = day_literal(day)
    return as_of_join(
        facts, history.filter(is_effective_on(as_of)), keys, as_of, how, sample
    )


def intersect_periods(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the overlapping rows of two histories, setting each date range to the intersection."""
    prefix = unique_helper_prefix(left, right)
    samples = dict(enumerate(map(key_sample, (left, right))))
    layouts = _BucketLayouts(samples, left, keys, prefix)
    start, end = f"{prefix}start", f"{prefix}end"
    lookup = layouts.in_buckets(layouts.attach(right), f"{prefix}other").drop(
        layouts.column
    )
    # A pair can match in several buckets. Deduplicate by keeping the one where its overlap starts.
    overlap_start = f"greatest(start_date, {start})"
    overlap_end = f"least(end_date, {end})"
    pairs = lookup_join(
        layouts.in_buckets(layouts.attach(left), f"{prefix}bucket"),
        lookup.withColumnsRenamed({"start_date": start, "end_date": end}),
        keys,
        when=f"""{overlap_start} <= {overlap_end} AND {prefix}bucket = {prefix}other
                 AND {prefix}bucket = {layouts.bucket_of(overlap_start)}""",
        sample=samples[0],
        lookup_sample=samples[1],
        salted=needs_salt(left, [right]),
    )
    overlaps = pairs.withColumns(
        {"start_date": F.expr(overlap_start), "end_date": F.expr(overlap_end)}
    )
    reordered = overlaps.selectExpr(
        "* EXCEPT (start_date, end_date)", "start_date", "end_date"
    )
    return _drop_helper_columns(reordered, prefix)


class _BucketLayouts:
    """Per-key layouts for long histories: `width`-day periods assigned round-robin to `buckets`.

    Periods are at least as long as the average version, which limits replication. They are sized
    from the date ranges in which versions actually start, so an outlier date does not widen them.
    Histories whose indices are in `to_salt` also have their skewed buckets salted (the `pile`
    column). A cell combines one salt value from each of these histories, and facts are replicated
    to every cell. Helper column names start with `prefix`.
    """

    def __init__(
        self,
        samples: dict[int, DataFrame],
        facts: DataFrame,
        keys: Sequence[str],
        prefix: str,
        to_salt: Sequence[int] = (),
    ) -> None:
        self.column = f"{prefix}layout"
        self._keys = keys
        self._hash = key_hash(facts, keys)
        self._own = prefix
        self._piled = to_salt
        sampled_versions = (
            sample.filter("start_date <= end_date").selectExpr(
                f"explode({sample_key_expr(sample, self._hash)}) AS key",
                f"{n} AS history",
                "_weight",
                f"unix_date(nullif(start_date, {day_literal(OPEN_START)})) AS start",
                f"least(datediff(end_date, start_date) + 1, {LONGEST_DAYS}) AS days",
            )
            for n, sample in samples.items()
        )
        # One bit per date block. Blocks 64 apart collide, which only makes periods share a bucket.
        num_blocks = (
            f"bit_count(bit_or(shiftleft(1L, INT(pmod(start DIV {SEASON_DAYS}, 64)))))"
        )
        key_stats = aggregate(
            reduce(DataFrame.union, sampled_versions),
            ["key"],
            versions="sum(_weight)",
            span=f"coalesce(least(max(start) - min(start) + 1, {num_blocks} * {SEASON_DAYS}), 1)",
            days="sum(days) DIV count(*)",
            **{f"versions{n}": f"sum(IF(history = {n}, _weight, 0))" for n in samples},
        )
        width = f"greatest(ceil(span / versions * {VERSIONS_PER_BUCKET}), days)"
        salts = (
            f"versions{n} DIV (buckets * {VERSIONS_PER_TASK}) + 1 piles{n}"
            for n in samples
        )
        # After a plain filter, AQE would replace the top-k limit with a more expensive full sort.
        self._table = (
            key_stats.selectExpr(
                f"inline(IF(versions >= {LONG_HISTORY}, array(struct(*)), NULL))"
            )
            .orderBy(F.desc("versions"), "key")
            .limit(MAX_BUCKET_LAYOUTS)
            .selectExpr("*", f"{width} AS width", f"ceil(span / {width}) AS buckets")
            .selectExpr("key", f"struct(width, buckets, {', '.join(salts)})")
            .toDF(f"{prefix}key", self.column)
        )
        default_salts = "".join(f", 1L AS piles{n}" for n in samples)
        self._uncut = f"struct(1L AS width, 1L AS buckets{default_salts})"

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the bucket layout for each row's key as `self.column`."""
        has_key = " AND ".join(f"{key} IS NOT NULL" for key in self._keys)
        condition = F.expr(f"IF({has_key}, {self._hash}, NULL) = {self._own}key")
        joined = rows.join(F.broadcast(self._table), condition, "left").drop(
            f"{self._own}key"
        )
        return joined.withColumn(
            self.column, F.expr(f"coalesce({self.column}, {self._uncut})")
        )

    def bucket_of(self, day: str) -> str:
        """Return a SQL expression for the bucket containing `day`."""
        return self._bucket(self._period(day))

    def in_buckets(self, versions: DataFrame, name: str) -> DataFrame:
        """Explode each version with a non-empty date range into one row per bucket it overlaps."""
        first = self._period("start_date")
        last = self._period("end_date")
        periods = (
            f"sequence({first}, least({last}, {first} + {self.column}.buckets - 1))"
        )
        df = versions.filter("start_date <= end_date").selectExpr(
            "*", f"explode({periods}) {name}"
        )
        return df.withColumn(name, F.expr(self._bucket(name)))

    def place_facts(self, facts: DataFrame, day: str) -> DataFrame:
        """Assign each fact to its `bucket` and replicate it to every `cell`."""
        rows = self.attach(facts).withColumn(
            f"{self._own}bucket", F.expr(self.bucket_of(day))
        )
        rows = explode_salts(rows, f"{self._own}cell", F.expr(self._cells(self._piled)))
        salt_exprs = (
            f"{self._own}cell DIV {self._stride(n)} % {self._cells([n])} AS {self._own}visits{n}"
            for n in self._piled
        )
        return rows.selectExpr(f"* EXCEPT ({self.column})", *salt_exprs)

    def place_versions(self, history: DataFrame, n: int, how: str) -> DataFrame:
        """Replicate each version of history `n` to every `bucket<n>` and `cell<n>` it is in."""
        rows = self.attach(history)
        salt = f"{self._own}pile"
        cell = f"{self._own}cell{n}"
        if n in self._piled:
            rows = self._in_piles(rows, n, how)
        num_replicas = F.expr(
            self._cells([other for other in self._piled if other != n])
        )
        rows = explode_salts(
            self.in_buckets(rows, f"{self._own}bucket{n}"), cell, num_replicas
        )
        if n in self._piled:
            # Cell ids are mixed-radix, with a digit per salted history. Insert this history's salt.
            stride = self._stride(n)
            high_digits = (
                f"({cell} DIV {stride} * {self._cells([n])} + {salt}) * {stride}"
            )
            rows = rows.withColumn(
                cell, F.expr(f"INT({high_digits} + {cell} % {stride})")
            )
        return rows.drop(self.column, salt)

    def is_result(self, n: int) -> str:
        """Return a predicate keeping matches from history `n` and one row per unmatched fact."""
        return f"coalesce({self._own}is_version{n}, {self._own}visits{n} = 0)"

    def _in_piles(self, rows: DataFrame, n: int, how: str) -> DataFrame:
        """Assign each version a salt in the `pile` column.

        A left join must keep a fact exactly once if it matches no version under any salt. Salt 0
        therefore also gets marker rows for all covered dates, so a fact with no match under salt 0
        is known to have no match at all.
        """
        num_salts = F.expr(self._cells([n]))
        is_version = f"{self._own}is_version{n}"
        salted = with_salt(rows, f"{self._own}pile", num_salts).withColumn(
            is_version, F.lit(True)
        )
        if how != "left":
            return salted
        skewed = rows.filter(num_salts > 1).select(
            *self._keys, self.column, "start_date", "end_date"
        )
        covered = remove_overlaps(skewed, [*self._keys, self.column])
        markers = covered.selectExpr(
            "*", f"0 AS {self._own}pile", f"false AS {is_version}"
        )
        return salted.unionByName(markers, allowMissingColumns=True)

    def _period(self, day: str) -> str:
        return f"unix_date({day}) DIV {self.column}.width"

    def _bucket(self, period: str) -> str:
        return f"INT(pmod({period}, {self.column}.buckets))"

    def _cells(self, history_indices: Sequence[int]) -> str:
        return f"({' * '.join(['1', *(f'{self.column}.piles{n}' for n in history_indices)])})"

    def _stride(self, n: int) -> str:
        return self._cells([other for other in self._piled if other < n])


def _drop_helper_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.drop(*(name for name in rows.columns if name.startswith(prefix)))
