"""Mixing overlapping sources to target weights, by a min-cost flow over membership patterns.

A document may belong to several sources, but each copy of it counts for one. Documents are summed
by the set of sources that they belong to, and `quotas.route_tokens` says how many tokens each such
pattern gives each source, repeating as little as possible.

A pattern's documents are then laid end to end in seeded order, epoch after epoch, and its sources
take consecutive stretches. `key_selection` finds the documents that bring each stretch to its size.
No source is sorted or gathered, and the documents themselves are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.frames import collect_at_most, create_small_df
from fundwright.llm.key_selection import KEY_BITS, is_selected, select_keys
from fundwright.llm.quotas import Pattern, allocate_capped_targets, route_tokens
from fundwright.operators.grouping import aggregate

WeightFunction = Callable[[Sequence[str | None]], Mapping[str | None, float]]

_EPOCH_RANGE_SCHEMA = """source: string, from_epoch: long, from_keys: array<long>, to_epoch: long,
              to_keys: array<long>"""


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan produced by `plan_mix`.

    Attributes:
        sizes: Available token count per source.
        targets: Target token count per source.
        flows: Tokens allocated from each pattern to each source.
        stretches: The range assigned to each source, per pattern. Its start and end each consist
            of an epoch and the keys consumed in that epoch up to that point.
    """

    sizes: Mapping[str | None, int]
    targets: Mapping[str | None, float]
    flows: Mapping[Pattern, Counter]
    stretches: Mapping[Pattern, list[tuple]]
    seed: int

    def with_draws(
        self,
        documents: DataFrame,
        sources: Column,
        size: Column,
        output_col: str = "draws",
    ) -> DataFrame:
        """Add or replace `output_col` with an array holding the source of each sampled copy.

        `sources` and `size` must evaluate to the same values that were used to build the plan.
        """
        ranges_df = create_small_df(
            documents.sparkSession,
            [(list(pattern), ranges) for pattern, ranges in self.stretches.items()],
            f"pattern array<string>, stretches array<struct<{_EPOCH_RANGE_SCHEMA}>>",
        )
        keyed_df = documents.select(
            F.struct("*").alias("row"),
            "doc_id",
            sources.alias("sources"),
            size.alias("size"),
        ).select("row", *_pattern_size_and_key(self.seed))
        in_end_keys, in_start_keys = (
            is_selected("key", f"s.{prefix}_keys") for prefix in ("to", "from")
        )
        copies_expr = (
            f"INT(s.to_epoch - s.from_epoch) + {in_end_keys} - {in_start_keys}"
        )
        draws_expr = (
            f"flatten(transform(stretches, s -> array_repeat(s.source, {copies_expr})))"
        )
        # Safe to broadcast: there are at most `max_patterns` rows.
        joined_df = keyed_df.join(F.broadcast(ranges_df), "pattern", "left")
        draws = F.expr(f"IF(size > 0 AND stretches IS NOT NULL, {draws_expr}, array())")
        return joined_df.select(
            F.col("row").withField(output_col, draws).alias("row")
        ).select("row.*")

    def select(self, documents: DataFrame, sources: Column, size: Column) -> DataFrame:
        """Return the mixed dataset: each row of `documents`, unchanged, once per sampled copy."""
        packed_df = documents.select(
            F.struct("*").alias("document"),
            "doc_id",
            sources.alias("sources"),
            size.alias("size"),
        )
        draws_df = self.with_draws(packed_df, F.col("sources"), F.col("size"))
        return draws_df.select("document", F.explode("draws")).select("document.*")


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns `weights` to the sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    doc_sizes_df: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan how many times to sample each document.

    Documents are never split. One that would exceed a quota is skipped in favor of smaller ones, so
    each source gets at least as close to its allocation as a greedy fill would, or within one
    document when sources share a pattern. A source's allocations meet its target unless sources
    compete for the same documents. The mix is deterministic for the same rows and seed, regardless
    of partitioning. Other columns are ignored, and empty input produces an empty mix.

    Args:
        doc_sizes_df: `doc_id`, `sources` (an array) and `size` in tokens. It is scanned several
            times, so materialize it first. A null source is treated as a regular source. Documents
            with no sources, or a null or zero size, are never sampled. Duplicate rows each count
            toward the size and are sampled equally often.
        weight_fn: Maps sources to weights. Receives the sources in code point order, nulls last.
        share: Size of the mix, as a multiple of the total size of all documents with a source.
        max_epochs: Maximum number of times a document may be sampled. Targets are capped at this
            multiple of their source's size, and the excess is redistributed by weight.
        max_patterns: Maximum number of membership patterns to hold in memory. Exceeding it raises
            an error.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share cannot be negative, and max_epochs must be positive")
    keyed_df = doc_sizes_df.select(*_pattern_size_and_key(seed)).filter(
        "size(pattern) > 0"
    )
    totals_df = aggregate(keyed_df, ["pattern"], size="sum(size)", documents="count(*)")
    rows = collect_at_most(totals_df, max_patterns, "membership patterns")
    rows.sort(key=lambda row: list(map(_nulls_last_key, row.pattern)))
    pattern_sizes = {tuple(row.pattern): row.size for row in rows}
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    weights = weight_fn(sorted(source_sizes, key=_nulls_last_key))
    targets = allocate_capped_targets(
        {source: weights.get(source, 0) for source in source_sizes},
        {source: max_epochs * size for source, size in source_sizes.items()},
        round(share * sum(pattern_sizes.values())),
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = route_tokens(pattern_sizes, quotas, max_epochs)

    range_ends = {
        pattern: [
            divmod(end, pattern_sizes[pattern]) for end in accumulate(flow.values())
        ]
        for pattern, flow in flows.items()
    }
    token_offsets = {
        pattern: {offset for _, offset in ends} for pattern, ends in range_ends.items()
    }
    pattern_totals = {tuple(row.pattern): (row.size, row.documents) for row in rows}
    keys = select_keys(keyed_df, pattern_totals, token_offsets)
    ranges = {}
    for pattern, flow in flows.items():
        bounds = [
            (0, []),
            *((epoch, keys[pattern, offset]) for epoch, offset in range_ends[pattern]),
        ]
        ranges[pattern] = [
            (s, *start, *end) for s, start, end in zip(flow, bounds, bounds[1:])
        ]
    return MixPlan(dict(source_sizes), targets, flows, ranges, seed)


def _pattern_size_and_key(seed: int) -> tuple[Column, Column, Column]:
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    doc_hash = F.xxhash64(F.lit(seed).cast("long"), "doc_id", size)
    return (
        F.array_sort(F.array_distinct(F.col("sources").cast("array<string>"))).alias(
            "pattern"
        ),
        size.alias("size"),
        F.shiftrightunsigned(doc_hash, 64 - KEY_BITS).alias("key"),
    )


def _nulls_last_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""
