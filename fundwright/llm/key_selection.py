"""Select whole documents, in seeded hash key order, to meet a token target.

Documents are selected up to the first one that would exceed the target, and the remaining quota is
filled with later ones that fit. Because this can run out of documents, the reverse is also tried:
include the overflowing document and remove earlier ones. The result closer to the target is used.
Only keys are collected to the driver, never a whole pattern.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.llm.frames import create_small_df
from fundwright.llm.quotas import Pattern
from fundwright.operators.grouping import aggregate

KEY_BITS = 62
# Maximum number of documents evaluated individually for each quota in one pass.
CANDIDATES_PER_PASS = 256

# Half-open key ranges, flattened as [start1, end1, start2, end2, ...].
KeyBoundaries = list[int]


def is_selected(key: str, boundaries: str) -> str:
    """Return a SQL expression that is 1 if `key` is in a range of `boundaries`, otherwise 0."""
    return f"(size(filter({boundaries}, edge -> edge <= {key})) % 2)"


@dataclass
class _TokenQuota:
    """Selection state for one token quota.

    `gap` is the number of tokens still needed, and `tokens` is the number available in the key
    range [`start`, `end`).
    """

    pattern: Pattern
    documents: int
    gap: int
    tokens: int
    start: int = 0
    end: int = 2**KEY_BITS
    edges: KeyBoundaries = field(default_factory=list)

    def take(self, end: int, tokens: int, skipped_tokens: int = 0) -> None:
        """Select the documents before key `end` and skip the document at `end`."""
        self.edges += [self.start, end]
        self.start = end + 1
        self.gap -= tokens
        self.tokens -= tokens + skipped_tokens


def select_keys(
    keyed_df: DataFrame,
    totals: Mapping[Pattern, tuple[int, int]],
    targets: Mapping[Pattern, Collection[int]],
) -> dict[tuple[Pattern, int], KeyBoundaries]:
    """Return the key ranges that approximately meet each token target of each pattern.

    Each selection includes the selections for the pattern's smaller targets. `keyed_df` has the
    columns `pattern`, `key` and `size`; rows with the same key count as one document. `totals` maps
    each pattern to its token count and row count.
    """
    keyed_df = keyed_df.filter("size > 0")
    fill_quotas = {
        (pattern, target): _TokenQuota(
            pattern, totals[pattern][1], target, totals[pattern][0]
        )
        for pattern in targets
        for target in targets[pattern]
    }
    overflow_sizes = _select_key_ranges(
        keyed_df, [q for q in fill_quotas.values() if q.gap]
    )
    trim_quotas = {}
    for (pattern, target), quota in fill_quotas.items():
        if quota.gap:
            excess = overflow_sizes[pattern, quota.start] - quota.gap
            key = quota.start - 1
            trim_quotas[pattern, target] = _TokenQuota(
                pattern, quota.documents, excess, target - quota.gap, end=key
            )
    _fill_remaining_quotas(
        keyed_df, [*fill_quotas.values(), *trim_quotas.values()], totals
    )

    selections = {}
    for pattern in targets:
        merged = []
        for target in sorted(targets[pattern]):
            fill = fill_quotas[pattern, target]
            trim = trim_quotas.get((pattern, target))
            boundaries = (
                [0, *trim.edges, trim.end + 1]
                if trim and trim.gap < fill.gap
                else fill.edges
            )
            selections[pattern, target] = merged = _union_selections(merged, boundaries)
    return selections


def _fill_remaining_quotas(
    keyed_df: DataFrame,
    quotas: list[_TokenQuota],
    totals: Mapping[Pattern, tuple[int, int]],
) -> None:
    def get_pending() -> list[_TokenQuota]:
        return [quota for quota in quotas if quota.gap and quota.start < quota.end]

    # A very large document can leave a large gap, which is filled with whole key ranges.
    while large_quotas := [
        q
        for q in get_pending()
        if q.gap * q.documents > CANDIDATES_PER_PASS * totals[q.pattern][0]
    ]:
        for quota in large_quotas:
            if quota.tokens <= quota.gap:
                quota.take(quota.end, quota.tokens)
        _select_key_ranges(
            keyed_df, [quota for quota in large_quotas if quota.start < quota.end]
        )
    nearby_only = True
    while small_quotas := get_pending():
        _select_small_documents(keyed_df, small_quotas, nearby_only)
        nearby_only = False


def _select_key_ranges(
    keyed_df: DataFrame, quotas: list[_TokenQuota]
) -> dict[tuple[Pattern, int], int]:
    """Add documents to each quota in key order, stopping at the first that would overflow it.

    Keys are bucketed into about sqrt(n) ranges for n documents. A cumulative sum over the ranges
    locates the range that overflows, and a cumulative sum within it locates the document.

    Returns:
        The size of each overflowing document, keyed by its pattern and the next key.
    """
    if not quotas:
        return {}
    widths = [2**KEY_BITS // math.isqrt(quota.documents) for quota in quotas]
    bucketed_df = _filter_candidates(keyed_df, quotas, widths).selectExpr(
        "*", "key DIV bound AS range"
    )
    overflow_condition = "before <= gap AND gap < before + size"
    overflow_ranges_df = (
        aggregate(bucketed_df, ["fill", "gap", "range"], size="sum(size)")
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY fill ORDER BY range) - size AS before"
        )
        .filter(overflow_condition)
        .selectExpr("fill", "range", "before AS earlier")
    )
    in_range_df = bucketed_df.join(F.broadcast(overflow_ranges_df), ["fill", "range"])
    overflow_df = (
        aggregate(in_range_df, ["fill", "gap", "earlier", "key"], size="sum(size)")
        .selectExpr(
            "*",
            "earlier + sum(size) OVER (PARTITION BY fill ORDER BY key) - size before",
        )
        .filter(overflow_condition)
    )
    overflow_sizes = {}
    for i, key, tokens_before, size in overflow_df.select(
        "fill", "key", "before", "size"
    ).collect():
        quotas[i].take(key, tokens_before, size)
        overflow_sizes[quotas[i].pattern, key + 1] = size
    return overflow_sizes


def _select_small_documents(
    keyed_df: DataFrame, quotas: list[_TokenQuota], nearby_only: bool
) -> None:
    """Greedily fill each quota from its next `CANDIDATES_PER_PASS` documents that are small enough.

    Most documents qualify on the first pass, so `nearby_only` limits the shuffle to those that are
    next in key order.
    """
    nearby_ends = [
        q.start + 2**KEY_BITS * CANDIDATES_PER_PASS // q.documents for q in quotas
    ]
    ends = [
        min(q.end, limit) if nearby_only else q.end
        for q, limit in zip(quotas, nearby_ends)
    ]
    eligible_df = _filter_candidates(keyed_df, quotas, ends).filter(
        "key < bound AND size <= gap"
    )
    candidates_df = (
        aggregate(eligible_df, ["fill", "gap", "key"], size="sum(size)")
        .selectExpr("*", "row_number() OVER (PARTITION BY fill ORDER BY key) AS place")
        .filter(f"place <= {CANDIDATES_PER_PASS}")
    )
    greedy_expr = """aggregate(array_sort(collect_list(struct(key, size))),
        named_struct('gap', gap, 'keys', CAST(array() AS ARRAY<LONG>)),
        (so_far, next) -> IF(next.size > so_far.gap, so_far, named_struct(
            'gap', so_far.gap - next.size, 'keys', array_append(so_far.keys, next.key))))"""
    resume_expr = f"IF(count(*) = {CANDIDATES_PER_PASS}, max(key) + 1, NULL)"
    selected_df = aggregate(
        candidates_df, ["fill", "gap"], taken=greedy_expr, resume=resume_expr
    )
    for i, gap, keys, resume_at in selected_df.select(
        "fill", "taken.*", "resume"
    ).collect():
        quotas[i].gap, ends[i] = gap, resume_at or ends[i]
        quotas[i].edges += [boundary for key in keys for boundary in (key, key + 1)]
    for quota, end in zip(quotas, ends):
        quota.start = end


def _filter_candidates(
    keyed_df: DataFrame, quotas: list[_TokenQuota], bounds: list[int]
) -> DataFrame:
    """Return the rows in each quota's remaining range, with its index (`fill`), `gap` and `bound`."""
    quotas_df = create_small_df(
        keyed_df.sparkSession,
        [
            (i, list(q.pattern), q.start, q.end, q.gap, bounds[i])
            for i, q in enumerate(quotas)
        ],
        "fill int, pattern array<string>, start long, end long, gap long, bound long",
    )
    return keyed_df.join(F.broadcast(quotas_df), "pattern").filter(
        "start <= key AND key < end"
    )


def _union_selections(*selections: KeyBoundaries) -> KeyBoundaries:
    merged = []
    for start, end in sorted(
        pair for bounds in selections for pair in zip(bounds[::2], bounds[1::2])
    ):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        elif start < end:
            merged += [start, end]
    return merged
