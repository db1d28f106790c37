"""Exact BM25 ranking of all documents for many query items, using pipelined term partitioning.

Each term is assigned to one pipeline stage (its `owner`), from rare terms in the first stage to
common terms in the last. Items pass through the stages in batches (bundles). Each stage cogroups a
bundle's sparse score accumulators with its postings and adds its terms' contributions. These are
integers, so scores do not depend on summation order. The top k are selected after the last stage.

Each index block is processed separately, which spreads a common term over many tasks. A stage
prunes accumulators that cannot reach their block's top k even with the maximum contribution from
the remaining terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import flatten_lists, offsets_to_row_indices
from fundwright.llm.postings import ANY_TERM, build_index, extract_terms
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join

# Fixed-point scale. A term contributes less than SCORE_SCALE times its weight to a score.
SCORE_SCALE = 1_000_000

_CELL_KEYS = ["bundle", "block"]
_ACCUMULATOR_SCHEMA = (
    "bundle long, block long, item_id long, places array<int>, scores array<long>"
)
_TOP_K_SCHEMA = "item_id long, doc_id array<long>, score array<long>"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as integers: `k1` in tenths and `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    owner_shares: Sequence[float] = (0.01, 0.1),
    bundle_items: int = 256,
) -> DataFrame:
    """Return the top `k` documents per item as `item_id`, `rank`, `doc_id` and a positive `score`.

    Ties are broken by ascending `doc_id`. Null and empty texts have no terms, so they never match
    and are excluded from the corpus statistics. Empty input returns no rows. Long texts are indexed
    in full, in chunks. Rows with a null ID are dropped, and other columns are ignored.

    Args:
        documents: `doc_id` and `text`. Each row is a separate document, even with a duplicate ID.
        items: `item_id` and `text`. Rows with the same ID form one item with all of their terms.
        owner_shares: Document frequency thresholds between stages, as fractions of the corpus. A
            term above a threshold goes to a later stage. Does not affect the result.
        bundle_items: Approximate number of items per bundle. Items in a bundle share one copy of
            each posting list.
    """
    if k < 1:
        raise ValueError("k must be positive")
    terms = F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    valid_items_df = items.filter("item_id IS NOT NULL")
    query_terms_df = materialize(
        valid_items_df.select(F.col("item_id").cast("long"), terms).distinct()
    )
    index_df = build_index(documents.filter("doc_id IS NOT NULL"), query_terms_df)

    lengths_df = index_df.filter(F.col("term") == ANY_TERM).selectExpr(
        "explode(counts) AS length"
    )
    num_docs, total_length = lengths_df.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    num_bundles = -(
        -query_terms_df.select("item_id").distinct().count() // bundle_items
    )
    routes_df = _routes(
        query_terms_df, index_df, num_docs, owner_shares, max(num_bundles, 1)
    )

    stage = _ScoringStage(bm25, num_docs, total_length or 1, k)
    accumulators_df = documents.sparkSession.read.schema(_ACCUMULATOR_SCHEMA).parquet()
    for stage_id in range(len(owner_shares) + 1):
        postings_df = lookup_join(
            index_df, routes_df.filter(f"owner = {stage_id}").drop("owner"), ["term"]
        )
        cogrouped = accumulators_df.groupBy(*_CELL_KEYS).cogroup(
            postings_df.groupBy(*_CELL_KEYS)
        )
        accumulators_df = cogrouped.applyInArrow(
            partial(_ScoringStage.pass_on, stage), _ACCUMULATOR_SCHEMA
        )
    block_top_k_df = cogrouped.applyInArrow(
        partial(_ScoringStage.select, stage), _TOP_K_SCHEMA
    )

    candidates_df = block_top_k_df.selectExpr(
        "item_id", "inline(arrays_zip(doc_id, score))"
    )
    # Spark applies the per-item rank limit within each task before the shuffle.
    rank_expr = (
        "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank"
    )
    return candidates_df.selectExpr("item_id", rank_expr, "doc_id", "score").filter(
        f"rank <= {k:d}"
    )


def _routes(
    query_terms_df: DataFrame,
    index_df: DataFrame,
    num_docs: int,
    owner_shares: Sequence[float],
    num_bundles: int,
) -> DataFrame:
    """Map each `bundle` and `term` to its stage (`owner`) and its item-weight pairs (`askers`).

    `ANY_TERM` is routed to every stage. Its weight for an item is the total weight of that item's
    terms in later stages.
    """
    doc_freqs_df = aggregate(index_df, ["term"], df="sum(size(places))")
    stage_expr = " + ".join(
        ["0", *(f"INT(df > {share * num_docs})" for share in owner_shares)]
    )
    weights_df = lookup_join(query_terms_df, doc_freqs_df, ["term"]).selectExpr(
        "item_id",
        "term",
        f"{stage_expr} AS owner",
        f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1))) AS weight",
    )
    remaining_weights_df = aggregate(
        weights_df.selectExpr(
            "*", f"explode(sequence(0, {len(owner_shares)})) AS stage"
        ),
        ["item_id", f"X'{ANY_TERM.hex()}' AS term", "stage"],
        weight="sum(IF(owner > stage, weight, 0))",
    )
    group_keys = [f"pmod(xxhash64(item_id), {num_bundles}) AS bundle", "term", "owner"]
    item_routes_df = weights_df.filter("weight > 0").union(remaining_weights_df)
    return materialize(
        aggregate(
            item_routes_df, group_keys, askers="collect_list(struct(item_id, weight))"
        )
    )


@dataclass(frozen=True)
class _ScoringStage:
    """Scores one bundle against one index block in a stage. `size` is the total document count."""

    bm25: Bm25Params
    size: int
    total_length: int
    k: int

    def pass_on(
        self, group_key: tuple, accumulators: pa.Table, postings: pa.Table
    ) -> pa.Table:
        """Return the updated accumulators for the next stage."""
        item_ids, positions, scores = self._accumulate(accumulators, postings)
        return pa.table(
            {
                **{
                    name: pa.repeat(value, len(item_ids))
                    for name, value in zip(_CELL_KEYS, group_key)
                },
                "item_id": pa.array(item_ids, pa.int64()),
                "places": pa.array(positions, pa.list_(pa.int32())),
                "scores": pa.array(scores, pa.list_(pa.int64())),
            }
        )

    def select(
        self, group_key: tuple, accumulators: pa.Table, postings: pa.Table
    ) -> pa.Table:
        """Score the final stage's terms and return each item's top k documents in the block."""
        doc_ids = _flatten_to_numpy(_documents(postings)["doc_ids"])
        item_ids, positions, scores = self._accumulate(accumulators, postings)
        top_k = [
            np.lexsort((doc_ids[pos], -totals))[: self.k]
            for pos, totals in zip(positions, scores)
        ]
        list_type = pa.list_(pa.int64())
        return pa.table(
            {
                "item_id": pa.array(item_ids, pa.int64()),
                "doc_id": pa.array(
                    [doc_ids[pos[idx]] for pos, idx in zip(positions, top_k)], list_type
                ),
                "score": pa.array(
                    [totals[idx] for totals, idx in zip(scores, top_k)], list_type
                ),
            }
        )

    def _accumulate(
        self, accumulators: pa.Table, postings: pa.Table
    ) -> tuple[list, list, list]:
        """Update and prune the accumulators, returning item IDs, document positions and scores."""
        documents = _documents(postings)
        lengths = _flatten_to_numpy(documents["counts"])
        parts_by_item = defaultdict(list)
        for item_id, pos, partial_scores in (
            *_iter_accumulators(accumulators),
            *self._contributions(postings, lengths),
        ):
            parts_by_item[item_id].append((pos, partial_scores))
        remaining_weights = {
            item["item_id"]: item["weight"] for item in documents["askers"][0].as_py()
        }
        positions, scores = [], []
        for item_id, parts in parts_by_item.items():
            totals = np.zeros(len(lengths), np.int64)
            for pos, partial_scores in parts:
                totals[pos] += partial_scores
            candidates = np.flatnonzero(totals).astype(np.int32)
            if len(candidates) > self.k:
                threshold = np.partition(totals[candidates], -self.k)[-self.k]
                candidates = candidates[
                    totals[candidates] + SCORE_SCALE * remaining_weights[item_id]
                    >= threshold
                ]
            positions.append(candidates)
            scores.append(totals[candidates])
        return list(parts_by_item), positions, scores

    def _contributions(
        self, postings: pa.Table, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (item ID, document positions, score contributions) for each term of each item."""
        term_postings = postings.filter(pc.not_equal(postings["term"], ANY_TERM))
        (positions, offsets), counts = flatten_lists(
            term_postings["places"]
        ), _flatten_to_numpy(term_postings["counts"])
        positions = positions.to_numpy()
        counts = counts.astype(np.int64)
        length_norms = self.bm25.k1_tenths * self._relative_lengths(lengths)[positions]
        scores = 1000 * SCORE_SCALE * counts // (1000 * counts + length_norms)
        items, item_offsets = flatten_lists(term_postings["askers"])
        scores *= np.repeat(
            items.field("weight").to_numpy()[item_offsets[:-1]], np.diff(offsets)
        )
        for item_id, term_idx in zip(
            items.field("item_id").to_pylist(), offsets_to_row_indices(item_offsets)
        ):
            term_slice = slice(offsets[term_idx], offsets[term_idx + 1])
            yield item_id, positions[term_slice], scores[term_slice]

    def _relative_lengths(self, lengths: np.ndarray) -> np.ndarray:
        """Return BM25 length normalization factors, where an average-length document gets 100.

        Intermediate values use Python integers to avoid overflow.
        """
        scaled = (
            lengths.astype(object)
            * (self.bm25.b_percent * self.size)
            // self.total_length
        )
        return 100 - self.bm25.b_percent + scaled.astype(np.int64)


def _iter_accumulators(accumulators: pa.Table) -> Iterator[tuple]:
    for item_id, positions, scores in zip(
        *accumulators.select(["item_id", "places", "scores"]).columns
    ):
        yield item_id.as_py(), positions.values.to_numpy(), scores.values.to_numpy()


def _documents(postings: pa.Table) -> pa.Table:
    return postings.filter(pc.equal(postings["term"], ANY_TERM))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(lists)[0].to_numpy()
