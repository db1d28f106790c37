"""Exact Jaccard self-join on word shingles using adaptive prefix filtering.

Given a global token order, two sets that share at least o shingles must share at least m within
their prefixes of length `size - o + m`. A longer prefix scans more posting list entries, but
requires more matches and so leaves fewer candidates to verify. Each set uses the m with the lowest
estimated cost (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

1. Group identical sets into equivalence classes. Use hash-ordered prefixes, which need no frequency
   counts, to prune the many classes that overlap too little with the rest of the corpus to link.
2. Sort the shingles of each remaining set by ascending frequency, and choose its m.
3. Group sets with similar prefixes around a central set, the anchor.
4. Probe each anchor group whose combined prefix a set matches at least m times. Both sides are
   split into bounded blocks, within which prefixes are matched per set and candidates are verified.

No step produces a row per candidate pair, and nothing is capped. Shingles are compared by 64-bit
hash, so two sets of n shingles have a false match with probability n * n / 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from fundwright.llm.frames import broadcast_or_salted_join
from fundwright.llm.prefix_index import LINK_SCHEMA, find_links_in_cell
from fundwright.llm.words import hash_words, mix64, shingle_sets
from fundwright.llm.workers import map_texts
from fundwright.operators.graphs import connected_components
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample

# Step 1 requires one prefix match per this many shingles of the minimum overlap.
SHINGLES_PER_MATCH = 16

# When several texts share an id, keep the one with the highest value of this expression.
_DEDUP_ORDER = "struct(octet_length(text), xxhash64(text))"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings. Only `words` and `percent` affect the results.

    Attributes:
        words: Number of words per shingle.
        percent: Jaccard threshold. Two sets are linked if `100 * intersection >= percent * union`.
        max_matches: Maximum number of prefix matches a set can require.
        block_shingles: Shingles per join side in one task, which bounds its memory use.
        block_sets: Sets per join side in one task, which bounds its run time.
    """

    words: int = 5
    percent: int = 75
    max_matches: int = 8
    block_shingles: int = 250_000
    block_sets: int = 256

    def __post_init__(self) -> None:
        if min(self.words, self.max_matches, self.block_shingles, self.block_sets) < 1:
            raise ValueError(
                "words, max_matches and the sizes of blocks must be positive"
            )
        if not 1 <= self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and each document's class.

    The first DataFrame has class ids `a < b` and their `intersection` and `union` sizes. The second
    has `doc_id`, `n_shingles` and `class_id`, the smallest id with an identical shingle set. See
    `similarity_components` for edge cases.
    """
    members = _assign_equivalence_classes(documents, settings)
    sets = _build_ordered_sets(documents, members, settings)
    anchor_groups = materialize(
        _with_anchor(sets, settings).selectExpr("*", "false AS tied")
    )
    pairs = _probe_anchor_groups(anchor_groups, settings, all_pairs=True)
    return (
        pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "intersection", "`union`"
        ),
        members.selectExpr("doc_id", "size AS n_shingles", "class_id"),
    )


def similarity_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_rows` for every document.

    `component_id` is the smallest id in the connected component. Pairs that are already connected
    are not verified, so a large cluster of near-duplicates costs about one comparison per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    produces one shingle. Null or blank text produces no shingles and no links. Rows with the same
    id are treated as one document and counted in `n_rows`; if their texts differ, the longest is
    used. Rows with a null id have no links and a null component. Other columns are ignored, and
    empty input produces an empty result. Long texts are shingled in full, using about six times
    their size in memory.
    """
    members = _assign_equivalence_classes(documents, settings)
    sets = _build_ordered_sets(documents, members, settings)
    anchor_groups = materialize(
        _flag_anchor_matches(_with_anchor(sets, settings), sets, settings)
    )
    anchor_links = anchor_groups.filter("tied AND id != anchor").selectExpr(
        "id AS a", "anchor AS b"
    )
    links = anchor_links.union(
        _probe_anchor_groups(anchor_groups, settings, all_pairs=False).select("a", "b")
    )
    labels = materialize(connected_components(materialize(links)))
    min_ids = aggregate(labels, ["component"], smallest="min(node)")
    components = lookup_join(labels, min_ids, ["component"]).selectExpr(
        "node AS class_id", "smallest"
    )
    return lookup_join(members, components, ["class_id"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, class_id) AS component_id",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row for the smallest id in each component, plus all rows with a null id."""
    components = materialize(
        similarity_components(documents, settings).dropna(subset="doc_id")
    )
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    excluded_ids = components.filter("doc_id != component_id OR n_rows > 1").select(
        "doc_id"
    )
    deduped = broadcast_or_salted_join(packed, excluded_ids, ["doc_id"], "left_anti")
    duplicate_ids = components.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    if not duplicate_ids.isEmpty():
        duplicates = broadcast_or_salted_join(
            packed, duplicate_ids, ["doc_id"], "left_semi"
        ).select("row.*")
        deduped = deduped.union(
            aggregate(duplicates, ["doc_id"], row=f"max_by(struct(*), {_DEDUP_ORDER})")
        )
    return deduped.select("row.*")


def _assign_equivalence_classes(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute the shingle set `size`, `checksum`, `class_id` and `may_link` flag per `doc_id`."""
    shingled = documents.select(
        F.col("doc_id").cast("long"),
        F.expr(_DEDUP_ORDER).alias("preference"),
        _shingle_set_column(settings, "none").alias("s"),
    )
    members = aggregate(
        shingled,
        ["doc_id", "IF(doc_id IS NULL, s.checksum, 0) AS apart"],
        digest="max_by(struct(s.size, s.checksum, s.second_checksum), preference)",
        n_rows="count(*)",
    )
    prefix_tokens = documents.select(
        "doc_id", F.explode(_shingle_set_column(settings, "head").tokens).alias("token")
    )
    token_counts = aggregate(
        prefix_tokens, ["token"], doc_id="BIGINT(min(doc_id))", holders="count(*)"
    )
    singleton_counts = aggregate(
        token_counts.filter("holders = 1"), ["doc_id"], lonely="count(*)"
    )

    size = F.col("digest.size")
    scale = 100 * SHINGLES_PER_MATCH
    prefix_length = F.least(size, F.floor(size * _head_fraction(settings) / scale) + 1)
    min_matches = F.floor(size * settings.percent / scale) + 1
    may_link = (prefix_length - F.coalesce("lonely", F.lit(0)) >= min_matches) | (
        F.col("n_rows") > 1
    )
    members = materialize(
        members.join(singleton_counts, "doc_id", "left").select(
            "doc_id", "digest.*", "n_rows", (may_link & (size > 0)).alias("may_link")
        )
    )
    digest_cols = ["size", "checksum", "second_checksum"]
    class_ids = aggregate(
        members.filter("may_link"), digest_cols, first_id="min(doc_id)"
    )
    return materialize(
        lookup_join(members, class_ids, digest_cols, "left").selectExpr(
            "* EXCEPT (first_id)",
            "IF(doc_id IS NULL, NULL, nvl(first_id, doc_id)) AS class_id",
        )
    )


def _find_shared_shingles(
    documents: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return `id`, `size` and `listed` for each class with enough shared shingles to link.

    `listed` pairs each shared shingle with `others`, the number of other sets that contain it, and
    is sorted rarest first.
    """
    representatives = members.filter("may_link AND doc_id = class_id").select(
        "doc_id", "checksum"
    )
    texts = broadcast_or_salted_join(
        documents.select("doc_id", "text"), representatives, ["doc_id"]
    )
    shingled = texts.select(
        "doc_id", "checksum", _shingle_set_column(settings, "all").alias("s")
    )
    sets = (
        materialize(shingled)
        .filter("checksum = s.checksum")
        .selectExpr("BIGINT(doc_id) AS id", "s.size", "s.tokens")
    )

    def to_postings(df: DataFrame) -> DataFrame:
        return df.selectExpr("id", "size", "explode(tokens) AS token")

    # Produce one row per shared shingle, and one row per set counting its singleton shingles.
    token_counts = aggregate(
        to_postings(sets), ["token"], holder="min(id)", holders="count(*)"
    )
    group_keys = [
        "IF(holders > 1, token, NULL) AS token",
        "IF(holders = 1, holder, NULL) AS id",
    ]
    counts = materialize(aggregate(token_counts, group_keys, tally="sum(holders)"))
    shared_tokens = counts.filter("token IS NOT NULL").selectExpr(
        "token", "tally - 1 AS others"
    )
    singleton_counts = counts.filter("id IS NOT NULL").selectExpr(
        "id", "tally AS lonely"
    )
    candidates = broadcast_or_salted_join(
        sets, singleton_counts, ["id"], "left"
    ).filter(f"100 * (size - coalesce(lonely, 0)) >= {settings.percent} * size")
    matched = lookup_join(
        to_postings(candidates),
        shared_tokens,
        ["token"],
        sample=key_sample(to_postings(sets)),
    )
    return aggregate(
        matched, ["id", "size"], listed="sort_array(collect_set(struct(others, token)))"
    )


def _build_ordered_sets(
    documents: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each candidate class with its shared `tokens`, rarest first, and prefix lengths.

    Singleton shingles would sort first and never match, so they are omitted. Their count is
    subtracted from the slack, the number of tokens a matching set may be missing.
    """
    shared_shingles = _find_shared_shingles(documents, members, settings)
    # A set only probes smaller sets, so its index prefix only serves larger sets, which require
    # a higher overlap.
    percent = settings.percent
    max_matches = settings.max_matches
    overlap_with_smaller = f"({percent} * size + 99) DIV 100"
    overlap_with_larger = f"({2 * percent} * size + {99 + percent}) DIV {100 + percent}"
    with_slack = shared_shingles.selectExpr(
        "*",
        f"INT(size(listed) - {overlap_with_smaller}) AS probe_slack",
        f"INT(size(listed) - {overlap_with_larger}) AS index_slack",
    ).filter("probe_slack >= 0")
    entries_expr = f"""transform(sequence(1, INT(least({max_matches}, {overlap_with_smaller}))), m ->
        aggregate(slice(listed, 1, probe_slack + m), 0D, (sum, list) -> sum + list.others))"""
    # Cost model: a candidate appears in m posting lists, including one from the shortest prefix.
    # Verifying it reads about as many tokens as this set contains.
    matches_expr = """array_min(transform(entries, (read, n) ->
        struct(read + least(entries[0], read / (n + 1)) * size(listed) AS cost, n + 1 AS m))).m"""
    return materialize(
        with_slack.withColumn("entries", F.expr(entries_expr))
        .withColumn("matches", F.expr(matches_expr))
        .selectExpr(
            "id",
            "size",
            "listed.token AS tokens",
            "matches",
            "probe_slack + matches AS probe_length",
            "index_slack",
            f"least(greatest(index_slack + {max_matches}, 0), size(listed)) AS index_length",
            f"entries[0] / (size - {overlap_with_smaller} + 1) AS crowding",
        )
    )


def _with_anchor(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add `anchor`, the most central set containing each set's most frequent indexed token.

    This keeps sets indexed under a very frequent token in a small number of anchor groups.
    """
    prefix = f"slice(tokens, 1, probe_length - matches + {settings.max_matches})"
    postings = sets.selectExpr("id", "crowding", f"explode({prefix}) AS token")
    anchors = aggregate(postings, ["token"], anchor="max(struct(crowding, id)).id")
    keyed = sets.selectExpr(
        "* EXCEPT (crowding)", "tokens[greatest(index_length - 1, 0)] AS token"
    )
    return lookup_join(keyed, anchors, ["token"]).drop("token")


def _flag_anchor_matches(
    anchored: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add `tied`, which flags sets that match their anchor and therefore share its component."""
    anchored = materialize(anchored)
    anchors = sets.selectExpr(
        "id AS anchor", "size AS anchor_size", "tokens AS anchor_tokens"
    )
    overlap = "size(array_intersect(tokens, anchor_tokens))"
    is_match = f"{100 + settings.percent}L * {overlap} >= {settings.percent} * (size + anchor_size)"
    return lookup_join(anchored, anchors, ["anchor"]).selectExpr(
        *anchored.columns, f"{is_match} AS tied"
    )


def _probe_anchor_groups(
    anchor_groups: DataFrame, settings: JoinSettings, all_pairs: bool
) -> DataFrame:
    """Probe the anchor groups for links. Each anchor's sets are split into two groups by `tied`."""
    group_keys = ["anchor", "tied"]
    routes = materialize(_routes(anchor_groups, settings))
    sets = anchor_groups.selectExpr("*", "IF(tied, anchor, id) AS label")
    index_side = sets.filter("index_length > 0").selectExpr("*", "false AS is_probe")
    probe_side = routes.select("id", *group_keys).join(sets.drop(*group_keys), "id")
    sizes = index_side.selectExpr(
        *group_keys, "size AS indexed", "NULL AS probing"
    ).union(routes.selectExpr(*group_keys, "NULL", "size"))

    def block_count_expr(size_col: str) -> str:
        by_shingles = f"sum({size_col}) / {settings.block_shingles}"
        return (
            f"ceil(greatest({by_shingles}, count({size_col}) / {settings.block_sets}))"
        )

    block_counts = aggregate(
        sizes,
        group_keys,
        blocks=block_count_expr("indexed"),
        turns=block_count_expr("probing"),
    )
    combined = index_side.unionByName(probe_side.selectExpr("*", "true AS is_probe"))
    # Assign a group's cells round-robin: hashing could put several full cells in one partition.
    num_partitions = int(
        anchor_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = f"INT((pmod(xxhash64(anchor, tied), {num_partitions}) + block * turns + turn) % {num_partitions})"
    cells = (
        lookup_join(
            combined, block_counts.filter("turns > 0"), group_keys, sample=sizes
        )
        .selectExpr(
            "*", "explode(sequence(0, IF(is_probe, blocks, turns) - 1)) AS other"
        )
        .selectExpr(
            "*",
            "IF(is_probe, other, pmod(xxhash64(id), blocks)) AS block",
            "IF(is_probe, pmod(xxhash64(id), turns), other) AS turn",
        )
        .selectExpr("* EXCEPT (blocks, turns, other)", f"{partition_id} AS task")
        .repartitionById(num_partitions, "task")
    )

    def probe_cell(cell: pa.Table) -> pa.Table:
        sorted_cell = cell.sort_by([("size", "ascending"), ("id", "ascending")])
        return find_links_in_cell(sorted_cell, settings.percent, all_pairs)

    return cells.groupBy("task", *group_keys, "block", "turn").applyInArrow(
        probe_cell, LINK_SCHEMA
    )


def _routes(anchor_groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair each set's `id` and `size` with every group whose combined prefix has enough matches."""
    inverted_index = aggregate(
        anchor_groups.selectExpr(
            "*", "posexplode(slice(tokens, 1, index_length)) AS (place, token)"
        ),
        ["token", "anchor", "tied"],
        _lookup_level="min(place + 1 - index_slack)",
        _lookup_smallest="min(size)",
        _lookup_largest="max(size)",
        _lookup_id="min(id)",
    )
    probes = anchor_groups.selectExpr(
        "id",
        "size",
        "matches",
        "IF(tied, anchor, NULL) AS tied_to",
        "explode(slice(tokens, 1, probe_length)) AS token",
    )
    join_condition = f"""_lookup_level <= matches AND 100 * _lookup_largest >= {settings.percent} * size
        AND (_lookup_smallest < size OR _lookup_smallest = size AND _lookup_id < id)
        AND NOT (tied AND anchor <=> tied_to)"""
    matched = lookup_join(probes, inverted_index, ["token"], when=join_condition)
    match_counts = aggregate(
        matched, ["id", "size", "matches", "anchor", "tied"], found="count(*)"
    )
    return match_counts.filter("found >= matches").drop("found", "matches")


def _head_fraction(settings: JoinSettings) -> int:
    """Return the prefix fraction used in step 1, in units of 1 / (100 * `SHINGLES_PER_MATCH`).

    This is the fraction a matching set may be missing plus the fraction of required matches. It is
    also valid for smaller sets: they require more matches, but their slack shrinks by even more.
    """
    return (100 - settings.percent) * SHINGLES_PER_MATCH + settings.percent


def _shingle_set_column(settings: JoinSettings, token_mode: str) -> Column:
    """Build a struct with the `size`, 128-bit checksum and `tokens` of the shingle set of `text`.

    `token_mode` selects which tokens to include: `all`, `head` (the step 1 prefix) or `none`.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(*hash_words(texts), settings.words)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes * _head_fraction(settings) // (100 * SHINGLES_PER_MATCH) + 1, sizes
        )
        lengths = {"all": sizes, "head": prefix_lengths, "none": np.zeros_like(sizes)}[
            token_mode
        ]
        fields = {
            "size": sizes,
            "checksum": row_sums(hashes, offsets),
            "second_checksum": row_sums(
                mix64(hashes.view(np.uint64)).view(np.int64), offsets
            ),
            "tokens": to_list_array(
                hashes[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "size long, checksum long, second_checksum long, tokens array<long>"
    return map_texts("text", shingle_batch, schema)
