"""Collocation mining: find phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from fundwright.llm.frames import top_per_group
from fundwright.llm.phrase_counts import find_frequent_phrases
from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample

# Maximum score, reached when a phrase's parts occur only within that phrase.
SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    group: Column,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
) -> DataFrame:
    """Return each group's `top` phrases of 2 to `max_words` words seen at least `min_count` times.

    See `rank_collocations` for the output schema. Phrases do not span punctuation or line breaks.
    Null and empty texts contribute nothing, duplicate rows are each counted, columns other than
    `text` are ignored, and empty input produces an empty result. Long texts are processed in chunks
    without truncation. Rows with a null `group` are excluded.
    """
    counts = find_frequent_phrases(
        documents.filter(group.isNotNull()), group, min_count, max_words
    )
    return rank_collocations(counts, top, nested_percent)


def rank_collocations(
    counts: DataFrame, top: int, nested_percent: int = 50
) -> DataFrame:
    """Score and rank the output of `find_frequent_phrases`.

    Returns `group`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. A phrase with count `a` is
    split into two parts with counts `l` and `r`. Its score is the minimum of
    `SCORE_SCALE * a * a // (l * r)` over all split points, using the earliest split on ties. `n` is
    the group's total word count.

    A phrase is dropped if a single longer phrase accounts for at least `nested_percent` percent of
    its occurrences. The rest are ranked by descending score, descending count, then byte order.
    """
    phrases = counts.filter("contains(phrase, ' ')").selectExpr(
        "group", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
    )
    splits = phrases.selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS l_part",
        "substring_index(phrase, ' ', cut - words) AS r_part",
    )
    sample, with_counts = key_sample(splits), splits
    for side in "lr":
        part_counts = counts.selectExpr(
            "group", f"phrase AS {side}_part", f"count AS {side}"
        )
        with_counts = lookup_join(
            with_counts, part_counts, ["group", f"{side}_part"], sample=sample
        )
    # Use decimals because the products can overflow 64-bit integers.
    score = f"CAST(a AS DECIMAL(38)) * a * {SCORE_SCALE} DIV (CAST(l AS DECIMAL(38)) * r) AS score"
    scored = with_counts.selectExpr(
        "group", "phrase", f"struct({score}, cut, a, l, r) AS weakest"
    )

    # Checking one-word extensions is enough, since no longer extension can be more frequent.
    subphrases = "substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)"
    nested = phrases.filter("words > 2").selectExpr(
        "group", f"explode(array({subphrases})) AS phrase", "a AS longer"
    )
    combined = scored.unionByName(nested, allowMissingColumns=True)
    stats = aggregate(
        combined, ["group", "phrase"], weakest="min(weakest)", longer="max(longer)"
    )
    non_nested = stats.filter(
        f"longer IS NULL OR 100BD * longer < {nested_percent:d}BD * weakest.a"
    )

    order_by = ["score DESC", "a DESC", "phrase"]
    ranked = top_per_group(
        non_nested.select("group", "phrase", "weakest.*"), "group", order_by, top
    )
    word_counts = counts.filter("phrase = ''").selectExpr("group", "count AS n")
    return ranked.join(word_counts, "group").selectExpr(
        "group", "BIGINT(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
