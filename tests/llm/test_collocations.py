import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundwright.llm import expected, phrase_counts, queries, workers
from fundwright.llm.collocations import mine_collocations, rank_collocations
from fundwright.llm.phrase_counts import find_frequent_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql, with_edge_case_columns
from tests.support import assert_tables_equal, make_df, in_order, rows

COUNTS_SCHEMA = "group string, phrase string, count bigint"


def count_phrases_reference(records, min_count, max_words):
    counts = Counter()
    for _, text, group in records:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall(r"[^ \t]+", segment)
            counts[group, ""] += len(tokens)
            for length in range(1, max_words + 1):
                ngrams = zip(*(tokens[offset:] for offset in range(length)))
                counts.update((group, " ".join(ngram)) for ngram in ngrams)
    return in_order(
        (*key, count) for key, count in counts.items() if count >= min_count
    )


def generate_documents(seed, count, groups):
    rng = random.Random(seed)
    tokens = [*(f"{char} " for char in "aBbcdeéÉ"), "f", ",", "\n", "\t"]
    weights = [9, 3, *[1] * 10]
    texts = (
        "".join(rng.choices(tokens, weights, k=rng.randrange(40))) for _ in range(count)
    )
    return [(doc_id, text, rng.choice(groups)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("max_words", "shards", "max_slots"), [(4, 2, 2**20), (2, 3, 5)]
)
def test_counts_are_exact_regardless_of_shards_and_hash_collisions(
    max_words, shards, max_slots
):
    records = generate_documents(1, 400, ["en", "EN", "", "a b\n+%é"])
    records += [(1, text, "en") for text in EDGE_CASE_TEXTS] * 3 + [
        (2, "x y z " * 500_000, "long")
    ]
    df = with_edge_case_columns(documents(records))
    counts_df = find_frequent_phrases(
        df, F.col("source"), 3, max_words, shards, max_slots
    )
    assert rows(counts_df) == count_phrases_reference(records, 3, max_words)


def test_phrase_is_counted_for_one_cycle_after_prefix_and_suffix_become_frequent():
    slots = np.full(2**20, 255, np.uint8)
    frequent_since = {"a": 1, "b": 1, "c": 2, "a b": 2, "b c": 3}
    keys = pa.chunked_array([[f"@ {phrase}" for phrase in frequent_since]])
    slots[phrase_counts._hash_keys(keys) % len(slots)] = list(frequent_since.values())
    [words] = phrase_counts._iter_word_chunks(
        pa.record_batch({"tag": ["@"], "text": ["a b c d"]}), 2
    )

    def get_active_phrases(scan_index):
        scan = phrase_counts._ShardScan(scan_index, 3, 10, 3, 1, len(slots))
        keys = pa.concat_tables(scan.active_phrases(words, slots))["key"].to_pylist()
        return [key[2:] for key in keys]

    # The empty phrase occurs once for every word.
    unigrams = [""] * 4 + list("abcd")
    assert list(map(get_active_phrases, range(7))) == [
        unigrams,
        [*unigrams, "a b"],
        [*unigrams, "a b", "b c"],
        ["a b", "b c", "a b c"],
        ["b c", "a b c"],
        ["a b c"],
        [],
    ]


def test_phrases_are_counted_exactly_once_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 3)
    records = generate_documents(2, 40, [""])
    scan = phrase_counts._ShardScan(0, 1, 1, 4, 1, 1)
    batch = pa.record_batch(
        {"tag": ["@"] * 40, "text": [text for _, text, _ in records]}
    )
    counts = Counter(
        key[2:]
        for words in phrase_counts._iter_word_chunks(batch, 3)
        for phrases in scan.active_phrases(words, np.zeros(1, np.uint8))
        for key in phrases["key"].to_pylist()
    )
    assert in_order(
        ("", *entry) for entry in counts.items()
    ) == count_phrases_reference(records, 1, 4)


def test_ranks_by_lowest_scoring_split_and_drops_nested_phrases(as_if_large):
    large_count = 10**13
    counts = {
        "": 999,
        "a": 40,
        "b": 40,
        "c": 50,
        "é": 40,
        "a b": 21,
        "b c": 20,
        "a b c": 10,
    }
    counts |= {"é a": 21, "b a": 21}
    huge_group = {
        "": 9 * large_count,
        "x": large_count + 1,
        "y": large_count,
        "x y": large_count,
    }
    groups = {"small": counts, "huge": huge_group}
    df = make_df(
        COUNTS_SCHEMA,
        [(name, *entry) for name in groups for entry in groups[name].items()],
    )
    assert rows(rank_collocations(df, top=4)) == [
        (
            "huge",
            1,
            "x y",
            large_count,
            large_count + 1,
            large_count,
            9 * large_count,
            999_999,
        ),
        ("small", 1, "a b", 21, 40, 40, 999, 275_625),
        ("small", 2, "b a", 21, 40, 40, 999, 275_625),
        ("small", 3, "é a", 21, 40, 40, 999, 275_625),
        ("small", 4, "a b c", 10, 21, 50, 999, 95_238),
    ]


def test_ignores_rows_with_null_group_or_text():
    df = documents([(1, "a b " * 50, None), (2, None, "en")])
    assert rows(mine_collocations(df, F.col("source"))) == []


def test_query_matches_reference_sql(spark, data_folder):
    expected_table = run_sql(data_folder, expected.load_statement("collocations"))
    assert_tables_equal(queries.collocations(spark, data_folder), expected_table)
