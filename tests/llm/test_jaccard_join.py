import itertools
import random

import pytest

from fundwright.llm import jaccard_join, queries
from fundwright.llm.expected import load_statement
from fundwright.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql, words
from tests.llm.test_words import build_shingles_reference
from tests.support import assert_tables_equal, rows


@pytest.fixture(scope="module")
def texts():
    """Generate a near-threshold cluster, a chain of edits, excerpts, boilerplate and tiny texts."""
    rng = random.Random(1)

    def apply_edits(original, num_edits):
        edited = list(original)
        for _ in range(num_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
        return edited

    cluster_base = words(rng, 90)
    boilerplate = words(rng, 40)
    long_text = words(rng, 200)
    corpus = [apply_edits(cluster_base, rng.randrange(9)) for _ in range(170)]
    corpus += itertools.accumulate(
        range(50), lambda text, _: apply_edits(text, 2), initial=long_text[::-2]
    )
    corpus += [
        long_text[rng.randrange(60) : rng.randrange(120, 200)] for _ in range(50)
    ]
    corpus += [words(rng, rng.randrange(25)) + boilerplate for _ in range(100)]
    corpus += [rng.choices("ab", k=rng.randrange(14)) for _ in range(120)]
    corpus += [words(rng, 60) for _ in range(30)]
    rng.shuffle(corpus)
    return [" ".join(text) for text in corpus]


def jaccard_join_reference(texts, settings):
    shingle_sets = [build_shingles_reference(text, settings.words) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    overlaps = ((a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs if x & y)
    return shingle_sets, [
        pair for pair in overlaps if 100 * pair[2] >= settings.percent * pair[3]
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(words=2, percent=50, max_matches=3, block_shingles=2000),
    ],
)
def test_pairs_match_brute_force(texts, settings):
    shingle_sets, expected_pairs = jaccard_join_reference(texts, settings)
    class_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs, members = find_similar_pairs(documents(enumerate(texts)), settings)
    assert rows(members) == [
        (n, len(shingles), class_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]
    assert rows(pairs) == [
        pair for pair in expected_pairs if all(class_ids[n] == n for n in pair[:2])
    ]


@pytest.mark.parametrize(
    "settings", [JoinSettings(block_shingles=1500), JoinSettings(percent=90)]
)
def test_components_match_brute_force(texts, settings):
    labels = list(range(len(texts)))
    for a, b, *_ in jaccard_join_reference(texts, settings)[1]:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    components = similarity_components(documents(enumerate(texts)), settings)
    assert rows(components, "doc_id", "component_id") == list(enumerate(labels))


def test_uses_adaptive_prefixes_and_prunes_isolated_documents_early(texts):
    df = documents(enumerate(texts))
    settings = JoinSettings()
    members = jaccard_join._assign_equivalence_classes(df, settings)
    assert members.filter("size = 56 AND NOT may_link").count() >= 30
    match_counts = rows(
        jaccard_join._build_ordered_sets(df, members, settings)
        .select("matches")
        .distinct()
    )
    assert {(1,), (settings.max_matches,)} < set(match_counts)


def test_deduplication_handles_edge_cases_and_exact_threshold():
    long_text = generate_prose(random.Random(2), 3000)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, ""),
        (10, "a b c d e f g h"),
        (12, "a b c d e f g h i j"),
    ]
    expected += [(20, long_text), (30, "é"), (31, "É"), (None, "x"), (None, "x")]
    duplicates = [
        (8, " X\n"),
        (11, "A b c d e f g"),
        (20, long_text),
        (21, long_text[40:]),
        (21, long_text[40:]),
    ]
    assert_tables_equal(
        drop_near_duplicates(documents(expected + duplicates)), documents(expected)
    )


def test_components_collapse_duplicate_ids_and_handle_empty_input():
    df = documents([(1, "a b"), (1, "c d"), (2, "e f"), (None, "e f")])
    assert rows(similarity_components(df)) == [
        (None, 1, None, 1),
        (1, 1, 1, 2),
        (2, 1, 2, 1),
    ]
    assert rows(similarity_components(documents([]))) == []


def test_duplicate_ids_are_compared_using_the_retained_text():
    expected = [(n, f"the longer text number {n}") for n in range(8)]
    shorter = [(n, text) for n in range(8) for text in (None, f"short {n}")]
    duplicates = [(n + 100, text) for n, text in expected]
    assert_tables_equal(
        drop_near_duplicates(documents(shorter + expected + duplicates)),
        documents(expected),
    )


def test_query_matches_reference_sql(spark, data_folder):
    expected = run_sql(data_folder, load_statement("jaccard_components"))
    assert_tables_equal(queries.jaccard_components(spark, data_folder), expected)
