import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fundwright.llm import expected, postings, queries
from fundwright.llm.lexical_search import Bm25Params, _ScoringStage, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_edge_case_columns,
    words,
)
from tests.support import assert_tables_equal, make_df, in_order, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def rank_bm25_reference(records, items, k, bm25=Bm25Params()):
    docs = [
        (doc_id, Counter(terms(text))) for doc_id, text in records if doc_id is not None
    ]
    docs = [(doc_id, term_freqs) for doc_id, term_freqs in docs if term_freqs]
    num_docs = len(docs)
    total_length = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text) if item_id is not None else ())

    def score(term_freqs, query_terms):
        length_norm = (
            100
            - bm25.b_percent
            + bm25.b_percent * term_freqs.total() * num_docs // total_length
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + bm25.k1_tenths * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    ranked = []
    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score(term_freqs, query_terms), doc_id) for doc_id, term_freqs in docs
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return in_order(ranked)


@pytest.mark.parametrize(
    "settings",
    [
        {"owner_shares": ()},
        {
            "owner_shares": (0.005, 0.03, 0.3),
            "bundle_items": 7,
            "bm25": Bm25Params(12, 75),
        },
    ],
)
def test_ranking_matches_brute_force_across_stage_and_bundle_settings(settings):
    rng = random.Random(1)
    texts = [" ".join(["the", *words(rng, rng.randint(1, 60))]) for _ in range(600)]
    records = list(zip(rng.sample(range(10_000), 900), texts + [texts[0]] * 300))
    items = [
        (0, texts[0]),
        (1, "THE"),
        *((n, " ".join(words(rng, n))) for n in range(2, 30)),
    ]
    result = rank_documents(
        documents(records).repartition(3), make_df(ITEMS_SCHEMA, items), 4, **settings
    )
    assert rows(result) == rank_bm25_reference(
        records, items, 4, settings.get("bm25", Bm25Params())
    )


def test_edge_case_ranking_matches_brute_force_without_broadcast(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(postings, "WANTED_BYTES", 0)
    long_text = f"{'needle hay ' * 300_000}Tail"
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "x, needle"),
        (21, "x-Needle"),
        (None, "x"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "needle"),
        (8, "X tail x"),
        (9, "ÜNÏ unseen"),
        (None, "x"),
    ]
    docs_df, items_df = (
        with_edge_case_columns(df)
        for df in (documents(records), make_df(ITEMS_SCHEMA, items))
    )
    assert rows(rank_documents(docs_df, items_df)) == rank_bm25_reference(
        records, items, 10
    )


def test_large_partition_is_split_into_multiple_index_blocks(spark):
    records = [(n, f"common rare{n % 9000} {'pad ' * (n % 7)}") for n in range(90_000)]
    docs_df = documents(records).coalesce(1)
    items = [(1, "common rare17"), (2, "pad")]
    index = postings.build_index(docs_df, make_df("term binary", [(b"common",)]))
    sizes = [
        size
        for (size,) in rows(index.filter("term = 'common'").selectExpr("size(places)"))
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 45_000
    assert rows(
        rank_documents(docs_df, make_df(ITEMS_SCHEMA, items))
    ) == rank_bm25_reference(records, items, 10)


def test_prunes_accumulators_that_cannot_reach_top_k():
    def get_candidates(remaining_weight):
        posting_lists = {
            "term": [b"", b"rare"],
            "places": [[0, 1, 2, 3], [0, 1, 2]],
            "counts": [[9] * 4, [9, 1, 9]],
            "askers": [
                [{"item_id": 5, "weight": weight}]
                for weight in (remaining_weight, 1000)
            ],
        }
        empty_accumulators = pa.table({"item_id": [], "places": [], "scores": []})
        stage = _ScoringStage(Bm25Params(), size=4, total_length=36, k=1)
        return stage.pass_on((0, 0), empty_accumulators, pa.table(posting_lists))[
            "places"
        ].to_pylist()

    assert get_candidates(remaining_weight=300) == [[0, 2]] and get_candidates(
        remaining_weight=400
    ) == [[0, 1, 2]]


@pytest.mark.parametrize(("records", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(records, items):
    assert rows(rank_documents(documents(records), make_df(ITEMS_SCHEMA, items))) == []


def test_query_matches_reference_sql(spark, data_folder):
    expected_table = run_sql(data_folder, expected.load_statement("benchmark_matches"))
    assert_tables_equal(queries.benchmark_matches(spark, data_folder), expected_table)
