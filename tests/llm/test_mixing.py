import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundwright.llm import queries
from fundwright.llm.mixing import plan_mix, cyclic_weights
from fundwright.llm.quotas import allocate_capped_targets, route_tokens
from tests.llm.corpus import run_sql
from tests.support import make_df, rows

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, sources array<string>, size bigint, key int, pattern int, row int"
)


def draws(mix, df):
    draws_df = mix.with_draws(df, F.col("sources"), F.col("size"))
    return rows(draws_df, "doc_id", "size", "draws")


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    caps = {"a": 30, "b": 40, "c": 300, "d": 9}
    assert allocate_capped_targets(weights, caps, 100) == {
        "a": 30,
        "b": 40,
        "c": 30,
        "d": 0,
    }
    assert allocate_capped_targets(weights, caps, 8) == weights
    assert allocate_capped_targets(weights, caps, 1000) == caps | {"d": 0}


@pytest.mark.parametrize("seed", range(40))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.randint(0, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        sent, received = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            sent[pattern] += amount
            received[source] += amount
        if any(sent[p] > 2 * sizes[p] for p in sent) or any(
            received[s] > quotas[s] for s in received
        ):
            return (-1, 0)
        return sum(amounts), -sum(
            (n // sizes[p]) ** 2 for p in sent for n in range(sent[p])
        )

    flows = route_tokens(sizes, quotas, max_epochs=2)
    best_score = max(map(score_flow, itertools.product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def generate_sizes_and_quotas(rng, sources, count):
    """Generate sizes for up to `count` patterns, and quotas that require repeating some of them."""
    patterns = (rng.sample(sources, rng.randint(1, 4)) for _ in range(count))
    sizes = {tuple(sorted(pattern)): rng.randint(0, 1000) for pattern in patterns}
    max_quota = 4 * sum(sizes.values()) // len(sources)
    return sizes, {source: rng.randint(0, max_quota) for source in sources}


@pytest.mark.parametrize("seed", range(20))
def test_flow_equals_min_cut_at_each_epoch_limit(seed):
    sizes, quotas = generate_sizes_and_quotas(random.Random(seed), range(8), 12)
    flows = route_tokens(sizes, quotas, max_epochs=3)
    assert sum(flows.values(), Counter()) <= Counter(quotas)
    cuts = [
        set(cut) for size in range(9) for cut in itertools.combinations(quotas, size)
    ]
    for epochs in (1, 2, 3):
        min_cut = min(
            sum(map(quotas.get, cut))
            + epochs * sum(sizes[p] for p in sizes if set(p) - cut)
            for cut in cuts
        )
        assert sum(min(flows[p].total(), epochs * sizes[p]) for p in sizes) == min_cut


def test_quotas_are_filled_with_tens_of_thousands_of_patterns():
    sizes, quotas = generate_sizes_and_quotas(random.Random(1), range(60), 60_000)
    flows = route_tokens(sizes, quotas, max_epochs=3)
    received = Counter()
    for pattern, flow in flows.items():
        assert flow.total() <= 3 * sizes[pattern]
        received.update(flow)
    assert received == Counter(quotas)


def test_shared_documents_are_assigned_to_minimize_repetition():
    rng = random.Random(1)
    patterns = [["a", "b"], ["b", "a", "a"], ["a"], ["a"], ["a"], ["b"], ["c"]]
    records = [(n, patterns[n % 7], rng.randint(1, 50)) for n in range(7000)]
    df = make_df(SIZED_DOCUMENTS_SCHEMA, records)
    mix = plan_mix(df, lambda _: {"a": 2, "b": 2.5, "c": 2.5})
    draw_rows, sampled = draws(mix, df), Counter()
    for (_, sources, _), (_, size, drawn) in zip(records, draw_rows):
        assert set(drawn) <= set(sources) and len(drawn) in (
            (2, 3) if sources == ["c"] else (0, 1)
        )
        for source in drawn:
            sampled[source] += size
    assert all(
        abs(sampled[source] - target) <= 100 for source, target in mix.targets.items()
    )

    shuffled_df = df.repartition(5)
    assert (
        draws(plan_mix(shuffled_df, cyclic_weights(2, 2.5, 2.5)), shuffled_df)
        == draw_rows
    )
    assert draws(plan_mix(df, cyclic_weights(2, 2.5, 2.5), seed=1), df) != draw_rows
    selected_df = mix.select(df, F.col("sources"), F.col("size"))
    assert selected_df.columns == df.columns
    assert rows(selected_df, "doc_id") == [
        (n,) for n, _, drawn in draw_rows for _ in drawn
    ]


def test_mix_handles_edge_case_rows():
    ineligible = [(1, None, 5), (2, [], 5), (3, ["é"], None), (4, ["é"], 0)]
    df = make_df(
        SIZED_DOCUMENTS_SCHEMA,
        [*ineligible, (None, ["Z"], 4), (5, [None], 3), (5, [None], 3)],
    )
    mix = plan_mix(df, lambda sources: dict(zip(sources, (2, 9, 1))), share=1.8)
    assert mix.targets == {"Z": 12, "é": 0, None: 6}
    assert [drawn for *_, drawn in draws(mix, df)] == [
        ["Z"] * 3,
        [],
        [],
        [],
        [],
        [None],
        [None],
    ]
    assert (
        draws(
            plan_mix(make_df(SIZED_DOCUMENTS_SCHEMA), cyclic_weights(1)),
            make_df(SIZED_DOCUMENTS_SCHEMA),
        )
        == []
    )
    with pytest.raises(ValueError, match="membership patterns"):
        plan_mix(df, cyclic_weights(1), max_patterns=2)


def test_targets_are_met_despite_oversized_and_heavily_duplicated_documents():
    rng = random.Random(2)
    records = [(n, ["a"], rng.randint(1, 30)) for n in range(20_000)]
    records += [(-1, ["a"], 250_000), (-2, ["a"], 250_000), *[(-3, ["a"], 20)] * 10_000]
    records += [(-4, ["b"], 900), *((-5 - n, ["b"], 10) for n in range(10))]
    df = make_df(SIZED_DOCUMENTS_SCHEMA, records)
    for seed, targets in enumerate([{"a": 200_000, "b": 950}, {"a": 800_000, "b": 50}]):
        share = sum(targets.values()) / sum(size for *_, size in records)
        mix = plan_mix(df, lambda _, weights=targets: weights, share, seed=seed)
        sampled = Counter()
        for _, size, drawn in draws(mix, df):
            sampled.update(dict.fromkeys(drawn, size * len(drawn)))
        assert sampled == targets


def test_source_mix_query_meets_targets_within_one_percent(
    spark, data_folder, tmp_path
):
    null_source_sql = (
        "SELECT doc_id, text, nullif(source, 'src1') AS source FROM documents"
    )
    table = run_sql(data_folder, null_source_sql)
    pq.write_table(table, tmp_path / "documents.parquet")
    sizes, source_sizes = {}, Counter()
    for doc_id, text, source in rows(table):
        sizes[doc_id] = len(re.findall(r"[^ \t-\r]+", text or ""))
        source_sizes[source] += sizes[doc_id]
    sorted_sources = [*sorted(source_sizes.keys() - {None}), None]
    weights, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while weights:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        caps = {source: 3 * source_sizes[source] for source in weights}
        capped = {
            source: cap for source, cap in caps.items() if weights[source] * scale > cap
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weights[source] for source in weights.keys() - targets.keys()
        }

    mix = queries.source_mix(spark, str(tmp_path)).toArrow()
    sampled = Counter()
    assert rows(mix, "doc_id", "size") == sorted(sizes.items())
    for row in mix.to_pylist():
        assert (
            row["taken"] <= 3 * row["size"]
            and row["source_size"] == source_sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        sampled[row["source"]] += row["taken"]
    assert sampled == pytest.approx(targets, rel=0.01)
