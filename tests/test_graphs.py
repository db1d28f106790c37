import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundwright.catalog import load_expected_sql
from fundwright.operators import graphs
from fundwright.operators.graphs import page_rank, trace_roots
from fundwright.plans.flows.holders import group_linked_holders
from fundwright.plans.switches.queries import fund_switch_attraction
from tests.support import configured, executed_plans, make_df, in_order, rows, run_sql


def solve_page_rank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += float(weight)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )


def test_attraction_scores_match_exact_page_rank(spark, data_folder):
    flows = rows(run_sql(data_folder, load_expected_sql("fund_to_fund_flows")))
    result = rows(fund_switch_attraction(spark, data_folder))
    assert {row[0]: row[3] for row in result} == pytest.approx(
        solve_page_rank(flows), rel=1e-8
    )
    for fund_id, switched_in, switched_out, _ in result:
        assert switched_in == sum(
            amount for _, target, amount in flows if target == fund_id
        )
        assert switched_out == sum(
            amount for source, _, amount in flows if source == fund_id
        )


def test_page_rank_handles_hub_cycle_and_dangling_nodes(as_if_large):
    edges = [(0, n, float(n)) for n in range(1, 40)] + [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (3, 0, 5.0),
    ]
    scores_df = page_rank(
        make_df("source bigint, target bigint, weight double", edges), damping=0.4
    )
    assert dict(rows(scores_df)) == pytest.approx(
        solve_page_rank(edges, damping=0.4), rel=1e-8
    )


def test_page_rank_iterations_do_not_broadcast_scores_or_edges():
    edges = [
        (n, (n * n + offset) % 50, float(offset))
        for n in range(40)
        for offset in (1, 2, 3)
    ]
    with executed_plans() as plans:
        scores_df = page_rank(
            make_df("source bigint, target bigint, weight double", edges), damping=0.4
        )
    iteration_plans = [plan for plan in plans if "share#" in plan and "score#" in plan]
    assert len(iteration_plans) > 1
    assert sum("BroadcastExchange" in plan for plan in iteration_plans) == 0
    assert dict(rows(scores_df)) == pytest.approx(
        solve_page_rank(edges, damping=0.4), rel=1e-8
    )


def test_page_rank_distributes_skewed_edges_across_partitions(
    spark, as_if_large, monkeypatch
):
    joined_dfs, original_join = [], graphs.lookup_join
    monkeypatch.setattr(
        graphs,
        "lookup_join",
        lambda *args, **kwargs: joined_dfs.append(original_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    edges_df = spark.range(1, 4001).selectExpr(
        "0L AS source", "id AS target", "1D AS weight"
    )
    with configured({"spark.sql.shuffle.partitions": "16"}):
        page_rank(edges_df)
        partition_sizes = Counter(
            rows(joined_dfs[-1].selectExpr("spark_partition_id()"))
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 4000 / 4


def test_page_rank_returns_no_rows_for_empty_graph():
    assert rows(page_rank(make_df("source bigint, target bigint, weight double"))) == []


def test_holder_groups_match_connected_components():
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1040), 40)
    holdings = [(100 + n, holder) for n in range(39) for holder in chain[n : n + 2]]
    holdings += [(0, holder) for holder in range(2000, 2200)]
    holdings += [(rng.randrange(1, 90), rng.randrange(-40, 80)) for _ in range(90)]
    holdings += [*holdings[:20], (1, None), (999, None)]

    holders_by_policy = defaultdict(set)
    for policy, holder in holdings:
        if holder is not None:
            holders_by_policy[policy].add(holder)
    groups = []
    for holders in holders_by_policy.values():
        merged_group = holders.union(*(group for group in groups if group & holders))
        groups = [group for group in groups if not group & holders] + [merged_group]
    expected = [
        (
            holder,
            min(group),
            len(group),
            sum(holders <= group for holders in holders_by_policy.values()),
        )
        for group in groups
        for holder in group
    ]
    holdings_df = make_df("policy_id bigint, unit_holder_id bigint", holdings)
    assert rows(group_linked_holders(holdings_df)) == in_order(expected)


def test_trace_roots_resolves_deep_chains_and_returns_null_for_cycles():
    chain = [(n, n - 1) for n in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    nodes_df = make_df(
        "node int, parent int", [*chain, *cycles, (200, None), (201, 33)]
    )
    expected = [(n, 0, n) for n in range(70)] + [
        (node, None, None) for node, _ in cycles
    ]
    assert rows(trace_roots(nodes_df)) == [*expected, (200, 200, 0), (201, 0, 34)]
