"""Check the result and all executed plans of every query that has reference SQL."""

import re

from fundwright import catalog
from tests.support import assert_tables_equal, executed_plans, run_sql

QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.has_expected_sql(name)
}
# Together, these queries cover every join and ordered scan strategy used for large tables.
HIGH_COVERAGE_QUERIES = (
    "channel_transfer_report",
    "portfolio_switch_fact",
    "transactions_as_of",
    "policy_timeline",
    "pair_legs",
    "fund_history_repair",
    "fund_reclassification_impact",
    "running_run_counts",
    "broker_book_rollforward",
)
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


def pytest_generate_tests(metafunc):
    use_subset = (
        "tangled_folder" in metafunc.fixturenames
        and not metafunc.config.option.all_tangled
    )
    metafunc.parametrize("name", HIGH_COVERAGE_QUERIES if use_subset else list(QUERIES))


def assert_query_result_and_plan(spark, folder, name):
    expected = run_sql(folder, catalog.load_expected_sql(name))
    assert len(expected) > 0
    with executed_plans() as plans:
        assert_tables_equal(QUERIES[name](spark, folder), expected)
    assert plans and not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))


def test_query_matches_reference_sql(spark, data_folder, name):
    assert_query_result_and_plan(spark, data_folder, name)


def test_large_table_plans_match_reference_sql_on_edge_cases(
    spark, tangled_folder, as_if_large, name
):
    assert_query_result_and_plan(spark, tangled_folder, name)
