"""Test the transfer report against hand-calculated results for a single policy."""

import re
from collections import Counter

import pytest

from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.plans.channels.history import channel_history
from fundwright.plans.channels.rollforward import book_rollforward
from fundwright.plans.channels.transfers import (
    _build_report_inputs,
    register_transfer_report,
    transfer_dashboard,
)
from tests.support import (
    configured,
    day,
    make_entity,
    make_df,
    make_link,
    rows,
    write_warehouse,
)

ENTITIES = [
    *(make_entity(n, "policy") for n in (1, 2)),
    *(make_entity(n, "broker") for n in (10, 11)),
    *(make_entity(n, "consultant") for n in (20, 21)),
    *(make_entity(n, "user", user_role="Investment Specialist") for n in (30, 31)),
]
LINKS = [
    make_link(
        1,
        "consultant_broker",
        consultant_id=20,
        broker_id=10,
        back_relation="Broker Consultant",
    ),
    make_link(
        2,
        "consultant_broker",
        consultant_id=21,
        broker_id=11,
        back_relation="Broker Consultant",
    ),
    make_link(
        3,
        "consultant_broker",
        consultant_id=20,
        broker_id=11,
        back_relation="Assistant",
    ),
    make_link(4, "consultant_attrs", consultant_id=20, channel="OLD"),
    make_link(5, "consultant_attrs", consultant_id=21, channel="NEW"),
    make_link(6, "consultant_user", consultant_id=21, user_id=30),
    make_link(7, "consultant_user", consultant_id=21, user_id=31, channel="Desk"),
]
TRANSACTIONS = [
    ("2024-08-31", 600, "C", "LS", "MM"),
    ("2024-09-30", 200, "C", "DO", "TP"),
    ("2024-10-31", -100, "W", "WD", "MM"),
    ("2024-11-01", 200, "C", "LS", "TP"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run the report on two identical 1 November transfers; policy 2 is one day too old to qualify."""
    assignments = [(10, "2024-07-01", "2024-10-31"), (11, "2024-11-01", OPEN_END)]
    warehouse = write_warehouse(
        tmp_path_factory.mktemp("transfers"),
        entities=ENTITIES,
        dated_links=LINKS,
        policy_broker=[
            (policy, *assignment) for policy in (1, 2) for assignment in assignments
        ],
        policy_attrs=[
            (101, 1, "2024-07-01", None, OPEN_START, OPEN_END),
            (102, 2, "2024-06-30", None, OPEN_START, OPEN_END),
        ],
        monthly_tx=[(policy, 5, 6, *tx) for policy in (1, 2) for tx in TRANSACTIONS],
    )
    register_transfer_report(warehouse, "OLD", name="lost_policies")
    return spark.sql(
        "SELECT * FROM lost_policies(DATE '2024-12-31') WHERE final_mm > 0"
    ).toArrow()


def test_flows_are_allocated_in_proportion_to_inflows(report):
    assert rows(report, "policy_id", "investment_specialist_id", "channel_split") == [
        (1, 30, None),
        (1, 31, "Desk"),
    ]
    for row in report.to_pylist():
        assert (row["flows_prior_transfer"], row["flows_post_transfer"]) == (900, 200)
        assert (row["withdrawal_date"], row["withdrawal_amount"]) == (
            day("2024-10-31"),
            -100,
        )
        assert row["proportion_withdrawal_prior"] == pytest.approx(-1 / 9)
        assert row["proportion_withdrawal_post"] == -0.5
        assert (row["final_mm"], row["final_tp"]) == pytest.approx((540, 360))


def test_subtotals_do_not_double_count_shared_flows(spark, report):
    totals_df = transfer_dashboard(spark.createDataFrame(report))
    assert rows(
        totals_df, "grain", "investment_specialist_id", "flows_prior_transfer"
    ) == [
        ("channel", None, 900),
        ("specialist", 30, 900),
        ("specialist", 31, 900),
        ("total", None, 900),
    ]


def test_sql_function_argument_is_pushed_down_to_scans(spark, report, capsys):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        spark.sql("SELECT * FROM lost_policies(DATE '2024-06-30')").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(effective_date,2023-07-01)" in plan
    assert "GreaterThanOrEqual(policy_creation_date,2023-12-31)" in plan


def test_skewed_policy_spans_partitions_and_creation_date_filter_is_pushed_down(
    spark, tmp_path, as_if_large, capsys
):
    warehouse = write_warehouse(
        tmp_path,
        entities=ENTITIES,
        dated_links=LINKS[:-1],
        policy_broker=[
            (1, 10, "2024-07-01", "2024-10-31"),
            (1, 11, "2024-11-01", OPEN_END),
        ],
        policy_attrs=[(101, 1, "2024-07-01", None, OPEN_START, OPEN_END)],
        monthly_tx=[
            (1, holder, 6, *tx) for holder in range(2000) for tx in TRANSACTIONS
        ],
    )
    register_transfer_report(warehouse, "OLD", name="umbrella")
    report_df = spark.sql(
        "SELECT spark_partition_id(), final_mm FROM umbrella(DATE '2024-12-31')"
    )
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        report_df.explain("formatted")
    # Skip scans that read a row index, since they are only used for sampling.
    full_scan_pattern = r"(.*)\nReadSchema: (?!.*row_index).*policy_creation_date"
    pushed_filters = re.findall(full_scan_pattern, capsys.readouterr().out)
    assert pushed_filters and all(
        "OrEqual(policy_creation_date,2024-07-01)" in line for line in pushed_filters
    )
    partition_ids, amounts = zip(*rows(report_df))
    assert (
        amounts == pytest.approx([540] * 2000)
        and max(Counter(partition_ids).values()) < 1000
    )


def test_totals_are_replicated_only_for_skewed_policies(tmp_path, as_if_large):
    assignments = [(10, "2024-07-01", "2024-10-31"), (11, "2024-11-01", OPEN_END)]
    warehouse = write_warehouse(
        tmp_path,
        entities=ENTITIES,
        dated_links=LINKS,
        policy_broker=[
            (policy, *assignment) for policy in (1, 2) for assignment in assignments
        ],
        policy_attrs=[(n, n, "2024-07-01", None, OPEN_START, OPEN_END) for n in (1, 2)],
        monthly_tx=[
            (1 if holder else 2, holder, 6, *TRANSACTIONS[0]) for holder in range(500)
        ],
    )
    monthly_tx_df = _build_report_inputs(warehouse, "OLD")["monthly_tx"]
    assert set(rows(monthly_tx_df, "policy_id", "pieces")) == {(1, 16), (2, 1)}


def test_transfer_moves_balance_and_current_month_flows_to_new_broker():
    legs = [
        (1, "2023-06-01", 100),
        (1, "2024-02-10", -30),
        (2, "2024-02-01", 5),
        (3, None, 9),
    ]
    assignments = [(1, 10, OPEN_START, OPEN_END), (2, 11, "2024-02-01", OPEN_END)]
    assignments += [(1, broker, "2024-02-15", OPEN_END) for broker in (12, 11, None)]
    columns = ("policy_id", "price_date", "net_amount")
    january = day("2024-01-31")
    february = day("2024-02-29")
    fund_tx_df = make_df("fund_tx", [dict(zip(columns, leg)) for leg in legs])
    tables = fund_tx_df, make_df("policy_broker", assignments)
    assert rows(book_rollforward(*tables, january, february)) == [
        (january, 10, 1, 100, 0, 0, 0, 100),
        (february, None, 0, 0, 0, 0, 0, 0),
        (february, 10, 0, 100, 0, 100, 0, 0),
        (february, 11, 2, 0, 100, 0, -25, 75),
    ]


def test_duplicate_assignment_has_own_channel_as_previous_channel(tmp_path):
    assignments = [(1, 10, "2024-01-01", OPEN_END)] + [
        (1, 11, "2024-02-01", OPEN_END)
    ] * 3
    unknown_broker = (1, 99, "2024-01-15", OPEN_END)
    warehouse = write_warehouse(
        tmp_path,
        entities=ENTITIES,
        dated_links=LINKS,
        policy_broker=[*assignments, unknown_broker],
    )
    assert rows(
        channel_history(warehouse), "broker_id", "previous_channel", "channel"
    ) == [
        (10, None, "OLD"),
        (11, "NEW", "NEW"),
        (11, "OLD", "NEW"),
    ]
