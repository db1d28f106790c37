"""Analysis of switch flows between funds, including legs that exact-amount pairing cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.money import MONEY_TOTAL_TYPE, money_sum
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.graphs import page_rank
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.intervals import remove_overlaps
from fundwright.operators.joins import lookup_join
from fundwright.operators.sequences import with_running_aggregates
from fundwright.operators.skew import key_sample
from fundwright.plans.switches.pairing import (
    PAIR_KEYS,
    read_all_switch_legs,
    join_opposite_legs,
    split_by_sign,
)
from fundwright.plans.switches.portfolios import PORTFOLIO_CODE, model_funds, portfolios
from fundwright.plans.transactions.codes import manager_class_expr
from fundwright.sources.warehouse import Warehouse

_TRANSACTION_KEYS = ["policy_id", "policy_transaction_number"]


def find_unpaired_legs(switch_legs: DataFrame) -> DataFrame:
    """Return legs with no offsetting leg in the same transaction, with a `reason` column.

    Avoids a self-join of the legs by aggregating which signs occur for each absolute amount.
    """
    columns = [
        *_TRANSACTION_KEYS,
        "transaction_reference_number",
        "fund_id",
        "price_date",
        "net_amount",
    ]
    nonzero_legs = materialize(switch_legs.filter("net_amount != 0").select(*columns))
    legs = nonzero_legs.selectExpr("*", "abs(net_amount) AS size")
    numbered_legs = legs.filter("policy_transaction_number IS NOT NULL")
    amount_flags = aggregate(
        numbered_legs,
        PAIR_KEYS,
        has_in="bool_or(net_amount > 0)",
        has_out="bool_or(net_amount < 0)",
    )
    transaction_flags = aggregate(
        amount_flags,
        _TRANSACTION_KEYS,
        two_sided="bool_or(has_in) AND bool_or(has_out)",
    )
    paired_keys = amount_flags.filter("has_in AND has_out").select(*PAIR_KEYS)
    unpaired_legs = lookup_join(legs, paired_keys, PAIR_KEYS, "left_anti")
    reason_expr = """CASE WHEN policy_transaction_number IS NULL THEN 'no_number'
                     WHEN two_sided THEN 'amount_differs'
                     ELSE 'no_opposite'
                END AS reason"""
    flagged_legs = lookup_join(
        unpaired_legs,
        transaction_flags,
        _TRANSACTION_KEYS,
        "left",
        sample=key_sample(legs),
    )
    return flagged_legs.selectExpr(*columns, reason_expr)


def allocate_unpaired_legs(switch_legs: DataFrame) -> DataFrame:
    """Allocate the amounts of split or partial switches from source funds to target funds.

    As in `fund_to_fund_flows`, a flow requires two different, non-null funds. Legs with a null fund
    are therefore dropped, and deduplicated unpaired legs are first netted per transaction and fund.

    Running totals ordered by fund id then give each outflow and inflow an amount interval. Each
    source and target pair is allocated the overlap of its intervals. This fully allocates the lesser
    of total outflow and total inflow, and produces fewer rows than the transaction has legs.
    """
    legs = find_unpaired_legs(switch_legs).filter(
        "reason = 'amount_differs' AND fund_id IS NOT NULL"
    )
    net_by_fund = aggregate(
        legs.distinct(), [*_TRANSACTION_KEYS, "fund_id"], net="sum(net_amount)"
    )
    flows = net_by_fund.filter("net != 0").selectExpr(
        "*", "net > 0 AS is_in", "abs(net) AS size"
    )
    running_totals = with_running_aggregates(
        flows, [*_TRANSACTION_KEYS, "is_in"], ["fund_id"], ends=("sum", "size")
    )
    interval_expr = "struct(ends, fund_id)"
    aligned_intervals = with_running_aggregates(
        running_totals.selectExpr("*", "ends - size AS begins"),
        _TRANSACTION_KEYS,
        ["begins", "is_in"],
        giver=("max", f"IF(is_in, NULL, {interval_expr})"),
        taker=("max", f"IF(is_in, {interval_expr}, NULL)"),
    )
    return aligned_intervals.filter(
        "giver.ends > begins AND taker.ends > begins"
    ).selectExpr(
        *_TRANSACTION_KEYS,
        "giver.fund_id AS from_fund_id",
        "taker.fund_id AS to_fund_id",
        f"CAST(least(giver.ends, taker.ends) - begins AS {MONEY_TOTAL_TYPE}) AS allocated",
    )


def category_flows(
    switch_legs: DataFrame, fund_versions: DataFrame, house_asset_manager: str
) -> DataFrame:
    """Aggregate monthly switch inflows and outflows by fund category and manager class."""
    # Pre-aggregate to one row per fund and day so that high-volume funds do not skew the join.
    daily_totals = aggregate(
        switch_legs.filter("price_date IS NOT NULL AND net_amount != 0"),
        ["fund_id", "price_date"],
        money_in=money_sum("net_amount", "net_amount > 0"),
        money_out=money_sum("-net_amount", "net_amount < 0"),
    )
    funds = fund_versions.select(
        "fund_id", "fund_category", "asset_manager_number", "start_date", "end_date"
    )
    return aggregate(
        as_of_join(materialize(daily_totals), funds, ["fund_id"], "price_date", "left"),
        [
            "last_day(price_date) AS month_end",
            "fund_category",
            f"{manager_class_expr(house_asset_manager)} AS mmtp_split",
        ],
        switched_in=money_sum("money_in"),
        switched_out=money_sum("money_out"),
        net_flow=money_sum("money_in - money_out"),
    )


def off_model_switches(warehouse: Warehouse) -> DataFrame:
    """Aggregate switch inflows per portfolio and month, in total and into funds outside its model."""
    policy_versions = warehouse.table("policy_attrs").selectExpr(
        "policy_id", PORTFOLIO_CODE, "start_date", "end_date"
    )
    policy_portfolios = remove_overlaps(
        lookup_join(policy_versions, portfolios(warehouse), ["portfolio_code"]),
        ["policy_id", "portfolio_id"],
    )
    in_legs, _ = split_by_sign(read_all_switch_legs(warehouse))
    in_legs = in_legs.select("policy_id", "fund_id", "price_date", "net_amount")
    join_keys = ["portfolio_id", "fund_id"]
    samples = {
        "sample": key_sample(warehouse.table("fund_tx")),
        "history_sample": key_sample(policy_versions),
    }
    daily_totals = aggregate(
        as_of_join(in_legs, policy_portfolios, ["policy_id"], "price_date", **samples),
        [*join_keys, "price_date"],
        day_legs="count(*)",
        amount="sum(net_amount)",
    )
    models = remove_overlaps(model_funds(warehouse), join_keys).selectExpr(
        "*", "true AS in_model"
    )
    return aggregate(
        as_of_join(materialize(daily_totals), models, join_keys, "price_date", "left"),
        ["portfolio_id", "last_day(price_date) AS month_end"],
        legs="sum(day_legs)",
        switched_in=money_sum("amount"),
        off_model_legs="sum(IF(in_model, 0, day_legs))",
        off_model_amount=money_sum("amount", "in_model IS NULL"),
    )


def fund_to_fund_flows(switch_legs: DataFrame) -> DataFrame:
    """Sum switched amounts by source and target fund, using only exactly paired legs."""
    amounts = switch_legs.select(
        "policy_id", "policy_transaction_number", "fund_id", "net_amount"
    )
    in_legs, out_legs = split_by_sign(materialize(amounts.dropna()))
    in_legs = in_legs.selectExpr(*PAIR_KEYS, "fund_id AS to_fund_id")
    out_legs = out_legs.selectExpr(*PAIR_KEYS, "fund_id AS from_fund_id")
    pairs = join_opposite_legs(in_legs, out_legs, PAIR_KEYS).filter(
        "from_fund_id != to_fund_id"
    )
    return aggregate(pairs, ["from_fund_id", "to_fund_id"], switched=money_sum("size"))


def score_fund_attraction(switch_legs: DataFrame) -> DataFrame:
    """Score funds by PageRank on the fund-to-fund flow graph, weighted by switched amount."""
    flows = materialize(fund_to_fund_flows(switch_legs))
    endpoints = flows.selectExpr(
        "stack(2, to_fund_id, true, from_fund_id, false) AS (fund_id, arrives)",
        "switched",
    )
    totals = aggregate(
        endpoints,
        ["fund_id"],
        switched_in=money_sum("switched", "arrives"),
        switched_out=money_sum("switched", "NOT arrives"),
    )
    scores = page_rank(flows.toDF("source", "target", "weight"))
    return totals.join(scores.toDF("fund_id", "score"), "fund_id")
