"""Flow aggregates for dashboards: trailing policy totals, a summary cube and broker rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal, lookback_start
from fundwright.functions.money import money_sum
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intervals import remove_overlaps
from fundwright.operators.skew import key_sample
from fundwright.plans.flows.inflows import INFLOW_TOTALS, IS_FLOW, IS_INFLOW

# Maps each dashboard dimension to the `rolled_up` bit that is set when it is rolled up.
_GROUPING_BITS = {"month_end": 4, "product_id": 2, "manco_type": 1}


def trailing_flows(monthly_tx: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Sum trailing 3- and 12-month absolute contributions and withdrawals per policy and date."""
    end_exprs = [day_literal(day) for day in sorted(set(month_ends))]
    periods = ", ".join(
        f"{end}, {lookback_start(end, 3)}, {lookback_start(end, 12)}"
        for end in end_exprs
    )
    period_flows = (
        monthly_tx.filter(IS_FLOW)
        .filter(
            f"effective_date >= {lookback_start(end_exprs[0], 12)} AND effective_date <= {end_exprs[-1]}"
        )
        .selectExpr(
            "policy_id",
            "effective_date",
            "contribution_type = 'C' AS paid_in",
            "abs(gross_amount) AS amount",
            f"stack({len(end_exprs)}, {periods}) AS (month_end, quarter_from, year_from)",
        )
        .filter("effective_date >= year_from AND effective_date <= month_end")
    )
    return aggregate(
        period_flows,
        ["policy_id", "month_end"],
        contributions_3m=money_sum(
            "amount", "paid_in AND effective_date >= quarter_from"
        ),
        contributions_12m=money_sum("amount", "paid_in"),
        withdrawals_3m=money_sum(
            "amount", "NOT paid_in AND effective_date >= quarter_from"
        ),
        withdrawals_12m=money_sum("amount", "NOT paid_in"),
    )


def dashboard_totals(monthly_tx: DataFrame) -> DataFrame:
    """Build a cube of flow totals and policy and holder counts by month, product and manager type.

    Distinct counts are exact: IDs are encoded in 64-bit bitmap words and merged with bitwise OR.
    Each word has at most one row per group, so all its rollups fit in one task and the cube's
    8x row expansion is never shuffled.
    """
    flows = monthly_tx.filter(IS_FLOW).selectExpr(
        "*", "last_day(effective_date) AS month_end"
    )
    flow_totals = aggregate(
        flows,
        list(_GROUPING_BITS),
        contributions=money_sum("gross_amount", "contribution_type = 'C'"),
        withdrawals=money_sum("gross_amount", "contribution_type = 'W'"),
    )
    unpivot_expr = "stack(2, true, policy_id, false, unit_holder_id) AS (is_policy, id)"
    bitmaps = aggregate(
        flows.selectExpr("*", unpivot_expr),
        [*_GROUPING_BITS, "is_policy", "shiftright(id, 6) AS word"],
        bits="bit_or(shiftleft(1L, INT(id & 63)))",
    )
    distinct_counts = aggregate(
        _expand_grouping_sets(bitmaps.repartition("is_policy", "word")),
        ["rolled_up", *_GROUPING_BITS, "is_policy", "word"],
        ids="bit_count(bit_or(bits))",
    )
    return aggregate(
        distinct_counts.unionByName(
            _expand_grouping_sets(flow_totals), allowMissingColumns=True
        ),
        ["rolled_up", *_GROUPING_BITS],
        contributions=money_sum("contributions"),
        withdrawals=money_sum("withdrawals"),
        policies="sum(IF(is_policy, ids, 0))",
        unit_holders="sum(IF(NOT is_policy, ids, 0))",
    )


def top_brokers(monthly_tx: DataFrame, assignments: DataFrame, top: int) -> DataFrame:
    """Return the `top` brokers by inflows for each quarter, including ties.

    Each broker assigned on the effective date is credited with the full amount exactly once.
    """
    inflows = monthly_tx.filter(IS_INFLOW)
    daily_inflows = aggregate(inflows, ["policy_id", "effective_date"], **INFLOW_TOTALS)
    broker_intervals = remove_overlaps(
        assignments.filter("broker_id IS NOT NULL"), ["policy_id", "broker_id"]
    )
    key_samples = {
        "sample": key_sample(inflows),
        "history_sample": key_sample(assignments),
    }
    totals = aggregate(
        as_of_join(
            daily_inflows,
            broker_intervals,
            ["policy_id"],
            "effective_date",
            **key_samples,
        ),
        ["trunc(effective_date, 'quarter') AS quarter_start", "broker_id"],
        inflows=money_sum("total_inflows"),
        mm_inflows=money_sum("mm_flows"),
        policies="count(DISTINCT policy_id)",
    )
    # Spark applies the rank limit within each task before shuffling by quarter.
    rank_expr = (
        "rank() OVER (PARTITION BY quarter_start ORDER BY inflows DESC) AS broker_rank"
    )
    return totals.selectExpr("*", rank_expr).filter(f"broker_rank <= {int(top)}")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    expanded = df.selectExpr(
        "*", f"explode(sequence(0, {sum(_GROUPING_BITS.values())})) AS rolled_up"
    )
    return expanded.selectExpr(
        f"* EXCEPT ({', '.join(_GROUPING_BITS)})",
        *(
            f"IF((rolled_up & {bit}) = 0, {name}, NULL) AS {name}"
            for name, bit in _GROUPING_BITS.items()
        ),
    )
