"""Channel transfer report: recently created policies that left a sales channel, and their flows.

When a policy changes channel soon after sale, the funds raised by the original channel move with
it. The report measures those funds and allocates them between in-house and third-party managers in
proportion to the policy's inflows.

The joins don't depend on the end date and use the DataFrame API. The rest is SQL, so that Python
callers and the SQL function share one definition. Spark pushes the date predicates down to the
scans: only recently created policies are sequenced, and only transferred ones are aggregated.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.dates import day_literal, in_lookback_window, lookback_start
from fundwright.functions.money import safe_divide, money_sum
from fundwright.functions.text import changed_from
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import has_small_sources
from fundwright.operators.joins import lookup_join, with_row_index
from fundwright.operators.skew import key_hash, key_sample, pieces_of_key
from fundwright.plans.channels.history import (
    ChannelKeySamples,
    channel_history,
    get_consultant_coverage_periods,
)
from fundwright.plans.flows.inflows import (
    FLOW_MONTHS,
    IS_FLOW,
    shares_and_first_withdrawal_sql,
)
from fundwright.sources.warehouse import Warehouse

TRANSFER_MONTHS = 3
POLICY_AGE_MONTHS = 6

_COHORT_KEYS = ("policy_id", "policy_creation_date")
_TRANSFER_KEYS = (*_COHORT_KEYS, "transfer_date")
_FLOW_KEYS = (
    "unit_holder_id",
    "unit_holder_attributes_id",
    "product_id",
    "policy_id",
    "policy_attributes_id",
    "broker_id",
    "consultant_id",
    "channel",
    "previous_channel",
    "policy_creation_date",
    "transfer_date",
)


def get_outbound_transfers(
    warehouse: Warehouse,
    channel: str,
    cohorts: DataFrame | None = None,
    samples: ChannelKeySamples | None = None,
) -> DataFrame:
    """Return all transfers in `channel_history` from `channel` to another known channel."""
    history = channel_history(warehouse, cohorts, samples)
    transfers = history.filter(changed_from(channel, "previous_channel", "channel"))
    return transfers.withColumnRenamed("start_date", "transfer_date").drop("end_date")


def transfer_flows(
    warehouse: Warehouse, end_date: date, exited_channel: str
) -> DataFrame:
    """Sum pre- and post-transfer flows for policies that were recently created and transferred."""
    samples = _ReportKeySamples(warehouse)
    flows = _get_transferred_policy_flows(
        warehouse,
        _get_transfers_with_creation_date(warehouse, exited_channel, samples),
        samples,
    )
    return warehouse.spark.sql(_flows_sql(day_literal(end_date)), transfer_money=flows)


def transfer_report(
    warehouse: Warehouse, end_date: date, exited_channel: str
) -> DataFrame:
    """Enrich `transfer_flows` with first withdrawals, manager shares and covering specialists.

    Only rows with a positive attributed amount are kept. Each row is repeated per specialist with
    its full amounts.
    """
    inputs = _build_report_inputs(warehouse, exited_channel)
    return warehouse.spark.sql(_report_sql(day_literal(end_date)), **inputs)


def register_transfer_report(
    warehouse: Warehouse, exited_channel: str, name: str = "channel_transfer_report"
) -> None:
    """Let this session's SQL call the report: `SELECT * FROM name(DATE '2024-12-31')`."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain SQL name")
    view_names = {}
    for input_name, df in _build_report_inputs(warehouse, exited_channel).items():
        view_names[input_name] = f"{name}_{input_name}"
        df.createOrReplaceTempView(view_names[input_name])
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(end_date DATE) RETURNS TABLE "
        f"RETURN {_report_sql('end_date').format(**view_names)}"
    )


def transfer_dashboard(report: DataFrame) -> DataFrame:
    """Aggregate a `transfer_report` per specialist, per receiving channel and overall.

    Amounts shared by several specialists count in full for each, but only once in a subtotal.
    """
    grains_expr = """stack(3, 'specialist', to_channel, specialist_id,
                         'channel', to_channel, NULL,
                         'total', NULL, NULL) AS (grain, channel, investment_specialist_id)"""
    column_renames = {
        "channel": "to_channel",
        "investment_specialist_id": "specialist_id",
    }
    stacked = report.withColumnsRenamed(column_renames).selectExpr("*", grains_expr)
    return aggregate(
        stacked.drop("specialist_id", "channel_split").distinct(),
        ["grain", "channel", "investment_specialist_id"],
        policies="count(DISTINCT policy_id)",
        flows_prior_transfer=money_sum("flows_prior_transfer"),
        flows_post_transfer=money_sum("flows_post_transfer"),
        final_mm="sum(final_mm)",
        final_tp="sum(final_tp)",
    )


class _ReportKeySamples(ChannelKeySamples):
    """Channel key samples plus a combined sample of booking and policy version join keys."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        bookings = key_sample(
            warehouse.table("monthly_tx"), ["policy_id", "unit_holder_id"]
        )
        versions = key_sample(
            warehouse.table("policy_attrs"), [f"struct({', '.join(_COHORT_KEYS)})"]
        )
        self.bookings = bookings["_keys", "_weight"].union(versions["_keys", "_weight"])


def _build_report_inputs(
    warehouse: Warehouse, exited_channel: str
) -> dict[str, DataFrame]:
    """Build the report's two inputs, with each policy's salt bucket count in `pieces`.

    The count is 1 except for skewed policies, whose totals are replicated so that their unit
    holders' rows can be distributed across partitions.
    """
    samples = _ReportKeySamples(warehouse)
    monthly_tx = warehouse.table("monthly_tx")
    transfers = _get_transfers_with_creation_date(warehouse, exited_channel, samples)
    with_specialists = as_of_join(
        transfers,
        get_consultant_coverage_periods(warehouse, samples),
        ["consultant_id"],
        "transfer_date",
        "left",
        samples.consultants,
        spread_by="policy_id",
    )
    transfer_keys = transfers.select(*_TRANSFER_KEYS).distinct()
    skew_options = {"sample": samples.bookings, "spread_by": "row_index"}
    inputs = {
        "transfer_money": _get_transferred_policy_flows(
            warehouse, with_specialists, samples
        ),
        "monthly_tx": lookup_join(
            with_row_index(monthly_tx), transfer_keys, ["policy_id"], **skew_options
        ),
    }
    policy_hash = key_hash(monthly_tx, ["policy_id"])
    num_salts = (
        F.lit(1)
        if has_small_sources(monthly_tx)
        else pieces_of_key(samples.bookings, policy_hash)
    )
    return {
        input_name: df.withColumn("pieces", num_salts)
        for input_name, df in inputs.items()
    }


def _get_transfers_with_creation_date(
    warehouse: Warehouse, exited_channel: str, samples: ChannelKeySamples
) -> DataFrame:
    """Return one row per transfer and policy creation date, so the report can prune by that date."""
    cohorts = warehouse.table("policy_attrs").select(*_COHORT_KEYS).distinct()
    return get_outbound_transfers(warehouse, exited_channel, cohorts, samples)


def _get_transferred_policy_flows(
    warehouse: Warehouse, transfers: DataFrame, samples: _ReportKeySamples
) -> DataFrame:
    """Return transferred policies' flows, with policy and holder versions as of each flow date."""
    columns = [
        "policy_id",
        "unit_holder_id",
        "product_id",
        "effective_date",
        "gross_amount",
    ]
    flows = with_row_index(
        warehouse.table("monthly_tx").filter(IS_FLOW).select(*columns)
    )
    policy_versions = warehouse.table("policy_attrs").selectExpr(
        "policy_id",
        "version_id AS policy_attributes_id",
        "policy_creation_date",
        "start_date",
        "end_date",
    )
    holder_versions = warehouse.links("unit_holder_attrs").selectExpr(
        "unit_holder_id",
        "link_id AS unit_holder_attributes_id",
        "start_date",
        "end_date",
    )
    transfer_versions = lookup_join(
        policy_versions,
        transfers,
        _COHORT_KEYS,
        sample=samples.bookings,
        spread_by="start_date",
    )
    join = partial(
        as_of_join, day="effective_date", sample=samples.bookings, spread_by="row_index"
    )
    df = join(
        flows,
        transfer_versions,
        ["policy_id"],
        history_sample=key_sample(policy_versions),
    )
    holder_sample = samples.link_histories
    df = join(
        df,
        holder_versions,
        ["unit_holder_id"],
        how="left",
        history_sample=holder_sample,
    )
    return df.select(*_FLOW_KEYS, *df.drop(*_FLOW_KEYS, "row_index").columns)


def _flows_sql(end_sql: str) -> str:
    pre_transfer_sum = money_sum("abs(gross_amount)", "effective_date < transfer_date")
    post_transfer_sum = money_sum(
        "abs(gross_amount)", "effective_date >= transfer_date"
    )
    return f"""
        SELECT * EXCEPT (effective_date, gross_amount),
               {pre_transfer_sum} AS flows_prior_transfer,
               {post_transfer_sum} AS flows_post_transfer
        FROM {{transfer_money}}
        WHERE {_is_reportable(end_sql)} AND {in_lookback_window("effective_date", end_sql, FLOW_MONTHS)}
        GROUP BY ALL"""


def _report_sql(end_sql: str) -> str:
    withdrawal_expr = "nullif(withdrawal.withdrawal_amount, 0)"
    return f"""
        WITH flows AS (
            SELECT *, pmod(xxhash64(*), pieces) AS salt FROM ({_flows_sql(end_sql)})),
        totals AS (
            SELECT *, explode(sequence(0L, pieces - 1)) AS salt
            FROM ({shares_and_first_withdrawal_sql(end_sql, (*_TRANSFER_KEYS, "pieces"))})
            WHERE {_is_reportable(end_sql)}),
        joined AS (
            SELECT *, IF(earliest.product_id = product_id, earliest, NULL) AS withdrawal
            FROM flows LEFT JOIN totals USING ({", ".join(_TRANSFER_KEYS)}, salt))
        SELECT * FROM (
            SELECT {end_sql} AS month_end_date, {", ".join(_FLOW_KEYS)},
                   withdrawal.withdrawal_date, flows_prior_transfer, flows_post_transfer,
                   coalesce(withdrawal.withdrawal_amount, 0) AS withdrawal_amount,
                   {safe_divide(withdrawal_expr, "flows_prior_transfer")} AS proportion_withdrawal_prior,
                   {safe_divide(withdrawal_expr, "flows_post_transfer")} AS proportion_withdrawal_post,
                   coalesce(joined.total_inflows, 0) AS total_inflows,
                   coalesce(joined.mm_flows, 0) AS mm_flows,
                   coalesce(joined.tp_flows, 0) AS tp_flows,
                   coalesce(joined.mm_flow_percentage, 0) AS mm_flow_percentage,
                   coalesce(joined.tp_flow_percentage, 0) AS tp_flow_percentage,
                   coalesce(joined.mm_flow_percentage, 0) * flows_prior_transfer AS final_mm,
                   coalesce(joined.tp_flow_percentage, 0) * flows_prior_transfer AS final_tp,
                   investment_specialist_id, specialist_channel AS channel_split
            FROM joined)
        WHERE greatest(final_mm, final_tp) > 0"""


def _is_reportable(end_sql: str) -> str:
    """Build a SQL predicate that matches recent transfers of recently created policies."""
    return f"""{in_lookback_window("transfer_date", end_sql, TRANSFER_MONTHS)}
        AND policy_creation_date >= {lookback_start(end_sql, POLICY_AGE_MONTHS)}"""
