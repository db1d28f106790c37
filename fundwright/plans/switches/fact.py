"""Build and stage the monthly switch fact, keyed by mart ids, for specialist remuneration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.functions.dates import day_literal
from fundwright.functions.money import money_sum
from fundwright.functions.text import string_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.keys import build_crosswalk, translate_ids
from fundwright.operators.loading import LINEAGE_SCHEMA
from fundwright.operators.sequences import with_rank
from fundwright.plans.channels.history import IS_SPECIALIST
from fundwright.plans.switches.pairing import month_bounds, switch_pairs
from fundwright.plans.transactions.mart import LEG_IDS
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import Warehouse

_SCHEMA = f"""
    {LINEAGE_SCHEMA}, price_date date, policy_id bigint, product_id bigint, fund_id bigint,
    unit_holder_id bigint, broker_id bigint, investment_specialist_id bigint,
    investment_specialist_channel string, policy_transaction_number string,
    transaction_reference_number string, portfolio_switch_date date,
    switch_in_wrap_fund_name string, switch_in_manager_code string,
    switch_in_gross_amount decimal(18,2), switch_in_net_amount decimal(18,2),
    switch_in_mmtp_split string, switch_out_wrap_fund_name string, switch_out_manager_code string,
    switch_out_gross_amount decimal(18,2), switch_out_net_amount decimal(18,2),
    switch_out_mmtp_split string, switch_gross_amount decimal(18,2),
    switch_net_amount decimal(18,2)"""

# If one of these ids has no match in the mart, the pair is kept with a null id.
_OPTIONAL_IDS = {"broker_id": "broker", "investment_specialist_id": "user"}

_TOTALS = {
    "fact_rows": "count(policy_id)",
    "policies": "count(DISTINCT policy_id)",
    "gross_total": money_sum("switch_gross_amount"),
    "net_total": money_sum("switch_net_amount"),
}


@dataclass(frozen=True)
class FactSettings:
    """Switch selection criteria and lineage values for the staged rows. See `switch_pairs`."""

    manager: str
    house_asset_manager: str
    provider: str
    data_source: str
    days_to_close: int | None = None


def staging_table(spark: SparkSession, root: str) -> Table:
    """Return the staging table for the switch fact, partitioned by batch id."""
    return Table(spark, root, _SCHEMA, partition="batch_id")


def switch_fact(
    warehouse: Warehouse,
    mart_entities: DataFrame,
    batches: Mapping[date, str],
    settings: FactSettings,
) -> DataFrame:
    """Build the switch pairs for the month ends in `batches`, with mart ids and each month's batch id."""
    pairs = switch_pairs(
        warehouse,
        list(batches),
        settings.manager,
        settings.house_asset_manager,
        settings.days_to_close,
    )
    eligible_entities = mart_entities.filter(f"kind != 'user' OR {IS_SPECIALIST}")
    crosswalk = build_crosswalk(warehouse.entities(), eligible_entities)
    translated_pairs = translate_ids(
        materialize(pairs), crosswalk, LEG_IDS, _OPTIONAL_IDS
    )
    matched_pairs = translated_pairs.filter("missing_kind IS NULL")
    return matched_pairs.join(
        F.broadcast(create_batches_df(warehouse.spark, batches)), "month_end"
    ).selectExpr(
        "batch_id",
        "true AS is_valid",
        f"{string_literal(settings.provider)} AS provider",
        f"{string_literal(settings.data_source)} AS data_source",
        "* EXCEPT (month_end, batch_id, missing_kind)",
    )


def stage_switch_fact(
    warehouse: Warehouse,
    mart_entities: DataFrame,
    batches: Mapping[date, str],
    settings: FactSettings,
    staging: Table,
    months_per_write: int = 12,
) -> None:
    """Append one batch per month to `staging`. `batches` maps month ends to batch ids.

    Already staged batches, including empty ones, are skipped, so a rerun resumes with the remaining
    months. A month missing from the calendar is not written and stays open.
    """
    if len(set(batches.values())) < len(batches):
        raise ValueError("Each month needs a batch id of its own")
    staged_batch_ids = set(staging.partitions(with_empty=True))
    calendar_months = month_bounds(
        warehouse.lookups("calendar"), list(batches)
    ).collect()
    pending_months = sorted(
        row.month_end
        for row in calendar_months
        if batches[row.month_end] not in staged_batch_ids
    )
    for start in range(0, len(pending_months), months_per_write):
        chunk = {
            month: batches[month]
            for month in pending_months[start : start + months_per_write]
        }
        fact = switch_fact(warehouse, mart_entities, chunk, settings)
        staging.append(fact, partitions=chunk.values())


def control_totals(fact: DataFrame, batches: Mapping[date, str]) -> DataFrame:
    """Return row counts, policy counts and qualifying amounts per listed batch, or zeros if empty."""
    batches_df = create_batches_df(fact.sparkSession, batches)
    batch_rows = fact.join(F.broadcast(batches_df), "batch_id").unionByName(
        batches_df, allowMissingColumns=True
    )
    return aggregate(batch_rows, ["month_end", "batch_id"], **_TOTALS)


def remuneration_summary(fact: DataFrame) -> DataFrame:
    """Sum qualifying amounts per specialist and broker, and rank each specialist's brokers."""
    specialist_keys = ["investment_specialist_id", "investment_specialist_channel"]
    totals = aggregate(fact, [*specialist_keys, "broker_id"], **_TOTALS)
    return with_rank(totals, specialist_keys, "net_total", ["broker_id"], "broker_rank")


def create_batches_df(spark: SparkSession, batches: Mapping[date, str]) -> DataFrame:
    """Convert `batches` to a DataFrame with `month_end` and `batch_id` columns."""
    values_sql = ", ".join(
        f"({day_literal(month_end)}, {string_literal(batch_id)})"
        for month_end, batch_id in batches.items()
    )
    return spark.sql(f"VALUES {values_sql} AS batches (month_end, batch_id)")
