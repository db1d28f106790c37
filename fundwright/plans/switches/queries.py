"""Entry points for switch jobs. Each reads a warehouse folder; loads write to a new scratch folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import (
    HOUSE_ASSET_MANAGER,
    HOUSE_MANAGER,
    NEXT_BATCH,
    REPORT_DATE,
)
from fundwright.functions.dates import month_ends_of
from fundwright.operators.intermediate import materialize
from fundwright.operators.scd2 import merge_batch
from fundwright.plans.funds.loader import FUND_DIMENSION_SPEC, filter_by_batch
from fundwright.plans.switches import analysis, fact, pairing, portfolios
from fundwright.plans.switches.restatement import SwitchLedger
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse

SETTINGS = fact.FactSettings(
    HOUSE_MANAGER, HOUSE_ASSET_MANAGER, provider="warehouse", data_source="fund_tx"
)


def wrap_fund_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the portfolio code from each wrap fund name and count the matching portfolios."""
    return portfolios.wrap_fund_codes(Warehouse(spark, folder))


def resolve_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy version with its current and previous portfolio code and manager."""
    return portfolios.portfolio_history(Warehouse(spark, folder))


def manager_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy versions that move into an in-house portfolio, with its model funds."""
    return portfolios.manager_switches(Warehouse(spark, folder), HOUSE_MANAGER)


def switch_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return two months of switch legs with their broker, specialist and manager class."""
    legs = pairing.switch_legs(
        Warehouse(spark, folder), [REPORT_DATE], HOUSE_ASSET_MANAGER
    )
    return legs.drop("month_end")


def switch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting month's paired switches into in-house portfolios, with warehouse ids."""
    warehouse = Warehouse(spark, folder)
    pairs = pairing.switch_pairs(
        warehouse, [REPORT_DATE], HOUSE_MANAGER, HOUSE_ASSET_MANAGER
    )
    return pairs.drop("month_end")


def portfolio_switch_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the reporting month's switch fact with mart ids and read it back."""
    return _stage_and_read_fact(spark, folder, _batches([REPORT_DATE]))


def switch_fact_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the switch fact for every month of the year and return control totals per batch."""
    batches = _batches(month_ends_of(REPORT_DATE.year))
    return fact.control_totals(_stage_and_read_fact(spark, folder, batches), batches)


def switch_fact_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the year's closed months after late-arriving legs and a fund load; return the comparison."""
    warehouse = Warehouse(spark, folder)
    root = new_scratch_path(spark, "restatement")
    ledger = SwitchLedger(
        spark, root, _batches(month_ends_of(REPORT_DATE.year)), SETTINGS
    )
    ledger.close(warehouse, warehouse.entities("mart"), days_to_close=1)
    batch = filter_by_batch(warehouse.table("fund_stage"), NEXT_BATCH)
    funds = materialize(
        merge_batch(warehouse.table("fund_attrs"), batch, FUND_DIMENSION_SPEC)
    )
    ledger.restate(
        warehouse.with_tables(fund_attrs=funds), warehouse.entities("mart"), NEXT_BATCH
    )
    return ledger.comparison.read()


def switch_remuneration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting month's qualifying amounts per specialist, with their brokers ranked."""
    warehouse = Warehouse(spark, folder)
    batches = _batches([REPORT_DATE])
    fact_df = fact.switch_fact(warehouse, warehouse.entities("mart"), batches, SETTINGS)
    return fact.remuneration_summary(fact_df)


def pair_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair opposite switch legs across all dates and portfolios."""
    return pairing.pair_legs(
        materialize(pairing.read_all_switch_legs(Warehouse(spark, folder)))
    )


def unpaired_switch_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the switch legs left unmatched by exact-amount pairing, with the reason."""
    return analysis.find_unpaired_legs(
        pairing.read_all_switch_legs(Warehouse(spark, folder))
    )


def split_switch_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate fund-to-fund amounts for switches left unmatched by exact-amount pairing."""
    return analysis.allocate_unpaired_legs(
        pairing.read_all_switch_legs(Warehouse(spark, folder))
    )


def fund_to_fund_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Sum switched amounts by source and target fund."""
    return analysis.fund_to_fund_flows(
        pairing.read_all_switch_legs(Warehouse(spark, folder))
    )


def switch_category_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly switch inflows and outflows per fund category, in-house and third-party."""
    warehouse = Warehouse(spark, folder)
    return analysis.category_flows(
        pairing.read_all_switch_legs(warehouse),
        warehouse.table("fund_attrs"),
        HOUSE_ASSET_MANAGER,
    )


def off_model_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize switches into funds outside the policy's model portfolio."""
    return analysis.off_model_switches(Warehouse(spark, folder))


def fund_switch_attraction(spark: SparkSession, folder: str) -> DataFrame:
    """Score funds by PageRank on the fund-to-fund switch flows."""
    return analysis.score_fund_attraction(
        pairing.read_all_switch_legs(Warehouse(spark, folder))
    )


def _batches(month_ends: Sequence[date]) -> dict[date, str]:
    return {month_end: f"SWITCH-{month_end:%Y-%m}" for month_end in month_ends}


def _stage_and_read_fact(
    spark: SparkSession, folder: str, batches: dict[date, str]
) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    staging = fact.staging_table(spark, new_scratch_path(spark, "switch-fact"))
    fact.stage_switch_fact(
        warehouse, warehouse.entities("mart"), batches, SETTINGS, staging
    )
    return staging.read()
