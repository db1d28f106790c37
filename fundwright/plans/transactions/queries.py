"""Transaction jobs that read a warehouse directory. Loads write to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import HOUSE_ASSET_MANAGER, LAST_SUMMARY_LOAD, REPORT_DATE
from fundwright.functions.dates import timestamp_literal
from fundwright.operators.loading import Lineage
from fundwright.plans.transactions import enrichment, quality, statistics, summary
from fundwright.plans.transactions.mart import Mart
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse

MART_LOAD = Lineage(f"MART-{REPORT_DATE}", provider="warehouse", data_source="fund_tx")


def transaction_summary_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the monthly management summary table and return its rows."""
    table = summary.summary_table(spark, new_scratch_path(spark, "summary"))
    summary.load_summary(*_read_legs_and_types(spark, warehouse_dir), table)
    return table.read().drop("loaded_through")


def transaction_summary_late_merge(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Merge late-arriving legs into the stored summary and report which rows were restated."""
    legs, tx_types = _read_legs_and_types(spark, warehouse_dir)
    table = summary.summary_table(spark, new_scratch_path(spark, "summary"))
    initial_legs = legs.filter(f"loaded_at < {timestamp_literal(LAST_SUMMARY_LOAD)}")
    summary.load_summary(initial_legs, tx_types, table)
    previous_summary = table.read()
    summary.merge_late_legs(legs, tx_types, table)
    return summary.compare_summaries(previous_summary, table.read())


def transactions_as_of(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Enrich each leg with its broker, wrap fund and fund attributes as of its price date."""
    return enrichment.enrich_legs_as_of(
        Warehouse(spark, warehouse_dir), HOUSE_ASSET_MANAGER
    )


def fund_holdings_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the net amount held per policy and fund as of the reporting date."""
    warehouse = Warehouse(spark, warehouse_dir)
    return enrichment.compute_holdings(
        warehouse.table("fund_tx"), warehouse.table("fund_attrs"), REPORT_DATE
    )


def transaction_fact_cleanup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Write a deduplicated, month-partitioned transaction fact table and return its rows."""
    table = quality.deduplicated_fact_table(
        spark, new_scratch_path(spark, "clean-fact")
    )
    quality.write_deduplicated_fact(
        Warehouse(spark, warehouse_dir).table("fund_tx"), table
    )
    return table.read().drop("price_month")


def aggregate_detail_reconciliation(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return the policy months where the aggregate fact table does not reconcile with the legs."""
    monthly_tx = Warehouse(spark, warehouse_dir).table("monthly_tx")
    return quality.find_aggregate_mismatches(
        monthly_tx, *_read_legs_and_types(spark, warehouse_dir)
    )


def orphan_key_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count null and orphan foreign keys per column in the fact and history tables."""
    return quality.count_orphan_keys(Warehouse(spark, warehouse_dir))


def transaction_size_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return approximate quantiles of leg size per month and transaction type."""
    return statistics.size_quantiles(Warehouse(spark, warehouse_dir).table("fund_tx"))


def late_loading_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report load delays per month, and the legs and turnover that miss a five-day close."""
    return statistics.loading_delays(
        Warehouse(spark, warehouse_dir).table("fund_tx"), days_to_close=5
    )


def dominant_policies_and_funds(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the policies and funds that appear in at least 1% of legs."""
    legs = Warehouse(spark, warehouse_dir).table("fund_tx")
    return statistics.find_frequent_ids(legs, ("policy", "fund"), share=0.01)


def fund_inflow_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each fund's 24-month contribution trend and its forecast for the next month."""
    return statistics.forecast_inflows(
        *_read_legs_and_types(spark, warehouse_dir), REPORT_DATE, months=24
    )


def mart_entity_sync(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Insert missing entities into the mart and return all mart entities."""
    warehouse = Warehouse(spark, warehouse_dir)
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    mart.sync_entities(warehouse.entities(), warehouse.entities("mart"))
    return mart.entities.read()


def mart_transaction_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the transaction fact table into the mart and return the loaded and quarantined legs."""
    warehouse = Warehouse(spark, warehouse_dir)
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    mart.load_transactions(
        warehouse.table("fund_tx"),
        warehouse.entities(),
        warehouse.entities("mart"),
        MART_LOAD,
    )
    all_legs = mart.transactions().unionByName(
        mart.quarantine(), allowMissingColumns=True
    )
    return all_legs.drop("batch_id", "is_valid", "provider", "data_source")


def _read_legs_and_types(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.table("fund_tx"), warehouse.lookups("tx_type")
