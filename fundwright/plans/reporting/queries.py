"""Reporting jobs that read a warehouse folder and build their tables in a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import LAST_MERGE, LAST_SUMMARY_LOAD, NEXT_BATCH
from fundwright.functions.dates import timestamp_literal
from fundwright.plans.funds.loader import LoadRequest
from fundwright.plans.reporting.tables import ReportingTables
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse


def reporting_tables_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query the reporting views' control totals with SQL before and after a refresh."""
    warehouse = Warehouse(spark, folder)
    legs = warehouse.table("fund_tx")
    logs = warehouse.table("workspace_logs")
    previous_snapshot = warehouse.with_tables(
        fund_tx=legs.filter(f"loaded_at < {timestamp_literal(LAST_SUMMARY_LOAD)}"),
        workspace_logs=logs.filter(f"ingested_at < {timestamp_literal(LAST_MERGE)}"),
    )
    root = new_scratch_path(spark, "reporting")
    tables = ReportingTables(spark, root, warehouse.table("fund_attrs"))
    tables.refresh(previous_snapshot)
    before = tables.control_totals().selectExpr("'before' AS phase", "*")
    tables.refresh(warehouse, [LoadRequest.from_registry(NEXT_BATCH)])
    return before.union(tables.control_totals().selectExpr("'after' AS phase", "*"))
