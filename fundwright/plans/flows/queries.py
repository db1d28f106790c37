"""Entry points that run the flow reports on a warehouse directory for the reporting date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import REPORT_DATE
from fundwright.functions.dates import month_ends_of
from fundwright.plans.flows import holders, inflows, segments, totals
from fundwright.sources.warehouse import Warehouse


def monthly_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly inflows per policy, split by in-house and third-party managers."""
    return inflows.monthly_inflows(_read_monthly_tx(spark, folder), REPORT_DATE)


def inflow_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return twelve-month inflows per policy, with the in-house and third-party fractions."""
    return inflows.inflow_shares(_read_monthly_tx(spark, folder), REPORT_DATE)


def daily_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Return withdrawals per policy, product and day over the last nine months."""
    return inflows.daily_withdrawals(_read_monthly_tx(spark, folder), REPORT_DATE)


def first_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's earliest withdrawal in the last nine months."""
    return inflows.first_withdrawals(_read_monthly_tx(spark, folder), REPORT_DATE)


def trailing_policy_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 3- and 12-month flows per policy at each month end of the reporting year."""
    return totals.trailing_flows(
        _read_monthly_tx(spark, folder), month_ends_of(REPORT_DATE.year)
    )


def flow_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's cube of flow totals by month, product and manager type."""
    return totals.dashboard_totals(_read_monthly_tx(spark, folder))


def top_brokers_by_inflow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten brokers by inflows for each quarter."""
    warehouse = Warehouse(spark, folder)
    return totals.top_brokers(
        warehouse.table("monthly_tx"), warehouse.table("policy_broker"), 10
    )


def active_unit_holders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active unit holders per product for each month and its trailing year."""
    return holders.estimate_active_holders(_read_monthly_tx(spark, folder))


def linked_holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group unit holders into households or schemes based on shared policies."""
    return holders.group_linked_holders(_read_monthly_tx(spark, folder))


def policy_flow_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster policies into five segments by contribution and withdrawal patterns."""
    return segments.cluster_flow_profiles(
        _read_monthly_tx(spark, folder), REPORT_DATE, segments=5
    )


def _read_monthly_tx(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("monthly_tx")
