"""Entry points that run the channel reports on a warehouse directory for the reporting date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import EXITED_CHANNEL, REPORT_DATE
from fundwright.functions.dates import day_literal
from fundwright.plans.channels import book, change_risk, history, rollforward, transfers
from fundwright.sources.warehouse import Warehouse

LAST_QUARTER_END = date(2024, 9, 30)
DASHBOARD_DATES = (date(2024, 6, 30), LAST_QUARTER_END, REPORT_DATE)


def broker_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker assignment with its consultant, channel and previous channel."""
    return history.channel_history(Warehouse(spark, data_dir))


def specialist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consultants and brokers each investment specialist covers, by period."""
    return history.specialist_coverage(Warehouse(spark, data_dir))


def policy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect each policy's broker periods with its wrap fund periods."""
    return history.policy_timeline(Warehouse(spark, data_dir))


def transitions_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all policy transfers out of the channel, regardless of date or policy age."""
    return transfers.get_outbound_transfers(Warehouse(spark, data_dir), EXITED_CHANNEL)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the flows of recently created policies before and after they left the channel."""
    return transfers.transfer_flows(
        Warehouse(spark, data_dir), REPORT_DATE, EXITED_CHANNEL
    )


def channel_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recently created policies that left the channel, attributing flows to managers."""
    return transfers.transfer_report(
        Warehouse(spark, data_dir), REPORT_DATE, EXITED_CHANNEL
    )


def channel_transfer_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfer report for three quarter ends through SQL, as a dashboard would."""
    transfers.register_transfer_report(Warehouse(spark, data_dir), EXITED_CHANNEL)
    queries = (
        f"SELECT * FROM channel_transfer_report({day_literal(d)})"
        for d in DASHBOARD_DATES
    )
    return spark.sql(" UNION ALL ".join(queries))


def transfer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transfer report by receiving channel and specialist."""
    return transfers.transfer_dashboard(channel_transfer_report(spark, data_dir))


def channel_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the policies that moved between each pair of channels, by month."""
    return book.transition_matrix(broker_channel_history(spark, data_dir))


def month_end_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's policies and brokers at every month end."""
    return book.month_end_book(Warehouse(spark, data_dir))


def broker_book_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each broker's book forward over two years, separating net flows from transfers."""
    warehouse = Warehouse(spark, data_dir)
    start_date = date(REPORT_DATE.year - 1, 1, 31)
    return rollforward.book_rollforward(
        warehouse.table("fund_tx"),
        warehouse.table("policy_broker"),
        start_date,
        REPORT_DATE,
    )


def broker_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to a broker change for each monthly cohort of new policies."""
    return book.retention_cohorts(
        Warehouse(spark, data_dir).table("policy_broker"), REPORT_DATE
    )


def broker_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's predicted risk of a broker change alongside the actual outcome."""
    warehouse = Warehouse(spark, data_dir)
    return change_risk.change_risk(
        warehouse.table("policy_broker"),
        warehouse.table("monthly_tx"),
        LAST_QUARTER_END,
    )
