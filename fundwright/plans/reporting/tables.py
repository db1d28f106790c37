"""Publish and refresh the transaction summary, run logs and fund dimension as catalog views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.money import MONEY_TOTAL_TYPE, money_sum
from fundwright.plans.funds.loader import FundLoader, LoadRequest, filter_by_batch
from fundwright.plans.runs.export import RunLogArchive
from fundwright.plans.transactions.summary import merge_late_legs, summary_table
from fundwright.sources.warehouse import Warehouse

# View name -> (period column, id column for the distinct count, total amount expression).
_CONTROL_TOTALS = {
    "transaction_summary": ("month_end", "product_id", money_sum("net_total")),
    "run_logs": ("log_day", "run_id", "NULL"),
    "fund_dimension": ("end_date", "fund_id", "NULL"),
}


class ReportingTables:
    """Three tables under `root`, published as catalog views in `database` or the current database.

    Views expose committed writes from any session, never superseded or uncommitted ones.
    `initial_funds` holds the fund versions that exist before the first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_funds: DataFrame,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.summary = summary_table(spark, f"{root}/summary")
        self.run_logs = RunLogArchive(spark, f"{root}/run_logs")
        self.funds = FundLoader(spark, f"{root}/funds", initial_funds)
        self._prefix = f"{database}." if database else ""
        if not self.funds.dimension.exists():
            self.funds.dimension.replace(initial_funds)
        tables = (self.summary, self.run_logs.reporting, self.funds.dimension)
        for name, table in zip(_CONTROL_TOTALS, tables):
            table.publish(self._prefix + name)

    def refresh(
        self, warehouse: Warehouse, fund_loads: Iterable[LoadRequest] = ()
    ) -> None:
        """Rewrite the changed month and log day partitions, and load the given fund batches."""
        merge_late_legs(
            warehouse.table("fund_tx"), warehouse.lookups("tx_type"), self.summary
        )
        self.run_logs.catch_up(warehouse.table("workspace_logs"))
        self.funds.dimension.refresh_views()
        for request in fund_loads:
            self.funds.stage(
                filter_by_batch(warehouse.table("fund_stage"), request.batch_id)
            )
            self.funds.load(request)

    def control_totals(self) -> DataFrame:
        """Return the current row count, distinct id count and net total per view and period."""
        queries = (
            f"""SELECT '{name}' AS table_name, {period_col} AS period_date, count(*) AS row_count,
                       count(DISTINCT {id_col}) AS distinct_ids, CAST({total_expr} AS {MONEY_TOTAL_TYPE}) AS net_total
                FROM {self._prefix}{name}
                GROUP BY {period_col}"""
            for name, (period_col, id_col, total_expr) in _CONTROL_TOTALS.items()
        )
        return self.spark.sql(" UNION ALL ".join(queries))
