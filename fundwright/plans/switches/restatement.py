"""Restate closed months of the switch fact and record the differences as adjustments.

Specialists are paid on each month's data as of its close. Late-arriving legs and backdated fund
changes alter what they should have been paid.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate
from fundwright.plans.switches import fact
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import Warehouse

_COMPARISON_SCHEMA = """
    month_end date, policy_id bigint, broker_id bigint, investment_specialist_id bigint,
    closed_rows bigint, restated_rows bigint, closed_net decimal(28,2), restated_net decimal(28,2),
    net_adjustment decimal(28,2), gross_adjustment decimal(28,2), is_adjusted boolean"""


class SwitchLedger:
    """Manages the `fact`, `adjustments` and latest `comparison` tables for the months in `batches`.

    After every restatement, a month's totals at close plus its adjustments equal its totals in `fact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batches: Mapping[date, str],
        settings: fact.FactSettings,
    ) -> None:
        self.fact = fact.staging_table(spark, f"{root}/fact")
        self.comparison = Table(spark, f"{root}/comparison", _COMPARISON_SCHEMA)
        self.adjustments = Table(
            spark, f"{root}/adjustments", f"restatement string, {_COMPARISON_SCHEMA}"
        )
        self._restated = fact.staging_table(spark, f"{root}/restated")
        self._batches = batches
        self._settings = settings

    def close(
        self, warehouse: Warehouse, mart_entities: DataFrame, days_to_close: int
    ) -> None:
        """Write each open month, using legs loaded up to `days_to_close` whole UTC days after its end."""
        settings = replace(self._settings, days_to_close=days_to_close)
        fact.stage_switch_fact(
            warehouse, mart_entities, self._batches, settings, self.fact
        )

    def restate(
        self, warehouse: Warehouse, mart_entities: DataFrame, name: str
    ) -> None:
        """Recompute the fact from `warehouse`, record adjustments and atomically replace all months.

        Idempotent per `name`. An interrupted restatement is completed before the next one starts.
        """
        if not name:
            raise ValueError("A restatement needs a name")
        self._apply_last()
        restated = fact.switch_fact(
            warehouse, mart_entities, self._batches, self._settings
        )
        self._restated.replace(restated, name)
        self._apply_last()

    def _apply_last(self) -> None:
        for name in self._restated.labels()[-1:]:
            restated = self._restated.read()
            self.comparison.replace(
                compare_switch_facts(self.fact.read(), restated, self._batches), name
            )
            adjustments = self.comparison.read().filter("is_adjusted")
            self.adjustments.append(
                adjustments.withColumn("restatement", F.lit(name)), name
            )
            self.fact.replace_partitions(restated, self._batches.values(), name)


def compare_switch_facts(
    closed: DataFrame, restated: DataFrame, batches: Mapping[date, str]
) -> DataFrame:
    """Compare row counts and amounts of two switch facts per month, policy, broker and specialist."""
    combined = closed.selectExpr("*", "-1 AS side").unionByName(
        restated.selectExpr("*", "1 AS side")
    )
    totals = aggregate(
        combined.join(
            F.broadcast(fact.create_batches_df(combined.sparkSession, batches)),
            "batch_id",
        ),
        ["month_end", "policy_id", "broker_id", "investment_specialist_id"],
        closed_rows="count_if(side < 0)",
        restated_rows="count_if(side > 0)",
        closed_net=money_sum("switch_net_amount", "side < 0"),
        restated_net=money_sum("switch_net_amount", "side > 0"),
        net_adjustment=money_sum("side * switch_net_amount"),
        gross_adjustment=money_sum("side * switch_gross_amount"),
    )
    is_adjusted = (
        "closed_rows != restated_rows OR net_adjustment != 0 OR gross_adjustment != 0"
    )
    return totals.selectExpr("*", f"{is_adjusted} AS is_adjusted")
