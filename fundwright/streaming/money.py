"""Streaming transaction jobs: switch leg pairing and running inflow totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.money import safe_divide
from fundwright.operators.grouping import aggregate
from fundwright.plans.flows.inflows import INFLOW_TOTALS, IS_INFLOW
from fundwright.plans.switches.pairing import PAIR_KEYS, prepare_pairing_sides
from fundwright.plans.transactions.codes import IS_SWITCH, filter_legs_by_type
from fundwright.streaming.copies import deduplicate_locally
from fundwright.streaming.job import AppendJob, UpsertJob
from fundwright.streaming.salts import StreamSalts


class SwitchPairingJob(AppendJob):
    """Pair opposite switch legs as `pair_legs` does, however late the second leg arrives.

    An unsalted leg is stored in a single state partition. A bulk switch is salted across tasks if
    it is new and in the backlog when the job starts. All switches of a policy are salted if, on the
    first start, the policy had a bulk switch or was listed in `bulk_policies`.
    """

    table = "pairs"
    schema = """policy_id bigint, policy_transaction_number string, net_amount decimal(18,2),
                in_fund_id bigint, in_reference_number string, in_price_date date,
                out_price_date date, out_gross_amount decimal(18,2)"""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        types: DataFrame,
        bulk_policies: Sequence[int] = (),
    ) -> None:
        super().__init__(spark, root)
        self._types = types
        ids_sql = ", ".join(f"{policy_id:d}" for policy_id in bulk_policies)
        self._bulk = (
            spark.sql(f"VALUES {ids_sql} AS bulk (policy_id)") if ids_sql else None
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        legs = filter_legs_by_type(stream, self._types, IS_SWITCH).drop("loaded_at")
        salts = StreamSalts(self.checkpoint, PAIR_KEYS, owner=["policy_id"])
        sides = prepare_pairing_sides(legs)
        salts.settle(*sides, foreseen=self._bulk)
        in_legs, out_legs = (deduplicate_locally(side).distinct() for side in sides)
        return salts.join(in_legs, out_legs).withColumnRenamed("size", "net_amount")


class PolicyInflowsJob(UpsertJob):
    """Upsert each policy's running inflow totals and in-house share."""

    table = "totals"
    schema = """policy_id bigint, inflow_rows bigint, last_inflow_date date,
                total_inflows decimal(28,2), mm_flows decimal(28,2), tp_flows decimal(28,2),
                mm_share double"""
    keys = ("policy_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        totals = aggregate(
            stream.filter(IS_INFLOW),
            ["policy_id"],
            inflow_rows="count(*)",
            last_inflow_date="max(effective_date)",
            **INFLOW_TOTALS,
        )
        return totals.selectExpr(
            "*", f"{safe_divide('mm_flows', 'total_inflows')} AS mm_share"
        )
