"""Cluster policies by contribution and withdrawal patterns."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal, in_lookback_window
from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.plans.flows.inflows import FLOW_MONTHS

# Row filter for each feature in a policy's profile.
_PROFILE_CONDITIONS = {
    "log_ls": "transaction_type = 'LS'",
    "log_do": "transaction_type = 'DO'",
    "log_withdrawn": "contribution_type = 'W'",
}


def build_flow_profiles(monthly_tx: DataFrame, end_date: date) -> DataFrame:
    """Compute log-scaled twelve-month totals per policy for both inflow types and withdrawals."""
    recent_tx = monthly_tx.filter(
        in_lookback_window("effective_date", day_literal(end_date), FLOW_MONTHS)
    )
    feature_exprs = {
        name: f"log1p({money_sum('abs(gross_amount)', condition)})"
        for name, condition in _PROFILE_CONDITIONS.items()
    }
    return aggregate(recent_tx, ["policy_id"], **feature_exprs)


def cluster_flow_profiles(
    monthly_tx: DataFrame, end_date: date, segments: int, seed: int = 0
) -> DataFrame:
    """Assign each flow profile a zero-based k-means `segment`.

    The model is fitted on distinct profiles weighted by policy count. Dormant policies therefore
    collapse to one point and cannot be chosen as multiple initial centroids. Training runs until
    convergence, with no effective iteration limit.
    """
    profiles = materialize(build_flow_profiles(monthly_tx, end_date))
    weighted_profiles = materialize(
        aggregate(profiles, list(_PROFILE_CONDITIONS), policies="count(*)")
    )
    if len(weighted_profiles.take(2)) < 2:
        return profiles.selectExpr("*", "0 AS segment")
    assembler = VectorAssembler(
        inputCols=list(_PROFILE_CONDITIONS), outputCol="features"
    )
    kmeans = KMeans(
        k=segments, weightCol="policies", predictionCol="segment", tol=1e-3, seed=seed
    )
    # Each iteration lowers the cost, so convergence is guaranteed.
    kmeans.setMaxIter(2**31 - 1)
    model = kmeans.fit(assembler.transform(weighted_profiles))
    return model.transform(assembler.transform(profiles)).drop("features")
