"""Estimate active unit holders and group holders linked by shared policies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.operators.graphs import connected_components
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.plans.flows.inflows import IS_FLOW

# Sketches of 2^15 buckets take 32 kB at most and have a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def estimate_active_holders(monthly_tx: DataFrame) -> DataFrame:
    """Estimate distinct holders with a flow, per product, for each month and its trailing year.

    Scans the fact table once into monthly HyperLogLog sketches, then unions them for each year.
    """
    sketches = aggregate(
        monthly_tx.filter(f"{IS_FLOW} AND unit_holder_id IS NOT NULL"),
        ["product_id", "last_day(effective_date) AS active_in"],
        holders=f"hll_sketch_agg(unit_holder_id, {HLL_LG_CONFIG_K})",
    )
    estimates = aggregate(
        sketches.selectExpr("*", "explode(sequence(0, 11)) AS age"),
        ["product_id", "last_day(add_months(active_in, age)) AS month_end"],
        month_holders="max(IF(age = 0, hll_sketch_estimate(holders), NULL))",
        year_holders="hll_sketch_estimate(hll_union_agg(holders))",
    )
    return estimates.filter("month_holders IS NOT NULL")


def group_linked_holders(monthly_tx: DataFrame) -> DataFrame:
    """Group unit holders into connected components based on shared policies.

    Each holder is linked to the policy's minimum holder ID (the anchor). This yields the same
    components with one edge per holding; linking all pairs is quadratic for umbrella policies.
    """
    policy_holders = monthly_tx.filter("unit_holder_id IS NOT NULL").select(
        "policy_id", "unit_holder_id"
    )
    holdings = materialize(policy_holders.distinct())
    anchors = aggregate(holdings, ["policy_id"], anchor="min(unit_holder_id)")
    with_anchor = materialize(
        lookup_join(holdings, anchors, ["policy_id"]).drop("policy_id")
    )

    edges = with_anchor.filter("unit_holder_id != anchor").toDF("a", "b")
    components = connected_components(edges).toDF("unit_holder_id", "component")
    holders = aggregate(
        with_anchor, ["unit_holder_id"], policies="count_if(unit_holder_id = anchor)"
    )
    members = materialize(
        holders.join(components, "unit_holder_id", "left").selectExpr(
            "unit_holder_id",
            "policies",
            "coalesce(component, unit_holder_id) AS component",
        )
    )
    groups = aggregate(
        members,
        ["component"],
        group_id="min(unit_holder_id)",
        group_holders="count(*)",
        group_policies="sum(policies)",
    )
    return lookup_join(members, groups, ["component"]).drop("policies", "component")
