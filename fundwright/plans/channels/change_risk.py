"""Predict the risk that a policy gets a new broker within the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal, in_lookback_window
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.learning import with_probability

# Risk is flat for about a quarter after a broker change and then decays. Policy age and number of
# past brokers are excluded: their effect reverses when many new policies change broker at once.
_FEATURES = ("log(days_with_broker + 90)", "INT(withdrew)")


def quarterly_snapshots(
    assignments: DataFrame, monthly_tx: DataFrame, as_of: date, lookback_quarters: int
) -> DataFrame:
    """Build point-in-time policy snapshots for `as_of` and the same day of earlier quarters.

    `quarters_back` identifies the snapshot. The label `moved`, whether a broker new to the policy
    started in the following quarter, is the only column that uses data after the snapshot date.
    """
    day_after_as_of = f"date_add({day_literal(as_of)}, 1)"

    def explode_snapshots(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(0, {lookback_quarters})) AS quarters_back"
        )
        snapshot_date_expr = (
            f"date_sub(add_months({day_after_as_of}, -3 * quarters_back), 1) AS seen_on"
        )
        return exploded.selectExpr("*", snapshot_date_expr)

    keys = ["policy_id", "quarters_back"]
    broker_starts = explode_snapshots(
        assignments.filter("broker_id IS NOT NULL")
    ).filter(f"start_date < add_months({day_after_as_of}, 3 - 3 * quarters_back)")
    tenure_expr = "min(IF(start_date <= seen_on, datediff(seen_on, start_date), NULL))"
    broker_tenures = aggregate(broker_starts, [*keys, "broker_id"], days=tenure_expr)
    withdrawals = explode_snapshots(
        monthly_tx.filter("contribution_type = 'W'")
    ).filter(in_lookback_window("effective_date", "seen_on", 3))
    snapshots = aggregate(
        broker_tenures.unionByName(withdrawals.select(*keys), allowMissingColumns=True),
        keys,
        days_with_broker="min(days)",
        withdrew="bool_or(broker_id IS NULL)",
        moved="bool_or(broker_id IS NOT NULL AND days IS NULL)",
    )
    return snapshots.filter("days_with_broker IS NOT NULL")


def change_risk(
    assignments: DataFrame,
    monthly_tx: DataFrame,
    as_of: date,
    training_quarters: int = 4,
) -> DataFrame:
    """Score every policy on `as_of` using a model trained on broker changes up to that date.

    The training set includes every policy in each of the last `training_quarters` quarters.
    `moved` is returned alongside `risk` so the model can be evaluated once the quarter has ended.
    """
    snapshots = materialize(
        quarterly_snapshots(assignments, monthly_tx, as_of, training_quarters)
    )
    training_df = snapshots.filter("quarters_back > 0")
    scoring_df = snapshots.filter("quarters_back = 0")
    scored = with_probability(
        scoring_df, training_df, _FEATURES, outcome="moved", name="risk"
    )
    return scored.select("policy_id", "days_with_broker", "moved", "risk")
