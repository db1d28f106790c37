"""Book of business size by channel, and policy transitions between channels and brokers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import is_effective_on, day_literal
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.plans.channels.history import (
    consultant_channels,
    get_consultant_broker_periods,
)
from fundwright.sources.warehouse import Warehouse

RETENTION_DAYS = (90, 180, 365)


def transition_matrix(history: DataFrame) -> DataFrame:
    """Count monthly channel transitions in a `channel_history`, with each destination's share."""
    transitions = history.filter("channel != previous_channel")
    keys = ["month_end", "previous_channel", "channel"]
    # A bitmask with one bit per day of the month deduplicates a policy's same-day transitions.
    per_policy = aggregate(
        transitions.selectExpr("*", "last_day(start_date) AS month_end"),
        [*keys, "policy_id"],
        days="bit_count(bit_or(shiftleft(1L, day(start_date))))",
    )
    return aggregate(
        per_policy, keys, moves="sum(days)", policies="count(*)"
    ).selectExpr(
        "*",
        "moves / sum(moves) OVER (PARTITION BY month_end, previous_channel) AS move_share",
    )


def month_end_book(warehouse: Warehouse) -> DataFrame:
    """Count distinct policies and brokers per channel on each month's last date in `calendar`.

    An assignment whose broker has no channel on that date is counted under a null channel.
    """
    months = aggregate(
        warehouse.lookups("calendar"), ["last_day(full_date)"], day="max(full_date)"
    )
    month_ends = months.selectExpr("collect_list(day)").scalar()

    def explode_month_ends(periods: DataFrame) -> DataFrame:
        return (
            periods.withColumn("month_ends", month_ends)
            .selectExpr("*", "explode(month_ends) AS month_end")
            .filter(is_effective_on("month_end"))
            .drop("month_ends", "start_date", "end_date")
        )

    channels = consultant_channels(warehouse).filter("channel IS NOT NULL")
    consultant_brokers = explode_month_ends(get_consultant_broker_periods(warehouse))
    broker_channels = as_of_join(
        consultant_brokers, channels, ["consultant_id"], "month_end"
    )
    book = lookup_join(
        explode_month_ends(warehouse.table("policy_broker")),
        broker_channels.drop("consultant_id").distinct(),
        ["broker_id", "month_end"],
        "left",
    )
    return aggregate(
        book,
        ["month_end", "channel"],
        policies="count(DISTINCT policy_id)",
        brokers="count(DISTINCT broker_id)",
    )


def retention_cohorts(assignments: DataFrame, as_of: date) -> DataFrame:
    """Summarize the time until a policy first gets a new broker, by opening-month cohort."""
    known_assignments = assignments.filter(
        f"broker_id IS NOT NULL AND start_date <= {day_literal(as_of)}"
    )
    broker_starts = aggregate(
        known_assignments, ["policy_id", "broker_id"], arrived="min(start_date)"
    )
    # Each policy's window partition has at most one row per calendar day.
    over_clause = "OVER (PARTITION BY policy_id ORDER BY arrived)"
    policy_openings = (
        broker_starts.select("policy_id", "arrived")
        .distinct()
        .selectExpr(
            "arrived",
            f"lag(arrived) {over_clause} IS NULL AS is_opening",
            f"datediff(lead(arrived) {over_clause}, arrived) AS days_to_move",
        )
        .filter("is_opening")
    )
    return aggregate(
        policy_openings,
        ["trunc(arrived, 'month') AS cohort_month"],
        policies="count(*)",
        **{
            f"moved_{days}": f"count_if(days_to_move <= {days})"
            for days in RETENTION_DAYS
        },
        moved_ever="count(days_to_move)",
        mean_days_to_move="avg(days_to_move)",
    )
