"""Extract switch legs and pair those that move money into a given manager's portfolios.

Each step takes a list of month ends and tags its rows with `month_end`, so a full year needs one
scan of the fact table instead of twelve.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.dates import (
    is_effective_on,
    day_literal,
    end_of_month,
    local_date,
)
from fundwright.operators.dated_joins import as_of_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample
from fundwright.plans.channels.history import specialist_coverage
from fundwright.plans.switches.portfolios import get_moves_to_manager
from fundwright.plans.transactions.codes import (
    IS_SWITCH,
    filter_legs_by_type,
    manager_class_expr,
)
from fundwright.sources.warehouse import Warehouse

# Join keys for pairing opposite legs; `size` is the absolute net amount.
PAIR_KEYS = ["policy_id", "policy_transaction_number", "size"]

_ENTITY_COLUMNS = (
    "policy_id",
    "product_id",
    "fund_id",
    "unit_holder_id",
    "broker_id",
    "investment_specialist_id",
    "investment_specialist_channel",
)
_TRANSACTION_NUMBER_COLUMNS = (
    "policy_transaction_number",
    "transaction_reference_number",
)
_AMOUNT_COLUMNS = ("gross_amount", "net_amount")
_SIDE_COLUMNS = ("wrap_fund_name", "manager_code", *_AMOUNT_COLUMNS, "mmtp_split")


def read_all_switch_legs(warehouse: Warehouse) -> DataFrame:
    """Read all switch legs from the transaction fact, with no date filter."""
    return filter_legs_by_type(
        warehouse.table("fund_tx"), warehouse.lookups("tx_type"), IS_SWITCH
    )


def split_by_sign(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into in-legs and out-legs and add `size`. Zero and null amounts are dropped."""
    legs_with_size = legs.selectExpr("*", "abs(net_amount) AS size")
    return legs_with_size.filter("net_amount > 0"), legs_with_size.filter(
        "net_amount < 0"
    )


def pair_legs(legs: DataFrame) -> DataFrame:
    """Pair distinct in-legs and out-legs with the same absolute net amount within a transaction.

    Legs are deduplicated before the join, so reloaded legs cause neither duplicate pairs nor key
    skew. A bulk switch with many legs of the same amount is spread across several tasks.
    """
    return join_opposite_legs(
        *prepare_pairing_sides(legs), PAIR_KEYS
    ).withColumnRenamed("size", "net_amount")


def prepare_pairing_sides(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project in-legs and out-legs for pairing. Out-legs omit `fund_id`, so they may become duplicates."""
    in_legs, out_legs = split_by_sign(
        legs.filter("policy_transaction_number IS NOT NULL")
    )
    in_legs = in_legs.selectExpr(
        *PAIR_KEYS,
        "fund_id AS in_fund_id",
        "transaction_reference_number AS in_reference_number",
        "price_date AS in_price_date",
    )
    out_legs = out_legs.selectExpr(
        *PAIR_KEYS, "price_date AS out_price_date", "gross_amount AS out_gross_amount"
    )
    return in_legs, out_legs


def join_opposite_legs(
    in_legs: DataFrame, out_legs: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate and join both sides, splitting keys that are skewed on either side."""
    samples = {"sample": key_sample(in_legs), "lookup_sample": key_sample(out_legs)}
    return lookup_join(in_legs.distinct(), out_legs.distinct(), join_keys, **samples)


def month_bounds(calendar: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Return each month's first and last date in the calendar, and the start of its span.

    The span includes the previous month because a switch can cross a month boundary. Months missing
    from the calendar are omitted.
    """
    days = calendar.selectExpr(
        "full_date", f"{_explode_dates_expr(month_ends)} AS month_end"
    )
    return aggregate(
        days.filter("last_day(full_date) = last_day(month_end)"),
        ["month_end"],
        first_day="min(full_date)",
        last_day="max(full_date)",
        span_start="add_months(min(full_date), -1)",
    )


def switch_legs(
    warehouse: Warehouse, month_ends: Sequence[date], house_asset_manager: str
) -> DataFrame:
    """Return the distinct switch legs in each month's span, with broker, specialist and manager class.

    The policy's broker is looked up as of the month end and is required. The specialist and the
    fund's manager are looked up as of the price date and are optional.
    """
    legs = _get_legs_in_span(warehouse, month_ends)
    attributed_legs = _attribute_legs(
        legs, key_sample(legs), warehouse, month_ends, house_asset_manager
    )
    columns = [
        "month_end",
        *_ENTITY_COLUMNS,
        "price_date",
        *_TRANSACTION_NUMBER_COLUMNS,
        "mmtp_split",
        *_AMOUNT_COLUMNS,
    ]
    return attributed_legs.select(*columns).distinct()


def switch_pairs(
    warehouse: Warehouse,
    month_ends: Sequence[date],
    manager: str,
    house_asset_manager: str,
    days_to_close: int | None = None,
) -> DataFrame:
    """Pair each month's in-legs with offsetting out-legs, for policies that moved to `manager`.

    Only switches out of third-party funds qualify; other pairs have switch amounts of 0. Out-legs
    that differ only by fund are deduplicated, while in-legs stay distinct per fund.

    If `days_to_close` is set, legs loaded more than that many whole UTC days after the month end
    are excluded.
    """
    moves = get_moves_to_manager(warehouse, manager).selectExpr(
        "* EXCEPT (current_portfolio_code, previous_portfolio_code)",
        "start_date AS portfolio_switch_date",
    )
    legs = _get_legs_in_span(warehouse, month_ends, days_to_close)
    is_in_period = "price_date >= first_day AND portfolio_switch_date >= span_start"
    history_sample = key_sample(warehouse.table("policy_attrs"))
    matched_legs = as_of_join(
        legs, moves, ["policy_id"], "price_date", history_sample=history_sample
    )
    matched_legs = matched_legs.filter(f"net_amount < 0 OR {is_in_period}")
    in_legs, out_legs = split_by_sign(
        materialize(
            _attribute_legs(
                matched_legs,
                key_sample(legs),
                warehouse,
                month_ends,
                house_asset_manager,
            )
        )
    )

    pair_columns = [
        "month_end",
        "price_date",
        *_ENTITY_COLUMNS,
        *_TRANSACTION_NUMBER_COLUMNS,
        "portfolio_switch_date",
    ]
    in_legs = in_legs.selectExpr(
        *pair_columns, "size", *_alias_side_columns("in", "current")
    )
    out_legs = out_legs.selectExpr(
        "month_end",
        *PAIR_KEYS,
        "price_date AS out_price_date",
        *_alias_side_columns("out", "previous"),
    )
    qualifying_exprs = (
        f"IF(switch_out_mmtp_split = 'TP', abs(switch_out_{column}), 0) AS switch_{column}"
        for column in _AMOUNT_COLUMNS
    )
    return join_opposite_legs(in_legs, out_legs, ["month_end", *PAIR_KEYS]).selectExpr(
        *pair_columns,
        *(f"switch_{side}_{c}" for side in ("in", "out") for c in _SIDE_COLUMNS),
        *qualifying_exprs,
    )


def _get_legs_in_span(
    warehouse: Warehouse, month_ends: Sequence[date], days_to_close: int | None = None
) -> DataFrame:
    """Return the switch legs in each month's span, materialized so the fact is scanned only once."""
    # These literal bounds are pushed down to the scan; the calendar join then narrows the range.
    min_date = (min(month_ends).replace(day=1) - timedelta(days=1)).replace(day=1)
    max_date = end_of_month(max(month_ends))
    legs = read_all_switch_legs(warehouse).filter(
        f"price_date >= {day_literal(min_date)} AND price_date <= {day_literal(max_date)}"
    )
    columns = [
        *_ENTITY_COLUMNS[:4],
        "price_date",
        *_TRANSACTION_NUMBER_COLUMNS,
        *_AMOUNT_COLUMNS,
    ]
    legs = legs.selectExpr(*columns, "loaded_at", "last_day(price_date) AS price_month")
    spans = month_bounds(warehouse.lookups("calendar"), month_ends).selectExpr(
        "*", "explode(array(last_day(span_start), last_day(month_end))) AS price_month"
    )
    span_condition = "price_date >= span_start AND price_date <= last_day"
    if days_to_close is not None:
        span_condition += f" AND datediff({local_date('loaded_at')}, month_end) <= {int(days_to_close)}"
    legs_in_span = legs.join(F.broadcast(spans), "price_month").filter(span_condition)
    return materialize(legs_in_span.drop("price_month", "loaded_at"))


def _attribute_legs(
    legs: DataFrame,
    sample: DataFrame,
    warehouse: Warehouse,
    month_ends: Sequence[date],
    house_asset_manager: str,
) -> DataFrame:
    assignments = warehouse.table("policy_broker")
    brokers = (
        assignments.selectExpr("*", f"{_explode_dates_expr(month_ends)} AS month_end")
        .filter(is_effective_on("month_end"))
        .select("month_end", "policy_id", "broker_id")
        .distinct()
    )
    # Specialists with no channel default to IS for remuneration.
    specialists = specialist_coverage(warehouse).selectExpr(
        "broker_id",
        "investment_specialist_id",
        "coalesce(specialist_channel, 'IS') AS investment_specialist_channel",
        "start_date",
        "end_date",
    )
    funds = warehouse.table("fund_attrs").select(
        "fund_id", "asset_manager_number", "start_date", "end_date"
    )
    enriched = lookup_join(legs, brokers, ["month_end", "policy_id"], sample=sample)
    enriched = as_of_join(
        enriched,
        specialists,
        ["broker_id"],
        "price_date",
        "left",
        key_sample(assignments),
    )
    enriched = as_of_join(enriched, funds, ["fund_id"], "price_date", "left", sample)
    return enriched.selectExpr(
        "*", f"{manager_class_expr(house_asset_manager)} AS mmtp_split"
    )


def _alias_side_columns(side: str, portfolio_prefix: str) -> list[str]:
    source_columns = (
        f"{portfolio_prefix}_wrap_fund_name",
        f"{portfolio_prefix}_manager_code",
        *_AMOUNT_COLUMNS,
        "mmtp_split",
    )
    return [
        f"{source} AS switch_{side}_{name}"
        for source, name in zip(source_columns, _SIDE_COLUMNS)
    ]


def _explode_dates_expr(dates: Sequence[date]) -> str:
    return f"explode(array({', '.join(map(day_literal, sorted(set(dates))))}))"
