"""Statistics on the transaction fact table: size quantiles, frequent keys and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal, end_of_month, local_date
from fundwright.functions.money import money_sum
from fundwright.operators.grouping import aggregate, aggregate_with_quantiles
from fundwright.plans.transactions.codes import filter_legs_by_type


def size_quantiles(legs: DataFrame) -> DataFrame:
    """Return the median, 90th and 99th percentiles of absolute net amount per month and type."""
    return aggregate_with_quantiles(
        legs.filter("price_date IS NOT NULL AND net_amount IS NOT NULL"),
        ["last_day(price_date) AS month_end", "transaction_type_code"],
        "abs(net_amount)",
        (50, 90, 99),
        legs="count(*)",
    )


def loading_delays(legs: DataFrame, days_to_close: int) -> DataFrame:
    """Summarize load delays in days and late-arriving legs per price month.

    A month closes `days_to_close` days after month end. Later legs restate published figures.
    """
    load_date = local_date("loaded_at")
    is_late = f"datediff({load_date}, last_day(price_date)) > {int(days_to_close)}"
    return aggregate(
        legs.filter("price_date IS NOT NULL"),
        ["last_day(price_date) AS month_end"],
        legs="count(*)",
        mean_delay_days=f"avg(datediff({load_date}, price_date))",
        max_delay_days=f"max(datediff({load_date}, price_date))",
        late_legs=f"count_if({is_late})",
        late_turnover=money_sum("abs(gross_amount)", is_late),
    )


def find_frequent_ids(legs: DataFrame, kinds: Sequence[str], share: float) -> DataFrame:
    """Return the `<kind>_id` values that appear in at least `share` of all legs, with leg counts.

    A frequent-items sketch yields at most 2 / `share` candidates per kind, with no false negatives.
    Only the candidates are then counted, so the long tail of ids is never shuffled.
    """
    candidates = legs.freqItems([f"{kind}_id" for kind in kinds], share / 2).first()
    stack_args = []
    for kind, ids in zip(kinds, candidates):
        id_list = ", ".join(str(value) for value in ids if value is not None) or "NULL"
        stack_args.append(f"'{kind}', IF({kind}_id IN ({id_list}), {kind}_id, NULL)")
    unpivoted = legs.selectExpr(
        f"stack({len(kinds)}, {', '.join(stack_args)}) AS (kind, entity_id)"
    )
    counts = aggregate(
        unpivoted.filter("entity_id IS NOT NULL"),
        ["kind", "entity_id"],
        legs="count(*)",
    )
    return counts.filter(f"legs >= {share} * {legs.count()}")


def forecast_inflows(
    legs: DataFrame, tx_types: DataFrame, end_month: date, months: int
) -> DataFrame:
    """Fit a linear trend to each fund's monthly contributions and forecast the next month.

    The series has `months` points ending at `end_month`. Months without contributions count as 0
    and add nothing to the two least-squares sums, so one exact aggregation is enough.
    """
    if months < 2:
        raise ValueError("A trend needs at least two months")
    end_date = day_literal(end_of_month(end_month))
    contributions = filter_legs_by_type(
        legs, tx_types, "group_name = 'Contributions'"
    ).filter(
        f"fund_id IS NOT NULL AND price_date <= {end_date} "
        f"AND price_date > last_day(add_months({end_date}, -{months}))"
    )
    monthly_inflows = aggregate(
        contributions,
        ["fund_id", "last_day(price_date) AS month_end"],
        inflow=money_sum("gross_amount"),
    )
    # Double each month's offset from the series midpoint so that it is always an integer.
    doubled_offset = f"({months - 1} - 2 * INT(months_between({end_date}, month_end)))"
    regression_sums = aggregate(
        monthly_inflows,
        ["fund_id"],
        active_months="INT(count(*))",
        total=money_sum("inflow"),
        moment=money_sum(f"inflow * {doubled_offset}"),
    )
    return regression_sums.selectExpr(
        "fund_id",
        "active_months",
        f"DOUBLE(total) / {months} AS mean_inflow",
        f"DOUBLE(6 * moment) / {months * (months**2 - 1)} AS slope",
        f"DOUBLE({months - 1} * total + 3 * moment) / {months * (months - 1)} AS forecast",
    )
