"""Aggregation helpers that take SQL expressions, in the style of `selectExpr`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute one column for each named SQL expression in `measures`."""
    columns = (
        F.expr(f"{expression} AS {name}") for name, expression in measures.items()
    )
    return df.groupBy(*map(F.expr, keys)).agg(*columns)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    /,
    **measures: str,
) -> DataFrame:
    """Run `aggregate`, adding a `p<percentile>` column for each approximate percentile of `value`.

    The estimates come from a mergeable sketch, so no group is sorted. Each is an actual value from
    the group, with a rank error of at most 1 / `QUANTILE_ACCURACY` of the group's size.
    """
    fractions = ", ".join(str(pct / 100) for pct in percentiles)
    sketch = f"approx_percentile({value}, array({fractions}), {QUANTILE_ACCURACY})"
    estimates = (
        f"_estimates[{index}] AS p{pct}" for index, pct in enumerate(percentiles)
    )
    grouped = aggregate(df, keys, **measures, _estimates=sketch)
    return grouped.selectExpr("*", *estimates).drop("_estimates")
