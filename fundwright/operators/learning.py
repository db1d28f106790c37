"""Probability scoring with a logistic regression trained on historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize


def with_probability(
    df: DataFrame,
    training_df: DataFrame,
    features: Sequence[str],
    outcome: str,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on `training_df` and add the probability of `outcome` as `name`.

    `features` are numeric, non-null SQL expressions valid for both DataFrames. If the training data
    lacks either class, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    # Collapse duplicates into weighted examples so solver iterations don't scale with table size.
    features_expr = (
        f"array({', '.join(f'DOUBLE({feature})' for feature in features)}) AS features"
    )
    weighted_rows = materialize(
        aggregate(
            training_df, [features_expr, f"INT({outcome}) AS label"], cases="count(*)"
        )
    )
    label_counts = dict(
        aggregate(weighted_rows, ["label"], cases="sum(cases)").collect()
    )
    if len(label_counts) < 2:
        return df.withColumn(
            name, F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
        )
    examples = weighted_rows.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="cases", regParam=1e-3, tol=1e-4).fit(examples)
    # Score with a SQL expression to stay within whole-stage codegen.
    terms = (
        f"{weight:.17e} * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    margin = f"{model.intercept:.17e} + {' + '.join(terms)}"
    return df.selectExpr("*", f"1 / (1 + exp(-({margin}))) AS {name}")
