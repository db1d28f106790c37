"""Parse and validate raw records from source fund files for staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.operators.loading import parse_columns, validate_required
from fundwright.plans.funds.loader import FUND_DIMENSION_SPEC, LOAD_NAME_EXPR
from fundwright.sources.schemas import SCHEMAS

REQUIRED_COLUMNS = ("stage_id", "fund_id", "effective_date")
FILE_COLUMNS = ("batch_id", *REQUIRED_COLUMNS, *FUND_DIMENSION_SPEC.values)


def validate_changes(records: DataFrame) -> DataFrame:
    """Cast the string `FILE_COLUMNS` to their staging types; add `reject_reason` and `is_valid`.

    Values that fail to cast become null and are flagged as `bad_value`. A batch ID too long for a
    load name gets the same reason. Otherwise, a null batch ID or `REQUIRED_COLUMNS` value is
    flagged as `missing_field`.
    """
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["fund_stage"])
        if field.name in FILE_COLUMNS
    ]
    validated = validate_required(parse_columns(records, fields), REQUIRED_COLUMNS)
    reason_expr = f"""CASE WHEN size(bad_values) > 0 OR (batch_id IS NOT NULL AND {LOAD_NAME_EXPR} IS NULL)
                          THEN 'bad_value'
                      WHEN NOT is_valid OR batch_id IS NULL THEN 'missing_field'
                 END AS reject_reason"""
    with_reason = validated.selectExpr(
        "* EXCEPT (bad_values, missing_fields, is_valid)", reason_expr
    )
    return with_reason.selectExpr("*", "reject_reason IS NULL AS is_valid")


def staging_report(staging: DataFrame) -> DataFrame:
    """Return a loader's staging rows with `batch_rows`, the row count of their batch."""
    rows = staging.drop("load")
    batch_counts = aggregate(rows, ["batch_id"], batch_rows="count(*)")
    return lookup_join(rows, batch_counts, ["batch_id"], "left")
