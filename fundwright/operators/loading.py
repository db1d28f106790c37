"""Row validation, type parsing and lineage columns shared by all loads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
)

from fundwright.functions.text import parse_iso_date, string_literal

LINEAGE_SCHEMA = (
    "batch_id string, is_valid boolean, provider string, data_source string"
)


class LoadStatus(IntEnum):
    """The final status of a load."""

    PASSED = 1
    FAILED = 2
    WARNING = 3


@dataclass(frozen=True)
class Lineage:
    """Metadata identifying the load that a row belongs to."""

    batch_id: str
    provider: str
    data_source: str

    def stamp(self, df: DataFrame, is_valid: str = "true") -> DataFrame:
        """Prepend the `LINEAGE_SCHEMA` columns to `df`."""
        return df.selectExpr(
            f"{string_literal(self.batch_id)} AS batch_id",
            f"{is_valid} AS is_valid",
            f"{string_literal(self.provider)} AS provider",
            f"{string_literal(self.data_source)} AS data_source",
            "*",
        )


def validate_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add `missing_fields` (the required columns that are null or empty) and `is_valid`."""
    missing_exprs = (
        f"IF(coalesce(CAST({c} AS STRING), '') = '', '{c}', NULL)"
        for c in required_cols
    )
    checked = df.selectExpr(
        "*", f"array_compact(array({', '.join(missing_exprs)})) AS missing_fields"
    )
    return checked.selectExpr("*", "size(missing_fields) = 0 AS is_valid")


def parse_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Parse string columns to the types in `fields`, listing columns that fail in `bad_values`.

    Invalid values become null. Unlike a cast, this never rounds numbers or completes partial dates.
    """
    column_exprs = {field.name: _build_parse_expr(field) for field in fields}
    failure_exprs = (
        f"IF({c} IS NOT NULL AND {expr} IS NULL, '{c}', NULL)"
        for c, expr in column_exprs.items()
    )
    column_exprs["bad_values"] = f"array_compact(array({', '.join(failure_exprs)}))"
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def _build_parse_expr(field: StructField) -> str:
    match field.dataType:
        case DateType():
            return parse_iso_date(field.name)
        case IntegralType():
            pattern = r"[+-]?\d+"
        case DecimalType(scale=scale):
            pattern = rf"[+-]?\d*(?:\.\d{{0,{scale}}}0*)?"
        case BooleanType():
            pattern = "(?i:true|false|1|0)"
        case _:
            return f"try_cast({field.name} AS {field.dataType.simpleString()})"
    full_match = rf"regexp_substr({field.name}, r'\A{pattern}\z')"
    return f"try_cast({full_match} AS {field.dataType.simpleString()})"
