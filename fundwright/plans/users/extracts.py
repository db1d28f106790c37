"""Flatten the service-user API's JSON files into rows.

Extracts are a DataFrame of `file_name`, `landed_at` and `file_text`, which `sources.files` builds
from a directory. Each file is one JSON document, either single-line or multiline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundwright.functions.dates import day_literal
from fundwright.functions.json_text import (
    evaluate_once,
    get_typed_field,
    with_json_object,
)
from fundwright.functions.text import parse_iso_date, trim_to_null
from fundwright.operators.grouping import aggregate
from fundwright.operators.joins import lookup_join
from fundwright.operators.loading import validate_required

# Schema of a file's `users` array. Leaf fields are binary so numbers are not coerced to strings.
USERS_SCHEMA = """array<struct<
    userRef: binary,
    name: struct<given: binary, family: binary>,
    birthDate: binary,
    services: array<struct<productCode: binary, startDate: binary, endDate: binary>>>>"""

REQUIRED_FIELDS = ("user_ref", "family_name", "birth_date")


def with_users(extracts: DataFrame) -> DataFrame:
    """Add a parsed `users` column, null unless the file is a strict JSON object with that array."""
    documents = with_json_object(extracts, "document", "file_text")
    users_expr = get_typed_field("document", "users", USERS_SCHEMA)
    return evaluate_once(documents, "users", users_expr).drop("document")


def flatten(parsed_files: DataFrame) -> DataFrame:
    """Explode `with_users` output to a row per user and service, keeping users without services."""
    users = parsed_files.selectExpr(
        "file_name", "landed_at", "posexplode(users) AS (user_index, person)"
    )
    return users.selectExpr(
        "*", "posexplode_outer(person.services) AS (service_index, service)"
    ).selectExpr(
        "file_name",
        "landed_at",
        "user_index",
        "service_index",
        f"{_clean_string_expr('person.userRef')} AS user_ref",
        f"{_clean_string_expr('person.name.given')} AS given_name",
        f"{_clean_string_expr('person.name.family')} AS family_name",
        f"{parse_iso_date(_clean_string_expr('person.birthDate'))} AS birth_date",
        f"{_clean_string_expr('service.productCode')} AS product_code",
        f"{parse_iso_date(_clean_string_expr('service.startDate'))} AS start_date",
        f"{parse_iso_date(_clean_string_expr('service.endDate'))} AS end_date",
    )


def build_service_rows(
    parsed_files: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Flatten parsed files, validate `REQUIRED_FIELDS`, and add product ids and derived columns."""
    product_ids = aggregate(
        products, ["natural_key AS product_code"], product_id="min(entity_id)"
    )
    validated = validate_required(flatten(parsed_files), REQUIRED_FIELDS)
    as_of_sql = day_literal(as_of)
    return lookup_join(validated, product_ids, ["product_code"], "left").selectExpr(
        "file_name",
        "user_index",
        "service_index",
        "user_ref",
        "nullif(concat_ws(' ', given_name, family_name), '') AS full_name",
        "birth_date",
        "product_code",
        "product_id",
        "start_date",
        "end_date",
        f"(start_date <= {as_of_sql}) IS TRUE AND (end_date < {as_of_sql}) IS NOT TRUE AS is_active",
        "is_valid",
        "missing_fields",
        "landed_at",
    )


def _clean_string_expr(column: str) -> str:
    return trim_to_null(f"CAST({column} AS STRING)")
