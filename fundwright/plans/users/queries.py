"""Service-user jobs that read a warehouse directory. Loads write to a new scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import LAST_MERGE
from fundwright.functions.dates import timestamp_literal
from fundwright.operators.loading import Lineage
from fundwright.plans.users.extracts import flatten, with_users
from fundwright.plans.users.store import ServiceLoader, UserDirectory
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse, filter_by_kind

EXTRACT_DATE = date(2024, 10, 31)
LINEAGE = Lineage(
    f"USERS-{EXTRACT_DATE}", provider="service_api", data_source="api_extracts"
)


def flatten_records(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Flatten the extracts to one row per user and service, without validation or lookups."""
    return flatten(with_users(Warehouse(spark, warehouse_dir).table("api_extracts")))


def service_user_ingest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load all extracts and return the loaded and quarantined rows."""
    return _load_extracts(spark, warehouse_dir).all_rows()


def validate_required(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load all extracts and list the required fields missing from each quarantined user record."""
    return _load_extracts(spark, warehouse_dir).missing_fields()


def service_user_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the users as of the last merge, upsert from the later files and return all users."""
    extracts, products = _read_extracts_and_products(spark, warehouse_dir)
    user_directory = UserDirectory(spark, new_scratch_path(spark, "users"))
    before_last_merge = f"landed_at < {timestamp_literal(LAST_MERGE)}"
    user_directory.merge(extracts.filter(before_last_merge), products, EXTRACT_DATE)
    user_directory.merge(
        extracts.filter(f"NOT {before_last_merge}"), products, EXTRACT_DATE
    )
    return user_directory.read()


def _load_extracts(spark: SparkSession, warehouse_dir: str) -> ServiceLoader:
    loader = ServiceLoader(spark, new_scratch_path(spark, "services"))
    loader.load(
        *_read_extracts_and_products(spark, warehouse_dir), EXTRACT_DATE, LINEAGE
    )
    return loader


def _read_extracts_and_products(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.table("api_extracts"), filter_by_kind(
        warehouse.entities(), "product"
    )
