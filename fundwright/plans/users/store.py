"""Target tables for loading and merging service-user extracts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import cached
from fundwright.operators.loading import LINEAGE_SCHEMA, Lineage
from fundwright.plans.users.extracts import build_service_rows, with_users
from fundwright.sources.files import FileFault
from fundwright.sources.tables import KeyedTable, Table

_SERVICE_SCHEMA = """file_name string, user_index int, service_index int, user_ref string,
              full_name string, birth_date date, product_code string, product_id bigint,
              start_date date, end_date date, is_active boolean"""
# Field order matters: the leading fields of `latest` are the sort keys for `max(latest)`.
_USER_SCHEMA = """user_ref string,
           latest struct<landed_at: timestamp, file_name: string, user_index: int,
                         full_name: string, birth_date: date, services: bigint,
                         active_services: bigint>,
           records bigint, first_landed_at timestamp"""


class ServiceLoader:
    """Loads `services`, routing invalid rows to `quarantine` and bad files to `unreadable`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.services = Table(
            spark, f"{root}/services", f"{LINEAGE_SCHEMA}, {_SERVICE_SCHEMA}"
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            f"batch_id string, {_SERVICE_SCHEMA}, is_valid boolean, missing_fields array<string>",
        )
        unreadable_schema = "batch_id string, file_name string, fault string"
        self.unreadable = Table(spark, f"{root}/unreadable", unreadable_schema)

    def load(
        self, extracts: DataFrame, products: DataFrame, as_of: date, lineage: Lineage
    ) -> None:
        """Load one batch of extracts. Idempotent per batch id, so a failed load can be rerun."""
        batch_id = lineage.batch_id
        with cached(with_users(extracts).drop("file_text")) as parsed_files:
            read_fault = (
                F.col("fault") if "fault" in parsed_files.columns else F.lit(None)
            )
            reason = F.coalesce(read_fault, F.lit(FileFault.MALFORMED.value))
            bad_files = parsed_files.filter("users IS NULL").withColumn("fault", reason)
            self.unreadable.append(
                bad_files.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            rows = build_service_rows(parsed_files, products, as_of)
            invalid = rows.filter("NOT is_valid")
            valid = rows.filter("is_valid").drop("is_valid")
            self.quarantine.append(
                invalid.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            self.services.append(lineage.stamp(valid), batch_id)

    def all_rows(self) -> DataFrame:
        """Return the union of loaded and quarantined rows, distinguished by `is_valid`."""
        invalid = self.quarantine.read().drop("batch_id", "missing_fields")
        return self.services.read().select(*invalid.columns).unionByName(invalid)

    def missing_fields(self) -> DataFrame:
        """Return one row per quarantined record and missing field, to report to the sender."""
        fields = self.quarantine.read().selectExpr(
            "file_name",
            "user_index",
            "user_ref",
            "explode(missing_fields) AS missing_field",
        )
        return fields.distinct()


class UserDirectory:
    """Stores the latest record for each service user and tracks which files have been merged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._users = KeyedTable(spark, f"{root}/users", _USER_SCHEMA, ["user_ref"])
        self._files = Table(spark, f"{root}/files", "file_name string")

    def merge(self, extracts: DataFrame, products: DataFrame, as_of: date) -> None:
        """Upsert the valid records from files not yet merged. Files may arrive out of order."""
        # Files count as merged only once the users are committed under the same label.
        merged_files = self._files.read(self._users.labels())
        new_extracts = extracts.join(merged_files, "file_name", "left_anti")
        label = uuid.uuid4().hex
        self._files.append(new_extracts, label)
        with cached(
            _merge_user_records(
                _build_user_records(
                    build_service_rows(with_users(new_extracts), products, as_of)
                )
            )
        ) as updates:
            existing_users = self._users.read().join(updates, "user_ref", "left_semi")
            self._users.upsert(
                _merge_user_records(existing_users.unionByName(updates)), label
            )

    def read(self) -> DataFrame:
        """Return each user's latest record, record count and earliest landing time."""
        users = self._users.read().select(
            "user_ref", "latest.*", "records", "first_landed_at"
        )
        return users.drop("landed_at", "user_index")


def _build_user_records(service_rows: DataFrame) -> DataFrame:
    record_columns = ["landed_at", "file_name", "user_index", "full_name", "birth_date"]
    return aggregate(
        service_rows.filter("is_valid"),
        ["user_ref", *record_columns],
        services="count(service_index)",
        active_services="count_if(is_active)",
    ).selectExpr(
        "user_ref",
        f"struct({', '.join(record_columns)}, services, active_services) AS latest",
        "1L AS records",
        "landed_at AS first_landed_at",
    )


def _merge_user_records(users: DataFrame) -> DataFrame:
    return aggregate(
        users,
        ["user_ref"],
        latest="max(latest)",
        records="sum(records)",
        first_landed_at="min(first_landed_at)",
    )
