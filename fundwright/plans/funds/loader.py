"""Load staged batches into the fund dimension: validate, merge, audit and purge staging."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.text import string_literal
from fundwright.operators.grouping import aggregate
from fundwright.operators.loading import LoadStatus
from fundwright.operators.scd2 import ADDED, UPDATED, DimensionSpec, merge_batch
from fundwright.sources.buckets import BucketedTable
from fundwright.sources.retries import is_data_error
from fundwright.sources.schemas import FUND_ATTRIBUTES, SCHEMAS
from fundwright.sources.tables import Table

logger = logging.getLogger(__name__)

FUND_DIMENSION_SPEC = DimensionSpec("fund_id", tuple(FUND_ATTRIBUTES))
MAX_MESSAGE_LENGTH = 1000
EMPTY_BATCH_MESSAGE = "Nothing is staged under this batch id"

# A load name is this prefix plus the batch id, because a directory name cannot be empty.
_LOAD_PREFIX = "batch-"
# The load name is null if the batch id is null or, once escaped, too long for a directory name.
_ESCAPED_ID = "url_encode(translate(batch_id, ' *', '++'))"
LOAD_NAME_EXPR = f"IF(length({_ESCAPED_ID}) <= 200, '{_LOAD_PREFIX}' || batch_id, NULL)"
_STAGING_SCHEMA = f"{SCHEMAS['fund_stage']}, reject_reason string, load string"
_AUDIT_SCHEMA = """batch_id string, file_name string, provider string, data_source string,
            table_name string, load_status smallint, added bigint, updated bigint, message string,
            archive_file_name string"""

# The audit message for each quality gate status.
QUALITY_GATE_MESSAGES = {
    LoadStatus.PASSED: "Load passed",
    LoadStatus.FAILED: "IsAtomic is true and there are invalid records",
    LoadStatus.WARNING: "Load passed but some invalid records",
}


@dataclass(frozen=True)
class LoadRequest:
    """A request to load one batch. On invalid rows, an atomic load fails and a lenient one warns.

    The remaining fields are source metadata, used only in the audit record.
    """

    batch_id: str
    atomic: bool
    file_name: str
    provider: str
    data_source: str
    archive_file_name: str

    @classmethod
    def from_registry(cls, batch_id: str, atomic: bool = False) -> LoadRequest:
        """Build a request for the default provider, the fund registry, which names files by batch."""
        file_name = f"{batch_id}.csv"
        return cls(
            batch_id,
            atomic,
            file_name,
            "registry",
            "fund_master",
            f"archive/{file_name}",
        )


class LoadFailed(Exception):
    """Raised when a batch is rejected. The batch is still audited and purged from staging."""


class FundLoader:
    """Manages batch loads across the `staging`, `dimension` and `audit` tables under `root`.

    `opening` holds the initial versions, before the first load. Loads are idempotent per batch id:
    each step is recorded under the id, so an interrupted load can be resumed by rerunning it.
    Rows that arrive after their batch's load has started are quarantined in the `set_aside` table.

    The first load writes the full dimension. Later loads rewrite only the affected funds' buckets.
    """

    def __init__(self, spark: SparkSession, root: str, opening: DataFrame) -> None:
        self.staging = Table(
            spark, f"{root}/staging", _STAGING_SCHEMA, partition="load"
        )
        self.dimension = BucketedTable(
            spark, f"{root}/dimension", SCHEMAS["fund_attrs"], FUND_DIMENSION_SPEC.key
        )
        self.audit = Table(spark, f"{root}/audit", _AUDIT_SCHEMA)
        self.set_aside = Table(spark, f"{root}/set_aside", SCHEMAS["fund_stage"])
        self._taken = Table(spark, f"{root}/taken", "stage_id bigint")
        self._opening = opening

    def stage(self, df: DataFrame, delivery_id: str = "") -> None:
        """Append rows from any batches to staging, unless `delivery_id` was already staged."""
        if not df.isEmpty():
            self.staging.append(
                df.selectExpr("*", f"{LOAD_NAME_EXPR} AS load"), delivery_id
            )

    def staged(self) -> DataFrame:
        """Return the staged rows that are pending load."""
        return self.staging.read().drop("reject_reason", "load")

    def versions(self) -> DataFrame:
        """Return the full dimension as of the last completed load."""
        return self.dimension.read() if self.dimension.exists() else self._opening

    def load(self, request: LoadRequest) -> LoadStatus:
        """Load one staged batch. If it is rejected, raise `LoadFailed` after the audit and purge.

        A new batch id with no staged rows is audited and remains available for a later load.
        """
        load_name = _LOAD_PREFIX + request.batch_id
        if not (
            self._taken.has_label(load_name) or load_name in self.staging.partitions()
        ):
            self.audit.append(
                self._audit_record(request, LoadStatus.WARNING, EMPTY_BATCH_MESSAGE)
            )
            return LoadStatus.WARNING
        batch = self._take(load_name)
        if self.audit.has_label(load_name):
            status, message = (
                self.audit.read([load_name]).select("load_status", "message").first()
            )
        else:
            status, message = self._merge(batch, load_name, request.atomic)
            self.audit.append(self._audit_record(request, status, message), load_name)
        self.staging.replace_partition(load_name, None)
        if status == LoadStatus.FAILED:
            raise LoadFailed(f"{request.batch_id}: {message}")
        return LoadStatus(status)

    def load_waiting(
        self, request_factory: Callable[[str], LoadRequest]
    ) -> dict[str, LoadStatus]:
        """Load all staged batches in batch id order, continuing past rejected batches."""
        statuses = {}
        for load_name in (
            name for name in self.staging.partitions() if name.startswith(_LOAD_PREFIX)
        ):
            batch_id = load_name.removeprefix(_LOAD_PREFIX)
            try:
                statuses[batch_id] = self.load(request_factory(batch_id))
            except LoadFailed:
                statuses[batch_id] = LoadStatus.FAILED
        return statuses

    def _take(self, load_name: str) -> DataFrame:
        """Return the rows staged before this load's first attempt, and quarantine late arrivals."""
        batch = self.staging.read().filter(f"load = {string_literal(load_name)}")
        if not self._taken.has_label(load_name):
            self._taken.append(batch, load_name)
            return batch
        claimed_ids = self._taken.read([load_name])
        late_rows = batch.join(
            claimed_ids.union(self.set_aside.read().select("stage_id")),
            "stage_id",
            "anti",
        )
        if late_count := late_rows.count():
            logger.warning(
                "%s got %d rows after it began; they are set aside",
                load_name,
                late_count,
            )
            self.set_aside.append(late_rows.distinct())
        return batch.join(claimed_ids, "stage_id", "left_semi")

    def _merge(
        self, batch: DataFrame, load_name: str, atomic: bool
    ) -> tuple[LoadStatus, str]:
        status = LoadStatus.PASSED
        if invalid_count := batch.filter("NOT is_valid").count():
            logger.warning("%s has %d invalid rows", load_name, invalid_count)
            status = LoadStatus.FAILED if atomic else LoadStatus.WARNING
        if status != LoadStatus.FAILED:
            try:
                self._write_versions(batch, load_name)
            except PySparkException as error:
                # Only data errors reject the batch. Any other error leaves it staged for a retry.
                if not is_data_error(error):
                    raise
                return LoadStatus.FAILED, str(error)
        return status, QUALITY_GATE_MESSAGES[status]

    def _write_versions(self, batch: DataFrame, load_name: str) -> None:
        merge = partial(
            merge_batch, batch=batch, spec=FUND_DIMENSION_SPEC, whole=self.versions()
        )
        if self.dimension.exists():
            self.dimension.update(
                batch.filter(f"is_valid AND {FUND_DIMENSION_SPEC.key} IS NOT NULL"),
                merge,
                load_name,
            )
        else:
            self.dimension.replace(merge(self._opening), load_name)

    def _audit_record(
        self, request: LoadRequest, status: LoadStatus, message: str
    ) -> DataFrame:
        versions = (
            self.versions().limit(0) if status == LoadStatus.FAILED else self.versions()
        )
        string_fields = {
            "batch_id": request.batch_id,
            "file_name": request.file_name,
            "provider": request.provider,
            "data_source": request.data_source,
            "table_name": "fund_attrs",
            "message": message[:MAX_MESSAGE_LENGTH],
            "archive_file_name": request.archive_file_name,
        }
        return count_batch_changes(versions, request.batch_id).selectExpr(
            "*",
            f"{status:d}S AS load_status",
            *(
                f"{string_literal(value)} AS {name}"
                for name, value in string_fields.items()
            ),
        )


def filter_by_batch(df: DataFrame, batch_id: str) -> DataFrame:
    """Filter staged rows or dimension versions to one batch."""
    return df.filter(f"batch_id = {string_literal(batch_id)}")


def count_batch_changes(dimension: DataFrame, batch_id: str) -> DataFrame:
    """Count a batch's `added` and `updated` versions in one row. A split counts once in each."""
    return filter_by_batch(dimension, batch_id).selectExpr(
        f"count_if(load_action = {ADDED}) AS added",
        f"count_if(load_action = {UPDATED}) AS updated",
    )


def evaluate_quality_gate(staging: DataFrame) -> DataFrame:
    """Return each staged batch's validation counts and expected atomic and lenient load status."""
    counts = aggregate(
        staging,
        ["batch_id"],
        valid_rows="count_if(is_valid)",
        invalid_rows="count_if(NOT is_valid)",
        unjudged_rows="count_if(is_valid IS NULL)",
        loadable_funds="count(DISTINCT IF(is_valid, fund_id, NULL))",
    )
    passed, warning = (
        string_literal(QUALITY_GATE_MESSAGES[s])
        for s in (LoadStatus.PASSED, LoadStatus.WARNING)
    )
    return counts.selectExpr(
        "*",
        f"IF(invalid_rows = 0, {LoadStatus.PASSED:d}S, {LoadStatus.FAILED:d}S) AS atomic_status",
        f"IF(invalid_rows = 0, {LoadStatus.PASSED:d}S, {LoadStatus.WARNING:d}S) AS lenient_status",
        f"IF(invalid_rows = 0, {passed}, {warning}) AS lenient_message",
    )
