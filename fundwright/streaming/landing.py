"""Landing folder ingestion: each file is archived, loaded and audited exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.loading import Lineage, LoadStatus
from fundwright.plans.funds.changes import FILE_COLUMNS, validate_changes
from fundwright.plans.funds.loader import FundLoader
from fundwright.plans.users.store import ServiceLoader
from fundwright.session import new_scratch_path, distribute_library
from fundwright.sources.files import (
    ARCHIVED_FILE_SCHEMA,
    archive_files,
    list_files,
    read_csv_files,
    read_files,
    find_replaced_files,
)
from fundwright.sources.folders import is_within_folder
from fundwright.sources.tables import Table

# Number of loads between compactions of the ingested-files table, so that a poll opens few files.
LOADS_PER_MERGE = 32

_AUDIT_SCHEMA = """file_name string, byte_count bigint, load_status smallint, added bigint,
            quarantined bigint, fault string"""


class FolderListener(ABC):
    """Copies files from `landing` to `archive`, loads them, and maintains `audit` under `root`.

    Files are identified by name only, regardless of age or size. They count as ingested once
    archived and are loaded from the archive, so an interrupted poll can be recovered even if the
    producer has since deleted the originals.

    Files should arrive atomically, for example by being moved into place. If the producer writes in
    place, set `quiet_for` to defer each file until it has been unmodified for that long.

    The audit table counts each file's valid rows as `added` and its invalid rows as `quarantined`.
    A `fault` in one file does not affect the others. A missing or unreadable file is audited as
    failed once, and is still ingested if a later poll can read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        quiet_for: timedelta = timedelta(0),
    ) -> None:
        distribute_library(spark)
        self.spark = spark
        self.landing = str(landing)
        self.archive = f"{root}/archive"
        if is_within_folder(spark, root, landing) or is_within_folder(
            spark, landing, self.archive
        ):
            raise ValueError(
                f"A listener under {root} would take its own files from {landing}"
            )
        self._quiet_for = quiet_for
        self.audit = Table(spark, f"{root}/audit", _AUDIT_SCHEMA)
        self._taken = Table(spark, f"{root}/taken", ARCHIVED_FILE_SCHEMA)

    def poll(self) -> None:
        """Complete any interrupted load, then ingest new files."""
        self._finish()
        ingested_df = self._taken.read()
        new_files_df = list_files(
            self.spark, self.landing, ingested_df.filter("archive_path IS NOT NULL")
        )
        if new_files_df.inputFiles():
            self._take(new_files_df, ingested_df)

    def take_corrected(self) -> None:
        """Re-ingest files that failed entirely and have since been replaced by the producer.

        The failed loads produced no rows, so this creates no duplicates. The failed copy and its
        audit record are retained, and the new copy is archived in a subfolder named after the load.
        """
        self._finish()
        ingested_df = self._taken.read()
        status_df = aggregate(
            self.audit.read(), ["file_name"], failed="every(fault IS NOT NULL)"
        )
        archived_df = ingested_df.filter("archive_path IS NOT NULL")
        failed_df = archived_df.join(
            status_df.filter("failed"), "file_name", "left_semi"
        )
        self._take(
            find_replaced_files(failed_df, self.landing), ingested_df, again=True
        )

    def start(self, every: str) -> StreamingQuery:
        """Poll `every` interval, such as `"1 minute"`, until the returned query is stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            ticks.writeStream.foreachBatch(lambda *_: self.poll())
            .option("checkpointLocation", new_scratch_path(self.spark, "ticks"))
            .trigger(processingTime=every)
            .start()
        )

    @abstractmethod
    def _load(self, files: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Load the listed files from the archive. Must be idempotent for a given `label`.

        Returns the `file_name` and `is_valid` of each row, and each failed file with its `fault`.
        """

    def _take(
        self, listing_df: DataFrame, taken: DataFrame, again: bool = False
    ) -> None:
        """Archive, load and audit files as the next load. `taken` lists those of earlier loads."""
        load_number = 1 + sum(
            int(last_label.partition("-")[2])
            for last_label in self._taken.labels(last=1)
        )
        label = f"landing-{load_number:08d}"
        prefix = f"corrected-{label}/".encode() if again else b""
        attempts_df = archive_files(
            listing_df, self.landing, self.archive, prefix, self._quiet_for
        )
        new_entries_df = materialize(
            attempts_df.join(taken, ["path", "fault"], "left_anti")
        )
        if not new_entries_df.isEmpty():
            if load_number % LOADS_PER_MERGE == 0:
                self._taken.replace(taken)
            self._taken.append(new_entries_df, label)
            self._finish()

    def _finish(self) -> None:
        """Load and audit the latest batch of ingested files, unless it is already audited."""
        for label in self._taken.labels(last=1):
            if not self.audit.has_label(label):
                files = self._taken.read([label])
                readable_df = files.filter("fault IS NULL")
                archived_df = readable_df.selectExpr(
                    "archive_path AS path", "file_name", "landed_at"
                )
                self.audit.append(
                    _build_audit_records(files, *self._load(archived_df, label)), label
                )


class ServiceExtractListener(FolderListener):
    """Loads service-user extracts into the tables of a `ServiceLoader` under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        products: DataFrame,
        as_of: date,
        provider: str,
        quiet_for: timedelta = timedelta(0),
    ) -> None:
        super().__init__(spark, landing, root, quiet_for)
        self.loader = ServiceLoader(spark, root)
        self._products = products
        self._as_of = as_of
        self._provider = provider

    def _load(self, files: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        extracts_df = read_files(files, self.archive, trusted=True)
        lineage = Lineage(label, self._provider, data_source=self.landing)
        self.loader.load(extracts_df, self._products, self._as_of, lineage)
        valid_df, invalid_df, failed_df = (
            table.read([label])
            for table in (
                self.loader.services,
                self.loader.quarantine,
                self.loader.unreadable,
            )
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True), failed_df


class FundFileListener(FolderListener):
    """Stages CSV files of fund changes for `loader`. Each file is staged in full or not at all."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        loader: FundLoader,
        quiet_for: timedelta = timedelta(0),
    ) -> None:
        super().__init__(spark, landing, root, quiet_for)
        if self.audit.root == loader.audit.root:
            raise ValueError("The listener and the loader need a folder each")
        self.loader = loader

    def _load(self, files: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        raw_df = materialize(read_csv_files(files, self.archive, FILE_COLUMNS))
        failed_df = raw_df.filter("fault IS NOT NULL")
        parsed_df = lookup_join(
            raw_df, failed_df.select("file_name"), ["file_name"], "left_anti"
        )
        changes_df = validate_changes(parsed_df)
        self.loader.stage(changes_df, label)
        return changes_df, failed_df


def _build_audit_records(
    files: DataFrame, rows: DataFrame, failed_df: DataFrame
) -> DataFrame:
    combined_df = files.select("file_name", "byte_count", "fault")
    for df in (
        rows.select("file_name", "is_valid"),
        failed_df.select("file_name", "fault"),
    ):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return aggregate(
        combined_df,
        ["file_name"],
        byte_count="max(byte_count)",
        load_status=f"""CASE WHEN count(fault) > 0 THEN {LoadStatus.FAILED:d}S
                             WHEN NOT bool_and(is_valid) THEN {LoadStatus.WARNING:d}S
                             ELSE {LoadStatus.PASSED:d}S END""",
        added="count_if(is_valid)",
        quarantined="count_if(NOT is_valid)",
        fault="max(fault)",
    )
