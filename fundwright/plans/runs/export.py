"""Export run logs from the log store to daily partitions and load them into a reporting table."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.functions.dates import timestamp_literal, local_date
from fundwright.operators.grouping import aggregate
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import filter_by_kind

_SCHEMA = """log_id bigint, log_day date, logged_at timestamp, run_id string, retry_of string,
             job_name string, run_status string, message string"""


class RunLogArchive:
    """The raw `export` table and the deduplicated `reporting` table, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.export = Table(spark, f"{root}/export", _SCHEMA, partition="log_day")
        self.reporting = Table(spark, f"{root}/reporting", _SCHEMA, partition="log_day")

    def refresh(
        self, logs: DataFrame, date_range: tuple[date, date] | None = None
    ) -> None:
        """Export and load the days in `date_range` (inclusive), or all logged days by default.

        Partitions are fully overwritten, so a rerun picks up late logs without adding duplicates.
        """
        if date_range is None:
            self.export.replace_partitions(_get_run_logs(logs), label=uuid.uuid4().hex)
        else:
            start, end = date_range
            self._export(
                logs, [start + timedelta(days=n) for n in range((end - start).days + 1)]
            )
        self._load()

    def catch_up(self, logs: DataFrame) -> None:
        """Export and load only the days whose source log ids differ from the exported ones."""
        fingerprint_aggs = {
            "logs": "count(*)",
            "checksum": "sum(CAST(xxhash64(log_id) AS DECIMAL(20)))",
        }
        source, exported = (
            aggregate(df, ["log_day"], **fingerprint_aggs)
            for df in (_get_run_logs(logs), self.export.read())
        )
        self._export(logs, [row.log_day for row in source.subtract(exported).collect()])
        self._load()

    def _export(self, logs: DataFrame, days: list[date]) -> None:
        if not days:
            return
        since = timestamp_literal(datetime.combine(min(days), time.min, UTC))
        until = timestamp_literal(datetime.combine(max(days), time.max, UTC))
        run_logs = _get_run_logs(
            logs.filter(f"logged_at >= {since} AND logged_at <= {until}")
        )
        self.export.replace_partitions(
            run_logs.filter(run_logs.log_day.isin(days)), days, uuid.uuid4().hex
        )

    def _load(self) -> None:
        """Load all pending exports, including any left by an interrupted run."""
        pending_labels = set(self.export.labels()) - set(self.reporting.labels())
        for label in pending_labels:
            days = list(
                map(
                    date.fromisoformat, self.export.partitions([label], with_empty=True)
                )
            )
            run_logs = self.export.read().filter(F.col("log_day").isin(days))
            self.reporting.replace_partitions(run_logs.distinct(), days, label)
        if not pending_labels:
            self.reporting.refresh_views()


def _get_run_logs(logs: DataFrame) -> DataFrame:
    return filter_by_kind(logs, "run").selectExpr(
        "*", f"{local_date('logged_at')} AS log_day"
    )
