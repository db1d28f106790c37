"""Streaming jobs that load landed files into staging and staged batches into the fund dimension."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import local_date
from fundwright.plans.funds.loader import FundLoader, LoadRequest
from fundwright.plans.users.extracts import with_users
from fundwright.streaming.job import AppendJob, ForeachBatchJob


class FileStagingJob(AppendJob):
    """Stages each landed extract exactly once, even if malformed, with its size and user count."""

    table = "staging"
    schema = """file_name string, landed_day date, byte_count bigint, user_count int,
                file_text string"""

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_users(stream).selectExpr(
            "file_name",
            f"{local_date('landed_at')} AS landed_day",
            "octet_length(file_text) AS byte_count",
            "array_size(users) AS user_count",
            "file_text",
        )


class FundDimensionLoadJob(ForeachBatchJob):
    """Stages and atomically loads fund batches as they arrive. Each batch ID loads only once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: DataFrame,
        request_factory: Callable[[str], LoadRequest] = LoadRequest.from_registry,
    ) -> None:
        super().__init__(spark, root)
        self.loader = FundLoader(spark, root, opening)
        self._request_for = request_factory

    def write(self, batch: DataFrame, label: str) -> None:
        self.loader.stage(batch, label)
        self.loader.load_waiting(self._request_for)

    def result(self) -> DataFrame:
        return self.loader.versions()
