"""Sample and log the queue handler's load metrics, and detect overload periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.dates import timestamp_literal, local_date, local_time
from fundwright.operators.grouping import aggregate
from fundwright.operators.sequences import with_running_aggregates
from fundwright.plans.events.queues import active_messages
from fundwright.plans.runs.load import running_count
from fundwright.sources.tables import CSV_OPTIONS, Table


def over_limit(count_expr: str = "running_count", limit_expr: str = "run_limit") -> str:
    """Return the SQL predicate for deferring messages. False at the limit or on null input."""
    return f"coalesce({count_expr} > {limit_expr}, false)"


class TelemetryLog:
    """CSV log of load samples, partitioned by date in `zone`. Appends never modify older files."""

    def __init__(self, spark: SparkSession, root: str, zone: str) -> None:
        schema = """TimeGenerated string, RunningPipelines int, PipelineLimit int,
                    ActiveMessages int, log_day date"""
        self.table = Table(spark, root, schema, "log_day", "csv", CSV_OPTIONS)
        self._zone = zone

    def append(self, samples: DataFrame, label: str) -> None:
        """Append samples idempotently, skipping the write if `label` was already used."""
        local_time_expr = (
            f"date_format({local_time('logged_at', self._zone)}, 'yyyy-MM-dd HH:mm:ss')"
        )
        rows = samples.selectExpr(
            local_time_expr,
            "running_count",
            "run_limit",
            "active_messages",
            local_date("logged_at", self._zone),
        )
        self.table.append(rows.toDF(*self.table.schema.names), label)

    def read(self) -> DataFrame:
        """Read all samples, setting `is_deferred` on those where a message was requeued."""
        samples = self.table.read().toDF(
            "time_generated", "running_count", "run_limit", "active_messages", "log_day"
        )
        return samples.selectExpr(
            "log_day", "* EXCEPT (log_day)", f"{over_limit()} AS is_deferred"
        )


def sample_load_metrics(
    messages: DataFrame, logs: DataFrame, run_limit: int, as_of: datetime
) -> DataFrame:
    """Return one row with the counts of running pipelines and active messages at `as_of`."""
    active_count = (
        active_messages(messages).selectExpr("count(DISTINCT message_id)").scalar()
    )
    sample = running_count(logs, as_of).selectExpr(
        f"{timestamp_literal(as_of)} AS logged_at",
        "running_count",
        f"{int(run_limit)} AS run_limit",
    )
    return sample.withColumn("active_messages", active_count)


def over_limit_episodes(samples: DataFrame) -> DataFrame:
    """Summarize each sequence of consecutive samples that exceeded the run limit."""
    valid_samples = (
        samples.filter("running_count IS NOT NULL AND run_limit IS NOT NULL")
        .selectExpr(
            "logged_at",
            "log_id",
            "running_count",
            "active_messages",
            f"{over_limit()} AS is_over",
        )
        .distinct()
    )
    # Gaps and islands: the running count of within-limit samples is constant during an episode.
    with_episode_id = with_running_aggregates(
        valid_samples, [], ["logged_at", "log_id"], calm=("sum", "INT(NOT is_over)")
    )
    episodes = aggregate(
        with_episode_id.filter("is_over"),
        ["calm"],
        first_log_id="min_by(log_id, struct(logged_at, log_id))",
        started_at="min(logged_at)",
        ended_at="max(logged_at)",
        samples="count(*)",
        peak_running="max(running_count)",
        peak_active_messages="max(active_messages)",
    )
    return episodes.drop("calm")
