"""Spark session configuration and shared scratch storage for the jobs."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming queries keep state for every key, so it must be on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default encoding, this one has row-group statistics for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Adaptive query execution regenerates the whole plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SOURCE_ARCHIVE_NAME = "fundwright-sources.zip"


def build_session(
    app_name: str = "fundwright", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `SETTINGS` and `overrides`. Resource sizing is left to the cluster."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return f"{root.rstrip('/')}/fundwright/{prefix}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix=f"fundwright-{prefix}-")


def distribute_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors via shared storage, once per application."""
    sc = spark.sparkContext
    if any(file.endswith(f"/{_SOURCE_ARCHIVE_NAME}") for file in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, 'code')}/{_SOURCE_ARCHIVE_NAME}"
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(archive_path)
