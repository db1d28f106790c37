"""Read a landing directory as one row per file, regardless of its age, name, size or state.

Spark's file sources skip empty files and names that start with `_` or `.`, hold the listing in one
process's memory, and fail on the first unreadable file. This module lists, copies and reads files
in Spark tasks, and records per-file errors in the `fault` column.

A file's `path` is relative to the directory and stored as bytes. `file_name` is its text form, with
backslashes and invalid UTF-8 bytes escaped as in Python so that names stay unique.
"""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from enum import StrEnum
from functools import reduce
from itertools import chain
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundwright.functions.dates import to_micros
from fundwright.operators.intermediate import materialize_partitions
from fundwright.sources.folders import Folder

LISTING_SCHEMA = "path binary, file_name string, landed_at timestamp"
ARCHIVED_FILE_SCHEMA = (
    f"{LISTING_SCHEMA}, archive_path binary, byte_count bigint, fault string"
)
ROWS_PER_BATCH, BYTES_PER_BATCH = 10_000, 16 * 2**20
# Maximum size of a file or CSV record read into memory. Spark's JSON variants have the same limit.
MAX_TEXT_BYTES = 128 * 2**20
# Years 1 to 9999, in Unix epoch seconds.
_VALID_EPOCH_SECONDS = range(-62_135_596_800, 253_402_300_800)


class FileFault(StrEnum):
    """The reason a file could not be ingested."""

    VANISHED = "vanished"
    UNREADABLE = "unreadable"
    NOT_UTF8 = "not_utf8"
    TOO_LARGE = "too_large"
    MALFORMED = "malformed"


class _FileReadError(Exception):
    """A landed file could not be read. Unlike a write failure, this does not fail the job."""


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file currently in `folder` using `read_files`."""
    return read_files(list_files(spark, folder), folder)


def list_files(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Materialize a `LISTING_SCHEMA` row per file under `folder`, excluding paths in `known`.

    The tree is traversed breadth-first, with each level's subdirectories distributed across tasks.
    A subdirectory that cannot be listed is treated as a file and later reported as unreadable.

    One task lists a whole directory, so it reads only names. If a file's modification time needs a
    separate request, `landed_at` stays null until the parallel copy or read tasks fetch it.
    """
    source = Folder.at(spark, folder)

    def list_entries(prefix: bytes) -> Iterator[tuple]:
        try:
            for path, is_dir, mtime_nanos in source.entries(prefix):
                path, kind = (path + b"/", "folder") if is_dir else (path, "file")
                yield path, get_file_name(path), _to_timestamp_micros(mtime_nanos), kind
        except OSError as error:
            if not prefix:
                raise
            if not isinstance(error, FileNotFoundError):
                yield prefix, get_file_name(prefix), None, "file"

    pending_dirs = spark.range(1, numPartitions=1).select(F.lit(b"").alias("path"))
    listings = []
    while True:
        entries = _flat_map_rows(
            pending_dirs, list_entries, f"{LISTING_SCHEMA}, kind string"
        )
        if known is not None:
            entries = entries.join(known.select("path"), "path", "left_anti")
        entries_by_kind = materialize_partitions(entries, "kind", ["file", "folder"])
        listings.append(entries_by_kind["file"])
        if not entries_by_kind["folder"].inputFiles():
            return reduce(DataFrame.union, listings)
        pending_dirs = _repartition_listing(entries_by_kind["folder"].select("path"))


def find_replaced_files(listing: DataFrame, folder: str) -> DataFrame:
    """Return `LISTING_SCHEMA` rows for files whose mtime matches none of their `listing` rows."""
    source = Folder.at(listing.sparkSession, folder)

    def stat_file(path: bytes) -> Iterator[tuple]:
        if (mtime := _get_mtime_micros(source, path)) is not None:
            yield path, get_file_name(path), mtime

    current_listing = _flat_map_rows(
        _repartition_listing(listing.select("path")).distinct(),
        stat_file,
        LISTING_SCHEMA,
    )
    return current_listing.join(
        listing, ["path", "file_name", "landed_at"], "left_anti"
    )


def archive_files(
    listing: DataFrame,
    folder: str,
    archive_dir: str,
    prefix: bytes = b"",
    quiet_for: timedelta = timedelta(0),
) -> DataFrame:
    """Copy each listed file to `archive_dir` in chunks and return `ARCHIVED_FILE_SCHEMA` rows.

    A file keeps its path if the archive supports it, and otherwise gets a hashed name.
    `archive_path` is null if the file could not be read.

    Args:
        prefix: Prepended to each archive path to avoid overwriting an earlier copy.
        quiet_for: A file modified within this interval of now, or during the copy, is assumed to
            be still being written and is omitted from the result.
    """
    source, target = (
        Folder.at(listing.sparkSession, root) for root in (folder, archive_dir)
    )

    def copy_file(
        path: bytes, file_name: str, landed_at: datetime | None
    ) -> Iterator[tuple]:
        metadata = file_name, landed_at or _get_mtime_micros(source, path)
        decoder = codecs.getincrementaldecoder("utf-8")()
        byte_count = 0
        fault = None
        chunks = _pieces(source, path)
        try:
            first_chunk = next(chunks, b"")
            try:
                archive_path, file = prefix + path, target.create(prefix + path)
            except OSError:
                archive_path = (
                    b"renamed-" + hashlib.sha256(prefix + path).hexdigest().encode()
                )
                file = target.create(archive_path)
            with file:
                for chunk in chain([first_chunk], chunks, [b""]):
                    byte_count += file.write(chunk)
                    try:
                        decoder.decode(chunk, final=not chunk)
                    except UnicodeDecodeError:
                        fault = FileFault.NOT_UTF8
        except _FileReadError as error:
            archive_path, byte_count, fault = None, None, error.args[0]
        yield path, *metadata, archive_path, byte_count, fault

    def copy_if_stable(path: bytes, *metadata: object) -> list[tuple]:
        initial_mtime = _get_mtime_micros(source, path)
        # Allow for sender clock skew, but don't let a far-future mtime block a file indefinitely.
        if initial_mtime is not None and abs(
            time.time_ns() // 1000 - initial_mtime
        ) < to_micros(quiet_for):
            return []
        archived_rows = list(copy_file(path, *metadata))
        return (
            archived_rows
            if _get_mtime_micros(source, path) in (initial_mtime, None)
            else []
        )

    files = _repartition_listing(listing.select("path", "file_name", "landed_at"))
    return _flat_map_rows(
        files, copy_if_stable if quiet_for else copy_file, ARCHIVED_FILE_SCHEMA
    )


def read_files(listing: DataFrame, folder: str, trusted: bool = False) -> DataFrame:
    """Return each listed file's `file_name`, `landed_at` and either its `file_text` or its `fault`.

    Set `trusted` for a directory that the job owns. An existing but unreadable file then indicates
    a storage failure and fails the job.
    """
    source = Folder.at(listing.sparkSession, folder)
    max_bytes = MAX_TEXT_BYTES

    def read_file(
        path: bytes, file_name: str, landed_at: datetime | None
    ) -> Iterator[tuple]:
        metadata = file_name, landed_at or _get_mtime_micros(source, path)
        content, text, fault = bytearray(), None, None
        try:
            for chunk in _pieces(source, path):
                content += chunk
                if len(content) > max_bytes:
                    raise _FileReadError(FileFault.TOO_LARGE)
            text = content.decode()
        except UnicodeDecodeError:
            fault = FileFault.NOT_UTF8
        except _FileReadError as error:
            fault = error.args[0]
            if trusted and fault == FileFault.UNREADABLE:
                raise
        yield *metadata, text, fault

    files = _repartition_listing(listing.select("path", "file_name", "landed_at"))
    schema = "file_name string, landed_at timestamp, file_text string, fault string"
    return _flat_map_rows(files, read_file, schema)


def read_csv_files(
    listing: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV records from a trusted directory, returning `file_name` and `columns` as strings.

    Files must follow RFC 4180 and have each of `columns` exactly once in their header. File size is
    unlimited, but a record may not exceed `MAX_TEXT_BYTES` characters. Unquoted empty fields are
    null. An invalid file ends with a row that has a `fault` and no data, and callers must discard
    that file's earlier rows.
    """
    source = Folder.at(listing.sparkSession, folder)
    max_chars = MAX_TEXT_BYTES

    def read_file(path: bytes, file_name: str) -> Iterator[tuple]:
        try:
            with io.TextIOWrapper(source.open(path), "utf-8-sig", newline="") as text:
                records = _parse_csv_records(text, max_chars)
                header = next(records, [])
                if any(header.count(column) != 1 for column in columns):
                    raise csv.Error(
                        "A column is missing from the header, or is in it twice"
                    )
                column_indices = [header.index(column) for column in columns]
                for record in records:
                    if len(record) != len(header):
                        raise csv.Error("A record does not fit the header")
                    yield file_name, None, *(record[index] for index in column_indices)
            return
        except (csv.Error, UnicodeDecodeError):
            fault = FileFault.MALFORMED
        except FileNotFoundError:
            fault = FileFault.VANISHED
        except _FileReadError as error:
            fault = error.args[0]
        yield file_name, fault, *[None] * len(columns)

    schema = ", ".join(f"{name} string" for name in ("file_name", "fault", *columns))
    return _flat_map_rows(
        _repartition_listing(listing.select("path", "file_name")), read_file, schema
    )


def get_file_name(path: bytes) -> str:
    """Decode a path to its `file_name`, escaping backslashes and invalid UTF-8 bytes."""
    return path.replace(b"\\", b"\\\\").decode(errors="backslashreplace")


def _parse_csv_records(text: TextIO, max_chars: int) -> Iterator[list[str | None]]:
    """Yield records, skipping blank lines. Fail before fully reading a record over `max_chars`."""
    record_chars = 0

    def read_lines() -> Iterator[str]:
        nonlocal record_chars
        while line := text.readline(max_chars + 1 - record_chars):
            record_chars += len(line)
            if record_chars > max_chars:
                raise _FileReadError(FileFault.TOO_LARGE)
            yield line

    csv.field_size_limit(max_chars)
    for record in csv.reader(read_lines(), quoting=csv.QUOTE_NOTNULL, strict=True):
        record_chars = 0
        if record:
            yield record


def _get_mtime_micros(folder: Folder, path: bytes) -> int | None:
    try:
        return _to_timestamp_micros(folder.modified_nanos(path))
    except OSError:
        return None


def _to_timestamp_micros(nanos: int | None) -> int | None:
    """Convert an mtime to microseconds, or None if out of range (senders can set any value)."""
    is_valid = nanos is not None and nanos // 10**9 in _VALID_EPOCH_SECONDS
    return nanos // 1000 if is_valid else None


def _pieces(folder: Folder, path: bytes) -> Iterator[bytes]:
    try:
        with folder.open(path) as file:
            while chunk := file.read(2**20):
                yield chunk
    except FileNotFoundError as error:
        raise _FileReadError(FileFault.VANISHED) from error
    except OSError as error:
        raise _FileReadError(FileFault.UNREADABLE) from error


def _repartition_listing(rows: DataFrame) -> DataFrame:
    """Repartition by path with a fixed count, so AQE cannot coalesce small but I/O-heavy tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, emitting Arrow batches of bounded size."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            for output_row in func(*row.values()):
                buffer.append(output_row)
                buffer_size += sum(
                    len(value) for value in output_row if isinstance(value, str)
                )
                if len(buffer) >= ROWS_PER_BATCH or buffer_size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return rows.mapInArrow(process_batches, schema)
