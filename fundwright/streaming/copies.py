"""Stream deduplication that scales to large numbers of duplicates per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` with no watermark, assuming rows with the same key are identical."""
    return deduplicate_locally(stream, [key]).dropDuplicates([key])


def deduplicate_locally(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Unlike the batch version, streaming `dropDuplicates` has no map-side partial aggregation, so one
    task would receive every duplicate of a row. This step limits that to one per Arrow batch.
    Rows are compared on `keys`, or on all columns if none are given.
    """
    key_cols = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_row", [range(len(batch))]
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
