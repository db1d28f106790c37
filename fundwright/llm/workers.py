"""Run this package's vectorized functions as Arrow UDFs in the executors' Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundwright.session import distribute_library

# The vectorized functions need tens of bytes of working memory per byte of text.
SLICE_BYTES = 2**20
# An executor holds several off-heap copies of each batch while sending it to a worker.
BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the session's Arrow batch size at `BATCH_BYTES`."""
    distribute_library(spark)
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` to the `text` column, producing one `return_type` value per row.

    `func` receives whole texts in slices of about `SLICE_BYTES`, followed by the corresponding
    values of `extra_cols`. Null texts are passed as empty strings.
    """
    texts = F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )
    return map_slices([texts, *extra_cols], pc.binary_length, func, return_type)


def map_slices(
    columns: Sequence[Column | str],
    size_func: Callable[[pa.Array], pa.Array],
    func: Callable[..., pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to slices of rows whose first column totals about `SLICE_BYTES`.

    Each slice's result is yielded immediately, so a worker holds little more than one input batch.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            sizes = size_func(arrays[0]).fill_null(0).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
            boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(sizes)]
            for start, end in zip(boundaries, boundaries[1:]):
                yield func(*(array[start:end] for array in arrays))
            pa.default_memory_pool().release_unused()

    return apply_to_slices(*columns)
