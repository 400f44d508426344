"""Utilities for passing size-bounded text batches and broadcast models to Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from leadmill.functions.columns import ColumnOrName, as_column

_MAX_SLICE_BYTES = 6 << 20


def select_id_and_text(documents: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string, and any extra columns."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_bounded_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``_MAX_SLICE_BYTES``.

    An oversized row gets its own slice and is never split. Workers are reused across tasks, so
    unused Arrow memory is released to the OS after each slice.
    """
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + _MAX_SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_bounded_slices(byte_lengths(batch["text"])):
            yield batch[row_slice]


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column using an Arrow UDF."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_bounded_slices(byte_lengths(texts))]
        )

    return arrow_udf(apply_to_slices, result_type)(as_column(text).cast("string"))


class _PickleByValue:
    """Wrapper that serialises an object with cloudpickle.

    Broadcasts use standard pickle, which would only store a reference to the object's class.
    """

    def __init__(self, model: Any) -> None:
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
