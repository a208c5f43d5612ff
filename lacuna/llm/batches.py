"""Helpers for processing Arrow batches in Python workers with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Memory usage is a multiple of the input text size, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20

# Sending a batch to Python holds several copies of it off-heap. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    The arguments must be plain data of bounded size. Each Python worker builds the object once and
    caches it for as long as its tasks use the broadcast.
    """
    _limit_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            # Reference cycles in an earlier job's functions may be keeping that job's cached objects alive.
            gc.collect()
            pa.system_memory_pool().release_unused()
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def sanitize_text(text: Column | str) -> Column:
    """Normalize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives batch slices of complete, non-null texts."""
    _limit_arrow_batch_size(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield func(texts[row_slice])

    return F.arrow_udf(map_slices, return_type)(sanitize_text(text))


def slice_texts(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices covering about ``SLICE_BYTES`` of text each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive row slices, each with a total size below ``limit`` when its last row is excluded."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_numeric_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array. Null lists are treated as empty."""
    return rows.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
