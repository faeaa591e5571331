"""Helpers for applying vectorized functions to a text column in size-bounded batches."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

# Arrow batch size for transfers between Spark and Python, and the default chunk size for operators.
CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` without splitting any individual text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    chunk_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield texts.slice(start, end - start)


def batch_by_size(items: Iterable, size_func: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_func(item)) >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release freed memory to the OS on exit.

    Workers are reused across tasks, so an idle one would otherwise retain its peak memory through later stages.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``chunk_bytes``.

    ``func`` must return one value per text. Each task gets its own copy of it.

    Lowers the session's Arrow batch size limit to ``CHUNK_BYTES``. With Spark's default, every task
    holds several off-heap copies of tens of megabytes of text.
    """
    spark = SparkSession.active()
    if spark._jconf.arrowMaxBytesPerBatch() > CHUNK_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES)

    def process_chunks(arrays: list[pa.Array]) -> Iterator[pa.Array]:
        results = func(pa.concat_arrays(arrays))
        return (
            results[start:end]
            for start, end in pairwise(
                sizes_to_offsets([len(array) for array in arrays])
            )
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            for arrays in batch_by_size(
                chain.from_iterable(map(chunks, batches)),
                lambda array: array.nbytes,
                chunk_bytes,
            ):
                yield from process_chunks(arrays)

    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets`` along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums
