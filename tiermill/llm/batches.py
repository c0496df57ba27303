"""Helpers for processing Arrow batches and NumPy arrays inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName

WORD_PATTERN = re.compile(r"[^\W_]+")

# Per-row overhead added to the text size, which also limits the number of rows in a chunk.
ROW_BYTES = 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_SIZE = "2m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes.

    Each task holds several off-heap copies of its batch, so smaller batches reduce memory use.
    """
    previous_size = spark.conf.get(_BATCH_BYTES_CONF_KEY)
    spark.conf.set(_BATCH_BYTES_CONF_KEY, _SMALL_BATCH_SIZE)
    try:
        yield
    finally:
        if previous_size != _SMALL_BATCH_SIZE:
            spark.conf.set(_BATCH_BYTES_CONF_KEY, previous_size)


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Sanitize text for Python: replace invalid UTF-8 and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices, each exceeding ``max_bytes`` by at most its last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_start_indices(offsets(sizes)[:-1] // max_bytes)
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge small batches and split large ones by ``text`` size (see :func:`iter_chunk_slices`)."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        *full_slices, last_slice = iter_chunk_slices(combined["text"], max_bytes)
        pending = [combined[last_slice]]
        yield from (combined[chunk_slice] for chunk_slice in full_slices)
    yield from pending


def map_chunks(
    text: ColumnOrName,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    max_bytes: int = 1 << 18,
) -> Column:
    """Apply ``func`` to size-limited text chunks in an Arrow UDF. Nulls become empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(texts, max_bytes)
        return pa.concat_arrays(
            [func(texts[chunk_slice].to_pylist()) for chunk_slice in slices]
        )

    return F.arrow_udf(process_batch, return_type)(to_valid_utf8(text))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        previous_row = [pending[-1][-1:]] if pending else []
        combined = pa.Table.from_batches([*previous_row, batch])
        group_starts = run_start_indices(*(combined[key].to_numpy() for key in keys))
        if len(group_starts) > 1:
            split_index = group_starts[-1] - len(previous_row)
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending = [batch[split_index:]]
        elif len(batch):
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row where any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(run_start_mask(*keys))


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    range_offsets = offsets(sizes)
    return np.repeat(starts - range_offsets[:-1], sizes) + np.arange(range_offsets[-1])
