"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uniformly distributed unsigned integers. The mapping is bijective."""
    # Shifts and multipliers come from the SplitMix64 finalizer.
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds every value."""
    return values.astype(
        np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a list array. The input must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into chunks to bound memory. Excluding its last item, each chunk is smaller than ``target_size``."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their zero-based offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying. Inverse of ``to_utf8_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split an array into consecutive chunks of about ``target_bytes`` each, keeping individual texts intact."""
    return (
        texts[chunk]
        for chunk in chunk_slices(np.diff(to_utf8_buffers(texts)[1]), target_bytes)
    )


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting only ``chunk_size`` rows at a time to bound memory."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    payload_column: str,
    target_bytes: int = 1 << 20,
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow batches. Inverse of ``batches_to_rows``.

    A batch is emitted once its estimated size, including the length of ``payload_column``, reaches ``target_bytes``.
    """
    rows = iter(rows)
    payload_index = schema.get_field_index(payload_column)
    while True:
        batch_rows, batch_bytes = [], 0
        while batch_bytes < target_bytes and (row := next(rows, None)):
            batch_rows.append(row)
            batch_bytes += 8 * len(row) + len(row[payload_index])
        if not batch_rows:
            return
        yield pa.record_batch(list(zip(*batch_rows)), schema)


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators, and each would retain its peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
