"""Helpers for Arrow UDFs that process batches of text a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BatchFunction = Callable[[pa.Array], pa.Array]

# Intermediate arrays are up to 70x the size of the input text, so this bounds worker memory.
_SMALL_SLICE_BYTES = 1 << 19
# For operations that run once per distinct word in a slice, and so benefit from larger slices.
SLICE_BYTES = 2 << 20

_CACHE_BYTES = 16 << 20


def make_text_udf(
    compute: BatchFunction, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `compute` to slices of texts, treating null as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in slices(texts, _SMALL_SLICE_BYTES)]
        )

    return arrow_udf(process_batch, return_type)


def make_stateful_text_udf(
    compute_factory: Callable[[], BatchFunction], return_type: str
) -> Callable[[Column], Column]:
    """Like `make_text_udf`, but `compute_factory` builds the batch function once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for texts in batches:
            compute = compute or compute_factory()
            yield from map(compute, slices(texts))

    return arrow_udf(process_batches, return_type)


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `target_bytes` without splitting any text, treating null as empty."""
    texts = texts.fill_null("")
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes):
        yield texts[chunk]
    # Arrow's memory pool retains freed memory, which NumPy and the tokenizers cannot reuse.
    pa.default_memory_pool().release_unused()


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks that each exceed `limit` by at most their last item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the element `offsets`, without copying it."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` into lists of the given `sizes`."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in `values` and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def remembering(
    compute: BatchFunction, most_bytes: int = _CACHE_BYTES
) -> BatchFunction:
    """Memoize `compute` over arrays of distinct words, so that it runs only on cache misses.

    When the cache exceeds `most_bytes`, only the words from the latest call are retained, since
    they include the most frequent ones.
    """
    cache: pa.RecordBatch | None = None

    def compute_entries(words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "value": compute(words)})

    def cached_compute(words: pa.Array) -> pa.Array:
        nonlocal cache
        if cache is None:
            cache = compute_entries(words)
            return cache["value"]
        # Build the hash table on the small input and probe it with the much larger cache.
        input_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(cache) + np.arange(len(misses))
            cache = pa.concat_batches([cache, compute_entries(words.take(misses))])
        requested_entries = cache.take(cache_indices)
        if cache.nbytes > most_bytes:
            cache = requested_entries
        return requested_entries["value"]

    return cached_compute
