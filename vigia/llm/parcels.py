"""Serialize document batches into compressed blobs for jobs that must shuffle full texts.

A serialized batch takes a fraction of the shuffle size of its rows and preserves their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullif, struct

from vigia.llm.batches import SLICE_BYTES, chunk_by_size
from vigia.llm.tables import sanitized_text
from vigia.sources.scratch import materialize


def materialize_text_batches(docs: DataFrame) -> DataFrame:
    """Return a unique `batch` id and serialized `content` for every few megabytes of text in `docs`.

    The result is materialized, so a retried task reads the same batches with the same ids.
    """
    sanitized_if_changed = nullif(sanitized_text(), col("text").cast("string"))
    rows = docs.select(struct("*").alias("row"), sanitized_if_changed.alias("mended"))
    return materialize(
        rows.mapInArrow(_serialize_batches, "batch long, content binary"), "parcels"
    )


def opened(content: pa.Scalar) -> tuple[pa.Array, pa.Array]:
    """Deserialize a batch into its document structs and their `sanitized_text` values."""
    batch = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
    return batch["row"], _extract_texts(batch)


def _extract_texts(batch: pa.RecordBatch) -> pa.Array:
    """Return the sanitized texts, which are stored separately only if they differ from the original."""
    sanitized = batch["mended"]
    return pc.coalesce(
        sanitized, batch["row"].field("text").cast(sanitized.type, safe=False)
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_ids = count(TaskContext.get().partitionId() << 32)
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(_extract_texts(batch)).to_numpy(), SLICE_BYTES
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=write_options) as writer:
                writer.write_batch(batch[chunk])
            yield pa.record_batch(
                {"batch": [next(batch_ids)], "content": [sink.getvalue().to_pybytes()]}
            )
