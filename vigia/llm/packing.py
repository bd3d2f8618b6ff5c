"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each document and records its offset within its partition. Prefix sums of
the per-partition token counts then give each document a global offset without shuffling any
tokens, and the second pass splits the token stream into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from vigia.llm.batches import (
    BatchFunction,
    to_binary_array,
    to_python_list,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    slices,
)
from vigia.llm.pretokens import TOKEN_ID_DTYPE, pack_token_ids, make_text_encoder
from vigia.llm.tables import sanitized_text
from vigia.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

_TOKENIZED_SCHEMA = "doc_id long, part int, position long, doc_tokens long, ids binary"
_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per segment, the part of a document that falls within a single sequence.

    Each text is encoded with the given `tokenizers` JSON file and terminated with `end_id`. A
    segment holds `length` token ids in `ids`, beginning at `start` in the document and at `offset`
    in sequence `sequence_id`. Every sequence except the last is full.

    A null or empty text encodes to just `end_id`, and a long text spans multiple sequences. All
    rows are packed, including duplicates and rows with a null id. Other columns are ignored.
    Documents keep the input's partition order, which is stable across task retries because the
    first pass is materialized.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    sc = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenize = partial(_tokenize_batches, sc.broadcast(file.read()), end_id)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    tokenized = materialize(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA), "tokens")
    # Collects only one token count per input partition.
    totals = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    partition_sizes = np.array(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    )
    return tokenized.mapInArrow(
        partial(
            _split_into_segments,
            sc.broadcast(sizes_to_offsets(partition_sizes)),
            length,
        ),
        _SEGMENTS_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, *, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `n_tokens`, `ids` padded to `length`, `doc_ids`, `boundaries`.

    The last sequence is not padded if its size is a power of two, since it already batches well.
    """
    segment_struct = struct("offset", "length", "doc_id", "start", "ids")
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) > 1, length - n_tokens).otherwise(0).cast("int")
    )
    padding = unhex(repeat(lit(_token_id_to_bytes(pad_id).hex()), pad_length))
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(segment_struct)).alias("held"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            concat(
                aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
                padding,
            ).alias("ids"),
            col("held.doc_id").alias("doc_ids"),
            transform("held", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()


def _tokenize_batches(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, position = None, 0
    for batch in batches:
        encode = encode or _make_encoder(definition.value)
        row_offset = 0
        for texts in slices(batch["text"]):
            ids = pc.binary_join_element_wise(
                encode(texts), _token_id_to_bytes(end_id), b""
            )
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_offset : row_offset + len(texts)],
                    "part": np.full(
                        len(texts), TaskContext.get().partitionId(), np.int32
                    ),
                    "position": position + sizes_to_offsets(token_counts)[:-1],
                    "doc_tokens": token_counts,
                    "ids": ids,
                }
            )
            position = position + token_counts.sum()
            row_offset = row_offset + len(texts)


def _split_into_segments(
    part_starts: Broadcast, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts = batch["doc_tokens"].to_numpy()
        doc_starts = (
            part_starts.value[batch["part"].to_numpy()] + batch["position"].to_numpy()
        )
        segment_counts = (
            (doc_starts + token_counts - 1) // length - doc_starts // length + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), segment_counts)
        sequence_ids = concat_ranges(doc_starts // length, segment_counts)
        segment_starts = np.maximum(sequence_ids * length, doc_starts[doc_indices])
        segment_lengths = (
            np.minimum(
                (sequence_ids + 1) * length, (doc_starts + token_counts)[doc_indices]
            )
            - segment_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": segment_starts - doc_starts[doc_indices],
                "length": segment_lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": sequence_ids,
                "offset": segment_starts % length,
                "ids": to_binary_array(
                    get_bytes_and_offsets(batch["ids"])[0].view(TOKEN_ID_DTYPE),
                    sizes_to_offsets(segment_lengths),
                ),
            }
        )


def _make_encoder(definition: str) -> BatchFunction:
    """Build a batch encoder for any tokenizer, with per-word caching for plain byte-level ones."""
    tokenizer = _load_tokenizer(definition)

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in to_python_list(texts)
        )
        return pack_token_ids(encoding.ids for encoding in encodings)

    if not _is_plain_byte_level(tokenizer):
        return encode_full_texts
    tokenize = tokenizer.model.tokenize
    encode_by_word = make_text_encoder(
        lambda pretokens: (
            [token.id for token in tokenize(pretoken)] for pretoken in pretokens
        )
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(texts: pa.Array) -> pa.Array:
        # Added tokens, such as an end-of-text marker, take precedence over the split pattern.
        has_added_token = pa.array(
            [
                any(token in text for token in added_tokens)
                for text in to_python_list(texts)
            ]
        )
        ids = encode_by_word(texts)
        if has_added_token.true_count:
            return pc.replace_with_mask(
                ids, has_added_token, encode_full_texts(texts.filter(has_added_token))
            )
        return ids

    return encode


def _load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, tokenizers.models.BPE):
        # Disable the cache: it outlives the model, so a reused worker would leak megabytes per task.
        tokenizer.model._resize_cache(0)
    return tokenizer


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
    )
