"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair with the highest score, whereas a rank file prioritizes the
pair with the lowest rank. Each token therefore becomes a piece scored by its negative rank and
written with one character per byte, in a model with normalization disabled. No training is needed.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from vigia.llm.batches import (
    BatchFunction,
    get_bytes_and_offsets,
    make_stateful_text_udf,
)
from vigia.llm.pretokens import (
    BYTE_ALPHABET,
    TOKEN_ID_DTYPE,
    concat_by_offsets,
    to_byte_alphabet,
    make_text_encoder,
)

# Scores are 32-bit floats, which represent integers exactly only up to this limit.
MAX_VOCAB_SIZE = 1 << 24

# Enum values for the piece and model types in SentencePiece's protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2


class ByteBpeTokenizer:
    """A tokenizer for a vocabulary that maps each token's bytes to its rank, which is also its id.

    Encoding and decoding are row-wise, so they need no shuffle and preserve other columns and
    duplicate rows. A null text or id list is treated as empty, and texts are never truncated.
    There are no special tokens: their literal strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        self._model = spark.sparkContext.broadcast(serialize_model(ranks))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, packed as little-endian unsigned 32-bit integers."""
        return make_stateful_text_udf(partial(_make_encoder, self._model), "binary")(
            text
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes; out-of-vocabulary ids decode to U+FFFD."""
        return make_stateful_text_udf(partial(_make_decoder, self._model), "binary")(
            ids
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, in which each line holds a Base64-encoded token and its rank."""
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece BPE model with ranks as piece ids and the unknown piece last."""
    pieces = {rank: to_byte_alphabet(token) for token, rank in ranks.items()}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    if len(pieces) < len(ranks) or min(pieces) < 0 or max(pieces) >= MAX_VOCAB_SIZE:
        raise ValueError(
            f"ranks must be distinct and lie from 0 to {MAX_VOCAB_SIZE - 1}"
        )
    # The angle brackets are not in the byte alphabet, so no input can match these placeholders.
    entries = [
        (
            (pieces[rank], -rank, _NORMAL)
            if pieces.get(rank)
            else (f"⟨{rank}⟩", 0, _CONTROL)
        )
        for rank in range(max(pieces) + 1)
    ]
    entries.append(("⟨unknown⟩", 0, _UNKNOWN))
    serialized_pieces = (
        _encode_protobuf_message(
            {
                1: _encode_protobuf_message(
                    {1: piece.encode(), 2: float(score), 3: piece_type}
                )
            }
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = _encode_protobuf_message({3: _BPE_MODEL_TYPE, 4: len(entries)})
    # Fields 3 to 5 disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = _encode_protobuf_message(
        {1: b"identity", 3: False, 4: False, 5: False}
    )
    return b"".join(serialized_pieces) + _encode_protobuf_message(
        {2: trainer_spec, 3: normalizer_spec}
    )


def _encode_protobuf_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode fields, keyed by field number, in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _load_model(
    model: Broadcast,
) -> tuple[sentencepiece.SentencePieceProcessor, list[str]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    return processor, processor.id_to_piece(list(range(processor.get_piece_size())))


def _make_encoder(model: Broadcast) -> BatchFunction:
    processor, pieces = _load_model(model)
    ids_by_piece = {piece: (rank,) for rank, piece in enumerate(pieces)}

    def encode_pretokens(pretokens: list[str]) -> list:
        merged_ids = processor.encode(pretokens, num_threads=1) if pretokens else []
        # A pre-token that is in the vocabulary is a single token even if no merges produce it.
        return list(map(ids_by_piece.get, pretokens, merged_ids))

    return make_text_encoder(encode_pretokens)


def _make_decoder(model: Broadcast) -> BatchFunction:
    _, pieces = _load_model(model)
    codepoint_to_byte = {
        ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)
    }
    tokens = pa.array(
        (
            "�".encode()
            if piece.startswith("⟨")
            else piece.translate(codepoint_to_byte).encode("latin-1")
        )
        for piece in pieces
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(id_lists)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(tokens) - 1)
        return concat_by_offsets(tokens.take(ids), offsets // TOKEN_ID_DTYPE.itemsize)

    return decode
