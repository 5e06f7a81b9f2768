"""SentencePiece encoding and decoding that exactly matches the reference library."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import add_struct_fields
from inningscast.llm.kernels.piece_model import (
    PIECE_TYPES,
    NORMAL,
    PieceCodec,
    PieceModel,
)
from inningscast.llm.tasks import map_texts, broadcast_with_code

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece ``.model`` file on the driver.

    Only BPE models with byte fallback and no text normalisation are supported, as used by most
    language models. Any other raises ``ValueError``, since its output could differ from the library.
    """
    model = _parse_protobuf_message(Path(path).read_bytes())
    trainer, normaliser = (
        _parse_last_field_values(b"".join(model[field]))
        for field in (_TRAINER, _NORMALISER)
    )
    entries = [_parse_last_field_values(entry) for entry in model[_PIECES]]
    piece_types = [entry.get(_KIND, NORMAL) for entry in entries]
    pieces = [entry[_TEXT].decode() for entry in entries]
    normal_pieces = {
        piece for piece, piece_type in zip(pieces, piece_types) if piece_type == NORMAL
    }
    unsupported = {
        "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "maps characters": normaliser.get(_CHARACTER_MAP) or any(model[_DENORMALISER]),
        "removes extra spaces": normaliser.get(_REMOVE_EXTRA_SPACES, True),
        "leaves spaces unmarked": not normaliser.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(piece_types) - set(PIECE_TYPES),
        "merges characters that are no pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} is not supported: it {', '.join(reasons)}")
    return PieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=piece_types,
        add_dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` text column.

    The vocabulary is broadcast, so no shuffle is needed. No BOS or EOS tokens are added. A null or
    empty text produces no ids and decodes to an empty string. Each row is encoded independently, in
    linear time and without truncation. Empty input produces empty output.
    """
    codec = broadcast_with_code(docs.sparkSession, PieceCodec(model))

    def encode(texts: list[bytes]) -> pa.StructArray:
        fields = {"token_ids": codec.value.encoder.encode(texts)}
        if round_trip:
            fields["decoded"] = codec.value.decoder.decode(fields["token_ids"])
        return pa.record_batch(fields).to_struct_array()

    result_type = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return add_struct_fields(docs, map_texts(named(text_col), encode, result_type))


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` text, which is null if the id array is null or has a null or unknown id."""
    codec = broadcast_with_code(df.sparkSession, PieceCodec(model))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.value.decoder.decode, batches)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(named(ids_col)))


def _parse_protobuf_message(data: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: integers for varints, otherwise raw bytes."""
    fields, position = defaultdict(list), 0
    while position < len(data):
        tag, position = _read_varint(data, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(data, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(data, position)
            value = data[position : position + size]
            position = position + size
        fields[field_number].append(value)
    return fields


def _parse_last_field_values(data: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_message(data).items()
    }


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1
