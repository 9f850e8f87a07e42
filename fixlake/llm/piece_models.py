"""Read and write SentencePiece BPE models in their protobuf format."""

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Protobuf wire types, followed by field numbers and enum values from the SentencePiece schema.
_VARINT, _FIXED64, _BYTES, _FIXED32 = 0, 1, 2, 5
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_NAME = 1
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL = 1
_UNKNOWN = 2
_USER_DEFINED = 4
_UNUSED = 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """The score of each normal piece, and whether a space is prepended to every text."""

    scores: dict[str, float]
    dummy_prefix: bool


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_model(path: str | Path) -> PieceModel:
    """Read a BPE model with byte fallback and no normalization; raise ValueError if unsupported."""
    fields = list(_iter_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer = dict(_iter_fields(dict(fields).get(_TRAINER, b"")))
    normalizer = dict(_iter_fields(dict(fields).get(_NORMALIZER, b"")))
    checks = {
        "is not BPE": trainer.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "normalises text": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1),
        "leaves spaces unmarked": not normalizer.get(_ESCAPE_SPACES, 1),
        "has custom pieces": any(
            piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"the model {path} {' and '.join(errors)}")
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    return PieceModel(scores, bool(normalizer.get(_DUMMY_PREFIX, 1)))


def serialise_model(pieces: Iterable[tuple[str, float]]) -> bytes:
    """Encode scored pieces as a BPE model with no normalization. Ids follow input order from 0."""
    entries = [
        _encode_field(_TEXT, text.encode()) + _encode_field(_SCORE, score)
        for text, score in pieces
    ]
    entries.append(_encode_field(_TEXT, b"<unk>") + _encode_field(_KIND, _UNKNOWN))
    flags = (_DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES)
    normalizer = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in flags
    )
    return (
        b"".join(_encode_field(_PIECE, entry) for entry in entries)
        + _encode_field(_TRAINER, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER, normalizer)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | _BYTES)
            + _encode_varint(len(value))
            + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | _FIXED32) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | _VARINT) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, bytes | int]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {_FIXED64: 8, _FIXED32: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 127, end
