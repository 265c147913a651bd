"""Parse a SentencePiece model from its protocol buffer, without generated classes."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Model types, piece types and the field numbers below follow the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5


class Piece(NamedTuple):
    """A vocabulary entry whose index is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields that affect encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    marks_word_ends: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the bytes of a `.model` file, raising ValueError if they are not a valid model."""
        try:
            model = _parse_fields(content)
            pieces = [_parse_piece(_parse_singular_fields(piece)) for piece in model[1]]
            trainer, normaliser = (
                _parse_singular_fields(b"".join(model[number])) for number in (2, 3)
            )
        except (IndexError, KeyError, TypeError, struct.error) as error:
            raise ValueError("this is not a SentencePiece model") from error
        if not any(piece.kind == UNKNOWN for piece in pieces):
            raise ValueError("the model has no unknown piece")
        return cls(
            pieces,
            algorithm=trainer.get(3, UNIGRAM),
            marks_word_ends=bool(trainer.get(24, False)),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_whitespaces=bool(normaliser.get(4, True)),
            escape_whitespaces=bool(normaliser.get(5, True)),
        )


def _parse_piece(fields: dict) -> Piece:
    score = struct.unpack("<f", fields.get(2, bytes(4)))[0]
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _parse_fields(message).items()}


def _parse_fields(message: bytes) -> dict[int, list]:
    """Map each field number to its values: integers for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {_FIXED_64: 8, _FIXED_32: 4, _SIZED: None}[tag & 7]
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
            if offset > len(message):
                raise IndexError("a field runs past the end")
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
