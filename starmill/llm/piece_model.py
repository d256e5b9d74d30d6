"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceNormalizer

SPACE_MARK = "\u2581"

# SentencePiece protobuf field numbers and enum values needed for encoding.
Kind = IntEnum("Kind", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. In `text`, each `SPACE_MARK` is replaced with a plain space."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. `pieces` is ordered by id, and `rewrites` holds the normalisation rules."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites: dict[str, str]
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model that marks spaces at the start of pieces."""
        model_bytes = Path(path).read_bytes()
        model_fields = _fields(model_bytes)
        trainer_spec, normaliser_spec = (
            _last_field_values(b"".join(model_fields[field_number]))
            for field_number in (_TRAINER, _NORMALISER)
        )
        pieces = [
            _parse_piece(_last_field_values(message))
            for message in model_fields[_PIECES]
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normaliser_spec.get(_ESCAPE_SPACES, True)
            or (
                model_type == _BPE
                and any(piece.kind == Kind.UNUSED for piece in pieces)
            )
        ):
            raise ValueError(
                f"This kind of SentencePiece model is not supported: {path}"
            )
        has_rules = normaliser_spec.get(_CHARACTER_MAP)
        return cls(
            pieces,
            model_type == _BPE,
            (
                dict(SentencePieceNormalizer(model_proto=model_bytes).decompile())
                if has_rules
                else {}
            ),
            bool(normaliser_spec.get(_ADD_PREFIX, True)),
            bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            trainer_spec.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, fields.get(_KIND, Kind.NORMAL.value))


def _last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers and byte strings, keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value_or_length = {1: 8, 5: 4}.get(wire_type) or read_varint()
        fields[field_number].append(
            stream.read(value_or_length) if wire_type else value_or_length
        )
    return fields
