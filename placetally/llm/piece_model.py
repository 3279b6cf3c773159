"""A SentencePiece model file, read from its protobuf and rebuilt with the tokenizers library."""

import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from placetally.llm.character_map import CharacterMap

SPACE_MARKER = "▁"
# Placeholder for a control piece until the text is decoded. This byte never occurs in valid UTF-8.
CONTROL_BYTE = b"\xff"

# Field numbers from sentencepiece_model.proto, grouped by message.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5

UNIGRAM, BPE = 1, 2
# Sizes in bytes of the fixed-width protobuf wire types.
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings of a unigram or BPE model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a serialised model, raising ``ValueError`` if it is invalid or unsupported."""
        try:
            model = _read_message(data)
            pieces = [_read_piece(piece) for piece in model[PIECES]]
            trainer_spec = _read_last_field_values(b"".join(model[TRAINER_SPEC]))
            normalizer_spec = _read_last_field_values(b"".join(model[NORMALIZER_SPEC]))
        except (IndexError, KeyError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        if not any(piece.kind == PieceKind.UNKNOWN for piece in pieces):
            raise ValueError(
                "not a SentencePiece model: it has no piece for unknown text"
            )
        if trainer_spec.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
            ESCAPE_SPACES, True
        ):
            raise ValueError(
                f"only models that begin words with {SPACE_MARKER} are supported"
            )
        return cls(
            pieces=pieces,
            is_unigram=trainer_spec.get(MODEL_TYPE, UNIGRAM) == UNIGRAM,
            byte_fallback=bool(trainer_spec.get(BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer_spec.get(REMOVE_EXTRA_SPACES, True)),
        )

    @property
    def splits_at_words(self) -> bool:
        """True if no piece spans a word boundary."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def user_defined(self) -> list[str]:
        """The user-defined pieces, which are never normalised or split."""
        return [
            piece.text for piece in self.pieces if piece.kind == PieceKind.USER_DEFINED
        ]

    def normaliser(self) -> list[Callable[[str], str]]:
        """Return the enabled normalisation steps in order: character map, then whitespace cleanup."""
        steps = (
            [CharacterMap(self.character_map, self.user_defined)]
            if self.character_map
            else []
        )
        if self.trims_spaces:
            collapse_spaces = normalizers.Replace(Regex(" {2,}"), " ")
            strip_spaces = normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
            steps.append(
                normalizers.Sequence([collapse_spaces, strip_spaces]).normalize_str
            )
        return steps

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer that replaces spaces with markers and segments already normalised text."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        if not self.is_unigram:
            tokenizer.add_tokens(
                [AddedToken(text, normalized=True) for text in self.user_defined]
            )
        elif self.byte_fallback:
            # Byte fallback looks up pieces by name, so split literal text like "<0x41>" to avoid a match.
            byte_piece_pattern = Regex(r"<(?=0x\h\h>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_piece_pattern, "merged_with_previous"
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            match piece.kind:
                case PieceKind.CONTROL:
                    return CONTROL_BYTE
                case PieceKind.UNKNOWN:
                    return self.unknown_surface
                case PieceKind.BYTE:
                    byte = bytes([int(piece.text.strip("<>"), 16)])
                    return "�".encode() if byte == CONTROL_BYTE else byte
                case _:
                    return piece.text.replace(SPACE_MARKER, " ").encode()

        return [decode_piece(piece) for piece in self.pieces]

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceKind.UNKNOWN
        )

    def _unigram(self) -> models.Model:
        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (PieceKind.NORMAL, PieceKind.BYTE):
                return piece.text, piece.score
            if piece.kind == PieceKind.USER_DEFINED:
                return piece.text, 0.0
            # Input spaces become markers, so a space prefix stops text from matching a control piece.
            return f" {piece.text}", piece.score

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by that piece's score."""
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceKind.NORMAL
        }
        merges = [
            (text[:split_pos], text[split_pos:])
            for text in scores
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        ]
        # On tied scores the leftmost pair merges first, so prefer the longer left piece within a run.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            cache_capacity=0,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def disable_normaliser(data: bytes) -> bytes:
    """Disable the model's normalisation by appending protobuf fields, which override earlier ones."""
    overrides = [
        CHARACTER_MAP << 3 | 2,
        0,
        ADD_DUMMY_PREFIX << 3,
        0,
        REMOVE_EXTRA_SPACES << 3,
        0,
    ]
    return data + bytes([NORMALIZER_SPEC << 3 | 2, len(overrides), *overrides])


def _read_piece(data: bytes) -> Piece:
    fields = _read_last_field_values(data)
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode(),
        score,
        PieceKind(fields.get(PIECE_KIND, PieceKind.NORMAL)),
    )


def _read_last_field_values(data: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _read_message(data).items()
    }


def _read_message(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise raw bytes."""
    fields = defaultdict(list)
    pos = 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if wire_type == 2
                else (_WIRE_TYPE_WIDTHS[wire_type], pos)
            )
            (value,), pos = struct.unpack_from(f"{size}s", data, pos), pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1
