"""Parse a SentencePiece model file and convert it to an equivalent ``tokenizers`` pipeline."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARK = "▁"


class Algorithm(IntEnum):
    """Model types defined by the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)

    def read_exact(num_bytes: int) -> bytes:
        if stream.tell() + num_bytes > len(message):
            raise ValueError("not a SentencePiece model: a field is cut short")
        return stream.read(num_bytes)

    def read_varint() -> int:
        [byte] = read_exact(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        match divmod(read_varint(), 8):
            case field_number, 0:
                yield field_number, read_varint()
            case field_number, 1:
                yield field_number, read_exact(8)
            case field_number, 2:
                yield field_number, read_exact(read_varint())
            case field_number, 5:
                yield field_number, read_exact(4)
            case _:
                raise ValueError("not a SentencePiece model: unknown wire type")


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    return Piece(
        fields[1].decode(),
        *struct.unpack("<f", fields.get(2, bytes(4))),
        PieceType(fields.get(3, PieceType.NORMAL)),
    )


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece vocabulary and settings needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a serialised ``ModelProto``, using the field numbers and defaults of its published schema."""
        fields = list(_iter_protobuf_fields(model_bytes))
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        model = cls(
            pieces=tuple(
                _parse_piece(value)
                for field_number, value in fields
                if field_number == 1
            ),
            algorithm=Algorithm(trainer.get(3, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_whitespaces=bool(normaliser.get(4, True)),
        )
        piece_types = {piece.kind for piece in model.pieces}
        unsupported_features = {
            "no unknown piece": PieceType.UNKNOWN not in piece_types,
            "whole words or characters as pieces": model.algorithm > Algorithm.BPE,
            "the space mark as a suffix": trainer.get(24, False),
            "unescaped spaces": not normaliser.get(5, True),
            "denormalisation rules": denormaliser.get(2),
            "user-defined BPE pieces": model.algorithm == Algorithm.BPE
            and PieceType.USER_DEFINED in piece_types,
        }
        if detected := [
            feature for feature, present in unsupported_features.items() if present
        ]:
            raise ValueError(f"cannot rebuild a model with {' and '.join(detected)}")
        return model

    @property
    def words_stand_alone(self) -> bool:
        """Whether words encode to the same ids in context as in isolation, because no piece spans a word boundary."""
        cross_word_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        return self.add_dummy_prefix and not any(
            cross_word_pattern.search(piece.text) for piece in self.pieces
        )

    def surfaces(self, control_surface: bytes) -> list[bytes]:
        """Return the decoded bytes for each token id, using ``control_surface`` for control pieces."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
            special_surfaces = {
                PieceType.CONTROL: control_surface,
                PieceType.UNKNOWN: self.unknown_surface.encode(),
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARK, " ").encode()
            )

        return list(map(decode_piece, self.pieces))

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with this model's normaliser, whitespace marker, vocabulary and byte fallback."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARK))
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        tokenizer = Tokenizer(
            self._bpe(unk_id)
            if self.algorithm == Algorithm.BPE
            else self._unigram(unk_id)
        )
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARK, prepend_scheme="never", split=False
        )
        return tokenizer

    def _unigram(self, unk_id: int) -> models.Unigram:
        # tokenizers matches every vocabulary entry against the text, whereas SentencePiece excludes special pieces.
        # Pre-tokenized text has no literal spaces, so a space prefix makes those pieces unmatchable. Byte pieces must
        # keep their names, so they get a prohibitively low score instead.
        penalty_score = 10 * min(-1.0, *(piece.score for piece in self.pieces))

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                return piece.text, piece.score
            return (
                (piece.text, penalty_score)
                if piece.kind == PieceType.BYTE
                else (f" {piece.text}", 0.0)
            )

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), unk_id, self.byte_fallback
        )

    def _bpe(self, unk_id: int) -> models.BPE:
        # The model file has no merge list: two pieces merge if their concatenation is a piece, highest score first.
        # SentencePiece breaks ties by leftmost position, so consecutive spaces merge from the left. Ranking longer
        # left parts first reproduces that.
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[unk_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
