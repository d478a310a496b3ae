"""SentencePiece encoding and decoding of whole texts, backed by the ``tokenizers`` library.

When the model allows it, each task encodes every distinct word once, in multithreaded batches, and assembles texts
from the cached token ids. Everything the backend encodes is also encoded by SentencePiece itself to verify parity.

Both operators are column functions: they need no shuffle, treat duplicate rows alike and leave other columns unchanged.
"""

import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from crashgauge.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from crashgauge.llm.workers import apply_batch_udf, iter_slices

STANDARD_MODEL = "piece_bpe_32k.model"
THREADS = 2
BATCH_WORDS = 4096
# A worker clears its word cache once the estimated size exceeds this limit.
MEMORY_BYTES = 96 * 2**20

_BYTES_PER_WORD = 140
# Matches a single space between two characters that no normaliser converts to whitespace.
_WORD_GAP = re.compile(r" (?<=[!-~\w] )(?=[!-~\w])")
# Control tokens have no text but terminate a byte-fallback character. This invalid UTF-8 sentinel has the same effect.
_CONTROL = bytes(range(0xF8, 0x100))
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes, defaulting to ``STANDARD_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], STANDARD_MODEL)
    ).read_bytes()


class Decoder:
    """Decodes lists of token ids to text by concatenating their surface forms."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces(_CONTROL), pa.large_binary())

    def _added_spaces(self, ids: pa.ListScalar) -> int:
        """Count the leading space markers that do not correspond to a space in the text."""
        model, count = self._model, 0
        if model.add_dummy_prefix or model.remove_extra_whitespaces:
            for piece in (model.pieces[token_id.as_py()] for token_id in ids.values):
                count += piece.text.startswith(SPACE_MARK)
                if not (
                    piece.kind == PieceType.CONTROL
                    or (piece.text == SPACE_MARK and model.remove_extra_whitespaces)
                ):
                    break
        return count

    def __call__(self, id_lists: pa.Array) -> list[str | None]:
        ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces))),
            ids,
            None,
        )
        surfaces = pa.LargeListArray.from_arrays(
            np.r_[0, lengths.cumsum()], self._surfaces.take(valid_ids)
        )
        contents = pc.binary_join(
            surfaces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return [
            (
                _decode_utf8(content)[self._added_spaces(row) :]
                if row.is_valid and content is not None
                else None
            )
            for row, content in zip(id_lists, contents, strict=True)
        ]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape") for part in content.split(_CONTROL)
        )
        return _UNDECODED_BYTE.sub("\N{REPLACEMENT CHARACTER}", "".join(parts))


class Encoder:
    """Per-worker encoder that caches token ids by word."""

    def __init__(self, content: bytes, threads: int) -> None:
        # ``tokenizers`` reads both variables once per process, when it starts its thread pool.
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        model = PieceModel.parse(content)
        self._backend = model.tokenizer()
        self._decode = Decoder(model)
        self._original = SentencePieceProcessor(
            model_proto=content, num_threads=threads
        )
        self._split = (
            _WORD_GAP.split if model.words_stand_alone else lambda text: [text]
        )
        self._forget()

    def _forget(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._disputed: set[str] = set()
        self._memory = 0

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), BATCH_WORDS):
            batch = words[start : start + BATCH_WORDS]
            actual = [
                encoding.ids
                for encoding in self._backend.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            if actual != (expected := self._original.encode(batch)):
                self._disputed.update(
                    word
                    for word, a, b in zip(batch, actual, expected, strict=True)
                    if a != b
                )
            self._ids.update(
                zip(batch, (array("i", ids).tobytes() for ids in actual), strict=True)
            )
            self._memory += (
                _BYTES_PER_WORD * len(batch)
                + sum(map(len, batch))
                + 4 * sum(map(len, actual))
            )

    def __call__(self, texts: list[str]) -> pa.StructArray:
        if self._memory > MEMORY_BYTES:
            self._forget()
        word_lists = list(map(self._split, texts))
        self._learn(list(set(chain.from_iterable(word_lists)).difference(self._ids)))
        packed = [b"".join(map(self._ids.__getitem__, words)) for words in word_lists]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )
        parity = [
            not self._disputed or self._disputed.isdisjoint(words)
            for words in word_lists
        ]
        round_trip = [
            text == decoded
            for text, decoded in zip(texts, self._decode(ids), strict=True)
        ]
        flags = (pa.array(values, pa.bool_()) for values in (parity, round_trip))
        return pa.StructArray.from_arrays(
            [ids, *flags], ["token_ids", "parity", "round_trip"]
        )


@lru_cache(maxsize=1)
def _get_encoder(content: bytes, threads: int) -> Encoder:
    return Encoder(content, threads)


@lru_cache(maxsize=1)
def _get_decoder(content: bytes) -> Decoder:
    return Decoder(PieceModel.parse(content))


def encode(text: Column, model: bytes, threads: int = THREADS) -> Column:
    """Encode text as a struct of ``token_ids``, ``parity`` (matches SentencePiece) and ``round_trip`` (lossless).

    Null or empty text yields no ids. No BOS or EOS token is added, and special token names are treated as plain text.
    Text does not round-trip if the model's normalisation changes it or if it contains the space marker itself.
    """
    PieceModel.parse(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(model, threads)
        return pa.concat_arrays(
            [
                encoder([]),
                *(
                    encoder(part.fill_null("").to_pylist())
                    for part in iter_slices(texts)
                ),
            ]
        )

    return apply_batch_udf(
        encode_batch,
        "struct<token_ids: array<int>, parity: boolean, round_trip: boolean>",
        text,
    )


def decode(token_ids: Column, model: bytes) -> Column:
    """Decode token ids to text, returning null if the array is null or contains a null or out-of-vocabulary id.

    Control tokens produce no text, and each byte that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    PieceModel.parse(model)
    return apply_batch_udf(
        lambda id_lists: pa.array(_get_decoder(model)(id_lists), pa.string()),
        "string",
        token_ids,
    )
