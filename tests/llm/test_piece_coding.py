"""Parity tests for the rebuilt tokenizer against SentencePiece on full texts."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from crashgauge.llm import piece_coding
from crashgauge.llm.piece_coding import Encoder, decode, encode, read_model
from crashgauge.llm.piece_model import Algorithm, PieceType, PieceModel
from crashgauge.llm.queries import document_tokens
from crashgauge.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_id,
    make_document_rows,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"ab \n\t.é😀▁1",
    "  ",
    "the ",
    "<s>",
    "<unk>",
    "<0x41>",
    "中文",
    "ﬁ",
    " ",
    "​",
]


def make_random_texts(count, fragments=TEXT_FRAGMENTS):
    rng = random.Random(8)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, float):
            return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*pair) for pair in fields)


def build_test_model(
    normaliser, byte_fallback=True, more_pieces=(), algorithm=Algorithm.UNIGRAM
):
    """Build a small serialised SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(1)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    normal_pieces = [
        *"▁abthefis.<>01x4",
        "▁a",
        "ab",
        "▁ab",
        "ba",
        "th",
        "he",
        "the",
        "▁the",
        "fi",
        *more_pieces,
    ]
    pieces += [
        (text, -2 - 6 * rng.random(), PieceType.NORMAL) for text in normal_pieces
    ]
    entries = [
        (1, encode_protobuf_message((1, text.encode()), (2, score), (3, piece_type)))
        for text, score, piece_type in pieces
    ]
    return encode_protobuf_message(
        *entries,
        (2, encode_protobuf_message((3, algorithm), (35, byte_fallback))),
        (3, normaliser),
    )


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_token_ids_match_sentencepiece(spark, model, medium_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_random_texts(2000),
        generate_text(1, 200_000),
        "xy" * 50_000,
    ]
    texts += [f"a{' ' * spaces}the{' ' * spaces}" for spaces in range(70)]
    texts += [row["text"] for row in read_table_rows(medium_dir, "documents")]
    actual = collect_rows_by_id(
        document_tokens(spark, write_corpus(tmp_path, make_document_rows(texts)))
    )
    expected = SentencePieceProcessor(model_proto=model).encode(
        [text or "" for text in texts]
    )
    for doc_id, (text, ids) in enumerate(zip(texts, expected, strict=True)):
        assert list(actual[doc_id].values()) == [
            doc_id,
            ids,
            True,
            "▁" not in (text or ""),
            len(ids),
        ], repr(text)[:200]


def test_encode_decode_round_trips_without_shuffle(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]).withColumn(
        "token_ids", F.lit("mine")
    )
    decoded_df = docs_df.withColumn(
        "back", decode(encode(F.col("text"), model)["token_ids"], model)
    )
    assert (
        decoded_df.select("back", "token_ids").collect()
        == [(text or "", "mine") for text in EDGE_CASE_TEXTS] * 2
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert documents(spark, []).select(encode(F.col("text"), model)).collect() == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_proto=model)
    valid_sequences = [
        rng.choices([0, 1, 2, 28705] * 30 + list(range(400)), k=rng.randrange(8))
        for _ in range(1000)
    ]
    invalid_sequences = [None, [5, None], [-1], [32_000]]
    ids_df = create_small_dataframe(
        spark, [(ids,) for ids in valid_sequences + invalid_sequences], "ids array<int>"
    )
    actual = [text for (text,) in ids_df.select(decode(F.col("ids"), model)).collect()]
    assert actual == [
        reference.decode(ids) if ids else "" for ids in valid_sequences
    ] + [None] * len(invalid_sequences)


@pytest.mark.parametrize(
    "options",
    [
        {"normaliser": b""},
        {"normaliser": b"", "byte_fallback": False},
        {"normaliser": encode_protobuf_message((3, False), (4, False))},
        {
            "normaliser": encode_protobuf_message((4, False)),
            "more_pieces": ["the▁a", "a▁b"],
        },
        {"normaliser": b"", "byte_fallback": False, "algorithm": Algorithm.BPE},
        {"normaliser": None},
    ],
    ids=[
        "unigram",
        "unknown piece",
        "plain spaces",
        "pieces across words",
        "merges",
        "character map",
    ],
)
def test_model_variants_match_sentencepiece(options):
    if options["normaliser"] is None:
        rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        options = {
            "normaliser": rules
            + encode_protobuf_message((3, True), (4, True), (5, True))
        }
    model_proto = build_test_model(**options)
    texts = make_random_texts(
        1500, [fragment for fragment in TEXT_FRAGMENTS if fragment != "▁"]
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text, actual in zip(
        texts, Encoder(model_proto, 1)(texts).to_pylist(), strict=True
    ):
        ids = reference.encode(text)
        assert list(actual.values()) == [
            ids,
            True,
            (reference.decode(ids) if ids else "") == text,
        ], repr(text)


def test_parity_check_detects_backend_mismatch(monkeypatch):
    model_proto = build_test_model(b"")
    mismatched_tokenizer = PieceModel.parse(
        build_test_model(b"", more_pieces=["▁fish"])
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: mismatched_tokenizer)
    assert Encoder(model_proto, 1)(["the bat", "the fish", "fish"]).field(
        "parity"
    ).to_pylist() == [True, False, False]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    model_proto = build_test_model(b"")
    texts = make_random_texts(50)
    expected = Encoder(model_proto, 1)(texts).to_pylist()
    monkeypatch.setattr(piece_coding, "MEMORY_BYTES", 1000)
    small_cache_encoder = Encoder(model_proto, 1)
    assert [small_cache_encoder([text])[0].as_py() for text in texts] == expected


@pytest.mark.parametrize(
    "content",
    [b"", b"not a model", build_test_model(b"", algorithm=Algorithm.WORD)],
    ids=range(3),
)
def test_rejects_invalid_or_unsupported_model(content):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(content)
