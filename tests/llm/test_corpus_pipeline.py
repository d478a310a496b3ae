"""End-to-end tests of the five pipeline stages on a synthetic corpus with known defects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from crashgauge.llm.piece_coding import read_model
from crashgauge.llm.queries import read_corpus_table
from crashgauge.sources.tables import save_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    write_corpus,
)

GOOD = range(90)
JUNK = range(90, 130)
COPY = 130
NEAR_COPY = 131
LEAK = 132
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "fingerprint",
    "place",
    "blob_id",
    "findings",
    "size",
    "copies",
    "encoded",
)


def run_pipeline_stages(spark, data_dir):
    df = read_corpus_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = df
        df = save_table(stage(spark, df, data_dir), f"{data_dir}/{name}")
        assert df.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
        stage_outputs.append(df.toArrow().to_pylist())
    return stage_outputs


@pytest.fixture(scope="module")
def texts():
    clean_texts = [generate_text(n, 20_000 if n == 1 else 150) for n in GOOD]
    corrupted_texts = [generate_text(n, 80).replace(" ", "$$$ ") for n in JUNK]
    return [
        *clean_texts,
        *corrupted_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f'{generate_text(500, 200)} password = "madeup-123" {generate_text(501, 9)}',
    ]


@pytest.fixture(scope="module")
def results(spark, texts, tmp_path_factory):
    rows = make_document_rows(texts, source=lambda n: "abc"[n % 3])
    labels = [(n, int(n in GOOD)) for n in range(0, 130, 2)]
    return run_pipeline_stages(
        spark, write_corpus(tmp_path_factory.mktemp("planted"), rows, labels)
    )


def test_removes_only_low_quality_and_duplicate_documents(results):
    doc_ids_by_stage = [sorted(row["doc_id"] for row in rows) for rows in results[:3]]
    assert doc_ids_by_stage == [
        [*GOOD, COPY, NEAR_COPY, LEAK],
        [*GOOD, LEAK],
        [*GOOD, LEAK],
    ]


def test_redaction_changes_only_secrets(results, texts):
    for row in results[2]:
        expected_text = texts[row["doc_id"]].replace("madeup-123", "[REDACTED]")
        assert (row["text"], row["n_chars"]) == (expected_text, len(expected_text))


def test_mixing_upsamples_small_sources_to_epoch_limit(results):
    doc_counts = Counter(row["doc_id"] for row in results[3])
    assert {
        doc_counts[row["doc_id"]] for row in results[2] if row["source"] == "a"
    } == {3}
    assert {
        doc_counts[row["doc_id"]] for row in results[2] if row["source"] == "b"
    } == {0, 1}
    assert all(
        row[name] == "mine" for row in results[3] for name in CONFLICTING_COLUMNS
    )


def test_token_ids_decode_to_mixed_texts(results):
    reference_tokenizer = SentencePieceProcessor(model_proto=read_model())
    decoded = Counter(
        (row["doc_id"], reference_tokenizer.decode(row["token_ids"]))
        for row in results[4]
    )
    assert decoded == Counter((row["doc_id"], row["text"]) for row in results[3])


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS) * 2,
        (None, None, None, None, None),
        (50, generate_text(1, 30), None, None, None),
    ]
    filtered, deduplicated, redacted, mixed, encoded = run_pipeline_stages(
        spark, write_corpus(tmp_path, rows)
    )
    assert len(filtered) == len(rows)
    assert sorted(row["doc_id"] for row in deduplicated) == [0, 4, 5, 6, 7, 8, 50]
    assert sorted(map(repr, redacted)) == sorted(map(repr, deduplicated))
    assert len(encoded) == len(mixed) > 0 and all(
        row["parity"] and row["round_trip"] for row in encoded
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
