"""Tests for the corpus CLI commands, chained through their output folders. All texts and credentials are synthetic."""

from collections import Counter

import pytest

from crashgauge.llm.cli import main
from crashgauge.llm.sharding import read_box
from crashgauge.sources.folders import get_current_version, resolve
from tests.llm.corpus import make_document_rows, generate_text, write_corpus

CLEAN_TEXTS = [generate_text(n, 120) for n in range(30)]
CORRUPTED_TEXTS = [generate_text(n, 60).replace(" ", "$$$ ") for n in range(30, 50)]
TEXT_WITH_SECRET = f"{generate_text(60, 150)} token=madeup-123 under the MIT License"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_document_rows(
            [*CLEAN_TEXTS, *CORRUPTED_TEXTS, CLEAN_TEXTS[0], TEXT_WITH_SECRET]
        ),
        labels=[(n, int(n < 30)) for n in range(50)],
        pages=[
            (
                7,
                "https://example.org",
                f"<nav><a>Home</a></nav><article><p>{CLEAN_TEXTS[0]}</article>",
            )
        ],
        embeddings=[(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])],
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command with output in ``<tmp_path>/<name>`` and optionally collects one table."""

    def run_command(name, *inputs, options=(), table=None):
        main([name, *map(str, inputs), f"{tmp_path}/{name}", *options], spark)
        return (
            table
            and spark.read.parquet(
                resolve(spark, f"{tmp_path}/{name}/@current/{table}")
            ).collect()
        )

    return run_command


def test_commands_chain_from_raw_documents_to_token_ids_and_back(run, data, tmp_path):
    def get_output_path(name):
        return f"{tmp_path}/{name}/@current/documents"

    run("train-quality", f"{data}/documents.parquet", f"{data}/labels.parquet")
    run("filter", f"{data}/documents.parquet", tmp_path / "train-quality")
    run("deduplicate", get_output_path("filter"))
    redacted = run(
        "redact", get_output_path("deduplicate"), tmp_path / "ledger", table="documents"
    )
    assert [row["text"] for row in sorted(redacted)] == [
        *CLEAN_TEXTS,
        TEXT_WITH_SECRET.replace("madeup-123", "[REDACTED]"),
    ]

    run(
        "mix",
        get_output_path("redact"),
        options=["--weights", "src0=1", "--max-epochs", "2"],
    )
    run("encode", get_output_path("mix"))
    decoded = run("decode", f"{tmp_path}/encode/@current/tokens", table="documents")
    assert Counter(decoded) == {
        row[:2]: 2 for row in redacted if row["source"] == "src0"
    }


def test_repeated_secret_scan_returns_same_findings_without_rescanning(
    spark, run, data, tmp_path
):
    ledger_dir = f"{tmp_path}/ledger"
    first, second = (
        run("scan-secrets", f"{data}/documents.parquet", ledger_dir, table="findings")
        for _ in range(2)
    )
    assert sorted(first) == sorted(second) and [
        row["doc_id"] for row in first if row["findings"]
    ] == [51]
    assert spark.read.parquet(
        f"{get_current_version(spark, ledger_dir)}/scanned"
    ).isEmpty()


def test_reporting_commands_write_expected_tables(run, data):
    docs_path = f"{data}/documents.parquet"
    embeddings_path = f"{data}/embeddings.parquet"
    assert run("extract", f"{data}/pages.parquet", table="documents") == [
        (7, "https://example.org", CLEAN_TEXTS[0])
    ]
    fingerprints = dict(run("fingerprint", docs_path, table="fingerprints"))
    assert fingerprints[0] == fingerprints[50] and len(set(fingerprints.values())) == 51
    assert [
        row["doc_id"]
        for row in run("scan-licenses", docs_path, table="licenses")
        if row["spans"]
    ] == [51]
    neighbours = run(
        "search",
        embeddings_path,
        embeddings_path,
        options=["--neighbours", "1", "--skip-own"],
        table="neighbours",
    )
    assert {row["query_id"]: row["vec_id"] for row in neighbours} == {1: 2, 2: 3, 3: 2}


def test_shards_are_balanced_and_support_range_queries(spark, run, data, tmp_path):
    rows = run(
        "shard", f"{data}/documents.parquet", options=["--shards", "4"], table="rows"
    )
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(range(4), 13)
    assert (
        read_box(spark, f"{tmp_path}/shard", {"source": ("src1", "src1")}).count() == 17
    )


def test_training_without_labels_raises_and_saves_no_model(spark, run, tmp_path):
    data_dir = write_corpus(tmp_path, make_document_rows(CLEAN_TEXTS))
    with pytest.raises(ValueError, match="has a label"):
        run(
            "train-quality",
            f"{data_dir}/documents.parquet",
            f"{data_dir}/labels.parquet",
        )
    assert get_current_version(spark, f"{tmp_path}/train-quality") is None
