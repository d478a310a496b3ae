"""Tests for the quality classifier, including its accuracy on held-out labels."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgauge.llm.quality import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    fit_quality,
    with_quality,
)
from crashgauge.llm.queries import quality_scores
from crashgauge.session import create_small_dataframe
from tests.comparing import shuffle_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_id,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
    write_corpus,
)

FAST_TRAINING = TrainingConfig(updates=600)
LABELS_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed, num_words=40):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(n, 40) if n % 2 else make_corrupted_text(n) for n in range(60)
    ]
    return documents(spark, texts), create_small_dataframe(
        spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples, FAST_TRAINING)


def test_meets_minimum_recall_on_held_out_labels(spark, medium_dir):
    scored = collect_rows_by_id(quality_scores(spark, medium_dir))
    assert set(scored) == {
        row["doc_id"] for row in read_table_rows(medium_dir, "documents")
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_rows = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        hits = [
            scored[row["doc_id"]]["predicted"] == label
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert np.mean(hits) >= min_recall


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip, source):
        rows = [
            (
                n,
                generate_text(n, 9) if n % 2 else make_corrupted_text(n, 9),
                source,
                source,
                n * flip,
            )
            for n in range(30)
        ]
        labels = [
            (n, n % 2 ^ (flip and crc32(str(n).encode()) % 4 == 2)) for n in range(30)
        ]
        return collect_rows_by_id(
            quality_scores(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
            )
        )

    assert compute_scores(0, "one") == compute_scores(1, "other")


def test_scores_full_text_without_truncation(spark, model):
    texts = [
        generate_text(1, 2000) + make_corrupted_text(2, 200_000),
        make_corrupted_text(3, 2000) + generate_text(4, 200_000),
    ]
    scored_df = with_quality(documents(spark, texts), model).select(
        "doc_id", "predicted"
    )
    assert sorted(scored_df.collect()) == [(0, 0), (1, 1)]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs_df, labels_df = examples
    invalid_labels_df = create_small_dataframe(
        spark, [(0, 1), (1, None), (2, 7), (None, 1), (999, 0)], LABELS_SCHEMA
    )
    conflicting_df = docs_df.withColumns({"label": F.lit(1), "draw": F.lit(0)})
    retrained = fit_quality(
        shuffle_rows(conflicting_df.union(conflicting_df)),
        shuffle_rows(labels_df.union(labels_df).union(invalid_labels_df)),
        FAST_TRAINING,
    )
    assert retrained.trained_rows == 60 and np.array_equal(
        retrained.embeddings, model.embeddings
    )


@pytest.mark.parametrize(
    ("bound", "least", "most"),
    [({"max_rows": 10}, 10, 10), ({"max_bytes": 2000}, 4, 10)],
)
def test_training_sample_respects_size_limits(examples, bound, least, most):
    assert (
        least
        <= fit_quality(*examples, TrainingConfig(updates=10, **bound)).trained_rows
        <= most
    )


def test_scores_edge_case_texts_and_filter_preserves_conflicting_columns(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(70, 50), make_corrupted_text(71)]
    ).withColumn("score", F.lit("mine"))
    scored = collect_rows_by_id(with_quality(docs_df, model))
    assert scored[0]["score"] == scored[1]["score"] and all(
        0 <= row["score"] <= 1 for row in scored.values()
    )
    retained = collect_rows_by_id(drop_low_quality(docs_df, model))
    assert set(retained) == {
        doc_id for doc_id, row in scored.items() if row["predicted"]
    }
    assert (
        retained[len(EDGE_CASE_TEXTS)]["score"] == "mine"
        and len(EDGE_CASE_TEXTS) + 1 not in retained
    )


def test_model_trained_without_labels_drops_no_rows(spark, examples):
    docs_df, labels_df = examples
    assert (
        drop_low_quality(
            docs_df, fit_quality(docs_df, labels_df.limit(0), FAST_TRAINING)
        ).count()
        == 60
    )


def test_save_and_load_preserves_scores(spark, examples, model, tmp_path):
    model.save(spark, f"{tmp_path}/quality.npz")
    loaded = QualityModel.load(spark, f"{tmp_path}/quality.npz")
    assert collect_rows_by_id(with_quality(examples[0], loaded)) == collect_rows_by_id(
        with_quality(examples[0], model)
    )
