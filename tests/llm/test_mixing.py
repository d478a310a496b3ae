"""Tests for source mixing against a reference water-filling implementation that uses exact fractions."""

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from crashgauge.llm.mixing import (
    apply_mix,
    cycled_weights,
    named_weights,
    plan_mix,
    water_fill,
)
from crashgauge.llm.queries import source_mix
from crashgauge.session import create_small_dataframe
from tests.comparing import assert_rows, shuffle_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_id,
    make_document_rows,
    documents,
    read_table_rows,
    write_corpus,
)


def compute_reference_targets(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: Fraction(remaining * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def test_source_totals_are_within_half_a_document_of_targets(
    spark, medium_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 200_000,
        *(row["text"] for row in read_table_rows(medium_dir, "documents")),
    ]
    sources = ["blank", "blank", "blank", "é", "Z", None, "a", "😀", "￮", "", "hot"]
    rows = make_document_rows(texts, source=lambda n: sources[n.bit_length()])
    word_counts = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    ids_by_source = {
        source: [row[0] for row in rows if row[3] == source] for source in sources
    }
    sizes = {
        source: sum(word_counts[n] for n in ids_by_source[source]) for source in sources
    }
    targets = compute_reference_targets(
        sizes,
        zip([*sorted(set(sources) - {None}), None], cycle([5, 2, 1]), strict=False),
    )
    assert (
        3
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )

    actual = collect_rows_by_id(source_mix(spark, write_corpus(tmp_path, rows)))
    assert len(actual) == len(rows)
    for source, ids in ids_by_source.items():
        for n in ids:
            assert list(actual[n].values())[1:4] == [
                word_counts[n],
                sizes[source],
                pytest.approx(float(targets[source])),
            ]
            assert actual[n]["taken"] in {
                word_counts[n] * copies for copies in range(4)
            }
            assert (
                not word_counts[n]
                or abs(actual[n]["copies"] - targets[source] / sizes[source]) < 1
            )
        assert (
            abs(sum(actual[n]["taken"] for n in ids) - targets[source])
            <= max(word_counts[n] for n in ids) / 2
        )


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1, [30, 360, 610, 0]),
        (0.06, [20, 20, 20, 0]),
        (9, [30, 360, 2310, 0]),
        (0, [0] * 4),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, targets):
    sources_df = create_small_dataframe(
        spark,
        [(10, 1.0), (120, 1.0), (770, 1.0), (100, 0.0)],
        "source_size bigint, weight double",
    )
    assert [
        row["target"] for row in water_fill(sources_df, share, 3).collect()
    ] == pytest.approx(targets)


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs_df = documents(spark, ["one two"] * 900)
    weight_fn = named_weights({"src0": 7, "src1": 2})
    plan_df = plan_mix(docs_df, weight_fn)
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "src0": 700,
        "src1": 200,
        "src2": 0,
    }
    assert_rows(plan_mix(shuffle_rows(docs_df), weight_fn), plan_df)
    assert collect_rows_by_id(
        plan_mix(docs_df, weight_fn, seed=1)
    ) != collect_rows_by_id(plan_df)


def test_apply_mix_replicates_entire_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "b", None),
        (2, None, None),
        (3, "c d e f g h", "big"),
    ]
    input_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    docs_df = input_df.withColumns(
        {name: F.lit(0) for name in ("size", "copies", "copy", "planned", "draw")}
    )
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, named_weights({None: 1})))
    assert Counter(map(tuple, mixed_df.collect())) == {
        (*rows[0], *[0] * 5): 6,
        (*rows[2], *[0] * 5): 3,
    }


def test_empty_corpus_yields_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, cycled_weights())).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        cycled_weights([1, -1])
