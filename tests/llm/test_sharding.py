"""Tests for Hilbert curve indexing, shard boundaries and file pruning."""

import random
import re
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from crashgauge.llm.hilbert import cell_of, hilbert_index, quantile_cells
from crashgauge.llm.queries import document_shards
from crashgauge.llm.sharding import read_box, with_shards, write_shards
from crashgauge.session import create_small_dataframe
from tests.comparing import assert_rows, shuffle_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_id,
    make_document_rows,
    get_executed_plan,
    read_table_rows,
    write_corpus,
)


def collect_in_hilbert_order(spark, dimensions, bits):
    points_df = create_small_dataframe(
        spark,
        [(point,) for point in product(range(2**bits), repeat=dimensions)],
        "p array<int>",
    )
    return sorted(
        points_df.select(hilbert_index(F.col("p"), dimensions, bits), "p").collect()
    )


def assert_contiguous(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots
    return shard_sizes


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_is_bijective_continuous_and_preserves_locality(
    spark, dimensions, bits
):
    indexes, points = zip(
        *collect_in_hilbert_order(spark, dimensions, bits), strict=True
    )
    assert indexes == tuple(range(len(points)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step, strict=True)) == 1
        for step in pairwise(points)
    )
    for level in range(1, bits):
        cubes = {
            (index >> dimensions * level, *(x >> level for x in point))
            for index, point in enumerate(points)
        }
        assert len(cubes) == len(points) >> dimensions * level


def test_assigns_quantile_cells_by_rank(spark):
    values_df = create_small_dataframe(
        spark,
        [(None,), ("Z",), ("a",), ("a",), ("a",), ("a",), ("b",), ("é",)],
        "v string",
    )
    [cells] = quantile_cells(values_df, [F.col("v")], 2)
    assert dict(values_df.select("v", cell_of(cells, F.col("v"))).collect()) == {
        None: 0,
        "Z": 0,
        "a": 2,
        "b": 3,
        "é": 3,
    }


def test_shards_are_balanced_hilbert_ranges_regardless_of_partitioning(spark):
    ordered_rows = [
        (*point, 3 * sum(point) + copy)
        for _, point in collect_in_hilbert_order(spark, 2, 3)
        for copy in range(3)
    ]
    shard_ids = [i * 5 // len(ordered_rows) for i in range(len(ordered_rows))]
    expected = [
        (*ordered_rows[i], shard, i - shard_ids.index(shard))
        for i, shard in enumerate(shard_ids)
    ]
    input_df = create_small_dataframe(
        spark,
        random.Random(1).sample(ordered_rows, len(ordered_rows)),
        "x int, y int, doc_id bigint",
    )
    assert_rows(with_shards(input_df, ["x", "y"], 5, bits=3, runs=1), expected)
    sharded_df = with_shards(
        shuffle_rows(input_df), ["x", "y"], 5, weight=F.col("x") ** 3, runs=17, bits=3
    )
    assert_rows(sharded_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(sharded_df)
    )


def test_range_query_prunes_files_without_losing_rows(spark, tmp_path):
    axes = (
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(1000)).alias(name) for name in "xy"
    )
    points_df = spark.range(8000).select(F.col("id").alias("doc_id"), *axes)
    stored_df = write_shards(
        with_shards(points_df, ["x", "y"], 4, runs=64), ["x", "y"], str(tmp_path)
    )
    for box, max_file_fraction in (
        ({"x": (0, 99)}, 0.3),
        ({"y": (0, 99)}, 0.3),
        ({"x": (510, 600), "y": (510, 600)}, 0.1),
    ):
        result_df = read_box(spark, str(tmp_path), box)
        assert len(result_df.inputFiles()) <= max_file_fraction * len(
            stored_df.inputFiles()
        )
        assert_rows(
            result_df,
            stored_df.where(
                " AND ".join(
                    f"{column} BETWEEN {lower} AND {upper}"
                    for column, (lower, upper) in box.items()
                )
            ),
        )
    assert read_box(spark, str(tmp_path), {"x": (5000, 6000)}).collect() == []


def test_writes_all_documents_intact_to_balanced_shards(spark, medium_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, *["copy"] * 600]
    texts += [row["text"] for row in read_table_rows(medium_dir, "documents")]
    rows = make_document_rows(
        texts,
        source=lambda n: None if n % 50 == 0 else "hot" if n < 700 else f"src{n % 7}",
    )
    actual = collect_rows_by_id(document_shards(spark, write_corpus(tmp_path, rows)))
    shard_sizes = assert_contiguous(actual.values())
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected = [
        (len(content) + 1, crc32(content))
        for content in ((text or "").encode() for text in texts)
    ]
    assert [
        (actual[n]["size"], actual[n]["text_crc32"]) for n in sorted(actual)
    ] == expected


def test_sharding_preserves_duplicates_null_keys_and_conflicting_columns(spark):
    input_df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (None, 5), (None, None), (2, 0)], "doc_id bigint, x int"
    )
    conflicting_df = input_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("curve", "run", "run_no", "rows", "id", "Shard")
        }
    )
    actual = with_shards(conflicting_df, ["x", "curve"], 8).collect()
    assert sum(assert_contiguous(actual).values()) == 5
    assert all(
        row["curve"] == row["run"] == row["run_no"] == row["id"] == "mine"
        for row in actual
    )


def test_empty_table_yields_empty_shards(spark, tmp_path):
    assert document_shards(spark, write_corpus(tmp_path)).collect() == []
