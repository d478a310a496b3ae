"""Tests for tiled top-k vector search against a brute-force reference."""

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from crashgauge.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from crashgauge.llm.search import top_k
from crashgauge.session import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import get_executed_plan, write_corpus

SMALL_TILES = {"block_rows": 4, "shard_rows": 9, "fan_in": 3}


def vectors(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k, skip_own=True):
    def clamped_dot_product(left, right):
        return max(
            -(2**63),
            min(2**63 - 1, sum(a * b for a, b in zip(left, right, strict=False))),
        )

    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own
        )
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def assert_matches_duckdb(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows(
            nearest_vectors(spark, data_dir),
            connection.sql(NEAREST_VECTORS_SQL).fetchall(),
        )


def test_search_on_stored_embeddings_matches_duckdb(spark, medium_dir):
    assert_matches_duckdb(spark, medium_dir)


def test_excludes_null_and_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.25, 1.0]),
        (2, [-1.0, 0.0]),
        (3, None),
        (50, [1.0, None]),
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[*rows, (100, [math.nan, 1.0]), (4, [-math.inf, 1.0])]
    )
    assert_rows(
        nearest_vectors(spark, data_dir),
        [(0, 1, 1, 128 * 64 - 256), (0, 2, 2, -128 * 256)],
    )
    assert_matches_duckdb(spark, data_dir)


@pytest.mark.parametrize(
    "size", [1, 5000, 10**9, 10**11], ids=["ties", "double", "long", "beyond long"]
)
def test_top_k_is_exact_across_tiles_and_merge_levels(spark, size):
    rng = random.Random(size)
    rows = [
        (n - 40, [rng.randint(-size, size) for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for n in range(100)
    ]
    result_df = top_k(vectors(spark, rows[::9]), vectors(spark, rows), 5, **SMALL_TILES)
    assert_rows(result_df, brute_force_top_k(rows[::9], rows, 5))


def test_ignores_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [(-(2**63), [1, 1]), (2**63 - 1, [1, 1]), (3, [1, 1]), (4, [2, 0])]
    dirty_df = vectors(
        spark, [*rows, *rows, (3, [9, 9]), (None, [5, 5]), (5, None), (6, [None, 1])]
    )
    conflicting_df = dirty_df.withColumns(
        {name: F.lit(0) for name in ("part", "shard", "block", "score", "rank")}
    )
    result_df = top_k(conflicting_df, conflicting_df, 9, skip_own=False)
    assert_rows(result_df, brute_force_top_k(rows, rows, 9, skip_own=False))
    assert not any(
        plan_node in get_executed_plan(result_df)
        for plan_node in ("Broadcast", "Cartesian", "SinglePartition")
    )


def test_empty_queries_or_candidates_yield_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    assert (
        top_k(single_df.limit(0), single_df, 5).collect()
        == top_k(single_df, single_df.limit(0), 5).collect()
        == []
    )
    assert top_k(single_df, single_df, 5).collect() == []
