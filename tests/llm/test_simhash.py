"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashgauge.llm import hamming
from crashgauge.llm.components import connected_components
from crashgauge.llm.queries import near_duplicates
from crashgauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from crashgauge.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_id,
    make_document_rows,
    get_executed_plan,
    generate_text,
    read_table_rows,
    write_corpus,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bit_strings)))
            for bits in zip(*bit_strings, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints(seed, count, bit_positions=range(64)):
    """Generate signed fingerprints, each derived from an earlier one by flipping a few bits."""
    rng = random.Random(seed)
    fingerprints = [random.Random(seed).getrandbits(64)]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 5)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


def test_near_duplicate_groups_match_brute_force(spark, medium_dir, tmp_path):
    base_words = generate_text(1, 1500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        generate_text(2, 70_000),
        *(
            " ".join(base_words[: 1500 - num_dropped])
            for num_dropped in range(0, 90, 3)
        ),
    ]
    texts += [row["text"] for row in read_table_rows(medium_dir, "documents")]
    hashes = list(map(plain_simhash, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    groups = find_connected_components(range(len(texts)), edges)
    assert any(hamming_distance(hashes[n], hashes[groups[n]]) > 2 for n in groups)
    actual = collect_rows_by_id(
        near_duplicates(spark, write_corpus(tmp_path, make_document_rows(texts)))
    )
    expected = [(n, f"{hashes[n]:016x}", groups[n]) for n in groups]
    assert sorted(tuple(row.values()) for row in actual.values()) == expected


@pytest.mark.parametrize("radius", range(11))
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = make_clustered_fingerprints(radius, 128)
    unsigned = np.array(fingerprints).view(np.uint64)
    probes = unsigned.repeat(2)
    blocks = np.tile([0, 1], 128)
    active_masks = np.full(256, 2**64 - 1, np.uint64)
    probe_indexes, lanes = hamming.find_matching_lanes(
        hamming.bit_planes(unsigned), probes, blocks, active_masks, radius
    )
    actual = set(
        zip(
            (probe_indexes // 2).tolist(),
            (64 * blocks[probe_indexes] + lanes).tolist(),
            strict=True,
        )
    )
    assert actual == {
        (a, b)
        for a in range(128)
        for b in range(128)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    }


def test_block_scan_exits_early_when_all_distances_exceed_radius():
    ones = np.full(64, 2**64 - 1, np.uint64)
    first_planes = hamming.bit_planes(ones)[:8]
    assert (
        len(
            hamming.find_matching_lanes(
                first_planes, np.zeros(1, np.uint64), np.array([0]), ones[:1], 2
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize(
    ("radius", "limit"), [(0, 4096), (1, 40), (2, 40), (2, 4096), (3, 4096)]
)
def test_spanning_edges_match_brute_force_components_for_any_bucket_size(
    spark, radius, limit, tiny_batches
):
    fingerprints = sorted(
        {
            *make_clustered_fingerprints(1, 300),
            *make_clustered_fingerprints(2, 700, range(0, 64, 4)),
        }
    )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = hamming.build_spanning_edges(fingerprints_df, radius, limit).collect()
    pairs_within_radius = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs_within_radius
    )


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        (301, 302),
        (302, 303),
        (303, 301),
        (303, 301),
        (400, 400),
    ]
    edges += [(999, leaf) for leaf in range(500, 600)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_heavily_duplicated_text_uses_skew_join(spark, as_if_large):
    text = F.when(F.col("id") % 10 > 0, "the same words again").otherwise(
        F.col("id").cast("string")
    )
    groups_df = near_duplicate_groups(
        spark.range(20_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    assert "skew=true" in get_executed_plan(groups_df)
    assert groups_df.filter("component_id = 1").count() == 18_000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b c d"), (3, "A  B c d"), (3, "A  B c d"), (7, None), (8, "")]
    rows += [(None, "x y z"), (9, "x y z"), (None, "q")]
    docs_df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    conflicting_df = docs_df.withColumns(
        {name: F.lit(0) for name in ("fingerprint", "component_id", "place")}
    )
    assert sorted(drop_near_duplicates(conflicting_df).collect()) == [
        (*rows[i], 0, 0, 0) for i in (1, 3, 6)
    ]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
