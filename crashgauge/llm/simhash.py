"""Near-duplicate detection with SimHash.

Texts are read once and never shuffled to find the groups. Fingerprints are deduplicated before any comparison,
``hamming`` builds edges between the distinct fingerprints, and ``components`` finds the connected components.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashgauge.llm.columns import unique_column_name, text_or_empty
from crashgauge.llm.components import connected_components
from crashgauge.llm.hamming import BITS, build_spanning_edges
from crashgauge.llm.workers import apply_row_udf
from crashgauge.operators.basics import broadcast_if_small
from crashgauge.sources.tables import scratch_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def _simhash(content: bytes | None, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace, which is the intended tokenisation.
    words = (content or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including repeated shingles.
    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty or whitespace-only text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return apply_row_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", text.cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component) per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, so texts without words also form a
    group. Rows with a null id are connected like any other, but never supply the component id. Other input columns
    are ignored.
    """
    hashed_df = scratch_table(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    fingerprints_df = scratch_table(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    roots_df = connected_components(build_spanning_edges(fingerprints_df, radius)).toDF(
        "fingerprint", "root"
    )
    nodes_df = fingerprints_df.join(broadcast_if_small(roots_df), "fingerprint", "left")
    nodes_df = nodes_df.withColumn("root", F.coalesce("root", "fingerprint"))

    # Materialise both tables so that adaptive query execution can split the skewed join of a very large group.
    groups_df = scratch_table(
        nodes_df.groupBy("root")
        .agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("members"))
        .filter("members > 1")
    )
    lookup = scratch_table(
        nodes_df.join(broadcast_if_small(groups_df), "root").select(
            "fingerprint", "component_id"
        )
    )
    labelled_df = hashed_df.join(broadcast_if_small(lookup), "fingerprint", "left")
    return labelled_df.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are dropped.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids_df = (
        groups_df.filter("doc_id = component_id").select("doc_id").distinct()
    )
    temp_col = unique_column_name(docs, "place")
    deduplicated_df = (
        docs.withColumn(
            temp_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return deduplicated_df.join(
        canonical_ids_df.toDF(temp_col), F.col("doc_id") == F.col(temp_col), "left_semi"
    )
