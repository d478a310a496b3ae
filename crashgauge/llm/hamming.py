"""Connect 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

If the bits are split into ``radius + 2`` bands, two fingerprints within the radius must match in at least two bands.
Fingerprints are therefore compared only within a bucket, keyed by a pair of bands and their values. Oversized buckets
are split recursively by the same rule on the bits that may still differ. This bounds bucket size without losing any
matches.

Each task transposes its fingerprints into bit planes: one machine word holds the same bit of 64 fingerprints. A probe
is compared with all 64 at once by accumulating the differing bits in bit-sliced carry-save counters. A block is
pruned as soon as all of its distances exceed the radius.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.llm.workers import map_runs
from crashgauge.operators.basics import broadcast_if_small
from crashgauge.sources.tables import scratch_table

BITS = 64
BUCKET_LIMIT = 4096
# Number of (probe, block) pairs compared in one vectorized batch.
COMPARISON_BATCH_SIZE = 2**15

_PLANES_PER_CHECK = 8
_ALL_ONES = ~np.uint64(0)
_LOWER_LANE_MASKS = np.array([2**lanes - 1 for lanes in range(BITS + 1)], np.uint64)


def _covering_masks(free_mask: int, radius: int) -> list[int]:
    """Return submasks of ``free_mask``, as signed longs, such that any ``radius`` of its bits fall within at least one."""
    bits = [bit for bit in range(BITS) if free_mask >> bit & 1]
    bands = [
        sum(1 << bit for bit in bits[offset :: radius + 2])
        for offset in range(radius + 2)
    ]
    return [
        (sum(free_bands) ^ 2 ** (BITS - 1)) - 2 ** (BITS - 1)
        for free_bands in combinations(bands, radius)
    ]


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and bucket.

    The bucket key is ``free``, the mask of bits that may differ, and ``fixed``, the values of the remaining bits.
    """
    bucket_cols, finalized_dfs = ["free", "fixed"], []
    members_df, masks = fingerprints_df.select(
        "fingerprint", F.lit(-1).cast("bigint").alias("free")
    ), [-1]
    while True:
        submask_lookup = F.lit([_covering_masks(mask, radius) for mask in masks]).cast(
            "array<array<bigint>>"
        )
        submasks = F.element_at(
            submask_lookup, F.array_position(F.lit(masks), F.col("free")).cast("int")
        )
        members_df = members_df.select("fingerprint", F.explode(submasks).alias("free"))
        members_df = members_df.withColumn(
            "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        needs_split = (F.col("count") > bucket_limit) & (
            F.bit_count("free") >= radius + 2
        )
        oversized_df = scratch_table(
            members_df.groupBy(*bucket_cols).count().filter(needs_split)
        )
        masks = [mask for (mask,) in oversized_df.select("free").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finalized_dfs, members_df)
        finalized_dfs.append(
            members_df.join(broadcast_if_small(oversized_df), bucket_cols, "left_anti")
        )
        members_df = scratch_table(
            members_df.join(broadcast_if_small(oversized_df), bucket_cols, "left_semi")
        )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        len(words), BITS
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    ``planes[bit, block]`` holds that bit of fingerprints ``64 * block`` to ``64 * block + 63``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``probes[n]`` with the lanes of ``blocks[n]`` selected by the mask ``active_lanes[n]``.

    Return the index ``n`` and the lane of each pair within the radius.
    """
    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), _ALL_ONES * (bias >> digit & 1))
            for digit in range(counter_width)
        ]
    )
    indices = np.arange(len(probes))

    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            first_diff, second_diff = (
                planes[bit, blocks] ^ ((probes >> bit & 1) * _ALL_ONES)
                for bit in (plane, plane + 1)
            )
            partial_sum = first_diff ^ second_diff
            carry = (first_diff & second_diff) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            active_lanes = active_lanes & ~carry
        remaining = np.flatnonzero(active_lanes)
        indices, probes, blocks, active_lanes = (
            indices[remaining],
            probes[remaining],
            blocks[remaining],
            active_lanes[remaining],
        )
        counters = counters[:, remaining]
        if not len(remaining):
            break
    rows, lanes = np.nonzero(_unpack_bits(active_lanes))
    return indices[rows], lanes


def _find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints within the radius.

    Each fingerprint is compared with those after it, up to its entry in ``bucket_ends`` (exclusive).
    """
    planes = bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_blocks = (indices + 1) // BITS
    block_counts = np.where(
        indices + 1 < bucket_ends, (bucket_ends - 1) // BITS - first_blocks + 1, 0
    )
    offsets = block_counts.cumsum() - block_counts
    _, batch_starts = np.unique(offsets // COMPARISON_BATCH_SIZE, return_index=True)

    for start, stop in pairwise([*batch_starts, len(indices)]):
        probes = indices[start:stop].repeat(block_counts[start:stop])
        blocks = (
            first_blocks[probes]
            + np.arange(len(probes))
            - (offsets[probes] - offsets[start])
        )
        low, high = (
            (bound - blocks * BITS).clip(0, BITS)
            for bound in (probes + 1, bucket_ends[probes])
        )
        matches, lanes = find_matching_lanes(
            planes,
            fingerprints[probes],
            blocks,
            _LOWER_LANE_MASKS[high] ^ _LOWER_LANE_MASKS[low],
            radius,
        )
        yield probes[matches], blocks[matches] * BITS + lanes


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    free = batch["free"].to_numpy()
    fixed = batch["fixed"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (free[1:] != free[:-1]) | (fixed[1:] != fixed[:-1])]
    )


def _link_buckets(
    batch: pa.RecordBatch, starts: np.ndarray, radius: int
) -> pa.RecordBatch:
    sizes = np.diff(starts, append=len(batch))
    fingerprints = batch["fingerprint"].to_numpy()[(sizes > 1).repeat(sizes)]
    sizes = sizes[sizes > 1]
    roots = np.arange(len(fingerprints))
    for left, right in _find_pairs_within_radius(
        fingerprints.view(np.uint64), sizes.cumsum().repeat(sizes), radius
    ):
        roots = _union_components(roots, left, right)
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def build_spanning_edges(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build spanning edges ``a``-``b`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within the radius would. Each bucket emits at most one
    edge per member, regardless of its density.
    """
    if not 0 <= radius <= 10:
        raise ValueError(f"the radius must lie from 0 to 10 bits, not {radius}")
    members_df = _assign_buckets(fingerprints_df, radius, bucket_limit)
    partitioned_df = members_df.repartition("free", "fixed").sortWithinPartitions(
        "free", "fixed", "fingerprint"
    )
    return map_runs(
        partitioned_df,
        _bucket_starts,
        partial(_link_buckets, radius=radius),
        "a bigint, b bigint",
    )
