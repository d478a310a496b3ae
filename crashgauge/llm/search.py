"""Exact top-k search by inner product.

Queries are packed into blocks and candidates into shards, each a matrix of bounded size. Every (block, shard) pair
forms a tile, which is scored by matrix multiplication and reduced to each query's top k by partial selection. A tree
aggregation then merges the results. Nothing is broadcast or collected, so both inputs can scale.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.llm.workers import ship_library
from crashgauge.sources.tables import scratch_table

BLOCK_ROWS = 4096
SHARD_ROWS = 8192
FAN_IN = 32
# Number of score matrix cells a task holds in memory at a time.
PRODUCT_CELLS = 2**21

_INT64_INFO = np.iinfo(np.int64)
_HITS_TYPE = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))


def quantised(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, clamped to int64. Return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Pack a group into one row: its sorted ids, and its vectors as a zero-padded matrix of the smallest dtype."""
    rows = rows.sort_by("vec_id")
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy()
    dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    )
    matrix = np.zeros((len(rows), max(lengths.max(), 1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    ids = rows["vec_id"].to_numpy().tobytes()
    return pa.table(
        {
            "part": [key[0]],
            "ids": [ids],
            "kind": [dtype.str],
            "matrix": [matrix.tobytes()],
        }
    )


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    [row] = packed.to_pylist()
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["matrix"], row["kind"]).reshape(len(ids), -1)


def _pack_partitions(
    rows: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return one packed row per non-empty block or shard, keyed by ``partition_col``, and the partition count."""
    vectors = scratch_table(
        rows.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        .filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_partitions = max(1, math.ceil(vectors.count() / rows_per_partition))
    grouped = vectors.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    ).groupBy("part")
    packed = grouped.applyInArrow(
        _pack, "part bigint, ids binary, kind string, matrix binary"
    )
    return packed.withColumnRenamed("part", partition_col), num_partitions


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that can multiply these matrices without rounding or overflow."""
    bound = queries.shape[1] * math.prod(
        max(-int(matrix.min()), int(matrix.max())) for matrix in (queries, candidates)
    )
    limits = {np.float32: 2**24, np.float64: 2**53, np.int64: _INT64_INFO.max}
    return next((dtype for dtype, limit in limits.items() if bound <= limit), object)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores without sorting, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= kth_score
    for row in np.flatnonzero(mask.sum(axis=1) > k):
        excess_ties = mask[row].sum() - k
        mask[row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties:]] = False
    return np.nonzero(mask)[1].reshape(len(scores), k)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    (query_ids, queries), (candidate_ids, candidates) = _unpack(block), _unpack(shard)
    num_dims = min(queries.shape[1], candidates.shape[1])
    k = min(k, len(candidate_ids))
    dtype = _select_exact_dtype(queries[:, :num_dims], candidates[:, :num_dims])
    queries = queries[:, :num_dims].astype(dtype)
    candidates = candidates[:, :num_dims].astype(dtype)

    batch_size = max(1, PRODUCT_CELLS // len(candidate_ids))
    top_scores = []
    top_ids = []
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices = _top_k_indices(scores, k)
        top_scores.append(
            np.take_along_axis(scores, top_indices, axis=1).astype(np.int64).ravel()
        )
        top_ids.append(candidate_ids[top_indices].ravel())

    hits = pa.StructArray.from_arrays(
        [np.concatenate(top_scores), np.concatenate(top_ids)], ["score", "vec_id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": pa.repeat(shard["shard"][0], len(query_ids)),
            "hits": pa.FixedSizeListArray.from_arrays(hits, k).cast(_HITS_TYPE),
        }
    )


def _top_k_hits(hits: Column, k: int) -> Column:
    """Return the top k hits by descending score, then ascending id. Bitwise NOT reverses id order without overflow."""

    def invert_id(hit: Column) -> Column:
        return F.struct(
            hit["score"].alias("score"), F.bitwise_not(hit["vec_id"]).alias("vec_id")
        )

    return F.transform(
        F.slice(F.sort_array(F.transform(hits, invert_id), asc=False), 1, k), invert_id
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to k top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are broken by lowest
    id, and ``skip_own`` excludes the candidate with the query's id. Rows with a null id, vector or component are
    dropped, and duplicate ids are deduplicated to their minimum vector. Shorter vectors, including empty ones, are
    zero-padded. Scores are clamped to the int64 range.
    """
    if min(k, block_rows, shard_rows) < 1 or fan_in < 2:
        raise ValueError(
            "k and the tile sizes must be at least 1, and the fan-in at least 2"
        )
    ship_library(queries.sparkSession)
    blocks, num_blocks = _pack_partitions(queries, "block", block_rows)
    shards, num_shards = _pack_partitions(candidates, "shard", shard_rows)

    def replicate_to_tiles(
        packed: DataFrame, other_partition_col: str, num_partitions: int
    ):
        partition_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(num_partitions - 1))
        return packed.withColumn(other_partition_col, F.explode(partition_ids)).groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if len(block) and len(shard):
            return _search_tile(block, shard, k + skip_own)
        return pa.schema(
            {"query_id": pa.int64(), "shard": pa.int64(), "hits": _HITS_TYPE}
        ).empty_table()

    tiles = replicate_to_tiles(blocks, "shard", num_shards).cogroup(
        replicate_to_tiles(shards, "block", num_blocks)
    )
    hits_df = tiles.applyInArrow(
        search,
        "query_id bigint, shard bigint, hits array<struct<score:bigint, vec_id:bigint>>",
    )
    if skip_own:
        hits_df = hits_df.withColumn(
            "hits", F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id"))
        )

    merged_shards = 0
    while merged_shards < num_shards:
        merge_groups = hits_df.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        )
        hits_df = merge_groups.agg(
            _top_k_hits(F.flatten(F.collect_list("hits")), k).alias("hits")
        )
        merged_shards = max(merged_shards, 1) * fan_in
    ranked = hits_df.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
