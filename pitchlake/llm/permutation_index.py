"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the order in which it ranks a fixed set of
pivots. A block of vectors keeps one inverted file per pivot with the rank that
each vector gives it. A query adds up, over the pivots' files, how far its own
ranks are from theirs (Spearman's footrule). Ranks tell only the direction of a
vector, while its inner product with the query also grows with its length. So the
distance short of the largest possible one is multiplied by the length, and the
share of the block with the highest products is compared with the query exactly.

Vectors that are NULL, zero, of another length than most, or hold a NULL or
non-finite component take no part. Of rows with equal ids, one takes part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.relational import top_k_per_group

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is complete, finite and not zero."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row per id, in the order of ids."""
    ids = table["vec_id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[:4], ids))
    order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    return ids[order], np.ascontiguousarray(vectors[order])


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rank, from 0, that each vector (row) gives each pivot by inner product."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return ranks


def search_block(queries: tuple, vectors: tuple, pivots: np.ndarray, k: int, share: float) -> pa.Table:
    """Each query's `k` best vectors among the block's `share` that is most promising by footrule distance and length."""
    (query_ids, query), (ids, data) = queries, vectors
    files = np.ascontiguousarray(pivot_ranks(data, pivots).T)
    ranks = pivot_ranks(query, pivots)
    lengths, farthest = np.linalg.norm(data, axis=1), len(pivots) ** 2 // 2
    examined = min(len(ids), max(4 * k, int(np.ceil(share * len(ids)))))
    out: list[list[np.ndarray]] = [[], [], []]
    for own, vector, rank in zip(query_ids, query, ranks):
        footrule = np.zeros(len(ids), np.int32)
        for file, r in zip(files, rank):
            footrule += np.abs(file - r)
        near = np.argpartition(lengths * (footrule - farthest), examined - 1)[:examined] if examined < len(ids) else np.arange(len(ids))
        near = near[ids[near] != own]
        if not len(near):
            continue
        rough = data[near] @ vector
        if len(near) > k:
            least = np.partition(rough, -k)[-k]
            near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
        score = (data[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        for column, values in zip(out, (np.full(len(best), own), ids[near][best], score[best])):
            column.append(values)
    joined = [np.concatenate(c) if c else np.zeros(0) for c in out]
    return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)),
                     "score": pa.array(joined[2].astype(np.float64))})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 64, share: float = 0.3,
                       block_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """The `k` nearest found by inner product for every query row: query_id, rank, vec_id, score.

    `is_query` is a condition on vec_id. Pivots are `pivots` vectors chosen by a
    hash of the id. Queries and vectors are dealt into blocks by a hash, and every
    query block meets every vector block once; blocks bound the memory of a task.
    `share` sets recall: it is the part of all vectors compared exactly.
    """
    usable = usable_vectors(vectors)
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("q"))
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None or not common["q"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == common["width"])
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    pivot_rows = np.array([r["vector"] for r in chosen])
    n_blocks, n_queries = -(-common["n"] // block_rows), -(-common["q"] // query_rows)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not queries.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search_block(_matrix(queries), _matrix(block), pivot_rows, k, share)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(blocks)).alias(own)
        return rows.select("*", block).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(usable.where(is_query), "query_block", n_queries, "block", n_blocks)
    right = dealt(usable, "block", n_blocks, "query_block", n_queries)
    found = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block")).applyInArrow(search, FOUND)
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
