"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is one tile
that Spark schedules by itself.  A tile multiplies int8 versions of its vectors.
The rounding error of such a product has a known bound, so candidates that can't
reach the best k seen so far are dropped without loss; the rest are computed
again in double precision and kept in a heap per query.  The results are exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.vectors import is_comparable, matrix

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 4096


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 and the scale of each row."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    return np.rint(vectors / scale).astype(np.int8), scale[:, 0]


def _tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of the tile for each of its queries."""
    names = ["query_id", "vec_id", "score"]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    if not queries.num_rows or not candidates.num_rows:
        return pa.table([pa.array([], kind) for kind in kinds], names=names)
    q, q_ids = matrix(queries["vector"]), queries["query_id"].to_pylist()
    v, v_ids = matrix(candidates["vector"]), candidates["vec_id"].to_numpy()
    # Products of int8 rows are whole numbers; float arithmetic holds them exactly.
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64
    (q8, q_scale), (v8, v_scale) = _quantise(q), _quantise(v)
    q_sum, v_sum = (np.abs(x).sum(axis=1, dtype=np.int64) for x in (q8, v8))
    best: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    for a in range(0, len(v), _CANDIDATES_AT_ONCE):
        part = slice(a, a + _CANDIDATES_AT_ONCE)
        part8 = v8[part].astype(exact).T
        for b in range(0, len(q), _QUERIES_AT_ONCE):
            products = q8[b:b + _QUERIES_AT_ONCE].astype(exact) @ part8
            for i, row in enumerate(products, start=b):
                # Each component is off by half a step at most.
                error = (0.5 * (q_sum[i] + v_sum[part]) + 0.25 * q.shape[1]) * 1.0001
                most = (row + error) * v_scale[part] * q_scale[i]
                heap = best[i]
                floor = heap[0][0] if len(heap) == k else -np.inf
                if row.size > k:
                    least = (row - error) * v_scale[part] * q_scale[i]
                    least[v_ids[part] == q_ids[i]] = -np.inf  # the query's own rows don't count
                    floor = max(floor, np.partition(least, -k)[-k])
                near = np.flatnonzero(most >= floor) + a
                near = near[v_ids[near] != q_ids[i]]
                scores = (v[near] * q[i]).sum(axis=1)
                if near.size > k:  # ties go to the smaller id
                    near, scores = (x[np.lexsort((v_ids[near], -scores))[:k]] for x in (near, scores))
                for entry in zip(scores.tolist(), (-v_ids[near]).tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
    rows = [(q_id, -v_id, score) for q_id, heap in zip(q_ids, best) for score, v_id in heap]
    return pa.table([pa.array(column, kind) for column, kind in
                     zip(zip(*rows) if rows else [()] * 3, kinds)], names=names)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20,
            block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every query.

    Both have ``vec_id`` and ``embedding``.  A query never finds rows with its own
    id; equal scores rank the smaller id first.  Vectors that are null, zero or
    hold null or non-finite components take no part, and only vectors of equal
    length are compared.  A repeated query is one query; where queries share an id
    but not their vector, the one with the smallest vector stands for it.  Repeated
    rows of ``vectors`` are neighbours of their own.  Returns ``query_id, rank`` (from 1)``, vec_id, score``.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.where(is_comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
                .select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width")))

    def blocks(rows: DataFrame) -> int:
        return rows.count() // block_rows + 1

    vectors = usable(vectors)
    queries = (usable(queries).groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")))
    down, across = blocks(queries), blocks(vectors)

    def placed(rows: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    left = placed(queries, "query_id", "down", down, "across", across)
    right = placed(vectors, "vec_id", "across", across, "down", down)
    keys = ["width", "down", "across"]

    tiles = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, v: _tile(q, v, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
