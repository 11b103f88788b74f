"""Exact search for the vectors with the highest inner products, by pivot-table elimination.

Distances from every vector to a few dozen pivots are computed once.  By the triangle
inequality the largest difference between a query's and a candidate's pivot distances bounds
their own distance from below, and so their inner product from above.  Candidates are scored
in the order of that bound until no remaining one can enter the query's best.  Queries meet
all candidates in blocks of bounded size; each block gives its best per query, and these merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.frames import checkpointed

#: Rows of a block of queries and of a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192

#: Products are exact in floating point below this bound of the sum of their terms.
_EXACT = 2.0 ** 52


def pivot_rows(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors that lie far from each other, each next one farthest from those before."""
    chosen = [int(np.argmax((vectors * vectors).sum(1)))]
    far = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(np.argmax(far)))
    return vectors[chosen]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  pivots: np.ndarray, step: int = 512) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and ids and scores of its ``k`` best vectors of the block other than itself.

    Ties go to the smaller id.  All vectors hold whole numbers.
    """
    def distances(x: np.ndarray) -> np.ndarray:
        squared = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(squared, 0))

    table, asked = distances(vectors).T.astype(np.float32, order="C"), distances(queries).astype(np.float32)
    norms = (vectors * vectors).sum(1)
    # Scores of this size are exact in single precision too, at half the memory traffic.
    if norms.max() < 2.0 ** 23 and (queries * queries).sum(1).max() < 2.0 ** 23:
        vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    apart, gap = np.empty_like(table[0]), np.empty_like(table[0])
    for row, query in enumerate(queries):
        apart[:] = 0
        for pivot, distance in zip(table, asked[row]):
            np.maximum(apart, np.abs(np.subtract(pivot, distance, out=gap), out=gap), out=apart)
        size = float(query @ query)
        # Rounding of the distances must never hide a candidate.
        sure = np.maximum(apart * (1 - 1e-5) - 1e-5 * np.sqrt(size + norms), 0)
        bound = (size + norms - sure * sure) / 2 + 1e-3
        best, scores, left = np.zeros(0, np.int64), np.zeros(0), np.arange(len(ids))
        many = step
        while len(left):
            # The candidates with the highest bounds come next; those that can't enter any more are dropped.
            if len(left) > many:
                split = np.argpartition(-bound[left], many)
                some, left = left[split[:many]], left[split[many:]]
            else:
                some, left = left, left[:0]
            some = some[ids[some] != query_ids[row]]
            # Picking out most rows would cost more than multiplying all of them.
            found = (vectors @ query)[some] if 8 * len(some) > len(ids) else vectors[some] @ query
            best, scores = np.r_[best, ids[some]], np.r_[scores, found]
            if len(scores) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                best, scores = best[enough], scores[enough]
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            if len(best) == k:
                left = left[bound[left] >= scores[-1]]
            many *= 16
        yield int(query_ids[row]), best, scores.astype(np.int64)


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 64, pivots: int = 32) -> DataFrame:
    """``query_id, rank, <id>, score`` for the ``k`` best other vectors of each row for which ``is_query`` holds.

    Components become ``floor(scale * x)``; the score is their integer inner product, ties go to
    the smaller id, and ranks start at 1.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do rows without an id.  All vectors must have one length.  An empty
    table gives an empty result.  Repeated rows count as one.
    """
    parts = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")).cast("double"))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = checkpointed(
        vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(sound, F.lit(False)))
        .select(F.col(id_col).cast("bigint").alias("id"), parts.alias("vector"), is_query.alias("asks")).dropDuplicates(["id"]))
    count, n_queries, width, largest = whole.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score bigint")
    if largest * largest * width >= _EXACT:
        raise ValueError("vector components are too large for exact integer scores")
    sample = np.array([r[0] for r in whole.orderBy(F.xxhash64("id")).limit(2000).select("vector").collect()])
    chosen = pivot_rows(sample, pivots)

    def blocks(rows: DataFrame, total: int, size: int, number: str) -> tuple[DataFrame, int]:
        parts = -(-total // size)
        return rows.withColumn(number, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), parts

    candidates, n_candidates = blocks(whole.select("id", "vector"), count, CANDIDATE_BLOCK, "block")
    asking, n_asking = blocks(whole.filter("asks").select("id", "vector"), n_queries, QUERY_BLOCK, "query_block")
    # Every block of queries meets every block of candidates in one group.
    candidates = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_asking - 1))))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table.column("id").to_numpy(), flat.reshape(len(table), -1)

        found = []
        if len(left) and len(right):
            query_ids, queries = read(left)
            ids, block = read(right)
            found = list(best_in_block(queries, query_ids, block, ids, k, chosen))
        sizes = [len(b) for _, b, _ in found]
        join = lambda arrays: np.concatenate([np.zeros(0, np.int64), *arrays])
        return pa.table({"query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), sizes),
                         "id": join(b for _, b, _ in found), "score": join(s for _, _, s in found)})

    best = (asking.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block"))
            .applyInArrow(search, "query_id bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
