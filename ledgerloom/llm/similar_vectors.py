"""Exact top-k search over vectors, pruned by segment statistics at several resolutions.

Two vectors cut into segments can be no closer than the means and deviations
of their segments allow.  For inner products this gives
``q . x <= sum(length * (mean_q * mean_x + deviation_q * deviation_x))``.
The bound is taken with few segments first, then with more, and exact scores
are computed only for what the bounds leave.

Queries and vectors meet in blocks of bounded size, one task per pair of
blocks; each returns its best ``k``, and the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors that one task compares, on average.
QUERY_BLOCK = 4_096
VECTOR_BLOCK = 8_192
#: Vectors bounded at once within a task.
STRIDE = 1_024
#: Numbers of segments, coarse to fine.
SEGMENTS = (1, 4, 16)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or has a null or non-finite one."""
    values = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a product of two rows is the bound."""
    length = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * length))
    padded[:, :vectors.shape[1]] = vectors
    cut = padded.reshape(len(vectors), segments, length)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(length)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[list[tuple[int, int]]]:
    """For each query its ``k`` best ``(score, id)``, ties to the smaller id, without its own id."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    if not queries.shape[1]:
        return [[(0, int(i)) for i in np.sort(ids[ids != own])[:k]] for own in query_ids]
    floor = np.full(len(queries), -np.inf)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    # Doubles hold whole numbers up to 2**53; beyond that Python's integers stay exact.
    kind = np.float64 if largest < 2 ** 53 else object
    exact_queries, slack = queries.astype(kind), 1e-9 * largest + 1e-6
    levels = [_statistics(queries, s) for s in SEGMENTS if s <= queries.shape[1]]
    for at in range(0, len(vectors), STRIDE):
        part, part_ids = vectors[at:at + STRIDE], ids[at:at + STRIDE]
        left = part_ids[None, :] != query_ids[:, None]
        for own, segments in zip(levels, SEGMENTS):
            rows, columns = left.any(axis=1), left.any(axis=0)
            bound = own[rows] @ _statistics(part[columns], segments).T
            left[np.ix_(rows, columns)] &= bound + slack >= floor[rows, None]
        columns = np.flatnonzero(left.any(axis=0))
        if not len(columns):
            continue
        scores = exact_queries @ part[columns].astype(kind).T
        left = left[:, columns] & (scores >= floor[:, None])
        for i in np.flatnonzero(left.any(axis=1)):
            hits = np.flatnonzero(left[i])
            found = best[i] + [(int(s), int(v)) for s, v in zip(scores[i, hits], part_ids[columns[hits]])]
            best[i] = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
            if len(best[i]) == k:
                floor[i] = best[i][-1][0]
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    ``vector`` holds arrays of whole numbers.  Queries are the rows for which
    ``is_query`` holds; all other ids are their candidates.  Returns
    ``(query_id, rank, vec_id, score)``, ranks from 1, ties to the smaller
    id; fewer than ``k`` rows if there are fewer candidates.

    Rows with a null key or vector take no part.  Vectors are compared with
    those of equal length only.  An id counts once; if it has several
    vectors, with the smallest.  Scores beyond 64 bits raise an error.
    """
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("asks"))
            .filter("id is not null and v is not null")
            .groupBy("id").agg(F.min(F.struct("v", "asks")).alias("first"))
            .select("id", "first.v", F.coalesce("first.asks", F.lit(False)).alias("asks"), F.size("first.v").alias("length")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks, vector_blocks = -(-max(asking, 1) // QUERY_BLOCK), -(-max(total, 1) // VECTOR_BLOCK)

    def spread(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("length", "query_block", "vector_block", "id", "v"))

    cell = ["length", "query_block", "vector_block"]
    queries = spread(rows.filter("asks"), "query_block", query_blocks, "vector_block", vector_blocks)
    candidates = spread(rows, "vector_block", vector_blocks, "query_block", query_blocks)

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(asked) and len(given):
            own = asked["id"].to_numpy()
            found = best_matches(_matrix(asked["v"]), own, _matrix(given["v"]), given["id"].to_numpy(), k)
            out = [(int(q), i, s) for q, hits in zip(own, found) for s, i in hits]
        return pa.table({"query_id": pa.array([o[0] for o in out], pa.int64()),
                         "vec_id": pa.array([o[1] for o in out], pa.int64()),
                         "score": pa.array([o[2] for o in out], pa.int64())})

    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
