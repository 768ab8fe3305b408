"""Hard negatives for contrastive training, searched with bounds along a tree of anchors.

A score is an inner product.  Between two anchors a candidate's score changes
by no more than their distance times the candidate's norm.  Some anchors are
parents; every other one hangs from the nearest of them.  Parents are scored
against all candidates, and a child only against those whose bounds overlap the
range of scores that it still looks for.

Anchors and candidates meet in blocks of bounded size, one task per pair of
blocks; each returns its best, and the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors and candidates that one task compares, on average.
ANCHOR_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
#: Candidates bounded at once within a task.
STRIDE = 2_048
#: No score is as large.
_LIMIT = 1 << 62


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class _Best:
    """The best ``k`` candidates of one anchor within each of its ranges of scores."""

    def __init__(self, ranges: list[dict], k: int):
        self.k = k
        self.tags = [r["tag"] for r in ranges]
        self.low, self.high = [r["low"] for r in ranges], [r["high"] for r in ranges]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ranges]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i, (old_scores, old_ids) in enumerate(self.found):
            fits = (scores >= self.low[i]) & (scores <= self.high[i])
            if fits.any():
                s, v = np.append(old_scores, scores[fits]), np.append(old_ids, ids[fits])
                order = np.lexsort((v, -s))[:self.k]
                self.found[i] = s[order], v[order]
                if len(order) == self.k:
                    self.low[i] = int(s[order[-1]])

    def reach(self) -> tuple[float, float]:
        """The lowest and highest score that may still change the result."""
        return min(self.low), max(self.high)


def search_block(anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, ranges: list[list[dict]],
                 vectors: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int, same_label: bool) -> list[_Best]:
    """For each anchor and range of scores the best ``k`` vectors of the same or of another label, ties to smaller ids."""
    best = [_Best(r, k) for r in ranges]
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(anchors.shape[1], 1)
    if largest >= _LIMIT:
        raise OverflowError("scores exceed 64 bits")
    # Doubles hold whole numbers up to 2**53, and multiply faster.
    kind = np.float64 if largest < 2 ** 53 else np.int64
    exact, near, slack = anchors.astype(kind), anchors.astype(np.float64), 1e-9 * largest + 1e-6
    parents = np.arange(0, len(anchors), max(1, int(len(anchors) ** 0.5)))
    norms = (near ** 2).sum(axis=1)
    squares = norms[:, None] + norms[parents] - 2 * near @ near[parents].T
    parent = squares.argmin(axis=1)
    edges = np.linalg.norm(near - near[parents[parent]], axis=1)
    families = [np.flatnonzero(parent == p) for p in range(len(parents))]
    for at in range(0, len(vectors), STRIDE):
        part, part_ids, part_labels = vectors[at:at + STRIDE], ids[at:at + STRIDE], others[at:at + STRIDE]
        lengths = np.linalg.norm(part.astype(np.float64), axis=1)
        at_parents = near[parents] @ part.astype(np.float64).T
        part = part.astype(kind)
        for family, known in zip(families, at_parents):
            if not len(family):
                continue
            low, high = np.array([best[i].reach() for i in family], np.float64).T[:, :, None]
            change = edges[family, None] * lengths + slack
            left = (known + change >= low) & (known - change <= high)
            left &= ((part_labels == labels[family, None]) == same_label) & (part_ids != own[family, None])
            columns = np.flatnonzero(left.any(axis=0))
            if len(columns):
                scores = (exact[family] @ part[columns].T).astype(np.int64)
                left = left[:, columns] & (scores >= low) & (scores <= high)
                for row in np.flatnonzero(left.any(axis=1)):
                    best[family[row]].add(scores[row, left[row]], part_ids[columns[left[row]]])
    return best


def _search(asked: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, tag, rank, id, score)``: the best ``k`` of ``rows`` for each anchor and range in ``asked``."""

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        count, others = blocks if own == "anchor_block" else blocks[::-1]
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    cell = ["length", "anchor_block", "candidate_block"]
    # Both sides come from one table; new columns tell them apart.
    asked = asked.toDF(*asked.columns)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(left) and len(right):
            own = left["id"].to_numpy()
            found = search_block(_matrix(left["v"]), own, left["label"].to_numpy(), left["ranges"].to_pylist(),
                                 _matrix(right["v"]), right["id"].to_numpy(), right["label"].to_numpy(), k, same_label)
            out = [(int(a), tag, int(v), int(s)) for a, best in zip(own, found)
                   for tag, (scores, ids) in zip(best.tags, best.found) for s, v in zip(scores, ids)]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "tag", "id", "score"), columns)})

    found = (spread(asked, "anchor_block", "candidate_block").groupBy(*cell)
             .cogroup(spread(rows, "candidate_block", "anchor_block").groupBy(*cell))
             .applyInArrow(compare, "anchor_id long, tag long, id long, score long"))
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Hard negatives of each anchor and each of its nearest positives.

    ``vector`` holds arrays of whole numbers; a score is their inner product.
    Anchors are the rows for which ``is_anchor`` holds.  The positives of an
    anchor are the ``positives`` other rows of its label with the highest
    scores.  Negatives have another label and a score between ``percent`` of
    the positive's, so that they are close, but no mislabelled copies.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` with up to ``negatives`` rows each, highest scores first,
    ties to the smaller id.  A positive with a score below zero has none.

    Rows with a null key, label or vector take no part.  Vectors are compared
    with those of equal length only.  An id counts once; if it has several
    rows, with the smallest vector and label.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"),
                           F.col(label).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .filter("id is not null and v is not null and label is not null and size(v) > 0")
            .groupBy("id").agg(F.min(F.struct("v", "label", "asks")).alias("first"))
            .select("id", "first.*", F.size("first.v").alias("length")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = -(-max(asking, 1) // ANCHOR_BLOCK), -(-max(total, 1) // CANDIDATE_BLOCK)
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")

    def span(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anywhere = F.array(span(F.lit(0), F.lit(-_LIMIT), F.lit(_LIMIT)))
    near = _search(anchors.withColumn("ranges", anywhere), rows, blocks, positives, True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole numbers, so that scores at the very limits are judged exactly.
    low = F.expr(f"({percent[0]} * positive_score + 99) div 100")
    high = F.expr(f"{percent[1]} * positive_score div 100")
    ranges = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(span(F.col("positive_id"), low, high)).alias("ranges"))
    found = _search(anchors.join(ranges, "id"), rows, blocks, negatives, False)
    return (found.withColumnsRenamed({"tag": "positive_id", "id": "negative_id", "score": "negative_score"})
            .join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
