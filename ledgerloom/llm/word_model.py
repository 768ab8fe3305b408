"""Scoring texts with a word-pair language model: Katz backoff with Good-Turing discounts.

``p(w | h)`` is the discounted share of the pair ``h w`` among the pairs that
begin with ``h`` if it was seen, else the backoff weight of ``h`` times
``p(w)``.  Backoff weights are exact, so every ``p(. | h)`` adds up to 1;
``p(w)`` is ``(c + 0.5) / (N + 0.5 (V + 1))``, with one share for all unknown words.

The pairs of all texts are kept in tables partitioned by first word.  There
every occurrence meets the counts it needs, and only sums per text leave.  The
few very common first words are spread over all partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import mix, words
from ledgerloom.llm.staging import Stage
from ledgerloom.llm.word_tables import PackedTexts, packed, unpacked, values_by_place

#: Word pairs seen up to this often are discounted.
DISCOUNTED = 5
#: Pairs that one task sorts and counts, on average.
PAIRS_TOGETHER = 1_000_000
#: A first word that starts more than one in so many pairs is spread; there are at most as many of them.
COMMON = 1_000

#: Bits that ``monotonically_increasing_id`` leaves for the rows of a partition.
ROW_BITS = 33

#: Stands for the end of a text, and before its first word.  No word holds a line feed.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, then the end."""
    return [*words(text), END]


def good_turing(seen: dict[int, int]) -> np.ndarray:
    """Discount factors for pairs seen 0 to ``DISCOUNTED`` times, and 1 for the rest, from counts of counts.

    Where the counts of counts are too thin for a factor between 0 and 1, half
    an occurrence is taken off instead.
    """
    factors = np.ones(DISCOUNTED + 2)
    top = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        rest = (r + 1) * seen.get(r + 1, 0) / (r * max(1, seen.get(r, 0)))
        factor = (rest - top) / (1 - top) if top < 1 else 0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


class Vocabulary:
    """Word counts by word number.  Numbers fall with the count, so the first number of each count is enough.

    Rows of a table are numbered per partition, with gaps in between; ``dense`` closes them, given the rows of each.
    """

    def __init__(self, first: np.ndarray, count: np.ndarray, size: int, rows: dict[int, int]):
        self.before = np.zeros(max(rows, default=0) + 2, np.int64)
        self.before[np.array(list(rows), np.int64) + 1] = list(rows.values())
        self.before = np.cumsum(self.before)
        self.first, self.count = self.dense(first), count
        self.total, self.size = 0, size

    def dense(self, row_ids: np.ndarray) -> np.ndarray:
        return self.before[row_ids >> ROW_BITS] + (row_ids & ((1 << ROW_BITS) - 1))

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        return self.count[np.searchsorted(self.first, numbers, side="right") - 1]

    def shares(self, numbers: np.ndarray) -> np.ndarray:
        return (self.counts(numbers) + 0.5) / (self.total + 0.5 * (self.size + 1))


def _by_pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The order of pairs by first, then second word."""
    if max(before.max(initial=0), word.max(initial=0)) < 1 << 31:
        return np.argsort(before << 32 | word)  # two short numbers make one, which sorts much faster
    return np.lexsort((word, before))


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))


class _Pairs:
    """The word pairs of one partition, counted."""

    def __init__(self, table: pa.Table, vocabulary: Vocabulary):
        def flat(name: str, kind: type) -> np.ndarray:
            return np.concatenate([unpacked(c.as_py(), kind) for c in table[name]])

        before, word = flat("before", np.int64), flat("word", np.int64)
        order = _by_pair(before, word)
        before, word = before[order], word[order]
        self.order = order
        self.start = np.flatnonzero(np.concatenate(
            [[True], (before[1:] != before[:-1]) | (word[1:] != word[:-1])]))
        self.count = np.add.reduceat(flat("learn", np.bool_)[order].astype(np.int64), self.start)
        self.before, self.share = before[self.start], vocabulary.shares(word[self.start])
        self.group = _runs(self.before)
        self.length = np.diff(np.append(self.start, len(before)))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over the pairs of each first word."""
        return np.add.reduceat(values, self.group)


def score_texts(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under a model learned from the rows for which ``learn`` holds.

    Returns ``(key, n_tokens, n_known, train_tokens, base_score, score)``, one
    row per input row.  Tokens are the words and one end; known ones occur in
    the texts learned from.  ``base_score`` uses ``p(w)`` alone, ``score`` the
    backoff model.  Null and empty texts consist of an end.  Repeated and null
    keys are rows like any other.  With nothing to learn from, all tokens are
    unknown and equally likely.
    """
    spark = documents.sparkSession
    stage = Stage(spark, "word-model")
    kept = PackedTexts(documents, key, text, tokens, stage, counted=learn)
    # Row numbers of a sorted table rise with its order.
    ordered = kept.words().select("n", "places").orderBy(F.col("n").desc(), F.col("places")[0])
    numbered = stage.keep(ordered.withColumn("value", F.monotonically_increasing_id()), "vocabulary")
    steps = (numbered.groupBy("n").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("words"))
             .toPandas().sort_values("first"))
    rows = {r["part"]: r["count"] for r in numbered.groupBy(F.shiftright("value", ROW_BITS).alias("part")).count().collect()}
    vocabulary = Vocabulary(steps["first"].to_numpy(np.int64), steps["n"].to_numpy(), int(steps["words"][steps["n"] > 0].sum()), rows)
    vocabulary.total = int((steps["n"] * steps["words"]).sum())
    common = vocabulary.dense(np.array([r["value"] for r in numbered.filter(
        F.col("n") * COMMON > vocabulary.total).select("value").collect()], np.int64))
    return _scored(kept.joined(numbered), vocabulary, common, stage, key)


def _scored(chunks: DataFrame, vocabulary: Vocabulary, common: np.ndarray, stage: Stage, key: str) -> DataFrame:
    spark = chunks.sparkSession
    parts = 1 + vocabulary.total // PAIRS_TOGETHER

    def numbers(columns: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all tokens of a chunk, and where each text ends."""
        _, _, _, ends, places, values = columns[:6]
        found = vocabulary.dense(values_by_place(values, pa.int64()).to_numpy())
        return found[unpacked(places.as_py(), np.int32)], ends.values.to_numpy()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each text of a chunk adds up to."""
        for batch in batches:
            for columns in zip(*batch.columns):
                found, ends = numbers(columns)
                starts = np.concatenate([[0], ends[:-1]])
                at, score = (columns[6].values.field(name).flatten().to_numpy() for name in ("at", "score"))
                yield pa.record_batch({
                    "id": columns[1].values, "n_tokens": ends - starts,
                    "n_known": np.add.reduceat((vocabulary.counts(found) > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(np.log10(vocabulary.shares(found)), starts),
                    "score": np.bincount(at, weights=score, minlength=len(ends))})
                pa.default_memory_pool().release_unused()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in zip(*batch.columns):
                word, ends = numbers(columns)
                before = np.concatenate([word[-1:], word[:-1]])  # the token before a first word is an end
                at = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
                learn = columns[2].values.to_numpy(zero_copy_only=False)[at]
                spread = np.where(np.isin(before, common), word, 0)
                part = (mix(before.astype(np.uint64) + mix(spread.astype(np.uint64))) % np.uint64(parts)).astype(np.int16 if parts < 1 << 15 else np.int32)
                order = _by_pair(before, word)
                order = order[np.argsort(part[order], kind="stable")]
                for own in np.split(order, _runs(part[order])[1:]):
                    yield pa.record_batch({
                        "part": part[own[:1]].astype(np.int32), "chunk": pa.array([columns[0].as_py()], pa.int64()),
                        **{name: pa.array([packed(values[own])], pa.binary())
                           for name, values in (("before", before), ("word", word), ("at", at), ("learn", learn))}})
                pa.default_memory_pool().release_unused()

    name = f"word_pairs_{uuid.uuid4().hex}"
    (chunks.mapInArrow(pairs, "part int, chunk long, before binary, word binary, at binary, learn binary")
     .write.bucketBy(min(parts, 4_096), "part").option("compression", "zstd")
     .option("path", stage.path("pairs")).saveAsTable(name))
    blocks = spark.table(name).groupBy("part")

    def count(table: pa.Table) -> pa.Table:
        """Counts of counts, and for the common first words the sums that their backoff weights need."""
        own = _Pairs(table, vocabulary)
        seen = own.count > 0
        level = np.minimum(own.count, DISCOUNTED + 1)
        counted = np.bincount(level[seen], minlength=DISCOUNTED + 2)[1:]
        word = np.concatenate([np.full(DISCOUNTED + 1, -1), np.repeat(own.before[own.group], DISCOUNTED + 2)])
        kind = np.concatenate([np.arange(1, DISCOUNTED + 2), np.tile(np.arange(DISCOUNTED + 2), len(own.group))])
        sums = [own.sums(own.share * seen)] + [own.sums(own.count * (level == r)) for r in range(1, DISCOUNTED + 2)]
        # Exactly six-fold pairs are needed for the discounts, not all from six on.
        counted[DISCOUNTED] = (own.count == DISCOUNTED + 1).sum()
        value = np.concatenate([counted.astype(float), np.column_stack(sums).astype(float).ravel()])
        kept = (word == -1) | np.isin(word, common)
        del own
        pa.default_memory_pool().release_unused()  # workers live on between groups
        return pa.table({"word": word[kept], "kind": kind[kept].astype(np.int32), "value": value[kept]})

    facts = blocks.applyInArrow(count, "word long, kind int, value double").groupBy("word", "kind").agg(
        F.sum("value").alias("value")).collect()  # at most COMMON words
    factors = good_turing({r["kind"]: int(r["value"]) for r in facts if r["word"] == -1})
    spread_sums: dict[int, np.ndarray] = {}
    for r in facts:
        if r["word"] != -1:
            spread_sums.setdefault(r["word"], np.zeros(DISCOUNTED + 2))[r["kind"]] = r["value"]

    def score(table: pa.Table) -> pa.Table:
        own = _Pairs(table, vocabulary)
        level = np.minimum(own.count, DISCOUNTED + 1)
        total, kept = own.sums(own.count).astype(float), own.sums(own.count * factors[level])
        covered = own.sums(own.share * (own.count > 0))
        for i, word in enumerate(own.before[own.group]):
            if (sums := spread_sums.get(int(word))) is not None:
                total[i], kept[i], covered[i] = sums[1:].sum(), sums[1:] @ factors[1:], sums[0]
        safe = np.maximum(total, 1)
        # A first word with frequent pairs only keeps half an occurrence for the unseen ones.
        scale = np.where(kept == total, 1 - 0.5 / safe, 1.0)
        weight = np.where(total > 0, (1 - scale * kept / safe) / (1 - covered), 1.0)
        group = np.repeat(np.arange(len(own.group)), np.diff(np.append(own.group, len(own.before))))
        given = np.where(own.count > 0, own.count * factors[level] * (scale / safe)[group], weight[group] * own.share)
        logs = np.empty(len(own.order))
        logs[own.order] = np.repeat(np.log10(given), own.length)
        lengths, places, added, start = [0], [], [], 0
        for at in table["at"]:
            of = unpacked(at.as_py(), np.int32)
            part, start = logs[start:start + len(of)], start + len(of)
            places.append(np.flatnonzero(np.bincount(of)).astype(np.int32))
            added.append(np.bincount(of, weights=part)[places[-1]])
            lengths.append(len(places[-1]))
        ends = pa.array(np.cumsum(lengths), pa.int32())
        pa.default_memory_pool().release_unused()
        return pa.table({"chunk": table["chunk"], "at": pa.ListArray.from_arrays(ends, np.concatenate(places)),
                         "score": pa.ListArray.from_arrays(ends, np.concatenate(added))})

    # One row per chunk and block of pairs; a chunk gathers at most one sum per token of its own.
    sums = (blocks.applyInArrow(score, "chunk long, at array<int>, score array<double>")
            .groupBy("chunk").agg(F.collect_list(F.struct("at", "score")).alias("sums")))
    scored = chunks.join(sums, "chunk").mapInArrow(
        texts, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(key), "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        "base_score", "score")
