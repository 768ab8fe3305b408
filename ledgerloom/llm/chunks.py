"""Texts in chunks, so that what a text shares with others is looked up once per chunk.

A chunk holds some megabytes of whole texts.  To learn which of its values
(hashes of words, runs of words, texts) also stand elsewhere, a chunk sends
each distinct value once and gets back those that repeat.  Texts stay where
they are, and no list grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import mix
from ledgerloom.llm.staging import Stage

#: Text bytes of a chunk; one longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Bytes hashed at once.
SLICE = 1 << 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def chunked(documents: DataFrame, key: str, text: str, stage: Stage) -> DataFrame:
    """``(chunk, keys, texts)``: all rows in chunks, kept as a table bucketed by chunk.  A null text counts as empty."""
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk() -> pa.RecordBatch:
            own = pa.Table.from_batches(held).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own[name].combine_chunks())
                     for name in ("key", "text")]
            return pa.record_batch([pa.array([number], pa.int64()), *lists], ["chunk", "keys", "texts"])

        for batch in batches:
            lengths = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            start, before = 0, 0
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(lengths, before + CHUNK_BYTES - size, side="right")))
                held.append(batch.slice(start, end - start))
                size += int(lengths[end - 1]) - before
                start, before = end, int(lengths[end - 1])
                if size >= CHUNK_BYTES or start < len(batch):
                    yield chunk()
                    number, held, size = number + 1, [], 0
        if held:
            yield chunk()

    name = f"text_chunks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.mapInArrow(pack, f"chunk long, keys array<{kind}>, texts array<string>")
     .write.bucketBy(buckets, "chunk").option("compression", "zstd").option("path", stage.path("chunks")).saveAsTable(name))
    return spark.table(name)


def repeated(values: DataFrame) -> DataFrame:
    """``(chunk, found)``: of the values ``(value, chunk, n)`` of each chunk, those that stand more than once in all.

    ``found`` lists ``(value, n, first)``: how often it stands in all chunks, and the first chunk that has it.
    """
    totals = (values.groupBy("value").agg(F.sum("n").alias("n"), F.min("chunk").alias("first")).filter("n > 1"))
    return (values.select("value", "chunk").join(totals, "value")
            .groupBy("chunk").agg(F.collect_list(F.struct("value", "n", "first")).alias("found")))


def counted(values: np.ndarray, chunk: int) -> pa.RecordBatch:
    """The distinct values of a chunk as rows for ``repeated``."""
    distinct, n = np.unique(values, return_counts=True)
    return pa.record_batch({"value": pa.array(distinct.view(np.int64)), "chunk": pa.array(np.full(len(n), chunk)),
                            "n": pa.array(n.astype(np.int64))})


def answers(found: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The repeated values of one chunk in order, how often each stands in all chunks, and the first chunk with it."""
    if not found.is_valid:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = found.values.field("value").to_numpy().view(np.uint64)
    order = np.argsort(value)
    return value[order], found.values.field("n").to_numpy()[order], found.values.field("first").to_numpy()[order]


def place(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value stands in the ordered distinct values ``among``, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


class Words:
    """The words of the texts of a chunk, as 64-bit hashes.

    A word is a run of bytes other than the space and the control characters
    tab to carriage return.  ``ends`` counts the words up to the end of each text.
    """

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        blank = np.concatenate([[True], _BLANK[data], [True]])
        starts, stops = blank[:-1] & ~blank[1:], ~blank[:-1] & blank[1:]
        # A word ends with its text, even if the next text begins with a word.
        inner = offsets[1:-1]
        joined = inner[~blank[inner] & ~blank[inner + 1]]
        starts[joined] = stops[joined] = True
        self.data, self.starts, self.stops = data, np.flatnonzero(starts), np.flatnonzero(stops)
        self.ends = np.searchsorted(self.starts, offsets[1:])
        self.hashes = _hashes(data, self.starts, self.stops)

    def spans(self) -> Iterator[tuple[int, int]]:
        """Where the words of each text begin and end."""
        return zip(np.concatenate([[0], self.ends[:-1]]).tolist(), self.ends.tolist())


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers))


def _hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[start:stop]``, from running sums over all bytes."""
    out = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + SLICE, SLICE)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low = starts[a]
        part = data[low:stops[b - 1]]
        _Powers.reach(len(part) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[part] * _Powers.up[:len(part)])])
        out[a:b] = (sums[stops[a:b] - low] - sums[starts[a:b] - low]) * _Powers.down[starts[a:b] - low]
    return mix(out)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values, put together from runs of powers of two."""
    count, odd = len(hashes) - width + 1, np.uint64(_BASE)
    if count < 1:
        return np.zeros(0, np.uint64)
    out, done, power, size = np.full(count, width, np.uint64), 0, hashes, 1
    while done < width:
        if width & size:
            out = mix(out * odd + power[done:done + count])
            done += size
        if done < width:
            power = mix(power[:-size] * odd + power[size:])
            size *= 2
    return out


def per_chunk(chunks: DataFrame, step: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``step`` makes of each row of ``chunks``, given the row's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from step(*row)
                # Workers live on between tasks, so what a chunk needed is handed back.
                pa.default_memory_pool().release_unused()

    return chunks.mapInArrow(run, schema)
