"""Joining texts with a table of their distinct words, without moving every word.

Texts are packed in chunks of many documents and kept as word numbers.  Only
the distinct words of a chunk travel to the word table, and their values travel
back to the chunk, so the shuffle grows with distinct words per chunk instead
of all words.  The chunks are bucketed by their number, so the join back does
not move texts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import Stage

#: Text bytes of a chunk; one longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20

_CHUNK = ("chunk long, ids array<long>, counted array<boolean>, ends array<long>, places binary, "
          "words array<binary>, counts array<long>")


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, first bytes first: Spark passes them on as one value, and they compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Chunk:
    """Texts as places in a list of distinct words, in order of first use."""

    def __init__(self) -> None:
        self.ids: list = []
        self.counted: list[bool] = []
        self.texts: list[np.ndarray] = []
        self.size = 0
        self.place_of: defaultdict[bytes, int] = defaultdict()
        self.place_of.default_factory = self.place_of.__len__

    def add(self, key: int | None, text: str, counted: bool, words: list[bytes]) -> None:
        self.ids.append(key)
        self.counted.append(counted)
        self.texts.append(np.fromiter(map(self.place_of.__getitem__, words), np.int32, len(words)))
        self.size += len(text)

    def row(self, number: int) -> pa.RecordBatch:
        places = np.concatenate(self.texts)
        lengths = [len(t) for t in self.texts]
        counts = np.bincount(places[np.repeat(self.counted, lengths)], minlength=len(self.place_of))
        return pa.record_batch({
            "chunk": pa.array([number], pa.int64()), "ids": pa.array([self.ids], pa.list_(pa.int64())),
            "counted": pa.array([self.counted], pa.list_(pa.bool_())),
            "ends": pa.array([np.cumsum(lengths)], pa.list_(pa.int64())), "places": pa.array([packed(places)], pa.binary()),
            "words": pa.array([list(self.place_of)], pa.list_(pa.binary())), "counts": pa.array([counts], pa.list_(pa.int64()))})


class PackedTexts:
    """Texts in chunks, each text as places in its chunk's list of distinct words.

    ``words_of(text)`` gives the words of a text as bytes.  With each word
    goes how often it stands in texts for which ``counted`` holds.  Chunks are
    kept as a table below the session's shared folder.
    """

    def __init__(self, documents: DataFrame, key: str, text: str, words_of: Callable[[str], list[bytes]],
                 stage: Stage, counted: Column | None = None):
        spark = documents.sparkSession
        rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                                F.coalesce(F.lit(False) if counted is None else counted, F.lit(False)).alias("counted"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
            for batch in batches:
                for key, body, mark in zip(*batch.columns):
                    body = body.as_py()
                    chunk.add(key.as_py(), body, mark.as_py(), words_of(body))
                    if chunk.size > CHUNK_BYTES:
                        yield chunk.row(number)
                        number, chunk = number + 1, _Chunk()
            if chunk.ids:
                yield chunk.row(number)

        name = f"packed_texts_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.mapInArrow(pack, _CHUNK).write.bucketBy(buckets, "chunk").option("compression", "zstd")
         .option("path", stage.path("chunks")).saveAsTable(name))
        self.chunks = spark.table(name)

    def words(self) -> DataFrame:
        """``(word, n, places)``: each distinct word once, its count and its place in each chunk that has it."""
        return (self.chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
                .groupBy(F.col("w.words").alias("word"))
                .agg(F.sum("w.counts").alias("n"), F.collect_list(F.struct("chunk", "at")).alias("places")))

    def joined(self, values: DataFrame) -> DataFrame:
        """Chunks ``(chunk, ids, counted, ends, places, values)`` from ``(places, value)`` of all words."""
        back = (values.select(F.explode("places").alias("p"), "value")
                .groupBy(F.col("p.chunk").alias("chunk"))
                .agg(F.collect_list(F.struct(F.col("p.at").alias("at"), "value")).alias("values")))
        # A chunk of texts without a word has no values.
        return self.chunks.select("chunk", "ids", "counted", "ends", "places").join(back, "chunk", "left")


def values_by_place(values: pa.Scalar, kind: pa.DataType) -> pa.Array:
    """The joined values of one chunk in the order of its distinct words."""
    if not values.is_valid:
        return pa.array([], kind)
    found = values.values
    return found.field("value").take(pa.array(np.argsort(found.field("at").to_numpy())))
