"""Removing passages that stand elsewhere in the corpus, by relative Lempel-Ziv parsing.

A passage is a run of ``width`` words.  Texts are cut greedily into factors,
each the longest run that also stands elsewhere in an indexed reference block.
Inside a long factor every passage is repeated.  A repeated passage that no
factor holds spans two neighbours, so the places around their boundary are
looked up as well.

Blocks are laid out so that a text needs only the blocks it can match.  Of the
short runs in a passage the one with the smallest hash is its anchor, wherever
the passage stands.  An anchor seen once proves that its passages are unique.
The words around the others go to the block of their anchor.  Anchors that are
too frequent for one block have their passages counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.chunks import Words, answers, chunked, counted, per_chunk, place, repeated, run_hashes
from ledgerloom.llm.staging import Stage

#: An anchor that occurs more often is not sent to a block.
FREQUENT = 1_000

_PASSAGES = "chunk long, at int, count int"
_VALUES = "value long, chunk long, n long"


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` values."""
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:count], values[width - size:width - size + count])


class _Anchors:
    """The anchors of a chunk's texts: hashes, places (words before them in the chunk) and the text around them."""

    def __init__(self, words: Words, skip: np.ndarray, width: int):
        size = max(1, width // 3)
        self.reach = width - size
        found = []
        for (start, end), left_out in zip(words.spans(), skip.tolist()):
            if end - start >= width and not left_out:
                hashes = run_hashes(words.hashes[start:end], size)
                edge = np.zeros(self.reach, np.uint64)
                lows = _slide(np.minimum, hashes, self.reach + 1)
                kept = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, lows, edge]), self.reach + 1) == hashes)
                first = np.maximum(kept - self.reach, 0)
                last = np.minimum(kept, end - start - width)
                found.append((hashes[kept], start + first, start + last))
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        #: For each anchor, the first and last passage that may have it.
        self.hashes, self.first, self.last = map(np.concatenate, zip(empty, *found))


def _texts_hashes(texts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in texts.cast(pa.binary()).to_pylist()], np.uint64)


def _copies(texts: pa.Scalar, chunk: int, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text has copies, and whether another copy comes before it."""
    own = _texts_hashes(texts.values)
    values, _, first = answers(found)
    at = place(own, values)
    copied = at >= 0
    later = np.ones(len(own), bool)
    later[np.unique(own, return_index=True)[1]] = False
    later[copied] |= first[at[copied]] != chunk
    return copied, copied & later


def _positions(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first`` and hold ``counts`` numbers."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Block:
    """Words of many texts, indexed by the order of what follows each of them."""

    def __init__(self, places: np.ndarray, codes: np.ndarray, width: int):
        self.places, kept = np.unique(places, return_index=True)
        breaks = np.flatnonzero(np.diff(self.places) != 1) + 1
        # A sign of its own ends each stretch of text, so that no match runs on into the next.
        begins = np.concatenate([[0], breaks])
        ends = np.append(breaks, len(kept))
        self.starts, self.stops = begins + np.arange(len(begins)), ends + np.arange(len(begins))
        text = np.zeros(len(kept) + len(begins), np.int64)
        text[self.stops] = 1 + (1 << 32) + np.arange(len(begins))
        self.words = np.flatnonzero(text == 0)
        text[self.words] = codes[kept]
        self.ranks, size = [np.unique(text, return_inverse=True)[1].astype(np.int64)], 1
        while size <= width:
            rank = self.ranks[-1]
            after = np.concatenate([rank[size:] + 1, np.zeros(size, np.int64)])[:len(rank)]
            self.ranks.append(np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1])
            size *= 2
        self.order = np.argsort(self.ranks[-1], kind="stable")
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(len(self.order))

    def longest(self, at: np.ndarray) -> np.ndarray:
        """Length of the longest run from each place that also starts elsewhere; long ones may be cut."""
        best = np.zeros(len(at), np.int64)
        for side in (-1, 1):
            other = self.rank[at] + side
            sound = (other >= 0) & (other < len(self.order))
            a, b = at[sound], self.order[other[sound]]
            length = np.zeros(len(a), np.int64)
            for level in range(len(self.ranks) - 1, -1, -1):
                inside = np.maximum(a, b) + length < len(self.order)
                same = np.zeros(len(a), bool)
                rank = self.ranks[level]
                same[inside] = rank[a[inside] + length[inside]] == rank[b[inside] + length[inside]]
                length += same << level
            best[sound] = np.maximum(best[sound], length)
        return best

    def factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretch, start and end of all factors of all stretches, in order."""
        stretch, at, out = np.arange(len(self.starts)), self.starts.copy(), []
        while len(at):
            end = at + np.maximum(self.longest(at), 1)
            out.append((stretch, at, end))
            more = end < self.stops[stretch]
            stretch, at = stretch[more], end[more]
        stretch, start, end = map(np.concatenate, zip(*out))
        order = np.argsort(start)
        return stretch[order], start[order], end[order]

    def repeats(self, width: int) -> np.ndarray:
        """Places of all passages of ``width`` words that also start elsewhere."""
        stretch, start, end = self.factors()
        whole = np.maximum(end - start - width + 1, 0)
        inside = _positions(start, whole)
        # Passages over the boundary of two factors fit in both together.
        two = np.flatnonzero((stretch[:-1] == stretch[1:]) & (end[1:] - start[:-1] >= width))
        first = np.maximum(start[two], end[two] - width + 1)
        last = np.minimum(end[two] - 1, end[two + 1] - width)
        spanning = _positions(first, np.maximum(last - first + 1, 0))
        found = np.concatenate([inside, spanning[self.longest(spanning) >= width]])
        return self.places[np.searchsorted(self.words, found)]


def remove_repeated_passages(documents: DataFrame, width: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text, n_words, n_removed)``: each text without the words of passages that stand elsewhere.

    A passage is ``width`` words in a row within one text, compared as
    written.  It goes wherever it stands if it starts at any other place, in
    the same text or another.  Kept words are joined by one space.

    Null, empty and blank texts have no words and give an empty text.
    Repeated rows and repeated or null keys are rows like any other, so a
    text of ``width`` words or more that occurs twice loses all its words.
    Other columns are left out.

    Words are compared by 32-bit hashes, so a passage that differs from
    another in one word is taken for it with a chance of one in four billion.
    """
    stage = Stage(documents.sparkSession, "passages")
    chunks = chunked(documents, key, text, stage)
    copies = repeated(per_chunk(chunks.select("chunk", "texts"), lambda chunk, texts: iter(
        [counted(_texts_hashes(texts.values), chunk.as_py())]), _VALUES)).withColumnRenamed("found", "copies")
    chunks = chunks.join(stage.keep(copies, "copies"), "chunk", "left")

    def anchors_of(chunk: pa.Scalar, texts: pa.Scalar, copies: pa.Scalar) -> tuple[Words, _Anchors]:
        words = Words(texts.values)
        return words, _Anchors(words, _copies(texts, chunk.as_py(), copies)[1], width)

    def anchors(chunk, texts, copies) -> Iterator[pa.RecordBatch]:
        yield counted(anchors_of(chunk, texts, copies)[1].hashes, chunk.as_py())

    shared = stage.keep(repeated(per_chunk(chunks.select("chunk", "texts", "copies"), anchors, _VALUES)), "anchors")
    around = chunks.join(shared, "chunk").select("chunk", "texts", "copies", "found")

    def pieces(chunk, texts, copies, found) -> Iterator[pa.RecordBatch]:
        """The words around each anchor that also stands elsewhere."""
        words, own = anchors_of(chunk, texts, copies)
        values, n, _ = answers(found)
        at = place(own.hashes, values)
        kept = np.flatnonzero((at >= 0) & (n[at] <= FREQUENT)) if len(n) else []
        # A place left free between texts keeps them apart.
        text_of = np.searchsorted(words.ends, own.first[kept], side="right")
        counts = own.last[kept] - own.first[kept] + width
        codes = words.hashes.astype(np.uint32)[_positions(own.first[kept], counts)]
        if len(counts):
            yield pa.record_batch({
                "anchor": pa.array(own.hashes[kept].view(np.int64)), "chunk": pa.array(np.full(len(kept), chunk.as_py())),
                "at": pa.array((own.first[kept] + text_of).astype(np.int32)),
                "words": pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)), pa.py_buffer(codes)])})

    def frequent(chunk, texts, copies, found) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the passages around frequent anchors."""
        words, own = anchors_of(chunk, texts, copies)
        values, n, _ = answers(found)
        at = place(own.hashes, values)
        kept = np.flatnonzero((at >= 0) & (n[at] > FREQUENT)) if len(n) else []
        starts = np.unique(_positions(own.first[kept], own.last[kept] - own.first[kept] + 1))
        text_of = np.searchsorted(words.ends, starts, side="right")
        hashes = [run_hashes(words.hashes[a:b], width) for a, b in words.spans()]
        # Run hashes of a text are as many as its passages; their place in the chunk is found by text.
        before = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])[:-1]
        begins = np.concatenate([[0], words.ends[:-1]])
        return np.concatenate(hashes)[before[text_of] + starts - begins[text_of]], starts + text_of

    def frequent_values(chunk, *columns) -> Iterator[pa.RecordBatch]:
        yield counted(frequent(chunk, *columns)[0], chunk.as_py())

    def frequent_repeats(chunk, texts, copies, found, passages) -> Iterator[pa.RecordBatch]:
        hashes, places = frequent(chunk, texts, copies, found)
        yield _ranges(np.full(len(places), chunk.as_py()), places, place(hashes, answers(passages)[0]) >= 0)

    def parse(table: pa.Table) -> pa.Table:
        """Repeated passages among the pieces of one block."""
        pieces = table["words"].combine_chunks()
        counts = np.diff(np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:][:len(pieces) + 1]) // 4
        codes = np.frombuffer(b"".join(pieces.to_pylist()), np.uint32)
        chunk_numbers, own = np.unique(table["chunk"].to_numpy(), return_inverse=True)
        places = _positions(table["at"].to_numpy() + (own << 32), counts.astype(np.int64))
        found = np.unique(_Block(places, codes, width).repeats(width))
        return pa.Table.from_batches([_ranges(chunk_numbers[found >> 32], found & 0xFFFFFFFF, np.ones(len(found), bool))])

    blocks = chunks.count()
    parsed = (per_chunk(around, pieces, "anchor long, chunk long, at int, words binary")
              .groupBy(F.pmod("anchor", F.lit(max(1, blocks))).alias("block")).applyInArrow(parse, _PASSAGES))
    counts = repeated(per_chunk(around, frequent_values, _VALUES)).withColumnRenamed("found", "passages")
    rest = per_chunk(around.join(counts, "chunk"), frequent_repeats, _PASSAGES)
    passages = (parsed.union(rest).groupBy("chunk").agg(F.collect_list(F.struct("at", "count")).alias("passages")))

    def cut(chunk, keys, texts, copies, passages) -> Iterator[pa.RecordBatch]:
        bodies = texts.values.cast(pa.binary()).to_pylist()
        split = [body.split() for body in bodies]
        ends = np.cumsum([len(words) + 1 for words in split])
        edges = np.zeros(ends[-1] + 1, np.int64)
        if passages.is_valid:
            at = passages.values.field("at").to_numpy()
            np.add.at(edges, at, 1)
            np.add.at(edges, at + passages.values.field("count").to_numpy() + width - 1, -1)
        kept = np.cumsum(edges) == 0
        out, removed = [], []
        for words, end, copied in zip(split, ends.tolist(), _copies(texts, chunk.as_py(), copies)[0].tolist()):
            own = kept[end - len(words) - 1:end - 1]
            left = [] if copied and len(words) >= width else list(compress(words, own.tolist()))
            out.append(b" ".join(left))
            removed.append(len(words) - len(left))
        yield pa.record_batch({"key": keys.values, "text": pa.array(out, pa.binary()).cast(pa.string()),
                               "n_words": pa.array([len(words) for words in split], pa.int64()),
                               "n_removed": pa.array(removed, pa.int64())})

    kind = documents.schema[key].dataType.simpleString()
    result = per_chunk(chunks.join(stage.keep(passages, "passages"), "chunk", "left")
                       .select("chunk", "keys", "texts", "copies", "passages"), cut,
                       f"key {kind}, text string, n_words long, n_removed long")
    return result.withColumnRenamed("key", key)


def _ranges(chunks: np.ndarray, places: np.ndarray, marked: np.ndarray) -> pa.RecordBatch:
    """Marked places as ranges ``(chunk, at, count)`` of neighbours."""
    chunks, places = chunks[marked], places[marked]
    first = np.ones(len(places), bool)
    first[1:] = (np.diff(places) != 1) | (np.diff(chunks) != 0)
    begin = np.flatnonzero(first)
    return pa.record_batch({"chunk": pa.array(chunks[begin], pa.int64()), "at": pa.array(places[begin].astype(np.int32)),
                            "count": pa.array(np.diff(np.append(begin, len(places))).astype(np.int32))})
