"""Byte-pair encoding and decoding with a table of distinct words.

No token crosses white space, so a text's ids are those of its words in order.
Texts stay in chunks.  Each chunk sends its distinct words to a table of words,
where each different one is encoded once for many chunks together, and gets their
ids back in the same order.  Decoding joins ids with their pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerloom.llm.chunks import Words, chunked, per_chunk
from ledgerloom.llm.staging import Stage

#: Documents handed on together.
ROWS = 500
#: Words encoded at once.
WORDS = 20_000
#: Chunks whose words are encoded together, on average, and the parts that their words are dealt to.
TOGETHER = 64
PARTS = 16

_CLOSING = re.compile(rb"[.,](?<=[a-z].)(?=[ \n]|$)")
_ACCENTS = re.compile("[\u0300-\u036f]")


def _parted(text: str) -> bytes:
    """A text with blanks between the parts that the tokenizer encodes on their own: words, and the full stop or comma after one.

    A-Z are lower-cased, as the tokenizer does, so that fewer words differ.
    Texts where that could matter stay as they are: a special token's name
    counts in its own case only, and a separate accent may join a small
    letter but not a capital.
    """
    raw = text.encode("utf-8")
    if "<|" in text or not text.isascii() and _ACCENTS.search(text):
        return raw
    return _CLOSING.sub(rb" \g<0>", raw.lower())


class _DistinctWords:
    """The distinct words of a chunk in the order of their hashes, dealt to parts of equal ranges of hashes.

    A text that a chunk holds several times is read once; ``turns`` tells which text each row has.
    """

    def __init__(self, texts: pa.Scalar):
        rows = texts.values.dictionary_encode()
        self.turns = rows.indices
        self._words = Words(pa.array([_parted(t) for t in rows.dictionary.to_pylist()], pa.binary()))
        self.ends = self._words.ends
        coded = pa.array(self._words.hashes).dictionary_encode()
        found, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        self._order = np.argsort(found)
        self._codes, rank = codes, np.empty(len(found), np.int64)
        rank[self._order] = np.arange(len(found))
        self.places = rank[codes]
        self.cuts = np.searchsorted(found[self._order] >> np.uint64(60), np.arange(PARTS + 1))

    def words(self) -> list[bytes]:
        # Codes count up from 0, so a word first stands where they reach a new height.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(self._codes), prepend=-1))[self._order]
        data = self._words.data.tobytes()
        return [data[a:b] for a, b in zip(self._words.starts[first].tolist(), self._words.stops[first].tolist())]


def read_tokenizer(path: str) -> str:
    """The JSON of a tokenizer file, without truncation and padding."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file) | {"truncation": None, "padding": None})


def encode(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` with the token ids of each text, one row per input row.

    ``tokenizer`` is the JSON of a BPE tokenizer that lower-cases and whose
    tokens never span white space, or letters and signs (``read_tokenizer``).  The ids equal those that the tokenizer
    gives for the whole text without added special tokens.  A null or empty
    text has no ids.  Repeated and null keys are rows like any other.
    """
    stage = Stage(documents.sparkSession, "subwords")
    chunks = chunked(documents, key, text, stage)
    regions = 1 + chunks.count() // TOGETHER
    narrow = np.uint16 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else np.uint32

    def ask(chunk: pa.Scalar, texts: pa.Scalar) -> Iterator[pa.RecordBatch]:
        own = _DistinctWords(texts)
        words = own.words()
        yield pa.record_batch({
            "chunk": pa.array([chunk.as_py()] * PARTS, pa.int64()), "part": pa.array(range(PARTS), pa.int32()),
            "words": pa.array([b" ".join(words[a:b]) for a, b in zip(own.cuts[:-1], own.cuts[1:])], pa.binary())})

    def encode_words(table: pa.Table) -> pa.Table:
        """Ids of each chunk's words, of which each different one is encoded once."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        model = Tokenizer.from_str(tokenizer)
        lists = [words.split() for words in table["words"].to_pylist()]
        place_of = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(lists)))}
        distinct, coded = list(place_of), []
        for at in range(0, len(distinct), WORDS):
            found = model.encode_batch_fast([w.decode("utf-8") for w in distinct[at:at + WORDS]], add_special_tokens=False)
            coded += [np.array(e.ids, narrow).tobytes() for e in found]
        counts = np.array([len(ids) for ids in coded], np.uint32) // np.dtype(narrow).itemsize
        places = [[place_of[word] for word in words] for words in lists]
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "counts": pa.array([counts[own].tobytes() if own else b"" for own in places], pa.binary()),
                         "ids": pa.array([b"".join([coded[i] for i in own]) for own in places], pa.binary())})

    def put_back(chunk: pa.Scalar, keys: pa.Scalar, texts: pa.Scalar, parts: pa.Scalar) -> Iterator[pa.RecordBatch]:
        own = _DistinctWords(texts)
        rows = sorted(parts.as_py(), key=lambda row: row["part"])
        counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.uint32).astype(np.int64)
        ids = np.frombuffer(b"".join(row["ids"] for row in rows), narrow).astype(np.int32)
        ids, stops = _joined_ids(ids, counts, own.places, own.ends)
        lists = pa.ListArray.from_arrays(stops.astype(np.int32), ids)
        for at in range(0, len(own.turns), ROWS):
            yield pa.record_batch({"id": keys.values[at:at + ROWS], "ids": lists.take(own.turns[at:at + ROWS])})

    coded = (per_chunk(chunks.select("chunk", "texts"), ask, "chunk long, part int, words binary")
             .groupBy(F.pmod(F.xxhash64("chunk"), F.lit(regions)).alias("region"), "part")
             .applyInArrow(encode_words, "chunk long, part int, counts binary, ids binary")
             .groupBy("chunk").agg(F.collect_list(F.struct("part", "counts", "ids")).alias("parts")))
    kind = documents.schema[key].dataType.simpleString()
    return per_chunk(chunks.join(coded, "chunk").select("chunk", "keys", "texts", "parts"), put_back,
                     f"id {kind}, ids array<int>").withColumnRenamed("id", key)


def _joined_ids(ids: np.ndarray, counts: np.ndarray, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in order, and where each text starts in them and the last one stops.

    ``ids`` holds those of the distinct words, ``counts`` how many each has.
    """
    starts = np.cumsum(counts) - counts
    stops = np.concatenate([[0], np.cumsum(counts[places])])
    found = np.repeat(starts[places] - stops[:-1], counts[places]) + np.arange(stops[-1])
    return ids[found], stops[np.concatenate([[0], ends])]


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; empty for no ids, null for null.

    Pieces are joined as a tokenizer without a decoder does: by spaces,
    special tokens included.  The vocabulary is the one table joined, and its
    size is fixed.
    """
    model = Tokenizer.from_str(tokenizer)
    if model.decoder is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    names = [""] * (max(model.get_vocab().values()) + 1)
    for piece, i in model.get_vocab().items():
        names[i] = piece
    pieces = pa.array(names, pa.large_string())

    @F.arrow_udf(T.StringType())
    def joined(lists: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(lists), ROWS):
            own = lists[at:at + ROWS]
            texts = pa.LargeListArray.from_arrays(_offsets(own), pieces.take(own.flatten()))
            out.append(_nulls_of(own, pc.binary_join(texts, pa.scalar(" ", pieces.type))))
        return pa.concat_arrays(out).cast(pa.string()) if out else pa.array([], pa.string())

    return joined(ids)


def as_bytes(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf(T.BinaryType())
    def packed(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy().astype("<u4")
        buffers = [None, pa.py_buffer(4 * _offsets(lists)), pa.py_buffer(values)]
        return _nulls_of(lists, pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)).cast(pa.binary())

    return packed(ids)


def _offsets(lists: pa.Array) -> np.ndarray:
    """Where each list starts among the values of all, and where the last one stops.  A null has no values."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _nulls_of(lists: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(lists.is_valid(), values, None) if lists.null_count else values
