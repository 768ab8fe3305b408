"""Grouping spelling variants by searches in an FM-index of the vocabulary.

Two words one edit apart agree on one half: the edit lies in the other.  So a
word is searched from its start and from its end.  Its first half is matched
exactly, then the rest with one error, until the other word ends as well.  The
matches so far are always one interval of suffix ranks, and a further letter
narrows it by two lookups.

Words meet in the block of the half that they share.  A half shared by very
many words is split, and words are searched in all of its parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import Stage

#: Words that one index holds, on average, and at most of one half.
INDEXED = 20_000

#: Latin letters with their accents.
LETTERS = "a-zÀ-ÿ"


class Vocabulary:
    """An index of distinct words that extends a matched start of words letter by letter.

    The indexed text holds the words backwards, each after a delimiter of its
    own, so that prefixing a letter to a match there appends it to the word.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        """``words`` holds code points, one word a row, filled up with zeros."""
        count = len(words)
        self.letters = np.unique(words[words > 0])
        size = int(lengths.sum()) + count
        starts = np.cumsum(lengths + 1) - lengths
        text = np.full(size, -1, np.int64)
        row, column = np.nonzero(np.arange(words.shape[1]) < lengths[:, None])
        text[starts[row] + lengths[row] - 1 - column] = np.searchsorted(self.letters, words[row, column])
        # The delimiter that follows a word differs from all others, so no comparison goes beyond it.
        rank = np.where(text >= 0, text + count, 0)
        delimiters = np.flatnonzero(text < 0)
        rank[delimiters] = np.arange(count)
        width = 1
        while width <= lengths.max(initial=0) + 1:
            after = np.concatenate([rank[width:] + 1, np.zeros(min(width, size), np.int64)])[:size]
            rank = np.unique(rank * (max(size, rank.max()) + 2) + after, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank)
        before = text[order - 1]
        #: How often each letter precedes the suffixes below a rank, and where suffixes with it begin.
        self.seen = np.zeros((len(self.letters), size + 1), np.int32)
        for letter in range(len(self.letters)):
            np.cumsum(before == letter, out=self.seen[letter, 1:])
        self.first = count + np.concatenate([[0], np.cumsum(self.seen[:, -1])[:-1]]).astype(np.int64)
        #: Ranks of whole words, and which words they are.
        self.whole = np.flatnonzero((before < 0) & (text[order] >= 0))
        self.word = np.searchsorted(starts, order[self.whole])
        self.count = count

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter; empty for a letter of -1."""
        first = self.first[letter]
        return (np.where(letter < 0, 0, first + self.seen[letter, low]),
                np.where(letter < 0, 0, first + self.seen[letter, high]))

    def one_edit_away(self, words: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and an indexed one that differ by one edit after the first ``exact`` letters."""
        none = np.zeros(0, np.int64)
        if not len(self.letters) or not len(words):
            return none, none
        at = np.minimum(np.searchsorted(self.letters, words), len(self.letters) - 1)
        coded = np.where(self.letters[at] == words, at, -1)
        coded = np.concatenate([coded, np.full((len(words), 1), -1)], axis=1)
        same = (np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.count))
        edited, found = (none, none, none), []
        every = np.arange(len(self.letters))

        def kept(states: tuple) -> tuple:
            sound = states[1] < states[2]
            return tuple(s[sound] for s in states)

        def joined(*states: tuple) -> tuple:
            return tuple(map(np.concatenate, zip(*states)))

        for step in range(int(lengths.max()) + 1):
            word, low, high = (s[exact[same[0]] <= step] for s in same)
            # One letter more in the indexed word, or another one in place of this one.
            letter = np.tile(every, len(word))
            owner, *interval = (np.repeat(s, len(every)) for s in (word, low, high))
            wider = kept((owner * len(every) + letter, *self.extend(letter, *interval)))
            owner, letter = wider[0] // len(every), wider[0] % len(every)
            edited = joined(edited, (owner, *wider[1:]))
            other = (letter != coded[owner, step]) & (step < lengths[owner])
            inside = step < lengths[word]
            following = [(owner[other], wider[1][other], wider[2][other]), (word[inside], low[inside], high[inside])]

            done = lengths[edited[0]] == step
            owner, low, high = (s[done] for s in edited)
            first, last = np.searchsorted(self.whole, low), np.searchsorted(self.whole, high)
            found.append((owner[first < last], self.word[first[first < last]]))
            owner, low, high = (s[~done] for s in edited)
            edited = joined(kept((owner, *self.extend(coded[owner, step], low, high))), *following)
            owner, low, high = (s[lengths[same[0]] > step] for s in same)
            same = kept((owner, *self.extend(coded[owner, step], low, high)))
        pairs = np.unique(np.stack(joined(*found)), axis=1)
        return pairs[0], pairs[1]


def _code_points(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    out = np.zeros((len(texts), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = points
    return out, lengths


def words_one_edit_apart(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of words in ``vocabulary (word, n)`` that differ by one edit, both ways round.

    An edit inserts, deletes or replaces one code point.  Words must be distinct and not null.
    """
    length = F.char_length("text")
    sides = vocabulary.select("word", "n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
    # The halves of a word read from its two ends; together they are the whole word.
    half = F.floor((length + F.col("side")) / 2).cast("int")
    asked = sides.select("side", "text", "word", half.alias("exact"), F.left("text", half).alias("half"))
    # The half of a word that is one letter shorter, as long or one letter longer.
    halves = F.array_distinct(F.transform(F.array(*[F.lit(d) for d in (-1, 0, 1)]), lambda d: F.left(
        F.col("text"), F.floor((length + F.col("side") + d) / 2).cast("int"))))
    given = sides.select("side", "text", "word", "n", F.explode(halves).alias("half"))
    sizes = given.groupBy("side", "half").agg(F.ceil(F.count(F.lit(1)) / INDEXED).cast("int").alias("parts"))
    blocks = 1 + 4 * vocabulary.count() // INDEXED
    block = F.pmod(F.xxhash64("side", "half", "part"), F.lit(blocks))
    asked = (asked.join(sizes, ["side", "half"])
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", block)
             .select("block", "side", "text", "word", "exact"))
    given = (given.join(sizes, ["side", "half"])
             .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn("block", block)
             .select("block", "side", "text", "word", "n").distinct())

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for side in (0, 1):
            own, others = (t.filter(pa.array(t["side"].to_numpy() == side)) for t in (left, right))
            if len(own) and len(others):
                asked, found = Vocabulary(*_code_points(others["text"])).one_edit_away(
                    *_code_points(own["text"]), own["exact"].to_numpy().astype(np.int64))
                out.append(pa.table({"word": own["word"].take(asked), "near": others["word"].take(found),
                                     "near_n": others["n"].take(found)}))
        empty = pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        return pa.concat_tables(out) if out else empty

    # Both sides come from one table; new columns tell them apart.
    return (asked.toDF(*asked.columns).groupBy("block").cogroup(given.groupBy("block"))
            .applyInArrow(search, "word string, near string, near_n long").distinct())


def count_words(documents: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of Latin letters, A-Z in lower case, that are long and frequent enough."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def spelling_variants(documents: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Words of all texts with the more frequent spelling that each is a variant of.

    A word is a run of Latin letters with at least ``least_length`` letters and
    ``least_count`` occurrences; A-Z count as small letters.  Its ``form`` is
    the most frequent word one edit away, ties to the smaller word, if that is
    at least ``ratio`` times as frequent, else null.  ``root`` is the end of
    the chain of forms, the word itself if it has none.

    Returns ``(word, form, root, n, n_near, form_n)``: occurrences, words one
    edit away, and occurrences of the form.  Null and empty texts have no
    words.  Repeated rows count each time.
    """
    stage = Stage(documents.sparkSession, "spelling")
    words = stage.keep(count_words(documents, text, least_length, least_count), "vocabulary")
    near = words_one_edit_apart(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    forms = stage.keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    # Each pass doubles the steps taken along the chains, which are short: a form is ratio times as frequent.
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage.keep(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
