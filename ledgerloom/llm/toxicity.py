"""Toxicity of texts by a weighted lexicon of word beginnings.

Texts are folded first: case, look-alike letters of other scripts and digits
standing for letters no longer matter.  One Aho-Corasick automaton then finds
all lexicon entries in one pass.  The weights found are related to the text's
length, and phrases in which an entry is harmless do not count.

The lexicon, the harmless phrases and the scale of the score are learned from
labelled texts.  An entry must appear after several different words, so texts
that were copied many times do not turn their own wording into entries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Learning reads at most so many labelled texts of each class, picked by a hash of the key.
SAMPLE_PER_CLASS = 5_000

#: An entry is a word's first letters, from the shortest length to the longest.
SHORTEST, LONGEST = 4, 12
#: Texts, and different words before it, that an entry needs.
SUPPORT, CONTEXTS = 4, 4
#: Least logarithm of how much likelier a toxic text is to hold an entry.
LEAST_WEIGHT = 2.5

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs that stand for letters; 1 stands for either i or l, so both fold to one.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i", "|": "i"}

_FULLWIDTH = {0xFEE0 + i: chr(i).lower() for i in range(33, 127)}
_INVISIBLE = dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D))
_RARE = str.maketrans(LOOKALIKES) | _FULLWIDTH | _INVISIBLE
_HAS_RARE = re.compile(f"[{re.escape(''.join(map(chr, _RARE)))}]")
_BYTES = bytes(
    ord(SUBSTITUTES.get(chr(i), chr(i) if i > 127 or chr(i).isalnum() else " ")) for i in range(256))


def fold(text: str | None) -> str:
    """Words of a text in folded spelling, with single spaces between and around them."""
    if not text:
        return " "
    text = text.lower()
    if not text.isascii() and _HAS_RARE.search(text):
        text = text.translate(_RARE)
    return f" {b' '.join(text.encode('utf-8').translate(_BYTES).split()).decode('utf-8')} "


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless two-word phrases, and the scale of the score."""

    weights: dict[str, float]
    harmless: set[str] = field(default_factory=set)
    scale: tuple[float, ...] = (-3.0, 1.0, 0.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def hits(self, folded: str) -> dict[int, float]:
        """Start of each word that begins with an entry, and the largest weight found there."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(f" {entry}", (len(entry), weight))
            self._automaton.make_automaton()
        found: dict[int, float] = {}
        if self.weights:
            for end, (length, weight) in self._automaton.iter(folded):
                start = end - length + 1
                found[start] = max(weight, found.get(start, weight))
        if self.harmless:
            found = {at: w for at, w in found.items() if not self.harmless.intersection(phrases(folded, at))}
        return found

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the total weight found, and of that weight per thousand words."""
        folded = fold(text)
        total = sum(self.hits(folded).values())
        return float(np.log1p(total)), float(np.log1p(1_000 * total / max(50, folded.count(" "))))

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, 0 to 1."""
        total, dense = self.features(text)
        level = self.scale[0] + self.scale[1] * total + self.scale[2] * dense
        return float(1 / (1 + np.exp(-np.clip(level, -30, 30))))


def phrases(folded: str, at: int) -> list[str]:
    """The word at ``at`` with the one before it, and with the one after it."""
    end = folded.index(" ", at)
    before = folded.rfind(" ", 0, max(0, at - 1)) + 1
    after = folded.find(" ", end + 1)
    return [folded[before:end]] * (before < at) + [folded[at:after]] * (after > end)


def _counted(sample: DataFrame, terms_of) -> DataFrame:
    """``(term, toxic, clean, contexts)``: texts of each class with a term, and words before it.

    ``terms_of(folded)`` yields terms and the word before each.  Contexts are
    counted as the bits set by their hashes, 64 at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean, seen = Counter(), Counter(), {}
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                own = set()
                for term, before in terms_of(fold(text.as_py())):
                    own.add(term)
                    bit = 1 << (xxhash.xxh3_64_intdigest(before) & 63)
                    seen[term] = seen.get(term, 0) | bit
                (toxic if label.as_py() else clean).update(own)
        names = list(seen)
        yield pa.record_batch({
            "term": pa.array(names, pa.string()), "toxic": pa.array([toxic[t] for t in names], pa.int64()),
            "clean": pa.array([clean[t] for t in names], pa.int64()),
            "seen": pa.array(np.array([seen[t] for t in names], np.uint64).view(np.int64))})

    return (sample.select("label", "text").mapInArrow(run, "term string, toxic long, clean long, seen long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                 F.bit_count(F.expr("bit_or(seen)")).alias("contexts")))


def _beginnings(folded: str) -> Iterator[tuple[str, str]]:
    before = ""
    for word in folded.split():
        for length in range(SHORTEST, min(len(word), LONGEST) + 1):
            yield word[:length], before
        before = word


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the labels on two features, by Newton steps with a slight pull to zero."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    pull = np.diag([1e-3, 0.1, 0.1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (labels - p) - pull @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def learn_lexicon(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn a lexicon from texts labelled 1 (toxic) or 0.

    Rows without a label or key are left out.  Of each class, at most
    ``per_class`` labelled rows are used, those with the smallest hash of
    their key.  Without toxic texts the lexicon is empty and every score low.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    order = F.xxhash64("id")
    picked = None
    for value in (0, 1):
        some = known.filter(F.col("label") == value).orderBy(order, "id").limit(per_class)
        picked = some if picked is None else picked.union(some)
    # At most two times per_class ids.
    sample = (documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .join(F.broadcast(picked), "id").withColumn("part", F.when(F.pmod(order, F.lit(4)) == 0, 1).otherwise(0)).persist())
    sizes = {(r["part"], r["label"]): r["count"] for r in sample.groupBy("part", "label").count().collect()}
    toxic, clean = sizes.get((0, 1), 0), sizes.get((0, 0), 0)
    learning = sample.filter("part = 0")

    # Entries come from toxic texts; only those are then counted in the clean ones.
    common = (_counted(learning.filter("label = 1"), _beginnings)
              .filter((F.col("toxic") >= SUPPORT) & (F.col("contexts") >= CONTEXTS)))
    counts = {r["term"]: r["toxic"] for r in common.select("term", "toxic").collect()}
    weights = _weights(learning, counts, toxic, clean)

    draft = Lexicon(weights)

    def around(folded: str) -> Iterator[tuple[str, str]]:
        for at in draft.hits(folded):
            for phrase in phrases(folded, at):
                yield phrase, folded[max(0, at - 40):at]

    harmless = _counted(sample, around).filter((F.col("clean") >= SUPPORT) & (F.col("toxic") == 0))
    lexicon = Lexicon(weights, {r["term"] for r in harmless.select("term").collect()})

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    held = sample.filter("part = 1").select("label", features("text").alias("x")).collect()
    sample.unpersist()
    if len({r["label"] for r in held}) == 2:
        lexicon.scale = _fit(np.array([r["x"] for r in held]), np.array([r["label"] for r in held], float))
    return lexicon


def _weights(learning: DataFrame, counts: dict[str, int], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the entries that speak for toxic texts, without those a shorter entry covers as well."""
    def known(folded: str) -> Iterator[tuple[str, str]]:
        return ((term, before) for term, before in _beginnings(folded) if term in counts)

    harmless = {r["term"]: r["clean"] for r in _counted(learning.filter("label = 0"), known).collect()}
    weights: dict[str, float] = {}
    for term in sorted(counts, key=len):
        weight = np.log((counts[term] + 0.5) / (toxic + 1)) - np.log((harmless.get(term, 0) + 2) / (clean + 1))
        shorter = max((weights.get(term[:n], 0.0) for n in range(SHORTEST, len(term))), default=0.0)
        if weight >= LEAST_WEIGHT and (not shorter or weight > shorter + 1):
            weights[term] = float(weight)
    return weights


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1; null and empty texts get the lowest score."""

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn(score, scored(text))
