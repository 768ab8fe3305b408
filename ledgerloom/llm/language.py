"""Languages of texts as a mixture: several may share one document.

Each learned language is a distribution over hashed letter n-grams.
Expectation-maximisation estimates what share of a text's n-grams each
language wrote.  The set of languages grows from the likeliest one for as long
as the likelihood gains more than a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Learning reads about so many different texts of each language, picked by a hash of the text.
SAMPLE_PER_LANGUAGE = 5_000
#: What a text without letters gets.
UNDETERMINED = "und"

GRAM = 4
CELLS = 1 << 17
#: Weight of an n-gram that a language has not shown, in counts.
UNSEEN = 0.2
ROUNDS = 12
#: Log-likelihood that a further language must add, times the logarithm of the number of n-grams.
PENALTY = 4.0

_FOLD = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def grams(text: str | None) -> np.ndarray:
    """Cells of the n-grams of a text's lower-cased letters; none if it has no letter."""
    if not text:
        return np.empty(0, np.int64)
    folded = text.lower().encode("utf-8", "surrogatepass").translate(_FOLD)
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int64)
    raw = np.frombuffer(b" " + b" ".join(folded.split()) + b"   ", np.uint8).astype(np.uint32)
    count = len(raw) - GRAM + 1
    cell = np.zeros(count, np.uint32)
    for i in range(GRAM):
        cell = (cell << np.uint32(8)) | raw[i:i + count]
    return (cell * np.uint32(2654435761) >> np.uint32(15)).astype(np.int64)


@dataclass
class LanguageModel:
    """``share[cell, i]`` is the probability that language ``names[i]`` gives an n-gram cell."""

    names: list[str]
    share: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Shares of the languages found in a text, adding up to 1; empty if it has no letter."""
        cells = grams(text)
        if not len(cells) or not self.names:
            return {}
        if len(cells) > 4_000:
            counts = np.bincount(cells, minlength=CELLS)
            cells = np.flatnonzero(counts)
            counts = counts[cells].astype(np.float32)
        else:
            counts = np.ones(len(cells), np.float32)
        given = self.share[cells]
        single = counts @ np.log(given)
        chosen = [int(single.argmax())]
        weights, best = np.ones(1, np.float32), float(single[chosen[0]])
        if len(self.names) > 1:
            total, _ = _fit(given, counts)
            for nxt in np.argsort(-total):
                if nxt in chosen or total[nxt] < 0.02:
                    continue
                tried, likelihood = _fit(given[:, [*chosen, nxt]], counts)
                if likelihood - best < PENALTY * np.log(counts.sum() + 1):
                    break
                chosen, weights, best = [*chosen, int(nxt)], tried, likelihood
        return {self.names[i]: float(w) for i, w in zip(chosen, weights)}


def _fit(given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``given`` that make the counted rows likeliest, and that log-likelihood."""
    weights = np.full(given.shape[1], 1 / given.shape[1], np.float32)
    size = counts.sum()
    for _ in range(ROUNDS):
        mixed = given @ weights
        weights = weights * ((counts / mixed) @ given) / size
    return weights, float(counts @ np.log(given @ weights))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from texts with a known language.

    Rows with a null text or language are left out.  Copies of a text count
    once.  A language with more than ``per_language`` different texts is
    learned from about that many.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    picked = (rows.join(F.broadcast(sizes), "lang")
              .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) * F.col("texts") < per_language * 1_000_003)
              .select("lang", "text").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch.column(0), batch.column(1)):
                own = totals.setdefault(name.as_py(), np.zeros(CELLS, np.int64))
                own += np.bincount(grams(body.as_py()), minlength=CELLS)
        for name, own in totals.items():
            cells = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([name] * len(cells), pa.string()),
                                   "cell": cells, "n": own[cells]})

    found = (picked.mapInArrow(count, "lang string, cell long, n long")
             .groupBy("lang", "cell").agg(F.sum("n").alias("n"))).toPandas()
    names = sorted(found["lang"].unique())
    share = np.full((CELLS, len(names)), UNSEEN)
    for i, name in enumerate(names):
        own = found[found["lang"] == name]
        share[own["cell"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(names, (share / share.sum(axis=0)).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language found to its share of the text,
    ``lang_pred`` is the one with the largest share and ``score`` that share.
    A null text, or one without a letter, is ``und`` with score 0 and an
    empty map.  Columns of these names are replaced; all other columns stay.
    """

    @F.arrow_udf("map<string,double>")
    def mixture(texts: pa.Array) -> pa.Array:
        return pa.array([list(model.mixture(t.as_py()).items()) for t in texts], pa.map_(pa.string(), pa.float64()))

    found = documents.withColumn("languages", mixture(text))
    share = F.array_max(F.map_values("languages"))
    named = F.element_at(F.map_keys("languages"), F.array_position(F.map_values("languages"), share).cast("int"))
    return found.withColumns({
        "lang_pred": F.when(F.size("languages") > 0, named).otherwise(UNDETERMINED),
        "score": F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))})
