"""SimHash fingerprints: texts that share most of their wording differ in few bits.

Every word pair of a text votes on each of 128 bits with the sign its hash
has there, weighted by how often it occurs.  The share of differing bits of
two fingerprints gives the angle between their weighted terms.

Fingerprints within a Hamming radius agree on at least one of ``radius + 1``
blocks of bits, so one table per block, led by that block, finds them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.shingles import WordHashes, mix, shingle_hashes, words

BITS = 128
#: Terms whose votes are counted together, which bounds memory for long texts.
COUNTED_TOGETHER = 16_384


def simhash(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The fingerprint of a text as two 64-bit integers; zeros without a word."""
    terms, counts = np.unique(shingle_hashes(hashes.of(words(text)), 2), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(terms), COUNTED_TOGETHER):
        part = terms[at:at + COUNTED_TOGETHER]
        raw = np.stack([part, mix(part + np.uint64(1))], axis=1).view(np.uint8)
        votes += weights[at:at + COUNTED_TOGETHER] @ np.unpackbits(raw, axis=1).astype(np.float32)
    return np.packbits(votes > weights.sum(dtype=np.float64) / 2).view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as two 64-bit integers.

    Equal texts have equal fingerprints; a null text has that of an empty one.
    """
    hashes = WordHashes()
    return pa.array([simhash(t.as_py(), hashes) for t in texts], pa.list_(pa.int64()))


def as_hex(bits: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(bits[i]), 16, "0") for i in range(BITS // 64)]))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, BITS // 64)),
               F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between the weighted terms of two texts, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int) -> DataFrame:
    """All distinct fingerprints within ``radius`` bits of each distinct query fingerprint.

    Both tables have a column ``bits``; the result is ``(query, bits, distance)``
    without repeats.  Texts with equal fingerprints join back by ``bits``, so
    copies are not expanded into pairs.  Null fingerprints find nothing.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]

    def blocks(bits: Column) -> Column:
        digits = F.concat(*[F.lpad(F.bin(bits[i]), 64, "0") for i in range(BITS // 64)])
        return F.array(*[F.struct(F.lit(i).alias("no"), F.substring(digits, low + 1, high - low).alias("lead"))
                         for i, (low, high) in enumerate(zip(edges, edges[1:]))])

    def table(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select("bits").dropna().distinct()
        return distinct.select(F.col("bits").alias(name), F.explode(blocks(F.col("bits"))).alias("block"))

    return (table(queries, "query").join(table(fingerprints, "bits"), "block")
            .withColumn("distance", distance(F.col("query"), F.col("bits")))
            .filter(F.col("distance") <= radius).select("query", "bits", "distance").distinct())
