"""Near-duplicate documents by MinHash sketches, banding and exact verification.

Sketches follow fast similarity sketching: in each round every shingle is
hashed to one bin with a value, lower rounds win, and rounds go on until all
bins hold a value, so small sets fill every coordinate too.  After as many
random rounds as there are bins, one round per bin fills what is left.

Documents with equal shingle sets form one class with one representative.
Representatives that agree on a whole band are candidates.  A group of many
copies is never expanded into all its pairs: each band bucket first compares
its members with one pivot, and only members still in different components
are compared further.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.shingles import WordHashes, mix, shingle_set
from ledgerloom.llm.staging import Stage

#: Bands and rows of a sketch.  Two sets of similarity 0.8 agree on no band with a chance of 1e-7.
BANDS = 40
ROWS = 5

#: Rounds in which each bucket compares its members with a single pivot.
PIVOT_ROUNDS = 3

_STEP = np.uint64(0xD1B54A32D192ED03)
_BITS_64 = (1 << 64) - 1
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per non-empty set."""
    out = np.full(len(sets) * bins, _EMPTY, np.uint64)
    rows = np.repeat(np.arange(len(sets), dtype=np.int64), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for turn in range(2 * bins):
        if not len(items):
            break
        drawn = mix(items + np.uint64(int(_STEP) * (turn + 1) & _BITS_64))
        if turn < bins:
            place = ((drawn >> np.uint64(44)) * np.uint64(bins) >> np.uint64(20)).astype(np.int64)
        else:
            place = turn - bins
        value = (np.uint64(turn) << np.uint64(44)) | (drawn & np.uint64((1 << 44) - 1))
        np.minimum.at(out, rows * bins + place, value)
        open_rows = (out.reshape(-1, bins) == _EMPTY).any(axis=1)
        if not open_rows.all():
            still = open_rows[rows]
            rows, items = rows[still], items[still]
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never mix."""
    parts = sketches.reshape(len(sketches), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketches), bands)).copy()
    for i in range(rows):
        keys = mix(keys * _STEP + parts[:, :, i])
    return keys


def _blocks(sets: list[np.ndarray], most: int = 500_000) -> Iterator[slice]:
    start = total = 0
    for i, s in enumerate(sets):
        total += len(s)
        if total > most or i - start >= 2_000:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sets):
        yield slice(start, len(sets))


def _sketches(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``(id, n, s1, s2, bands)``: set size, two order-free set hashes and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column(0)
            sets = [shingle_set(t.as_py(), width, hashes) for t in batch.column(1)]
            for part in _blocks(sets):
                own = sets[part]
                full = [i for i, s in enumerate(own) if len(s)]
                keys: list = [None] * len(own)
                drawn = band_keys(sketch([own[i] for i in full], bands * rows), bands, rows).view(np.int64)
                for i, k in zip(full, drawn):
                    keys[i] = k
                yield pa.record_batch({
                    "id": ids[part.start:part.stop],
                    "n": pa.array([len(s) for s in own], pa.int64()),
                    "s1": pa.array(np.array([mix(s).sum() for s in own], np.uint64).view(np.int64)),
                    "s2": pa.array(np.array([mix(s + _STEP).sum() for s in own], np.uint64).view(np.int64)),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                })

    return texts.mapInArrow(run, "id long, n long, s1 long, s2 long, bands array<long>")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                sets = [shingle_set(t.as_py(), width, hashes).view(np.int64) for t in part.column(1)]
                yield pa.record_batch({"id": part.column(0), "items": pa.array(sets, pa.list_(pa.int64()))})

    return texts.mapInArrow(run, "id long, items array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(right, "b").join(left, "a")
        .withColumn("shared", shared)
        .filter(100 * F.col("shared") >= percent * (F.size("items_a") + F.size("items_b") - F.col("shared")))
        .select("a", "b")
    )


def _pair(first: str, second: str) -> list:
    """Ordered ids of two bucket members ``first`` and ``second``."""
    return [F.least(f"{first}.id", f"{second}.id").alias("a"), F.greatest(f"{first}.id", f"{second}.id").alias("b")]


def _sizes_fit(first: str, second: str, percent: int):
    """False where the set sizes alone rule the similarity out."""
    low, high = F.least(f"{first}.n", f"{second}.n"), F.greatest(f"{first}.n", f"{second}.n")
    return 100 * low >= percent * high


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 2,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Component of near-duplicates for each row of ``documents``.

    Returns ``(key, n_shingles, component_id, kept)``, one row per input row.
    ``n_shingles`` counts the distinct runs of ``width`` words; a shorter text
    counts as one run.  Two documents are linked when their sets share at
    least ``percent`` % of their union; ``component_id`` is the smallest key
    reachable by links and ``kept`` marks the row whose key that is.

    Null and empty texts have no shingles and no links.  Rows that repeat a
    key belong to one document.  A null key takes no part: its component and
    ``kept`` are null.  Other columns are ignored; an empty table gives none.
    """
    spark = documents.sparkSession
    stage = Stage(spark, "near-duplicates")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stage.keep(_sketches(texts, width, bands, rows), "sketches")

    classes = stage.keep(
        sketches.filter("id is not null and n > 0").groupBy("s1", "s2", "n")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("s1", "s2", "n", "first.id", "first.bands"), "classes")
    placed = classes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stage.keep(placed.join(shared, "bucket"), "buckets")
    near = members.select("id").distinct()
    sets = stage.keep(
        _shingle_sets(texts.join(classes.select("id").join(near, "id", "left_semi"), "id", "left_semi"), width)
        .dropDuplicates(["id"]), "sets")

    components = _linked(members, sets, percent, stage)
    reps = (classes.select("s1", "s2", "n", "id").join(components, "id", "left")
            .select("s1", "s2", "n", F.coalesce("component", "id").alias("component")))
    own = sketches.select("id", "n", "s1", "s2")
    found = own.join(reps, ["s1", "s2", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def _linked(members: DataFrame, sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Components over all confirmed links among the members of each bucket.

    Each bucket first compares its members with a central one, then those left
    with one of their own.  What no pivot has linked goes on to ``_sharing_edits``.
    """
    degrees = members.groupBy("id").agg(F.sum("size").alias("degree"))
    pivots = stage.keep(
        members.join(degrees, "id").groupBy("bucket")
        .agg(F.min(F.struct((-F.col("degree")).alias("order"), "id", "n")).alias("p"))
        .select("bucket", F.col("p.id").alias("pivot"), F.col("p.n").alias("pivot_n")), "pivots")
    around = stage.keep(members.join(pivots, "bucket").filter("id != pivot"), "around")
    labels = stage.keep(members.select("id", F.col("id").alias("component")).distinct(), "labels")
    labels = _merged(labels, _confirmed(_with_pivot(around, percent), sets, percent), stage)
    for turn in range(1, PIVOT_ROUNDS):
        main = labels.select(F.col("id").alias("pivot"), F.col("component").alias("main"))
        outside = stage.keep(
            around.drop("pivot_n").join(labels, "id").join(main, "pivot").filter("component != main").drop("pivot"), "outside")
        own = (outside.groupBy("bucket")
               .agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "n", "component")).alias("p"))
               .select("bucket", F.col("p.id").alias("pivot"), F.col("p.n").alias("pivot_n"), F.col("p.component").alias("own")))
        pairs = _with_pivot(outside.join(own, "bucket").filter("component != own"), percent)
        labels = _merged(labels, _confirmed(pairs, sets, percent), stage)
    return _merged(labels, _confirmed(_sharing_edits(around, labels, sets, percent, stage), sets, percent), stage)


def _with_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of each member and its pivot, where the set sizes allow a link."""
    return (members.filter(100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n"))
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())


def _sharing_edits(around: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Pairs around one pivot that may still be linked, without comparing all members.

    The centre C of a pivot holds the shingles of more than half of its members.
    Write dX for the shingles in which a set X differs from C.  X and Y differ
    exactly where dX and dY do.  They are linked when they differ in at most
    q (|X| + |Y|) shingles, q = (100 - percent) / (100 + percent).  With the excess
    eX = |dX| - q |X|, a link takes at least (eX + eY) / 2 common members of dX and dY.

    Where eX + eY <= 0, X and Y are linked, and both are linked with the member
    of least excess: one pair for each member covers all of these.  Other linked
    pairs share one among the first of each of dX and dY in any fixed order.
    Those that few members share come first.  So copies with edits of their own
    hardly meet, and no link is lost.
    """
    whole, rest = 100 + percent, 100 - percent
    placed = around.select("pivot", "id", "n").distinct().join(labels, "id")
    split = (placed.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count(F.lit(1)).alias("members"))
             .filter("low != high").select("pivot", "members"))
    members = placed.join(split, "pivot").join(sets, "id")
    # At most half of the members share an edit.  The more do, the later it comes.
    holders, all_members = F.col("holders"), F.col("members")
    sharers = F.least(holders, all_members - holders)
    tiers = [(sharers * 2 * part > all_members) & (sharers * part <= all_members) for part in (8, 4, 2)]
    centres = (members.select("pivot", "members", F.explode("items").alias("item"))
               .groupBy("pivot", "item").agg(F.count(F.lit(1)).alias("holders"), F.max("members").alias("members"))
               .groupBy("pivot").agg(F.collect_list(F.when(2 * holders > all_members, F.col("item"))).alias("centre"),
                                     *[F.collect_list(F.when(tier, F.col("item"))).alias(f"tier{i}") for i, tier in enumerate(tiers)]))
    edits = F.concat(F.array_except("items", "centre"), F.array_except("centre", "items"))
    shared = [F.sort_array(F.array_intersect("edits", f"tier{i}")) for i in range(len(tiers))]
    rare = F.sort_array(F.array_except("edits", F.concat(*[f"tier{i}" for i in range(len(tiers))])))
    # A pair is found from the side of larger excess, which may need more of its edits.
    first = F.floor(F.col("n") * rest / F.when(F.col("excess") > 0, percent).otherwise(whole)) + 1
    edited = stage.keep(
        members.join(centres, "pivot").withColumn("edits", edits)
        .select("pivot", "id", "n", "component", F.concat(rare, *shared).alias("edits"))
        .withColumn("d", F.size("edits")).withColumn("excess", whole * F.col("d") - rest * F.col("n"))
        .withColumn("edits", F.slice("edits", F.lit(1), first.cast("int"))), "edits")

    nearest = edited.groupBy("pivot").agg(F.min(F.struct("excess", "id", "component")).alias("y"))
    linked = (edited.alias("x").join(nearest, "pivot")
              .filter((F.col("x.excess") + F.col("y.excess") <= 0) & (F.col("x.component") != F.col("y.component")))
              .select(*_pair("x", "y")))
    marks = edited.select("pivot", "id", "n", "component", "d", "excess", F.posexplode("edits").alias("at", "edit"))
    x, y = marks.filter("excess > 0").alias("x"), marks.filter(F.col("at") <= F.floor(F.col("n") * rest / whole)).alias("y")
    most_common = F.least(F.col("x.d") - F.col("x.at"), F.col("y.d") - F.col("y.at"))
    sharing = x.join(
        y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.edit") == F.col("y.edit"))
        & (F.col("x.component") != F.col("y.component")) & _sizes_fit("x", "y", percent)
        & (F.struct("x.excess", "x.id") > F.struct("y.excess", "y.id"))
        & (2 * whole * most_common >= F.col("x.excess") + F.col("y.excess")))
    return stage.keep(linked.union(sharing.select(*_pair("x", "y"))).distinct(), "pairs")


def _merged(labels: DataFrame, links: DataFrame, stage: Stage) -> DataFrame:
    """Labels after links have joined some components.  Only links between different ones count, each once."""
    first = labels.select(F.col("id").alias("a"), F.col("component").alias("from"))
    second = labels.select(F.col("id").alias("b"), F.col("component").alias("to"))
    between = stage.keep(
        links.join(first, "a").join(second, "b").filter("from != to")
        .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct(), "links")
    if between.isEmpty():
        return labels
    joined = connected_components(between, stage).select(F.col("id").alias("component"), F.col("component").alias("lowest"))
    return stage.keep(labels.join(joined, "component", "left").select(
        "id", F.coalesce("lowest", "component").alias("component")), "labels")
