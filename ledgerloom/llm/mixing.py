"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` falls on the golden-ratio point
``frac(i * 0.618...)``, and the cumulative shares of the sources map that point
to a source, so its slots are spread evenly over the mix.  The documents of a
source, in shuffled order, form one stream.  What the mix wants of it is cut
into as many equal blocks as the source has slots, and the k-th slot takes the
k-th block.  So every stretch of the mix is close to the target weights, and
small sources, whose blocks are smaller, are met as exactly as large ones.  A
stream is read at most ``MOST_EPOCHS`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import Stage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)

#: Size of the mix as a share of all words.
SHARE = 1.5

#: How often the mix may repeat a document at most.
MOST_EPOCHS = 2

#: Slots that the sources share by target.
SLOTS = 100_000

#: Slots that each source has besides, however small it is.  The points give a source its slots to within a few.
LEAST_SLOTS = 50

#: Documents that one task puts in order, on average; larger sources are split by hash.
ORDERED_TOGETHER = 2_000

_GOLDEN = 0.6180339887498949
_SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   epochs: int = MOST_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``epochs`` times its
    source's size; the excess goes to the others by weight until none is
    above.  In the order of size per weight, those that stop come first, so
    one pass finds them.  This table has one row per source.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    picked = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", picked).withColumn("most", epochs * F.col("source_size").cast("double"))
    fill = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = ranked.withColumn("level", level)
    stops = F.col("most") <= F.col("weight") * F.col("level")
    # The first source that does not stop sets the level for itself and all after it.
    common = F.min(F.when(~stops, F.struct((F.col("most") / F.col("weight")).alias("at"),
                                           F.col("level").alias("level")))).over(everything)
    return levels.select(
        "source", "source_size",
        F.when(stops, F.col("most")).otherwise(F.col("weight") * common["level"]).alias("target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(slot, source_no, block)``: the source of each slot and which of its blocks it takes.

    ``targets`` holds ``(source_no, target)``, one row per source.  Sources
    with a target share ``slots`` by it and have ``LEAST_SLOTS`` more each.
    """
    spark = targets.sparkSession
    targets = targets.filter("target > 0")
    total, sources = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    width = (F.lit(LEAST_SLOTS) + F.col("target") / F.lit(total) * slots) / (slots + LEAST_SLOTS * max(1, sources))
    everything = Window.partitionBy()
    before = everything.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.select(
        F.coalesce(F.sum(width).over(before), F.lit(0.0)).alias("point"),
        F.lit(-1).cast("long").alias("slot"), "source_no")
    points = spark.range(slots + LEAST_SLOTS * sources if sources else 0).select(
        ((F.col("id") * _GOLDEN) % 1.0).alias("point"), F.col("id").alias("slot"), F.lit(None).alias("source_no"))
    # Each point belongs to the last source whose range starts at or before it.
    so_far = everything.orderBy("point", "slot", "source_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = (points.union(starts)
              .withColumn("source_no", F.last("source_no", ignorenulls=True).over(so_far)).filter("slot >= 0"))
    turn = Window.partitionBy("source_no").orderBy("slot")
    return placed.select("slot", "source_no", (F.row_number().over(turn) - 1).cast("long").alias("block"))


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple = WEIGHTS, share: float = SHARE, epochs: int = MOST_EPOCHS,
                slots: int = SLOTS, order: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``(key, size, source_size, target, taken)``, one row per input
    row: the document's words, its source's words, the words the mix wants
    from that source, and the words of this document it takes, repeats
    counted.  Each source's taken words are its target, rounded.  No document
    is taken more than ``epochs`` times.

    Null and empty texts have size 0 and nothing is taken from them.  A null
    source is a source of its own.  Rows that repeat a key are separate
    documents.  The order is a hash of source and ``order``, a column that is
    the key unless named, so reruns agree.
    """
    spark = documents.sparkSession
    stage = Stage(spark, "mixing")
    place = F.xxhash64(F.col(order or key), F.col(source), F.lit(_SEED))
    sized = stage.keep(
        documents.select(F.col(key).alias("id"), F.col(source).alias("source"), place.alias("order"),
                         word_count(F.col(text)).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    targets = stage.keep(
        source_targets(totals.select("source", "source_size"), weights, share, epochs).alias("t")
        .join(totals.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "source_size", "target", "documents", F.round("target").cast("long").alias("wanted"),
                F.row_number().over(numbered).alias("source_no")), "targets")
    wanted, most = targets.agg(F.sum("wanted"), F.max("documents")).first()
    slots_taken = stage.keep(
        schedule(targets.select("source_no", F.col("wanted").alias("target")), min(slots, wanted or 0)), "schedule")
    sources = stage.keep(
        targets.join(slots_taken.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks")), "source_no", "left"),
        "sources")
    splits = max(1, -(-(most or 0) // ORDERED_TOGETHER))

    # Position of each document in its source's stream: offsets of hash ranges, then an order within each.
    half = 2.0 ** 63
    placed = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("id", "order", "size", "source_no", "source_size", "target", "wanted", "blocks",
                F.least(F.lit(splits - 1), F.floor((F.col("order") + half) / (2 * half) * splits)).alias("split")))
    along = Window.partitionBy("source_no").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source_no", "split").agg(F.sum("size").alias("words"))
               .select("source_no", "split", F.coalesce(F.sum("words").over(along), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "split").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    row = F.struct(F.monotonically_increasing_id().alias("row"))
    streams = stage.keep(
        placed.withColumn("end", F.sum("size").over(within)).join(offsets, ["source_no", "split"])
        .select("id", "size", "source_no", "source_size", "target", "wanted", "blocks", row["row"].alias("row"),
                (F.col("offset") + F.col("end") - F.col("size")).alias("start")), "streams")

    # Block k of a source starts at word floor(k * wanted / blocks).
    def block_at(word: Column) -> Column:
        return F.call_function("div", (word + 1) * F.col("blocks") - 1, F.col("wanted"))

    def start_of(block: Column) -> Column:
        return F.call_function("div", block * F.col("wanted"), F.col("blocks"))

    read = (
        streams.filter("size > 0")
        .select("row", "size", "source_no", "source_size", "wanted", "blocks", "start",
                F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
        .withColumn("from", F.col("start") + F.col("epoch") * F.col("source_size"))
        .filter(F.col("from") < F.col("wanted"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("wanted")))
        .withColumn("block", F.explode(F.sequence(block_at(F.col("from")), block_at(F.col("to") - 1)))))
    words = F.least("to", start_of(F.col("block") + 1)) - F.greatest("from", start_of(F.col("block")))
    taken = (read.join(slots_taken, ["source_no", "block"]).groupBy("row").agg(F.sum(words).alias("taken")))
    return streams.join(taken, "row", "left").select(
        F.col("id").alias(key), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
