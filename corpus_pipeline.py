"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept, as ``(spark, docs,
tables_dir)``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.queries import TOXIC_FROM, tokenizer_path
from ledgerloom.llm.repeated_lines import remove_spread_lines
from ledgerloom.llm.staging import Stage
from ledgerloom.llm.subwords import decode, encode, read_tokenizer
from ledgerloom.llm.toxicity import learn_lexicon, score_toxicity
from ledgerloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from all labels does not reject."""
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, lexicon, score="__toxicity").filter(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that spread across sites; those with nothing else go."""
    cleaned = remove_spread_lines(docs)
    kept = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x00-\x20]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a stored number ``__row`` per row, and ``__order``, a hash of the row that reruns agree on.

    Ids may be missing or repeat, so they do not tell rows apart.
    """
    return Stage(spark, name).keep(
        docs.withColumns({"__row": F.monotonically_increasing_id(), "__order": F.xxhash64("doc_id", "source", "text")}),
        "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words: the one with the smallest id.

    Documents without an id are compared like all others, and stay only if none in their group has one.
    """
    rows = number_rows(spark, docs, "distinct-documents")
    groups = near_duplicates(rows, key="__row", width=5).select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__order", "__row"))
    kept = (rows.select("__row", "doc_id", "__order").join(groups, "__row")
            .groupBy("component_id").agg(first.alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of the sources reads it: not at all, once or twice.

    The mix reads a source's documents in order, so only the one at which it
    stops is read in part; that one counts if more than half of it is read.
    """
    rows = number_rows(spark, docs, "mixed-documents")
    taken = mix_sources(rows, key="__row", order="__order").filter("taken > 0").select(
        "__row", F.round(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    return (rows.join(taken, "__row").filter("__times > 0")
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns))


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    tokenizer = read_tokenizer(tokenizer_path())
    return encode(docs, tokenizer).select("doc_id", "ids", decode(F.col("ids"), tokenizer).alias("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and reread by the next."""
    stage = Stage(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage.keep(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
