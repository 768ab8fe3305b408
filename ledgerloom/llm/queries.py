"""The operators applied to a folder of Parquet tables, with digests instead of long results.

Each function takes ``(spark, tables_dir)`` and covers the whole table.  Those
that learn from labels or texts leave out a fixed share of the documents,
marked ``held_out``, so their results can be measured there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.language import identify_languages, learn_languages
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.personal_data import BASE_KINDS, find_personal_data, spans
from ledgerloom.llm.repeated_lines import remove_spread_lines
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.similar_vectors import nearest, whole_numbers
from ledgerloom.llm.subwords import as_bytes, decode, encode, read_tokenizer
from ledgerloom.llm.toxicity import learn_lexicon, score_toxicity
from ledgerloom.llm.word_model import score_texts
from ledgerloom.sources.tables import read_table

#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3


def tokenizer_path() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(parts: int) -> Column:
    """A fixed pseudo-random number below ``parts`` for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one that stays of each."""
    return near_duplicates(_documents(spark, tables_dir).select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("embedding"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_sources(_documents(spark, tables_dir))


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that spread across sites."""
    return remove_spread_lines(_documents(spark, tables_dir)).select("doc_id", "text", "n_removed")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from three quarters of the labels."""
    documents, held_out = _documents(spark, tables_dir), _fold(4) == 2
    lexicon = learn_lexicon(documents, read_table(spark, tables_dir, "labels").filter(~held_out))
    return score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def subword_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = read_tokenizer(tokenizer_path())
    ids = F.col("ids")
    return encode(_documents(spark, tables_dir), tokenizer).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(as_bytes(ids), 256).alias("ids_sha256"),
        F.sha2(decode(ids, tokenizer), 256).alias("decoded_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    held_out = _fold(5) == 1
    return score_texts(_documents(spark, tables_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _is_kind(*kinds: str):
    return lambda entity: entity["kind"].isin(*kinds)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    found = find_personal_data(_documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("entities", _is_kind(*BASE_KINDS))
    counts = [F.size(F.filter("entities", _is_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans(base), 256).alias("base_sha256"),
                        spans(F.col("entities")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, by a model learned from four fifths of them."""
    documents, held_out = _documents(spark, tables_dir), _fold(5) == 0
    model = learn_languages(documents.filter(~held_out).select("text", "lang"))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words found elsewhere, and a digest of the others."""
    return remove_repeated_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
