import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for their own columns.
    T.StructField("id", T.StringType()), T.StructField("score", T.StringType()), T.StructField("size", T.StringType()),
    T.StructField("component", T.StringType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with clashing extra columns from ``(doc_id, text, lang, source)`` rows."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, g, s, None if t is None else len(t), "x", "y", "z", None) for i, t, g, s in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null columns, empty, blank and very long texts, repeated rows and repeated keys."""
    long_text = " ".join(f"word{i % 977} and{i % 31}" for i in range(60_000))
    return documents([
        (1, "One fish two fish red fish blue fish.", "en", "a"), (1, "One fish two fish red fish blue fish.", "en", "a"),
        (2, None, "en", "b"), (3, "", None, "b"), (4, " \n\t ", "en", None), (None, "no key here", "en", "a"),
        (5, long_text, "en", "a"), (6, long_text + " more", None, None), (7, "x", "de", "c"), (7, "other text", "de", "c"),
    ])
