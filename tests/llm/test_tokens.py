"""Token ids, language-model scores, personal data and vector search, against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import word_model
from ledgerloom.llm.personal_data import find_personal_data, spans
from ledgerloom.llm.queries import tokenizer_path
from ledgerloom.llm.similar_vectors import nearest, whole_numbers
from ledgerloom.llm.subwords import _DistinctWords, decode, encode, read_tokenizer


def test_token_ids_equal_the_library(documents, odd_documents):
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    texts = ["It's a day, isn't it?  Yes... ", "a<|endoftext|>b <|ENDOFTEXT|>", "J̌ ǰ É é ΣΑΣ İstanbul", "12٣½ ﬁ \x1c\x85x,.y",
             "end.", "a.b, c.,", "'LL 'll they'll."]
    df = documents([(i, t, None, None) for i, t in enumerate(texts, 100)]).union(odd_documents)
    spec = read_tokenizer(tokenizer_path())
    got = encode(df, spec).select("doc_id", "ids", decode(F.col("ids"), spec).alias("decoded")).collect()
    want = []
    for r in df.select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want.append((str(r.doc_id), ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in got) == sorted(want)
    assert encode(df.limit(0), spec).count() == 0


def backoff_scores(texts, learned):
    """The model written out with dictionaries."""
    listed = {i: word_model.tokens(t) for i, t in texts}
    train = [listed[i] for i in learned]
    count = Counter(w for t in train for w in t)
    total, size = sum(count.values()), len(count)
    pairs = Counter(p for t in train for p in zip([word_model.END, *t], t))
    factors = word_model.good_turing(Counter(pairs.values()))

    def share(w):
        return (count[w] + 0.5) / (total + 0.5 * (size + 1))

    def given(h, w):
        after = {b: n for (a, b), n in pairs.items() if a == h}
        if not after:
            return share(w)
        seen = sum(after.values())
        kept = {b: n * factors[min(n, 6)] / seen for b, n in after.items()}
        if math.isclose(sum(kept.values()), 1):
            kept = {b: p * (1 - 0.5 / seen) for b, p in kept.items()}
        return kept.get(w) or (1 - sum(kept.values())) / (1 - sum(map(share, after))) * share(w)

    words = [*count, b"never seen"]
    assert all(math.isclose(sum(given(h, w) for w in words), 1) for h in list(count)[:20])
    return {i: (sum(math.log10(share(w)) for w in t), sum(math.log10(given(h, w)) for h, w in zip([word_model.END, *t], t)))
            for i, t in listed.items()}


def test_backoff_scores(documents):
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choice("a b c d e f g h").upper() if rng.random() < .9 else f"r{rng.randrange(50)}"
                          for _ in range(rng.randrange(0, 50)))) for i in range(40)]
    want = backoff_scores(texts, range(0, 30))
    got = word_model.score_texts(documents([(i, t, None, None) for i, t in texts]), F.col("doc_id") < 30).collect()
    assert len(got) == 40
    for r in got:
        assert np.allclose([r.base_score, r.score], want[r.doc_id]) and r.n_tokens == len(dict(texts)[r.doc_id].split()) + 1


def test_backoff_scores_on_odd_rows(odd_documents):
    got = word_model.score_texts(odd_documents, F.col("lang") == "en").collect()
    assert len(got) == 10 and all(r.score < 0 for r in got)
    assert len(word_model.score_texts(odd_documents, F.lit(False)).collect()) == 10
    assert word_model.score_texts(odd_documents.limit(0), F.lit(True)).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_personal_data_spans(documents, odd_documents):
    # Invented addresses and well-known test card numbers.
    rng = random.Random(9)
    bits = ["x@y.com", "_z@w.de", "a@b", "1.2.3.4", ".5", "256.1.1.1", "4111 1111 1111 1111", "4111111111111111", "-", " ", "é𝄞",
            "+1 (507) 555-7343", "+49", "9" * 30, "\n", "words"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += ["pay " + " ".join("4111111111111111") + " now", "-".join("4111111111111111"), "4 1 1 1-1111 11111 1 1 1"]
    df = documents([(i, t, None, None) for i, t in enumerate(texts)]).union(odd_documents)
    for r in find_personal_data(df).select("text", spans(F.col("entities")).alias("spans")).collect():
        assert [s for s in r.spans.split(",") if s.split(":")[0] in PLAIN] == plain_spans(r.text)


def test_personal_data_checksums_and_context(documents):
    rows = [(1, "iban GB82 WEST 1234 5698 7654 32", None, None), (2, "GB83WEST12345698765432", None, None),
            (3, "call 555-123-4567", None, None), (4, "part 555-123-4567", None, None), (5, "9" * 50_000 + "a." * 20_000, None, None)]
    got = {r.doc_id: [e.kind for e in r.entities] for r in find_personal_data(documents(rows)).collect()}
    assert got == {1: ["iban"], 2: [], 3: ["local_phone"], 4: [], 5: []}


def test_ibans_end_where_their_country_says(documents):
    # Well-known example account numbers.
    spain, belgium, britain = "ES91 2100 0418 4502 0005 1332", "BE68539007547034", "GB82 WEST 1234 5698 7654 32"
    texts = {f"{spain} BIC CAIXESBB": [spain], f"{belgium} BANK OF X": [belgium], f"{britain} UK": [britain],
             f"{spain} {belgium} {britain}": [spain, belgium, britain], f"{spain[:-1]}3 BIC": []}
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    for r in find_personal_data(documents(rows)).select("text", "entities").collect():
        assert [r.text[e.start:e.end] for e in r.entities if e.kind == "iban"] == texts[r.text]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=20).round(1)], "extra") for i in range(400)]
    rows += [(i + 400, rows[3][1], "tie") for i in range(9)] + [(3, rows[3][1], "again")]
    bad = [(900, None, ""), (901, [1.0] * 19 + [None], ""), (902, [float("nan")] * 20, ""), (903, [float("inf")] * 20, ""), (None, [1.0] * 20, "")]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score string")
    got = nearest(df.withColumn("embedding", whole_numbers(F.col("embedding"))), F.col("vec_id") % 10 == 3).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    for query in (i for i in whole if i % 10 == 3):
        want = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want
    assert nearest(df.select("vec_id", F.lit(None).cast("array<long>").alias("embedding")), F.lit(True)).count() == 0


def test_pipeline_stages(spark, odd_dir, odd_documents):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents, odd_dir)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "5", "7", "7", "None"]


def test_pipeline_tells_rows_without_an_own_id_apart(spark, documents, odd_dir):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(30)]
    rows = [(None if i % 2 else 5, t, "en", "a") for i, t in enumerate(texts)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows + rows + [(3, texts[1], "en", "a")]), odd_dir)
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert [r.doc_id for r in kept.collect() if r.text == texts[1]] == [3]
    mixed = Counter(r.text for r in corpus_pipeline.mix_by_weight(spark, documents(rows), odd_dir).collect())
    assert sum(mixed.values()) == 45 and max(mixed.values()) == 2


def test_a_text_that_a_chunk_holds_twice_is_read_once():
    texts = ["one two", "one two", "two three", "one two"]
    own = _DistinctWords(pa.scalar(texts, pa.list_(pa.string())))
    assert own.turns.to_pylist() == [0, 0, 1, 0] and own.ends.tolist() == [2, 4]
    assert [own.words()[i] for i in own.places] == [b"one", b"two", b"two", b"three"]
