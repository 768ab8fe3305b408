import random
from collections import Counter

import pytest

from ledgerloom.llm import repeated_passages
from ledgerloom.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, width):
    """Every text without the words of its repeated passages, and how many those are."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def made_up_texts(seed):
    """Random words with passages planted in several texts, periodic texts and copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "c", "é", "Dog", "dog"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            words += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + [texts[3], texts[3], "ha " * 300, "ha " * 20, "one two " * 50, None, "", " \n ", "x" * 3000]


@pytest.mark.parametrize("width", [1, 2, 9, 35])
@pytest.mark.parametrize("frequent", [2, 1000])
def test_equals_brute_force(spark, documents, monkeypatch, width, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    texts = made_up_texts(width)
    rows = documents([(i, t, "en", "a") for i, t in enumerate(texts)]).repartition(3)
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(rows, width).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, width)


def test_odd_and_empty_tables(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    want = Counter(zip([r["doc_id"] for r in rows], brute_force([r["text"] for r in rows], 35)))
    got = Counter((r["doc_id"], (r["text"], r["n_words"], r["n_removed"])) for r in remove_repeated_passages(odd_documents).collect())
    assert got == want
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
