import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import spelling
from ledgerloom.llm.spelling import spelling_variants, words_one_edit_apart


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(counts, ratio):
    letters = set("".join(counts))
    near = {w: edits(w, letters) & set(counts) for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("indexed", [20_000, 40])
def test_pairs_equal_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rng = random.Random(indexed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(900)}
    words |= {"a" * n for n in range(1, 40)} | {"z", "aaaaaaaz"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = {(r["word"], r["near"]) for r in words_one_edit_apart(table).collect()}
    letters = set("".join(words))
    assert got == {(w, o) for w in words for o in edits(w, letters) & words}


def test_variants_equal_brute_force(documents):
    rng = random.Random(3)
    stems = ["".join(rng.choice("aeinrstéß") for _ in range(rng.randrange(5, 12))) for _ in range(40)]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(40):
            word = stems[min(int(rng.expovariate(0.2)), 39)]
            while rng.random() < 0.2:  # misspellings made up for the test
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "", "n", "x"]) + word[at + 1:]
            words.append(rng.choice([word, word.upper().replace("SS", "ss"), word.capitalize()]))
        texts.append(rng.choice([" ", ", ", "1"]).join(words))
    texts.append("gardenss " * 5 + "gardens " * 30 + "garden " * 200)  # a chain of forms
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    got = spelling_variants(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    want = brute_force(counts, 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r["root"] != (r["form"] or r["word"]) for r in got)


def test_odd_and_empty_tables(odd_documents):
    assert spelling_variants(odd_documents.limit(0)).count() == 0
    assert spelling_variants(odd_documents).count() == 0  # no word of six letters occurs
