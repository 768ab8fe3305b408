"""Operators over documents, against brute force on small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.fingerprints import as_hex, distance, find_within, fingerprint, likeness
from ledgerloom.llm.language import grams, identify_languages, learn_languages
from ledgerloom.llm.mixing import mix_sources, schedule
from ledgerloom.llm.near_duplicates import _sharing_edits, near_duplicates
from ledgerloom.llm.repeated_lines import remove_spread_lines
from ledgerloom.llm.staging import Stage
from ledgerloom.llm.toxicity import fold, learn_lexicon, score_toxicity


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def pairs_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def brute_components(texts):
    sets, parent = {i: pairs_of(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in texts}


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {}
    for group in range(6):
        base = sentence(rng, vocabulary, 60).split()
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(60)] = rng.choice(vocabulary)
            texts[len(texts) + 10] = " ".join(copy)
    want = brute_components(texts)
    got = near_duplicates(documents([(i, t, "en", "a") for i, t in texts.items()])).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(pairs_of(texts[r.doc_id])) for r in got)


def test_far_members_of_a_large_group_keep_their_links(documents):
    """Texts too far from the common original to be linked with it, some of which share most of their edits."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(80)]
    texts = {}
    for branch in range(25):
        middle = list(base)
        for at in rng.sample(range(80), rng.randrange(12)):
            middle[at] = f"b{branch}x{at}"
        for leaf in range(4):
            copy = list(middle)
            for at in rng.sample(range(80), rng.randrange(4)):
                copy[at] = f"l{branch}x{leaf}x{at}"
            if leaf == 3:
                del copy[rng.randrange(80)]
            texts[len(texts) + 1] = " ".join(copy)
    want = brute_components(texts)
    assert 2 < len(set(want.values())) < len(texts)
    got = near_duplicates(documents([(i, t, "en", "a") for i, t in texts.items()])).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_copies_with_edits_of_their_own_are_hardly_compared(spark):
    """The pivot is an edited copy too, so all others differ from it in the same places."""
    rng = random.Random(3)
    sets = {i: sorted({*range(100)} - {*rng.sample(range(100), 12)}) + [1000 * i + k for k in range(15)] for i in range(1, 62)}
    sets[62] = sets[61][:-2] + [62_000]
    around = spark.createDataFrame([(1, len(sets[1]), i, len(s)) for i, s in sets.items() if i > 1],
                                   "pivot long, pivot_n long, id long, n long")
    labels = spark.createDataFrame([(i, i) for i in sets], "id long, component long")
    items = spark.createDataFrame([*sets.items()], "id long, items array<long>")
    pairs = {(r.a, r.b) for r in _sharing_edits(around, labels, items, 80, Stage(spark, "sharing-edits")).collect()}
    assert (61, 62) in pairs
    assert len(pairs) < len(sets)


def test_near_duplicates_on_odd_rows(odd_documents):
    got = near_duplicates(odd_documents).collect()
    assert len(got) == 10
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 3, 4: 4, None: None, 5: 5, 6: 5, 7: 7}
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id in (2, 3, 4)} == {2: 0, 3: 0, 4: 0}
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_mix_meets_targets(documents):
    rng = random.Random(2)
    rows = [(i, sentence(rng, ["a", "b"], rng.randrange(1, 60)), None, rng.choice(["s1", "s1", "s1", "s2", None]))
            for i in range(900)]
    got = mix_sources(documents(rows)).collect()
    source = {i: s for i, _, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    for s, t in target.items():
        assert t <= 2 * size[s] + 1e-6 and abs(taken[s] - t) <= 0.01 * t + 5
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(documents(rows)).collect()))


def test_mix_reads_sources_smaller_than_a_slot(documents):
    """With few slots, one holds more words than most of these sources have."""
    rows = [(i, "word " * 50, None, "large") for i in range(400)]
    rows += [(1000 + i, "word " * (i + 1), None, f"small{i:02}") for i in range(20)]
    source = {i: s for i, _, _, s in rows}
    taken, target = Counter(), {}
    for r in mix_sources(documents(rows), slots=100).collect():
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(target) == 21 and all(abs(taken[s] - t) <= 0.5 for s, t in target.items())


def test_slots_of_each_source_are_spread_evenly(spark):
    targets = {1: 1_000_000, 2: 3_000_000, 3: 10}
    placed = schedule(spark.createDataFrame(list(targets.items()), "source_no int, target long"), 1000).collect()
    blocks = Counter(r.source_no for r in placed)
    assert len(placed) == 1150 and min(blocks.values()) >= 45
    for upto in range(100, 1150, 50):
        seen = Counter(r.source_no for r in placed if r.slot < upto)
        assert all(abs(seen[s] - upto * n / 1150) <= 4 for s, n in blocks.items())


def test_mix_on_odd_rows(odd_documents):
    got = mix_sources(odd_documents).collect()
    assert len(got) == 10 and all(r.taken == 0 for r in got if r.size == 0)
    assert mix_sources(odd_documents.limit(0)).count() == 0


def test_spread_lines_stay_once(documents):
    rows = [(i, f"own {i}\nshared footer\nrare {i % 40}", "en", f"site{i % 9}") for i in range(80)]
    sites = defaultdict(set)
    for _, text, _, site in rows:
        for line in text.split("\n"):
            sites[line].add(site)
    got = {r.doc_id: r for r in remove_spread_lines(documents(rows)).collect()}
    seen = set()
    for i, text, _, _ in rows:
        left = [x for x in text.split("\n") if len(sites[x]) < 5 or x not in seen]
        seen.update(text.split("\n"))
        assert got[i].text == "\n".join(left) and got[i].n_removed == 3 - len(left)


def test_spread_lines_on_odd_rows(odd_documents):
    got = remove_spread_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "n_removed"]
    assert sorted(map(str, got.drop("n_removed").collect())) == sorted(map(str, odd_documents.collect()))
    assert remove_spread_lines(odd_documents.limit(0)).count() == 0


def test_fingerprints_tell_edits_from_other_texts(documents):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(i, sentence(rng, vocabulary, 200), None, None) for i in range(30)]
    df = documents(rows + [(i + 100, t + " tail", None, None) for i, t, _, _ in rows]).select(
        "doc_id", fingerprint("text").alias("bits"))
    bits = {r.doc_id: r.bits for r in df.collect()}

    def apart(a, b):
        return sum(bin((x ^ y) & (2 ** 64 - 1)).count("1") for x, y in zip(a, b))

    found = {(tuple(r.query), tuple(r.bits)): r.distance for r in find_within(df, df, 9).collect()}
    want = {(tuple(a), tuple(b)): apart(a, b) for a in bits.values() for b in bits.values() if apart(a, b) <= 9}
    assert found == want and len(want) > 60
    both = df.alias("a").join(df.alias("b"), F.expr("b.doc_id = a.doc_id + 100")).select(
        likeness(F.col("a.bits"), F.col("b.bits")).alias("near"), distance(F.col("a.bits"), F.col("a.bits")).alias("none"))
    assert all(r.near > 0.8 and r.none == 0 for r in both.collect())


def test_fingerprints_on_odd_rows(odd_documents):
    got = odd_documents.select("doc_id", as_hex(fingerprint("text")).alias("bits")).collect()
    by = defaultdict(set)
    for r in got:
        by[r.doc_id].add(r.bits)
    assert by[2] == by[3] == by[4] == {"0" * 32} and len(by[1]) == 1 and len(by[7]) == 2


def test_toxicity_held_out(spark, documents):
    # Invented insults, some with endings, digits or Cyrillic letters in place of Latin ones.
    rng = random.Random(8)
    plain, insults = [f"plain{i}" for i in range(400)], ["grobnak", "snivelot", "wretchkin"]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words), "en", "a"))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(rows)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, known.filter("doc_id % 3 != 0"))
    got = {r.doc_id: r.score for r in score_toxicity(docs.drop("score"), lexicon).filter("doc_id % 3 = 0").collect()}
    assert all((s >= 0.3) == (i % 4 == 0) for i, s in got.items())
    assert lexicon.score("you gr0bn4k and snivеlot wretchkin") > 0.5 > lexicon.score(None)
    assert fold("L0SER") == fold("loser") == fold("ｌｏｓｅｒ")


def test_toxicity_without_labels(spark, odd_documents):
    lexicon = learn_lexicon(odd_documents, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert all(r.score < 0.3 for r in score_toxicity(odd_documents, lexicon).collect())
    assert score_toxicity(odd_documents.limit(0), lexicon).count() == 0


def test_languages_held_out_and_mixed(documents):
    # Two invented languages with their own syllables.
    rng = random.Random(3)
    made = {"aa": ["ba", "lo", "mi", "ku"], "zz": ["str", "ekt", "orn", "ith"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(made[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    rows = [(i, text(lang, 40), lang, None) for i, lang in enumerate(["aa", "zz"] * 60)]
    model = learn_languages(documents(rows[:80]))
    test = documents(rows[80:] + [(900, text("aa", 300) + " " + text("zz", 100), None, None)])
    got = {r.doc_id: r for r in identify_languages(test, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[80:])
    assert set(got[900].languages) == {"aa", "zz"} and np.isclose(got[900].languages["aa"], 0.7, atol=0.15)


def test_a_language_is_learned_from_different_texts(documents):
    """One text copied very often neither crowds out the others nor counts more than once."""
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(40)) for _ in range(400)]
    rows = [(i, t, "aa", None) for i, t in enumerate(texts + ["copied"] * 8000)]
    share = learn_languages(documents(rows), per_language=200).share[:, 0]
    learned = sum(bool((share[grams(t)] > share.min()).all()) for t in texts)
    assert 150 <= learned <= 250 and share[grams("copied")].max() < 0.01


def test_languages_on_odd_rows(odd_documents):
    model = learn_languages(odd_documents)
    got = identify_languages(odd_documents, model).collect()
    assert {r.lang_pred for r in got if r.doc_id in (2, 3, 4)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 10
    nothing = learn_languages(odd_documents.limit(0))
    assert {r.lang_pred for r in identify_languages(odd_documents, nothing).collect()} == {"und"}
