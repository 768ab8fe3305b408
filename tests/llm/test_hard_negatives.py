import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives as module
from ledgerloom.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<long>, label int, id string, score string, tag string"


def brute_force(rows, anchors, positives, negatives, low, high):
    rows = [r for r in rows if None not in r and r[1]]
    out = set()
    for a, v, own in rows:
        if a % anchors:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), i, label) for i, w, label in rows if i != a and len(w) == len(v)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [(-s, i) for s, i, label in scored if label != own and low * -p <= 100 * -s <= high * -p]
            out |= {(a, positive, rank + 1, i, -p, s) for rank, (s, i) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("sizes", [(4_096, 16_384, 2_048), (3, 70, 16)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("ANCHOR_BLOCK", "CANDIDATE_BLOCK", "STRIDE"), sizes):
        monkeypatch.setattr(module, name, size)
    rng = random.Random(5)
    centres = [[rng.randrange(-40, 60) for _ in range(6)] for _ in range(9)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.randrange(-9, 10) for x in centre], rng.randrange(4)))
    # Ties, one vector many times, null and empty values, and vectors of another length.
    rows += [(400 + i, rows[0][1], i % 3) for i in range(60)] + [(500 + i, [i, -i, 3], i % 2) for i in range(30)]
    rows += [(600, None, 1), (None, [1] * 6, 1), (610, [1] * 6, None), (620, [], 1), (630, [0] * 6, 2)]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows + rows[:20]], SCHEMA).repartition(4)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, 10, 5, 10, 30, 90)
    assert len(got) == len(want) > 500
    assert {tuple(r) for r in got} == want


def test_no_rows_and_one_label(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alike = spark.createDataFrame([(i, [1, i], 0, None, None, None) for i in range(30)], SCHEMA)
    assert hard_negatives(alike, F.col("vec_id") % 10 == 0).count() == 0
