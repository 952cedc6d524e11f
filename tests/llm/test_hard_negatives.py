"""Hard negatives against a brute-force search. All vectors are made up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from lendscope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, positives string"


def brute_force(rows):
    ready = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for anchor, label, vector in ready:
        if anchor % 10:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, its) for i, its, other in ready if i != anchor and len(other) == len(vector)
        )
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score]
            found |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:5])}
    return found


def searched(spark, rows, **options):
    table = spark.createDataFrame([(*row, "a", "b") for row in rows], SCHEMA)
    got = [tuple(row) for row in hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.25], i % 3) for i in range(300, 400)]
    rows += [
        (400, None, 1), (None, [1.0] * 6, 1), (410, [1.0] * 6, None), (420, [1.0, None] * 3, 1), (430, [math.nan] * 6, 1),
        (440, [math.inf] * 6, 1), (450, [1.0, 2.0], 1), (451, [1.0, 1.0], 2), (452, [2.0, 1.0], 1), (460, [0.0] * 6, 1),
        (470, [1e6 + 0.3] * 6, 2), (471, [1e6] * 6, 2), (472, [9e5] * 6, 1), (480, [], 1), (481, [], 1), (482, [], 2),
    ]
    want = brute_force(rows)
    assert want and searched(spark, rows) == want
    assert searched(spark, rows, block_rows=50, anchor_rows=7) == want


def test_empty_table(spark):
    assert searched(spark, []) == set()
