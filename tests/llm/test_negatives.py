"""Hard negatives against a full sort of all scores, on vectors that the tests make up."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, anchor string, n long"


def _wanted(rows, positives=5, negatives=3):
    out = set()
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([r[1] for r in rows])
    for a in np.flatnonzero(ids % 5 == 0):
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != ids[a]]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:negatives])}
    return out


def _found(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]


def test_negatives_are_those_of_a_full_sort(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 8)) * 100
    vectors = np.floor(base[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 8)) * 60)
    vectors[700:1100] = vectors[700]  # a third of the rows are one vector
    vectors[1200:1210] = 0
    labels = np.where(np.arange(1500) % 3 == 0, 1, rng.integers(0, 4, 1500))
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    want = _wanted(rows)
    odd = [(5000, None, 1), (5005, [float("nan")] * 8, 1), (5010, [1.0] * 7 + [None], 0), (5015, [1.0] * 8, None), (None, [1e3] * 8, 1),
           (5020, [float("inf")] * 8, 2), (5025, [], 2)]
    got = _found(spark, rows + odd)
    assert len(got) == len(want) > 2000 and set(got) == want


def test_few_rows(spark):
    assert _found(spark, []) == []
    assert _found(spark, [(5, [1.0, 2.0], 1)]) == []
    rows = [(5, [10.0, 0.0], 1), (6, [10.0, 1.0], 1), (7, [7.0, 5.0], 2), (8, [9.6, 0.0], 2), (9, [4.0, 0.0], 2)]
    assert _found(spark, rows) == [(5, 6, 1, 7, 100.0, 70.0)]
