from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeline.llm import hard_negatives, queries
from treeline.llm.hard_negatives import mine, product

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, cell int, low string"


def mined_by_hand(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    """The definition, pair by pair, over rows of (vec_id, label, vector)."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scores if other != label and low * -p <= 100 * -n <= high * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 37, 99), (130, 64, 257), (0, 5, 4), (3, 0, 2)])
@pytest.mark.parametrize("largest", [200, 2**28])
def test_product_equals_plain_multiplication(shape, largest):
    m, k, n = shape
    pick = np.random.default_rng(m)
    a, b = pick.integers(-largest, largest, (m, k)), pick.integers(-largest, largest, (k, n))
    assert (product(a, b) == a @ b).all()


def test_vectors_of_a_folder(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    changed = [(r.vec_id, r.label if r.vec_id % 7 else (r.label + 1) % 10, r.embedding) for r in rows]
    got = queries.mined_negatives(spark, small)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(changed, lambda i: i % 50 == 0)
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "int", "bigint", "bigint", "bigint"]


def odd_rows():
    pick = random.Random(3)
    rows = [(i, pick.randrange(3), [pick.uniform(0, 1) for _ in range(5)]) for i in range(60)]
    same = [0.5, 0.25, 0.5, 0.25, 0.5]
    rows += [(i, i % 2, same) for i in range(60, 160)]  # many ties
    rows += [(200, None, same), (201, 1, None), (202, 1, [0.5, None]), (203, 1, [math.nan] * 5),
             (204, 1, [math.inf] * 5), (205, 1, []), (206, 0, [0.5]), (None, 1, same), (207, 9, [0.5] * 8)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("small_cells", [False, True])
def test_odd_rows_ties_and_many_cells(spark, monkeypatch, small_cells):
    if small_cells:
        for name, value in {"STRIPE_ANCHORS": 3, "CELL_PAIRS": 50, "LEAST_ROWS": 10, "MOST_PARTITIONS": 5,
                            "TILE": (2, 7), "LEAF": 1}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in odd_rows()]
    got = mine(frame(spark, rows + rows[:70]), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, lambda i: i % 5 == 0)


def test_empty_tables_and_vectors_too_large_to_score(spark):
    assert mine(frame(spark, odd_rows()).limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert mine(frame(spark, odd_rows()), F.lit(False)).count() == 0
    assert hard_negatives.usable(frame(spark, [(1, 1, [3e30]), (2, 1, [1e6])])).first()["vec_id"] == 2
