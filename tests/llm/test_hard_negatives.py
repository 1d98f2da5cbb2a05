import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docflat.llm import hard_negatives as hn
from docflat.llm.strassen import exact_product

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=5):
    """All scores of every anchor, sorted, over distinct usable rows."""
    usable = {(i, label, tuple(v)) for i, label, v, *_ in rows if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}
    ints = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in usable]
    found = []
    for anchor, label, vector in ints:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in ints
                        if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
            found += [(anchor, positive, rank + 1, i, -minus, -s) for rank, (s, i, _) in enumerate(near[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block,at_once", [(8192, 512), (40, 7)])
def test_equals_brute_force(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 4] + rng.normal(size=6) * 0.3).astype("f4").tolist(), "x")
            for i in range(300)]
    rows += [(i, 1, rows[0][2], "x") for i in range(300, 420)]  # ties
    rows += [(i, 2, rows[1][2], None) for i in range(420, 450)]
    rows += rows[:40]  # repeated rows
    rows += [(500, None, rows[0][2], "x"), (None, 1, rows[0][2], "x"), (510, 1, None, "x"), (520, 1, [None] * 6, "x"),
             (530, 2, [float("nan")] * 6, "x"), (540, 2, [float("inf")] * 6, "x"), (550, 1, [1.0, 2.0], "x"),
             (560, 2, [1.0, 1.5], "x"), (570, 2, [], "x"), (580, 1, [], "x"), (10, 3, rows[7][2], "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("width", [1, 4, 30, 203])
@pytest.mark.parametrize("different", [1, 3, 1 << 40])
def test_best_scores_are_found_in_few_runs(monkeypatch, width, different):
    monkeypatch.setattr(hn, "RUN", 7)
    rng = np.random.default_rng(width)
    scores = rng.integers(-different, different, (60, width))
    allowed = rng.random((60, width)) < rng.choice([0, 0.02, 0.5, 1], (60, 1))
    expected = [(i, j) for i in range(60) for j in sorted(
        sorted(np.flatnonzero(allowed[i]), key=lambda j: (-scores[i, j], j))[:5])]
    assert list(zip(*hn.top_of_rows(scores, allowed, 5))) == expected


def test_empty_tables(spark):
    rows = [(1, 1, [1.0], "x"), (2, 2, [1.0], "x")]
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).collect() == []
    assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 5).collect() == []
    assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 0).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (700, 33, 600), (513, 64, 1025), (300, 200, 5), (0, 4, 3), (600, 0, 600)])
@pytest.mark.parametrize("peak", [300, 1 << 27])
def test_strassen_products_are_exact(shape, peak):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-peak, peak, (m, k)), rng.integers(-peak, peak, (k, n))
    assert (exact_product(a, b) == a @ b).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        exact_product(np.full((1, 2), 1 << 31), np.full((2, 1), 1 << 31))
