"""Hard negatives against a search of every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives


def expected(rows, positives=5, negatives=3):
    whole = [(i, label, [math.floor(x * 256) for x in v]) for i, v, label, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, vector) in enumerate(whole):
        if anchor is None or anchor % 5:
            continue
        dot = lambda other: sum(x * y for x, y in zip(vector, other))
        scored = sorted(((-dot(v), i is None, i or 0, other == label) for b, (i, other, v) in enumerate(whole) if b != a))
        for score, no_id, positive, _ in [s for s in scored if s[3]][:positives]:
            near = [s for s in scored if not s[3] and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out += [(anchor, None if no_id else positive, rank, None if s[1] else s[2], -score, -s[0])
                    for rank, s in enumerate(near, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tree_rows", [1 << 13, 40])
def test_equals_a_full_search(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 20)
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    # few distinct values, so that scores tie
    rows = [(i, (centres[i % 4] / 4 + random.integers(-2, 3, 6) / 8).astype("float32").tolist(), (i + i // 9) % 4, 0, "x")
            for i in range(230)]
    rows += [rows[5], (None, rows[7][1], 2, 0, "x"), (300, None, 1, 0, "x"), (305, [None] * 6, 1, 0, "x"),
             (310, [math.nan] * 6, 1, 0, "x"), (315, [math.inf] * 6, 1, 0, "x"), (320, rows[0][1], None, 0, "x"),
             (325, [], 1, 0, "x"), (330, rows[3][1][:2], 2, 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, tree int, number string")
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_leaves_hold_every_row_once_and_boxes_bound_scores():
    random = np.random.default_rng(5)
    x = random.normal(size=(1000, 5)).round(1)
    tree = hard_negatives.Tree(x, np.arange(1000) % 3, leaf=16)
    assert sorted(tree.order) == list(range(1000)) and max(b - a for a, b in tree.spans[:tree.leaves]) <= 16
    query = random.normal(size=(1, 5))
    least, most = tree.intervals(query)
    for node, (a, b) in enumerate(tree.spans[:tree.leaves]):
        scores = tree.x[a:b] @ query[0]
        assert least[0][node] - 1e-9 <= scores.min() and scores.max() <= most[0][node] + 1e-9
    assert most[0][-1] == most[0].max()


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(table, F.col("vec_id") % 5 == 0).count() == 0
