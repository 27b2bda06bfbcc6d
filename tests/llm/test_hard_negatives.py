"""Hard negatives against a sort of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, score string, part string, rank string"


def plain_negatives(rows):
    """Every anchor's positives and negatives by sorting all scores."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, query, own in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, v, label in rows if i != anchor)
        for goal, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 30 * -goal <= 100 * -s[0] <= 90 * -goal][:10]
            found += [(anchor, positive, k, i, -goal, -s) for k, (s, i, _) in enumerate(fit, 1)]
    return found


def vectors(clustered, n=700, width=6):
    """Float32 vectors, so that the plain version sees the same numbers as Spark."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(n, width))
    if clustered:
        points = points[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) / 20
        points[::9] = points[0]
    return [[float(x) for x in row] for row in points.astype("float32")]


@pytest.mark.parametrize("clustered", [False, True])
def test_negatives_equal_a_sort_of_all_rows(spark, monkeypatch, clustered):
    monkeypatch.setattr(hn, "SHARD", 200)
    monkeypatch.setattr(hn, "BLOCK", 30)
    monkeypatch.setattr(hn, "LEAF", 5)
    rows = [(i, v, i % 4, "x", "y", "z") for i, v in enumerate(vectors(clustered))]
    nan, inf = float("nan"), float("inf")
    rows += [(1000 + 10 * i, v, label, "x", "y", "z") for i, (v, label) in enumerate(
        [(None, 1), ([nan] * 6, 1), ([inf] * 6, 1), ([1.0, None], 1), ([1.0] * 6, None), ([], 1), ([1.0], 2), ([3e4] * 6, 77),
         ([1e5, -3e5, 1e5, 7e4, 1.0, 1.0], 1), ([2e5, -3e5, 1e5, 7e4, 1.0, 1.0], 1), ([1e5, -2e5, 1e5, 7e4, 1.0, 1.0], 2)])]
    got = hn.mine_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows))


def test_search_skips_nodes(monkeypatch):
    """In clustered rows most scores are never worked out."""
    rows = np.floor(np.array(vectors(True, 4000)) * 256)
    tree = hn.plant(np.arange(4000), np.arange(4000) % 4, rows)
    seen, products = [], hn.products
    monkeypatch.setattr(hn, "products", lambda rows, *rest: seen.append(len(rows)) or products(rows, *rest))
    got = hn.best(tree, 1, 1, rows[1], True, hn.LEAST, hn.MOST, 5, {})
    assert sum(seen) < 2000
    scores = rows @ rows[1]
    assert got == sorted(((int(scores[i]), i) for i in range(4000) if i % 4 == 1 and i != 1), key=lambda x: (-x[0], x[1]))[:5]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(i, [float(i), 1.0], i % 2, "x", "y", "z") for i in range(30)]
    once, twice = (sorted(map(tuple, hn.mine_negatives(spark.createDataFrame(r, ROWS), F.col("vec_id") == 10).collect())) for r in (rows, rows * 2))
    assert once == twice and once
    assert hn.mine_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_a_search_holds_one_tree_and_one_block(spark, monkeypatch):
    """However many shards a task has, their trees are never in memory together."""
    monkeypatch.setattr(hn, "SHARD", 50)
    monkeypatch.setattr(hn, "BLOCK", 20)
    searched = hn.searched

    def watched(trees, anchors, *rest):
        assert trees.num_rows <= 1 and anchors.num_rows < 100, (trees.num_rows, anchors.num_rows)
        return searched(trees, anchors, *rest)

    monkeypatch.setattr(hn, "searched", watched)
    rows = [(i, v, i % 4, "x", "y", "z") for i, v in enumerate(vectors(True))]
    got = hn.mine_negatives(spark.createDataFrame(rows, ROWS).coalesce(1), F.col("vec_id") % 5 == 0)
    assert got.select("anchor_id").distinct().count() > 100
