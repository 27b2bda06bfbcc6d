"""Hard negatives for training embeddings, found with cover trees.

A hard negative scores almost as high against an anchor as a true match, its positive,
but has another label. Scores are inner products. They are turned into distances by one
more coordinate that gives all candidates the same norm: then the higher the inner
product, the nearer the candidate.

Candidates are dealt into shards by hash. Each shard has a cover tree, in which a node's
children lie within its radius, a power of two that is smaller on every level. The radius
bounds the scores below a node, so a search goes on with the most promising node first,
skips nodes whose scores all lie outside the wanted range, and ends when no node left can
beat what it has. Scores of rows are always exact. Anchors are sent to the shards in
blocks; each shard returns its best few, and the best of these remain.
"""

from __future__ import annotations

import heapq
import math
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.sequence import spread
from barlake.session import materialize

POSITIVES = 5
NEGATIVES = 10

#: Range of a negative's score, in hundredths of the positive's.
LOW, HIGH = 30, 90

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

#: Rows of a shard and anchors of a block, on average.
SHARD = 4096
BLOCK = 2048

#: Smaller groups of rows are not worth a node: their scores are worked out at once.
LEAF = 64

LEAST, MOST = -(1 << 63), (1 << 63) - 1

HIT = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


class Tree(NamedTuple):
    """Rows of a shard, those right below one node together, and its nodes, siblings together."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    largest: float
    norm: float
    centres: np.ndarray
    reach: np.ndarray
    leaves: np.ndarray
    children: np.ndarray


def plant(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Tree:
    """The cover tree of rows of whole numbers."""
    squares = (rows ** 2).sum(1)
    norm = squares.max()
    points = np.column_stack([rows, np.sqrt(norm - squares)])

    def away(members: np.ndarray) -> np.ndarray:
        square = 2 * (norm - points[members] @ points[members[0]])
        return np.sqrt(np.where(square > max(0.5, 1e-9 * norm), square, 0))  # what is left of equal rows is rounding

    everything = np.arange(len(ids))
    nodes, order, leaves, children = [(everything, away(everything))], [], [], []
    for members, far in nodes:
        radius = 2.0 ** (math.ceil(math.log2(far.max())) - 1) if far.max() else 0.0
        start, first = len(order), len(nodes)
        while len(members):
            far = away(members)
            near, of = members[far <= radius], far[far <= radius]
            if len(near) > LEAF and of.max():
                nodes.append((near, of))
            else:
                order.extend(near)
            members = members[far > radius]
        leaves.append((start, len(order)))
        children.append((first, len(nodes)))
    centres = points[[members[0] for members, _ in nodes], :-1]
    reach = np.array([far.max() for _, far in nodes])
    return Tree(ids[order], labels[order], rows[order], np.abs(rows).max(), norm, centres, reach, np.array(leaves), np.array(children))


def products(rows: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers up to ``largest``, cut to the range of 64 bits."""
    if largest * np.abs(query).max() * len(query) < 1 << 53:
        return (rows @ query).astype(np.int64)
    query = [int(x) for x in query]
    exact = [sum(int(a) * b for a, b in zip(row, query)) for row in rows]
    return np.array([min(max(score, LEAST), MOST) for score in exact], np.int64)


def best(tree: Tree, anchor: int, label: int, query: np.ndarray, same: bool, low: int, high: int, count: int,
         known: dict[int, np.ndarray]) -> list[tuple[int, int]]:
    """The ``count`` highest scores from ``low`` to ``high``, as ``(score, id)``; ties go to the smaller id.

    Only rows with the anchor's label take part, or only others, and never the anchor.
    ``known`` keeps the scores below each node for the anchor's next search.
    """
    found, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    square = (query ** 2).sum() + tree.norm
    slack = 1 + 1e-6 * square
    waiting = [(-math.inf, 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        least = max(low, int(found[-1])) if len(found) == count else low
        if -bound < least:
            break
        rows = slice(*tree.leaves[node])
        if node not in known:
            known[node] = products(tree.rows[rows], query, tree.largest)
        scores = known[node]
        fit = ((tree.labels[rows] == label) == same) & (tree.ids[rows] != anchor) & (scores >= least) & (scores <= high)
        if fit.any():
            found, ids = np.append(found, scores[fit]), np.append(ids, tree.ids[rows][fit])
            if len(found) > count:
                enough = found >= np.partition(found, -count)[-count]
                found, ids = found[enough], ids[enough]
            first = np.lexsort((ids, ~found))[:count]
            found, ids = found[first], ids[first]
        below = slice(*tree.children[node])
        distance = np.sqrt(np.maximum(square - 2 * (tree.centres[below] @ query), 0))
        upper = (square - np.maximum(distance - tree.reach[below], 0) ** 2) / 2 + slack
        lower = (square - (distance + tree.reach[below]) ** 2) / 2 - slack
        for child in np.flatnonzero((upper >= least) & (lower <= high)):
            heapq.heappush(waiting, (-upper[child], below.start + int(child)))
    return list(zip(found.tolist(), ids.tolist()))


def aligned(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of one width; missing components are zero."""
    return np.array([v[:width] + [0] * (width - len(v)) for v in vectors], float)


def planted(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """The cover tree of a shard (columns ``vec_id, label, vector``)."""
    vectors = rows["vector"].to_pylist()
    tree = plant(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), aligned(vectors, max(1, *map(len, vectors))))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def searched(trees: pa.Table, anchors: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """For each anchor of a block the best rows of a shard: those of its label, or the negatives of each of its positives.

    ``trees`` has the shard's tree as its only row, or none if no row fell into the shard.
    """
    hits = []
    for tree in map(pickle.loads, trees["tree"].to_pylist()):
        for batch in anchors.to_batches(max_chunksize=BLOCK // 8 or 1):
            for a in batch.to_pylist():
                query, known = aligned([a["vector"]], tree.rows.shape[1])[0], {}
                for positive in a["positives"] or [{"positive_id": None, "positive_score": None}]:
                    goal = positive["positive_score"]
                    span = (LEAST, MOST) if goal is None else (-(-low * goal // 100), high * goal // 100)
                    hits += [(a["vec_id"], positive["positive_id"], goal, i, score)
                             for score, i in best(tree, a["vec_id"], a["label"], query, goal is None, *span, count, known)]
    columns = zip(*hits) if hits else [()] * len(HIT)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(HIT, columns)})


def top(trees: DataFrame, anchors: DataFrame, shards: int, count: int, low: int, high: int) -> DataFrame:
    """The best rows of all trees ``(shard, tree)`` for each anchor and positive, with their ``rank``.

    Every block of anchors meets every shard in a group of its own, so a task holds one tree and
    one block at a time, however many there are.
    """
    blocks = max(1, anchors.count() // BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    left = trees.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "tree")
    right = anchors.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    left, right = (spread(side, "shard", "block").groupBy("shard", "block") for side in (left, right))
    search = searched
    hits = left.cogroup(right).applyInArrow(lambda tree, block: search(tree, block, count, low, high), ", ".join(f"{name} long" for name in HIT))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` picks (columns ``vec_id, embedding, label``).

    An anchor's positives are the highest scores among other rows of its label. For each,
    the highest scores among rows of other labels count, as far as they lie between ``low``
    and ``high`` hundredths of the positive's score. Returns ``(anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score)``, fewer rows where fewer fit.

    Rows take no part if their id, label or vector is null, or any component is null or
    not finite. Rows that share an id count as one, that with the least label and vector.
    Ties go to the smaller id. Shorter vectors count as if they ended in zeros.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))
            .withColumn("anchor", F.coalesce(is_anchor, F.lit(False))))
    rows = materialize(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                       .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", "anchor")).alias("row"))
                       .select("vec_id", "row.*"))
    shards = -(-rows.count() // SHARD) or 1
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"), "vec_id", "label", "vector")
    trees = materialize(spread(dealt, "shard").groupBy("shard").applyInArrow(planted, "shard long, tree binary"))
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    positive = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    none = F.lit(None).cast("array<struct<positive_id:long,positive_score:long>>")
    matches = (top(trees, anchors.withColumn("positives", none), shards, positives, low, high)
               .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(positive).alias("positives")))
    goals = materialize(anchors.join(matches, "vec_id"))
    return top(trees, goals, shards, negatives, low, high).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
