"""Mine hard negatives: rows of another label that score almost like a positive.

The vectors are packed into R-trees by sort-tile-recursive packing.  Spark's range
partitioning makes the first cuts, by label and the first coordinate, and each task
tiles its range by the other coordinates.  A node is a bounding box.  For a query, a
box gives an interval of possible inner products, coordinate by coordinate, so a
best-first queue leaves out boxes whose interval lies outside the wanted scores or
below the worst of the best rows found so far.  Boxes that can only tie with it are
opened, since ties go to the smaller id.

Anchors are searched against all trees in blocks: once for their positives, then for
the negatives of every positive.  The best rows of all trees are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import stored

LEAF_ROWS = 256
CHILDREN = 8
TREE_ROWS = 1 << 13
# Queries that search a tree in one task.
BLOCK_QUERIES = 1 << 15
NO_ID = (1 << 63) - 1


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors as rows of one matrix, filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.asarray(lists.value_lengths(), np.int64)
    matrix = np.zeros((len(lengths), size))
    matrix[np.arange(size) < lengths[:, None]] = np.asarray(lists.flatten(), np.float64)
    return matrix


def _tiles(x: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves: sorted by a coordinate, cut into slabs, each tiled by the next one."""
    def tile(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1:
            return [rows]
        rows = rows[np.argsort(x[rows, axis], kind="stable")]
        size = leaf * -(-pages // math.ceil(pages ** (1 / (axes - axis))))
        return [part for at in range(0, len(rows), size) for part in tile(rows[at:at + size], axis + 1)]

    axes = max(1, min(x.shape[1], math.ceil(math.log2(max(2, len(x) / leaf)))))
    return tile(np.arange(len(x)), 0)


class Tree:
    """A packed R-tree.  Nodes stand level by level, the leaves first and the root last."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS) -> None:
        tiles = _tiles(x, leaf)
        self.order = np.concatenate(tiles)
        self.x, self.labels = x[self.order], labels[self.order]
        ends = np.cumsum([len(t) for t in tiles])
        self.spans = list(zip((ends - [len(t) for t in tiles]).tolist(), ends.tolist()))
        self.leaves = len(tiles)
        firsts = [a for a, _ in self.spans]
        boxes = [np.minimum.reduceat(self.x, firsts), np.maximum.reduceat(self.x, firsts),
                 np.minimum.reduceat(self.labels, firsts), np.maximum.reduceat(self.labels, firsts)]
        start, count = 0, self.leaves
        while count > 1:  # a level of parents
            cuts = np.arange(0, count, CHILDREN)
            self.spans += [(start + c, start + min(c + CHILDREN, count)) for c in cuts.tolist()]
            joined = [(np.minimum if i % 2 == 0 else np.maximum).reduceat(b[start:], cuts) for i, b in enumerate(boxes)]
            boxes = [np.concatenate([b, j]) for b, j in zip(boxes, joined)]
            start, count = start + count, len(cuts)
        self.low, self.high, self.least_label, self.greatest_label = boxes

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each query with each node's box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def search(tree: Tree, ids: np.ndarray, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray],
           windows: np.ndarray, usable: np.ndarray, nodes: np.ndarray, k: int) -> list[np.ndarray]:
    """Places of the best ``k`` usable rows whose score lies in each window.

    ``bounds`` are the query's intervals, ``windows`` pairs of least and greatest
    score, ``nodes`` says which boxes can hold usable rows.
    """
    floor, cap = windows.T
    least, most = bounds
    best = [(np.empty(0, np.int64), np.empty(0)) for _ in windows]
    root = len(tree.spans) - 1
    queue = [(-most[root], root)]
    kth = np.full(len(windows), -np.inf)
    while queue:
        reach, node = heapq.heappop(queue)
        needed = np.maximum(floor, kth)
        if -reach < needed.min():
            break
        wanted = (np.minimum(-reach, cap) >= needed) & (least[node] <= cap)
        if not nodes[node] or not wanted.any():
            continue
        start, end = tree.spans[node]
        if node >= tree.leaves:
            for child in range(start, end):
                heapq.heappush(queue, (-most[child], child))
            continue
        scores = tree.x[start:end] @ query
        fits = usable[start:end] & (scores >= needed[:, None]) & (scores <= cap[:, None]) & wanted[:, None]
        for w in np.flatnonzero(fits.any(axis=1)):
            rows = np.flatnonzero(fits[w])
            places, values = np.concatenate([best[w][0], rows + start]), np.concatenate([best[w][1], scores[rows]])
            first = np.lexsort((ids[places], -values))[:k]
            best[w] = places[first], values[first]
            if len(first) == k:
                kth[w] = values[first[-1]]
    return [places for places, _ in best]


def _search_block(rows: pa.Table, queries: pa.Table, size: int, k: int, same_label: bool) -> pa.Table:
    """Search one tree for a block of anchors; a row for each window and row found."""
    found: list[tuple] = []
    if rows.num_rows and queries.num_rows:
        tree = Tree(_matrix(rows["vector"], size), np.asarray(rows["label"]))
        ids, numbers = (np.asarray(rows[c])[tree.order] for c in ("vec_id", "number"))
        vectors = _matrix(queries["vector"], size)
        least, most = tree.intervals(vectors)
        for i, (anchor, label, windows) in enumerate(zip(*(queries[c].to_pylist() for c in ("number", "label", "windows")))):
            mine = (tree.labels == label) == same_label
            mine &= numbers != anchor
            nodes = (tree.least_label <= label) & (tree.greatest_label >= label) if same_label \
                else (tree.least_label != label) | (tree.greatest_label != label)
            hits = search(tree, ids, vectors[i], (least[i], most[i]), np.array(windows, float), mine, nodes, k)
            for window, places in enumerate(hits):
                scores = np.clip(tree.x[places] @ vectors[i], -2.0 ** 62, 2.0 ** 62).astype(np.int64)
                found += [(anchor, window, *hit) for hit in zip(ids[places].tolist(), scores.tolist())]
    columns = zip(*found) if found else [[]] * 4
    return pa.table([pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["anchor", "window", "found_id", "score"])


def _searched(trees: DataFrame, queries: DataFrame, n_queries: int, n_trees: int, size: int, k: int,
              same_label: bool) -> DataFrame:
    """The best ``k`` rows of all trees for each window of each query.

    ``queries`` has ``tree, number, label, vector, windows``.
    """
    blocks = max(1, -(-n_queries // BLOCK_QUERIES))
    keys, tasks = ["tree", "block"], n_trees * blocks
    left = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # under new names, since both sides may come from the same table
    right = queries.select(F.col("tree").alias("tree"), F.pmod(F.hash("number"), F.lit(blocks)).alias("block"),
                           "number", "label", "vector", "windows")
    hits = (left.repartition(tasks, *keys).groupBy(*keys).cogroup(right.repartition(tasks, *keys).groupBy(*keys))
                .applyInArrow(partial(_search_block, size=size, k=k, same_label=same_label),
                              "anchor long, window int, found_id long, score long"))
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95, steps: int = 256) -> DataFrame:
    """Hard negatives for the best positives of every anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Components are rounded down to whole ``steps``, so that scores, the
    inner products with the anchor, are whole numbers.  Rows without a label or vector,
    or with a component that is null or not finite, take no part.  A missing component
    counts as 0.  Scores beyond 2**53 are rounded.

    ``is_anchor`` says which rows are anchors.  An anchor's positives are the
    ``positives`` best other rows of its label; for each, the ``negatives`` best rows of
    other labels are returned that score from ``least_percent`` to ``most_percent`` of
    it.  Higher scores come first, ties by smaller id, a null id last.  Repeated rows
    are rows of their own.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; positives without such negatives have no row.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("number"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vector")),
        "vectors")
    n_rows, n_anchors, size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    size, n_trees = max(1, size or 1), -(-n_rows // TREE_ROWS) or 1
    trees = stored(rows.repartitionByRange(n_trees, "label", F.get("vector", F.lit(0)), F.xxhash64("number"))
                       .select("number", F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "label", "vector",
                               F.spark_partition_id().alias("tree")), "vector-trees")
    n_trees = (trees.agg(F.max("tree")).first()[0] or 0) + 1
    anchors = rows.where("is_anchor").drop("is_anchor")

    anywhere = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    with_label = trees.select("tree", "label").distinct()
    nearest = stored(_searched(trees, anchors.join(with_label, "label").withColumn("windows", anywhere),
                               n_anchors, n_trees, size, positives, same_label=True)
                     .select("anchor", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"),
                             F.col("score").alias("positive_score")), "positives")
    # at most ``positives`` windows for each anchor, in the order of the positives
    score = F.col("positive_score")
    window = F.array(F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)).cast("array<double>")
    wanted = nearest.groupBy(F.col("anchor").alias("number")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("window", window.alias("scores")))),
                    lambda w: w["scores"]).alias("windows"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
    hard = _searched(trees, anchors.join(wanted, "number").withColumn("tree", everywhere),
                     n_anchors, n_trees, size, negatives, same_label=False)
    known = lambda column: F.nullif(F.col(column), F.lit(NO_ID)).alias(column)
    return (hard.select("anchor", "window", "rank", F.col("found_id").alias("negative_id"),
                        F.col("score").alias("negative_score"))
                .join(nearest, ["anchor", "window"])
                .join(anchors.select(F.col("number").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
                .select("anchor_id", known("positive_id"), "rank", known("negative_id"), "positive_score",
                        "negative_score"))
