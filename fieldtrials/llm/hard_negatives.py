"""Hard negatives for contrastive training: rows of another label that score
almost as high against an anchor as its positives do.

All rows are searched for a block of anchors at a time.  The anchors of a block
hang in a spanning tree of short edges.  A candidate's score against a child
anchor lies within its score against the parent, plus or minus the edge's length
times the candidate's norm; only candidates whose bounds reach into the scores
wanted are scored again.  Anchors too far from any other are scored in full, by
one matrix product.

Vectors are whole numbers and scores exact inner products, so ties are real and
go to the smaller id.
"""

from __future__ import annotations

from functools import partial
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.operators.ordering import with_position
from fieldtrials.session import fresh_folder, stored

#: Anchors searched for in one pass over all rows, and rows scored at once.
BLOCK_ANCHORS = 4_096
BATCH_ROWS = 2_048
#: An edge is worth its bounds if it is shorter than this share of its anchor's norm.
EDGE_SHARE = 0.25
#: Scores are exact in the first of these types whose whole numbers reach that far.
EXACT = ((2 ** 24, np.float32), (2 ** 53, np.float64), (2 ** 63, np.longdouble))

TREE = "n long, vec_id long, label long, vector array<double>, parent long, edge double, block long"
FOUND = "n long, slot long, score long, vec_id long"
SLOTS = "n long, slot long, anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vector(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null for a null vector or one
    with a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def as_matrix(vectors: pa.Array | Sequence, width: int, kind: type) -> np.ndarray:
    """Vectors as rows of a matrix; missing components at the end are 0."""
    out = np.zeros((len(vectors), width), dtype=kind)
    if isinstance(vectors, pa.Array):
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        for row, vector in zip(out, vectors):
            row[:len(vector)] = vector
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prim's minimum spanning tree: the order in which rows join, parents and edges."""
    n = len(vectors)
    order, parent, edge = np.zeros(n, dtype=int), np.full(n, -1), np.full(n, np.inf)
    away, squares = np.ones(n, dtype=bool), (vectors ** 2).sum(axis=1)
    at = 0
    for step in range(n):
        order[step], away[at] = at, False
        distance = np.sqrt(np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0))
        nearer = away & (distance < edge)
        parent[nearer], edge[nearer] = at, distance[nearer]
        at = int(np.where(away, edge, np.inf).argmin())
    return order, parent, edge


def _hang_in_tree(width: int, rows: pd.DataFrame) -> pd.DataFrame:
    """A block's anchors in an order with parents first; roots have parent -1."""
    vectors = as_matrix(rows["vector"], width, np.float64)
    order, parent, edge = spanning_tree(vectors)
    far = edge >= EDGE_SHARE * np.sqrt((vectors ** 2).sum(axis=1))
    place = np.argsort(order)
    rows = rows.assign(parent=np.where(far | (parent < 0), -1, place[parent]), edge=np.where(far, 0.0, edge)).iloc[order]
    return rows.assign(n=np.arange(len(rows)))[["n", "vec_id", "label", "vector", "parent", "edge", "block"]]


class Best:
    """The ``k`` highest (score, then smallest id) of each group."""

    def __init__(self, groups: int, k: int, kind: type):
        self.k = k
        self.floor = np.full(groups, -np.inf, dtype=kind)
        self.floor_id = np.full(groups, np.iinfo(np.int64).max)
        self.rows = np.empty(0, int), np.empty(0, kind), np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        floor = self.floor[group]
        better = (score > floor) | ((score == floor) & (ids < self.floor_id[group]))
        if not better.any():
            return
        group, score, ids = (np.concatenate([old, new[better]]) for old, new in zip(self.rows, (group, score, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        last = rank == self.k - 1
        self.floor[group[last]], self.floor_id[group[last]] = score[last], ids[last]
        kept = rank < self.k
        self.rows = group[kept], score[kept], ids[kept]


def tree_scores(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, rows: np.ndarray,
                low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of all ``rows`` against all ``anchors``, exact wherever they lie
    between an anchor's ``low`` and ``high`` and outside of that range elsewhere."""
    scores = np.full((len(anchors), len(rows)), -np.inf, dtype=rows.dtype)
    roots = parent < 0
    scores[roots] = anchors[roots] @ rows.T
    children = np.flatnonzero(~roots)
    if len(children):
        norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        centre, spread = {}, {}
        for root in np.flatnonzero(roots):
            centre[root], spread[root] = scores[root], 0.0
        for n in children:
            # The bounds, with room for the rounding of norms and edges.
            about, within = centre[parent[n]], spread[parent[n]] + edge[n] * norms * (1 + 1e-6) + 1
            near = np.flatnonzero((about + within >= low[n]) & (about - within <= high[n]))
            scores[n, near] = exact = rows[near] @ anchors[n]
            centre[n], spread[n] = about.copy(), within
            centre[n][near], spread[n][near] = exact, 0.0
    return scores


def _search(block: dict, k: int, kind: type, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows for each slot of each anchor, among all rows of one task.

    Slot ``s`` of an anchor takes scores from ``low`` to ``high``; ``same`` says
    whether it takes the anchor's own label or the others."""
    anchors, ids, labels = block["vectors"], block["ids"], block["labels"]
    low, high, slots = block["low"], block["high"], block["low"].shape[1]
    top, best = high.max(axis=1), Best(low.size, k, kind)
    sizes = [BATCH_ROWS >> 4]
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, sizes[-1])
            start += sizes[-1]
            # The first rows set a floor that most later ones stay under.
            sizes.append(min(2 * sizes[-1], BATCH_ROWS))
            rows = as_matrix(part["vector"], anchors.shape[1], kind)
            row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            least = np.maximum(low, best.floor.reshape(low.shape)).min(axis=1)
            scores = tree_scores(anchors, block["parent"], block["edge"], rows, least, top)
            a, r = np.nonzero((scores >= least[:, None]) & (scores <= top[:, None]))
            fits = ((labels[a] == row_labels[r]) == block["same"]) & (ids[a] != row_ids[r])
            a, r = a[fits], r[fits]
            score = scores[a, r]
            for slot in range(slots):
                inside = (score >= low[a, slot]) & (score <= high[a, slot])
                best.add(a[inside] * slots + slot, score[inside], row_ids[r[inside]])
    group, score, found = best.rows
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (group // slots, group % slots, score, found)],
                                     names=["n", "slot", "score", "vec_id"])


def _best_rows(rows: DataFrame, block: dict, k: int, kind: type) -> DataFrame:
    """The ``k`` best rows for each slot of a block's anchors, ranked from 1."""
    # One task per core keeps the lists that are merged few, however many files there are.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    found = rows.coalesce(cores).mapInArrow(partial(_search, block, k, kind), FOUND)
    rank = F.row_number().over(Window.partitionBy("n", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _anchor_blocks(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors in blocks of up to BLOCK_ANCHORS, each block hung in a tree.

    Anchors are sorted by the signs of their first components, so that near
    ones tend to share a block."""
    signs = F.array_join(F.transform(F.slice("vector", 1, 32), lambda x: (x < 0).cast("int").cast("string")), "")
    placed = with_position(anchors.sparkSession, anchors.withColumn("signs", signs), [F.col("signs"), F.col("vec_id")])
    blocks = placed.select("vec_id", "label", "vector", F.floor((F.col("position") - 1) / BLOCK_ANCHORS).alias("block"))
    return stored(blocks.groupBy("block").applyInPandas(partial(_hang_in_tree, width), TREE), "anchor-trees")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, a whole-number ``label`` and a ``vector`` of whole
    numbers (see :func:`whole_vector`); a row with a null in one of them takes no
    part.  An anchor's positives are the rows of its label with the highest inner
    products.  Its negatives for a positive are the highest-scoring rows of other
    labels between the two percentages of the positive's score.  Ties go to the
    smaller id.  Fewer rows are returned where fewer exist.  Of vectors of
    different lengths the shorter counts as ending in zeros.  Repeated rows count
    each, but never against an anchor of their own id.  Vectors longer than
    2 ** 31 take no part: their scores would not fit a whole number of 64 bits.
    """
    spark = rows.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    kept = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector",
                              F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
                  .withColumn("square", square).where(F.col("square") < 2.0 ** 62), "vectors")
    largest, width = kept.agg(F.max("square"), F.max(F.size("vector"))).first()
    kind = next(kind for reach, kind in EXACT if (largest or 0) < reach)
    trees = _anchor_blocks(kept.where("is_anchor"), width or 0)
    candidates, folder = kept.select("vec_id", "label", "vector"), fresh_folder(spark, "hard-negatives")
    for block in range((trees.agg(F.max("block")).first()[0] or 0) + 1):
        anchors = trees.where(F.col("block") == block).toPandas().sort_values("n")
        ids = anchors["vec_id"].to_numpy()
        task = {"vectors": as_matrix(anchors["vector"], width or 0, kind), "ids": ids, "labels": anchors["label"].to_numpy(),
                "parent": anchors["parent"].to_numpy(), "edge": anchors["edge"].to_numpy()}
        every = np.full((len(ids), 1), np.inf, dtype=kind)
        found = _best_rows(candidates, task | {"low": -every, "high": every, "same": True}, positives, kind).toPandas()

        # One slot per positive takes the scores that its own allows.
        low, high = np.full((2, len(ids), positives), [[[np.inf]], [[-np.inf]]], dtype=kind)
        slots = found["rank"].to_numpy() - 1
        low[found["n"], slots] = [-(-low_percent * score // 100) for score in found["score"].tolist()]
        high[found["n"], slots] = [high_percent * score // 100 for score in found["score"].tolist()]
        pairs = spark.createDataFrame([(int(n), int(slot), int(ids[n]), int(positive), int(score)) for n, slot, positive, score
                                       in zip(found["n"], slots, found["vec_id"], found["score"])], SLOTS)
        best = _best_rows(candidates, task | {"low": low, "high": high, "same": False}, negatives, kind)
        (best.join(pairs, ["n", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(folder))
    return spark.read.schema(NEGATIVES).parquet(folder)
