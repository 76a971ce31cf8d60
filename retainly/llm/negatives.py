"""Hard-negative mining: for anchors among embedded rows, the rows of other
labels whose scores come close to those of the anchor's own best matches.

Anchors are taken in blocks, each joined by a minimum spanning tree over the
distances between them. A row's inner product with an anchor differs from that
with the anchor's parent in the tree by at most their distance times the row's
length. Walking down the tree, every row thus has bounds on its score, and only
rows whose bounds overlap the scores asked for are scored again; their exact
scores then tighten the bounds further down.

A first pass over the rows finds the positives, a second one the negatives in
the score windows that these set. Every task keeps the best rows per anchor, so
bounds get tighter as it goes, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.llm.search import matrix
from retainly.llm.storage import written

ANCHORS_AT_ONCE = 4096
BOUNDS_AT_ONCE = 1 << 21  # bounds held at a time, anchors x rows
NONE = np.iinfo(np.int64).min  # the score in a place that no row has taken


class AnchorTree:
    """Anchors in an order in which each one's nearest earlier anchor, its
    parent, comes before it (Prim's algorithm)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        exact = vectors.astype(np.float64)
        left, parent = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        nearest, order = np.full(len(ids), np.inf), []
        while len(left):
            pick = int(nearest[left].argmin()) if order else 0
            now, left = left[pick], np.delete(left, pick)
            order.append(now)
            away = np.sqrt(((exact[left] - exact[now]) ** 2).sum(1))
            closer = away < nearest[left]
            nearest[left[closer]], parent[left[closer]] = away[closer], len(order) - 1
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.parent, self.edge = parent[order], nearest[order]

    def scores(self, vectors: np.ndarray, asked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per anchor the rows that ``asked(anchor, low, high)`` picks by their
        bounds, and their exact scores."""
        exact = vectors.astype(np.float64)
        lengths = np.sqrt((exact**2).sum(1))
        widest = lengths.max() * np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1).max())
        kind = np.float64 if widest < 2**52 else np.int64  # products are exact in both
        points, anchors = vectors.astype(kind), self.vectors.astype(kind)
        slack = 1e-9 * (1 + widest)
        low, high = np.empty((2, len(self.ids), len(vectors)))
        for a, (parent, edge) in enumerate(zip(self.parent, self.edge)):
            if a:
                reach = edge * lengths + slack
                np.subtract(low[parent], reach, out=low[a])
                np.add(high[parent], reach, out=high[a])
            else:
                low[a], high[a] = -np.inf, np.inf
            rows = np.flatnonzero(asked(a, low[a], high[a])) if a else np.arange(len(vectors))
            found = points[rows] @ anchors[a]
            low[a, rows] = high[a, rows] = found
            yield a, rows, found.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the best ``k``, highest first, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def mine(rows: DataFrame, tree: AnchorTree, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` rows per anchor and window of scores, of the anchor's own
    label if ``same`` or else of others: ``anchor`` and ``window`` (their
    numbers), ``id``, ``score``. Windows are the columns of ``low`` and ``high``,
    ends included. Tasks each give the best of their rows."""
    width, windows = tree.vectors.shape[1], low.shape[1]
    size = max(256, BOUNDS_AT_ONCE // len(tree.ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        floor = low.copy()  # rises to the k-th score once k rows are known
        for batch in (b.slice(a, size) for b in batches for a in range(0, len(b), size)):
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))

            def asked(a: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                found = np.zeros(len(ids), bool)
                for w in range(windows):
                    if floor[a, w] <= high[a, w]:
                        found |= (most >= floor[a, w]) & (least <= high[a, w])
                return found & ((labels == tree.labels[a]) == same)

            for a, at, scores in tree.scores(matrix(batch.column("vector"), width), asked):
                fits = ((labels[at] == tree.labels[a]) == same) & (ids[at] != tree.ids[a])
                at, scores = at[fits], scores[fits]
                for w in range(windows):
                    new = (scores >= floor[a, w]) & (scores <= high[a, w])
                    if not new.any():
                        continue
                    old_ids, old_scores = kept.get((a, w), (ids[:0], scores[:0]))
                    all_ids, all_scores = np.append(old_ids, ids[at[new]]), np.append(old_scores, scores[new])
                    top = best(all_scores, all_ids, k)
                    kept[a, w] = all_ids[top], all_scores[top]
                    if len(top) == k:
                        floor[a, w] = all_scores[top[-1]]
        if kept:
            number = np.array([(a, w) for (a, w), (ids, _) in kept.items() for _ in ids], np.int64)
            ids, scores = (np.concatenate(x) for x in zip(*kept.values()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (number[:, 0].copy(), number[:, 1].copy(), ids, scores))], names=["anchor", "window", "id", "score"])

    told = rows.mapInArrow(run, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return told.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame, anchor: Column, label: Column, positives: int = 5, k: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Hard negatives of every row that meets ``anchor``.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them, the ``k`` highest-scoring rows of other
    labels are returned whose score lies between the two percentages ``share`` of
    the positive's, ends included: ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score``, ``negative_score``. A positive with a
    negative score has none.

    A score is the inner product of vectors whose components x count as
    floor(``scale`` * x); it has to fit 64 bits. Ties go to the smaller id. Rows
    with a null id, label or vector, or with a null or non-finite component, take
    no part. Of several rows with one id, the one with the least label and vector
    counts. Short vectors are filled up with zeros.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = df.select(F.col(vec_id).cast("long").alias("id"), label.cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"), sound.alias("sound"))
    rows = rows.where("sound and id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
    rows = written(rows.select("id", "row.*"), "labelled-vectors")
    asking, width = rows.agg(F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-asking // ANCHORS_AT_ONCE))
    found = None
    for block in range(blocks):
        some = written(negatives_of_block(rows, rows.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)), width, positives, k, share), "negatives")
        found = some if found is None else found.union(some)
    return found


def negatives_of_block(rows: DataFrame, anchors: DataFrame, width: int, positives: int, k: int, share: tuple[int, int]) -> DataFrame:
    """The negatives of a bounded number of anchors, from all ``rows``."""
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    held = anchors.select("id", "label", "vector").orderBy("id").toArrow()
    if not len(held):
        return rows.sparkSession.createDataFrame([], nothing)
    tree = AnchorTree(*(held.column(c).to_numpy() for c in ("id", "label")), matrix(held.column("vector").combine_chunks(), width))
    whole = np.full((len(tree.ids), 1), NONE + 1)
    own = np.full((len(tree.ids), positives), NONE)
    own_ids = np.zeros_like(own)
    for r in mine(rows, tree, True, whole, -whole, positives).collect():
        own[r.anchor, r["rank"] - 1], own_ids[r.anchor, r["rank"] - 1] = r.score, r.id
    # Whole scores within the shares of each positive's; none where it has no positive.
    least, most = -(-share[0] * np.maximum(own, 0) // 100), share[1] * np.maximum(own, 0) // 100
    least[own < 0], most[own < 0] = 1, 0
    negatives = mine(rows, tree, False, least, most, k)
    kind = "anchor long, window long, anchor_id long, positive_id long, positive_score long"
    a, w = np.nonzero(own != NONE)
    pairs = pa.table([pa.array(x) for x in (a, w, tree.ids[a], own_ids[a, w], own[a, w])], names=[c.split(" ")[0] for c in kind.split(", ")])
    return negatives.join(rows.sparkSession.createDataFrame(pairs), ["anchor", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
