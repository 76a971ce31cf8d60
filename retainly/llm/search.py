"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards, and each shard is searched through a ball tree: a
vector in a ball cannot score more than the query's product with the centre plus
its length times the radius. Nodes are opened in the order of that bound, and
left out once it is below the score of the k-th best found so far. Queries first
search one shard each; the k-th score found there goes with them to all other
shards, so that most of a tree is ruled out from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.llm.storage import written

SHARD_ROWS = 1 << 16
LEAF = 128
NONE = np.iinfo(np.int64).min  # the k-th score while fewer than k are known


class BallTree:
    """Integer vectors (rows of ``points``) with their ids."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.exact = points.astype(np.float64)
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        if len(ids):
            self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> int:
        """Adds the ball around ``rows`` and those within it; its number."""
        here = self.exact[rows]
        centre = here.mean(0)
        away = np.sqrt(((here - centre) ** 2).sum(1))
        at = len(self.nodes)
        self.nodes.append((centre, float(away.max()), rows, -1, -1))
        if len(rows) > LEAF and away.max() > 0:
            one = here[away.argmax()]
            other = here[((here - one) ** 2).sum(1).argmax()]
            side = np.argsort(here @ (one - other), kind="stable")
            half = len(rows) // 2
            self.nodes[at] = (*self.nodes[at][:2], None, self._grow(rows[side[:half]]), self._grow(rows[side[half:]]))
        return at

    def search(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` rows for each query, best first,
        apart from rows with the query's ``own`` id. Rows below ``least`` may be
        left out. Unused places have score ``NONE``."""
        scores, found = np.full((len(own), k), NONE), np.zeros((len(own), k), np.int64)
        if not len(own) or not self.nodes:
            return scores, found
        asked = queries.astype(np.float64)
        lengths = np.sqrt((asked**2).sum(1))
        widest = lengths.max() * np.sqrt((self.exact**2).sum(1).max())
        kind = np.float64 if widest < 2**52 else np.int64  # products are exact in both
        asked_as, points = queries.astype(kind), self.points.astype(kind)
        slack = 1e-9 * (1 + widest)
        queue: list[tuple[float, int, np.ndarray]] = []

        def add(at: int, who: np.ndarray) -> None:
            centre, radius = self.nodes[at][:2]
            bound = asked[who] @ centre + lengths[who] * radius + slack
            heappush(queue, (-float(bound.max()), at, np.stack([who, bound])))

        add(0, np.arange(len(own)))
        while queue:
            _, at, (who, bound) = heappop(queue)
            who = who.astype(np.int64)
            who = who[bound >= np.maximum(least[who], scores[who, -1])]
            if not len(who):
                continue
            rows, left, right = self.nodes[at][2:]
            if rows is None:
                add(left, who)
                add(right, who)
                continue
            new = (asked_as[who] @ points[rows].T).astype(np.int64)
            new[own[who][:, None] == self.ids[rows]] = NONE
            better = (new >= np.maximum(np.maximum(least[who], scores[who, -1]), NONE + 1)[:, None]).any(1)
            who, new = who[better], new[better]
            all_scores = np.concatenate([scores[who], new], 1)
            all_ids = np.concatenate([found[who], np.broadcast_to(self.ids[rows], new.shape)], 1)
            # NONE sorts last: ~x reverses the order without overflow.
            best = np.lexsort((all_ids, ~all_scores), axis=-1)[:, :k]
            scores[who], found[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        return scores, found


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def search_shards(points: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """The best ``k`` points in its shard for each row of ``queries``
    (``shard``, ``id``, ``vector``, ``least``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            asks = batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(shards) != 0) | (asks[1:] != asks[:-1])) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if shards[a] != shard:
                    shard, held, tree = shards[a], [], None
                ids, vectors = batch.column("id").slice(a, b - a).to_numpy(), matrix(batch.column("vector").slice(a, b - a), width)
                if not asks[a]:
                    held.append((ids, vectors))
                    continue
                if tree is None:
                    tree = BallTree(*map(np.concatenate, zip(*held))) if held else BallTree(ids[:0], vectors[:0])
                scores, found = tree.search(ids, vectors, batch.column("least").slice(a, b - a).to_numpy(), k)
                query, place = np.nonzero(scores != NONE)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found[query, place]), pa.array(scores[query, place])], names=["query_id", "vec_id", "score"])

    # A shard's points come before the queries to it.
    together = points.select("shard", "id", "vector", F.lit(None).cast("long").alias("least")).unionByName(queries.select("shard", "id", "vector", "least"))
    dealt = together.repartition("shard").sortWithinPartitions("shard", F.col("least").isNotNull())
    return dealt.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(df: DataFrame, query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", shards: int | None = None) -> DataFrame:
    """The ``k`` rows with the largest inner products for each row of ``df``
    that meets ``query``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A component x counts as floor(``scale`` * x); scores have to fit 64 bits.
    Ties go to the smaller id. Rows with a null id, a null vector or a null or
    non-finite component take no part. A short vector is filled up with zeros. A
    row is never found by its own id; repeated rows count as one.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.coalesce(query, F.lit(False)).alias("asks"), sound.alias("sound"))
    rows = written(rows.where("sound and id is not null").select("id", "vector", "asks").distinct(), "vectors")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = shards or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // SHARD_ROWS))
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    points = rows.withColumn("shard", home)
    near = written(search_shards(points, points.where("asks").withColumn("least", F.lit(NONE)), k, width), "home-results")
    kth = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    # The stated queries go to every shard but their own.
    others = F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, shards - 1)]))
    asked = points.where("asks").join(kth, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("kth", F.lit(NONE)).alias("least"), F.col("shard").alias("home"), others.alias("shard"))
    best = near.union(search_shards(points, asked.where("shard != home"), k, width))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
