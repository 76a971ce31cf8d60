"""Ranked lexical search: the documents that score highest for a set of items.

Every document is split into terms once, and only terms that an item asks for
are kept. Documents are searched in shards, each an inverted index with the
impact of a term on a document's score. Within a shard MaxScore leaves out lists
that cannot lift a document into the top on their own. Its bounds are those of
term pairs: the list of documents that have both terms of a pair gives their
largest joint impact, and no document gets more from the pair than that or the
larger of the two single maxima. Items combine these bounds when they are asked,
which skips more than the sum of single maxima would. A first search of a part
of the documents gives the score that all others have to reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainly.llm.storage import written

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS_AT_ONCE = 200_000  # of the items that are searched for together; a larger set takes several passes
TEXTS_AT_ONCE = 500
SHARD_POSTINGS = 1 << 21

# Bytes of terms: ASCII letters and digits and all of other characters.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, A-Z lower-cased, and the number in each
    text. Null texts have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = ends[:-1][np.diff(ends) > 0]
    begins[opening] = inside[opening]
    starts = np.flatnonzero(begins)
    place = np.append((np.cumsum(inside) - inside)[starts], np.count_nonzero(inside)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(place), pa.py_buffer(LOWER[data[inside]]))
    return terms, np.diff(np.searchsorted(starts, ends))


def count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document with any term at all: ``doc``, its number of terms ``n``,
    and which of ``terms`` it has (``at``) how often (``times``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, TEXTS_AT_ONCE) for b in batches for a in range(0, len(b), TEXTS_AT_ONCE)):
            found, n = split_terms(batch.column("text"))
            asked = pc.index_in(found, terms).fill_null(-1).to_numpy()
            pairs = np.repeat(np.arange(len(n)), n) * len(terms) + asked
            pairs, times = np.unique(pairs[asked >= 0], return_counts=True)
            row, at = np.divmod(pairs, max(len(terms), 1))
            cuts = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (at, times)]
            out = pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(n), *lists], names=["doc", "n", "at", "times"])
            yield out.filter(pa.array(n > 0))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, at array<int>, times array<int>")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each of the ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("at").flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["at", "df"])

    out = np.zeros(size, np.int64)
    for at, df in counted.select("at").mapInArrow(run, "at long, df long").groupBy("at").agg(F.sum("df")).collect():
        out[at] = df
    return out


class Shard:
    """An inverted index of documents, with the impact of each term on each."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, norm: tuple[int, int], pairs: np.ndarray):
        rows = rows.take(pc.sort_indices(rows, [("doc", "ascending")]))  # ties go to the smaller document
        self.docs = rows.column("doc").combine_chunks()
        n = rows.column("n").to_numpy()
        lengths = pc.list_value_length(rows.column("at")).to_numpy()
        doc = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        term, tf = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("at", "times"))
        order = np.argsort(term, kind="stable")
        term, self.doc, tf = term[order], doc[order], tf[order].astype(np.int64)
        documents, all_terms = norm
        m = 50 + 50 * n * documents // all_terms
        self.impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[self.doc]))
        self.cuts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.cuts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impact, self.cuts[held])
        self.sums = np.zeros(len(rows), np.int64)
        self.bounds = np.array([self._joint_bound(a, b) for a, b in pairs.tolist()], np.int64)

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.cuts[term], self.cuts[term + 1]
        return self.doc[a:b], self.impact[a:b]

    def _joint_bound(self, a: int, b: int) -> int:
        """The most that a document can get from two terms; ``b`` may be ``a``
        where a term has no partner."""
        single = max(self.most[a], self.most[b])
        if a == b or not self.most[a] or not self.most[b]:
            return single
        (docs, impact), (others, more) = self.list_of(a), self.list_of(b)
        self.sums[docs] = impact
        first = self.sums[others]
        self.sums[docs] = 0
        return max(single, ((first + more) * (first > 0)).max())

    def search(self, pairs: np.ndarray, bounds: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best ``k`` that score ``least`` or more,
        best first. ``pairs`` are the terms asked for, ``bounds`` theirs."""
        order = np.argsort(bounds, kind="stable")
        below = np.cumsum(bounds[order])  # what the pairs up to each one add at most
        optional = int(np.searchsorted(below, least))
        sums = self.sums
        touched = [self.list_of(t) for p in order[optional:] for t in dict.fromkeys(pairs[p].tolist())]
        for docs, impact in touched:
            sums[docs] += impact
        docs = np.flatnonzero(sums)
        scores = sums[docs]
        sums[docs] = 0
        for p in range(optional, -1, -1):
            rest = below[p - 1] if p else 0
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            stay = scores + rest >= least
            docs, scores = docs[stay], scores[stay]
            if not p or not len(docs):
                break
            for t in dict.fromkeys(pairs[order[p - 1]].tolist()):
                held, impact = self.list_of(t)
                if len(held):
                    at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                    scores = scores + np.where(held[at] == docs, impact[at], 0)
        best = np.lexsort((docs, -scores))[:k]
        return docs[best], scores[best]


def best_in_shards(counted: DataFrame, items: pa.Array, asked: list[np.ndarray], weights: np.ndarray, norm: tuple[int, int], least: np.ndarray, k: int) -> DataFrame:
    """Per shard and item the best ``k`` documents that reach the item's score in
    ``least``: ``item``, ``doc``, ``score``. ``asked`` has the term pairs of each
    item."""
    pairs, which = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *asked]), axis=0, return_inverse=True)
    parts = np.split(which.ravel(), np.cumsum([len(a) for a in asked])[:-1]) if asked else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor, held, size = least.copy(), [], 0

        def searched() -> pa.RecordBatch:
            shard, found = Shard(pa.Table.from_batches(held), weights, norm, pairs), []
            for i, part in enumerate(parts):
                docs, scores = shard.search(pairs[part], shard.bounds[part], int(floor[i]), k)
                if len(scores) == k:
                    floor[i] = max(floor[i], scores[-1])
                found.append((np.full(len(docs), i), docs, scores))
            item, doc, score = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([items.take(pa.array(item)), shard.docs.take(pa.array(doc)), pa.array(score)], names=["item", "doc", "score"])

        for batch in batches:
            held.append(batch)
            size += len(batch.column("at").flatten())
            if size >= SHARD_POSTINGS:
                yield searched()
                held, size = [], 0
        if held and parts:
            yield searched()

    return counted.mapInArrow(run, f"item {pa_name(items.type)}, doc {counted.schema['doc'].dataType.simpleString()}, score long")


def pa_name(kind: pa.DataType) -> str:
    return {"int64": "long", "int32": "int"}.get(str(kind), str(kind))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, doc: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item``, ``rank``
    from 1, ``doc``, ``score``; documents that score 0 are left out.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, with A-Z lower-cased. A term's weight is floor(1000 ln((2N + 2) /
    (2 df + 1))), where N counts the documents with any term; its impact falls
    with the document's length and rises ever more slowly with its occurrences.
    All is integer arithmetic but for the logarithm. Ties go to the smaller
    document.

    Rows with a null ``doc`` count for N and take no other part; repeated
    documents are each ranked. Items that share an id, null included, are one
    item with the terms of all. Empty and null texts have no terms.
    """
    lower = F.translate(F.coalesce(F.col(query), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select(F.col(item).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    asked = written(terms.groupBy("item").agg(F.collect_set("term").alias("terms")), "items")
    passes = max(1, math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_AT_ONCE))
    texts = docs.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    found = None
    for turn in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn)
        best = written(search_items(texts, some, k), "ranked")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")


def search_items(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Candidates for the best ``k`` documents of a bounded set of items."""
    table = asked.orderBy("item").toArrow()
    items = table.column("item").combine_chunks()
    lists = table.column("terms").combine_chunks()
    terms = pc.unique(lists.flatten()).cast(pa.large_string())
    counted = written(count_terms(texts, terms), "term-counts")
    documents, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
    df = document_frequencies(counted, len(terms))
    weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    pairs = []
    for i in range(len(items)):
        at = pc.index_in(lists[i].values.cast(pa.large_string()), terms).to_numpy()
        at = at[np.argsort(-df[at], kind="stable")].astype(np.int64)  # frequent terms make up the lists worth skipping
        at = np.append(at, at[-1:]) if len(at) % 2 else at
        pairs.append(np.sort(at.reshape(-1, 2), axis=1))
    search = lambda rows, least: best_in_shards(rows, items, pairs, weights, (documents, all_terms or 1), least, k)
    counted = counted.where("doc is not null and size(at) > 0")
    least = np.ones(len(items), np.int64)
    if documents:
        # The k-th score in a part of the documents is one that the best k reach.
        shards = max(1, int(df.sum()) // SHARD_POSTINGS)
        first = search(counted.where(F.pmod(F.xxhash64("doc"), F.lit(shards)) == 0), least)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        number = {v: i for i, v in enumerate(items.to_pylist())}
        for value, score in first.withColumn("place", place).where(F.col("place") == k).select("item", "score").collect():
            least[number[value]] = score
    return search(counted, least)
