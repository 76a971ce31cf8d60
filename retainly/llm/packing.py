"""Packing token sequences of documents into training sequences.

First-fit decreasing, run independently in randomised groups of documents: a
group's documents are cut into whole sequences and a remainder, and the
remainders, longest first, go to the first open sequence with room for them.
A tournament tree over the free space of all sequences finds it in
logarithmic time. What room is left is then filled by cutting pieces off the
emptiest sequences, and the last one is cut at powers of two, so that almost
nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCS = 4096
# A group that outgrows its share (many equal rows) is packed in several runs.
RUN_BYTES = 64 << 20
SEQUENCES_PER_GROUP = 1 << 32

Piece = tuple[int, int, int]  # document, start, length


class FreeSpace:
    """Tournament tree of the free space of ``bins`` sequences."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Takes ``size`` from the first sequence that has room; its number."""
        tree, at = self.tree, 1
        while at < self.leaves:
            at *= 2
            at += tree[at] < size
        found = at - self.leaves
        tree[at] -= size
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each bin, in the order placed; equal sizes in item order."""
    space = FreeSpace(len(sizes), capacity)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = space.place(sizes[item])
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def fill_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Moves tokens from the last sequences into the free room of the first,
    cutting pieces where needed, then cuts the one sequence that stays short at
    powers of two."""
    bins = sorted(bins, key=lambda b: -sum(p[2] for p in b))
    full = []
    while len(bins) > 1:
        first, bins = bins[0], bins[1:]
        room = capacity - sum(p[2] for p in first)
        while room and bins:
            doc, start, length = bins[-1].pop()
            taken = min(room, length)
            first.append((doc, start + length - taken, taken))
            if taken < length:
                bins[-1].append((doc, start, length - taken))
            room -= taken
            if not bins[-1]:
                bins.pop()
        full.append(first)
    for pieces in bins:
        left = sum(p[2] for p in pieces)
        while left:
            size = min(capacity, 1 << (left.bit_length() - 1))
            left -= size
            part = []
            while size:
                doc, start, length = pieces.pop()
                taken = min(size, length)
                part.append((doc, start + length - taken, taken))
                if taken < length:
                    pieces.append((doc, start, length - taken))
                size -= taken
            full.append(part)
    return full


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the documents once."""
    whole = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = [(d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity]
    bins = first_fit_decreasing([r[2] for r in rest], capacity)
    return whole + fill_gaps([[rest[i] for i in items] for items in bins], capacity)


def pack_sequences(df: DataFrame, capacity: int = 2048, doc: str = "doc_id", ids: str = "ids", group_docs: int = GROUP_DOCS, rows: int | None = None, seed: int = 7) -> DataFrame:
    """Packs packed token ids (binary, 4 bytes each) into sequences of at most
    ``capacity`` tokens, a power of two.

    Returns a row per piece: ``doc``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (the piece's own), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Documents without tokens
    have no piece; a null ``doc`` is packed like any other, and repeated rows
    are packed each on their own. Other columns are left out. ``rows`` is the
    number of documents, for callers that know it without computing ``df``.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    groups = max(1, ceil((df.count() if rows is None else rows) / group_docs))
    kind = df.schema[doc].dataType.simpleString()
    dealt = df.select(
        F.pmod(F.xxhash64(F.lit(seed), doc, ids), F.lit(groups)).alias("_group"), F.col(doc).alias("_doc"), F.col(ids).alias("_ids")
    )

    def packed(group: int, first: int, docs: list, tokens: list[bytes]) -> pa.RecordBatch:
        sequences = pack([len(t) // 4 for t in tokens], capacity)
        rows = [(s, *p) for s, pieces in enumerate(sequences) for p in pieces]
        sequence, which, start, length = np.array(rows, np.int64).reshape(-1, 4).T
        before = np.cumsum(length) - length
        opens = np.searchsorted(sequence, sequence)  # the first piece of each one's sequence
        return len(sequences), pa.RecordBatch.from_arrays(
            [
                docs.take(pa.array(which)),
                pa.array(start),
                pa.array(length),
                pa.array([tokens[d][4 * a : 4 * (a + n)] for _, d, a, n in rows], pa.binary()),
                pa.array(np.array([len(t) // 4 for t in tokens], np.int64)[which]),
                pa.array(group * SEQUENCES_PER_GROUP + first + sequence),
                pa.array(before - before[opens] if len(rows) else before),
            ],
            names=["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, made, docs, tokens, size = None, 0, [], [], 0
        for batch in batches:
            groups_here = batch.column("_group").to_numpy()
            ends = [*(np.flatnonzero(np.diff(groups_here)) + 1).tolist(), len(groups_here)]
            at = 0
            for end in ends if len(groups_here) else []:
                if now != groups_here[at] or size > RUN_BYTES:
                    if tokens:
                        n, out = packed(now, made, pa.concat_arrays(docs), tokens)
                        yield out
                        made += n
                    made = made if now == groups_here[at] else 0
                    now, docs, tokens, size = int(groups_here[at]), [], [], 0
                docs.append(batch.column("_doc").slice(at, end - at))
                tokens += [t or b"" for t in batch.column("_ids").slice(at, end - at).to_pylist()]
                size = sum(map(len, tokens))
                at = end
        if tokens:
            yield packed(now, made, pa.concat_arrays(docs), tokens)[1]

    return (
        dealt.repartition("_group")
        .sortWithinPartitions("_group", "_doc")
        .mapInArrow(run, f"doc {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("doc", doc)
    )
