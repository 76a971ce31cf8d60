"""Near-duplicate detection with SimHash fingerprints.

Fingerprints that differ in at most three bits are linked, and linked
documents form components. Candidate pairs come from meet-in-the-middle ball
hashing: a pair that differs in two bits has a common variant one bit away from
each. The odd third bit is absorbed by leaving out a block of bits: the 64
bits fall into blocks, and every fingerprint emits, with each block left out in
turn, all variants within one bit of the rest. Two fingerprints within three
bits then always share a variant: if they differ in the block left out, at most
two differences remain, and if all three lie in one block, leaving it out makes
the rest equal. Only variants are shuffled; pairs that collide are verified.

Equal fingerprints are one row before any of this, and a group of colliding
fingerprints yields the links of a spanning forest, not all its pairs. So a
large group of copies costs no more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.llm.storage import link_components, written

BLOCKS = ((0, 21), (21, 42), (42, 64))
SHINGLES_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 500
XXH_SEED = 42


def variant_masks() -> list[tuple[int, int]]:
    """(bits kept, bit flipped) of every variant, as signed 64-bit integers."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    out = []
    for low, high in BLOCKS:
        kept = [b for b in range(64) if not low <= b < high]
        mask = sum(1 << b for b in kept)
        out += [(signed(mask), signed(flip)) for flip in [0, *(1 << b for b in kept)]]
    return out


def shingle_hashes(words: pa.Array, size: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words joined by spaces, in blocks; fewer
    words make one shingle."""
    size = min(size, len(words))
    for at in range(0, len(words) - size + 1, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, len(words) - size + 1 - at)
        joined = pc.binary_join_element_wise(*[words.slice(at + i, n) for i in range(size)], pa.scalar(" ", words.type))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + n + 1].tolist()
        data, digest = memoryview(joined.buffers()[2]), xxhash.xxh64_intdigest
        yield np.fromiter((digest(data[a:b], XXH_SEED) for a, b in zip(ends, ends[1:])), np.uint64, n)


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """A 64-bit fingerprint per text; bit b is set if it is set in more than
    half of the shingle hashes. Null texts and texts without words give zero."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    out = np.zeros(len(texts), np.uint64)
    for row in range(len(texts)):
        words = lists[row].values
        if words is None:
            continue
        # Only white space at either end leaves an empty word there.
        start = int(len(words) > 0 and not len(words[0].as_buffer()))
        end = len(words) - int(len(words) > start and not len(words[-1].as_buffer()))
        words = words.slice(start, end - start)
        if not len(words):
            continue
        ones, total = np.zeros(64, np.int64), 0
        for hashes in shingle_hashes(words, size):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
            total += len(hashes)
        out[row] = sum(1 << b for b in np.flatnonzero(2 * ones > total).tolist())
    return out


def with_fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint", size: int = 3) -> DataFrame:
    """Replaces ``text`` by its fingerprint, a signed 64-bit integer."""
    kept = df.drop(out)
    rest = [c for c in kept.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            # Copies, as Arrow misreads the offsets of a lower-cased slice.
            some = (texts.take(pa.array(range(a, min(a + TEXTS_AT_ONCE, len(texts))))) for a in range(0, len(texts), TEXTS_AT_ONCE))
            prints = pa.array(np.concatenate([np.zeros(0, np.uint64), *(fingerprints(t, size) for t in some)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], prints], names=[*rest, out])
            del batch, texts, some
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(run, kept.select(*rest, F.lit(0).cast("long").alias(out)).schema)


def forest(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of a spanning forest of the fingerprints within ``distance`` bits
    of each other; each link is a verified pair."""
    links, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= distance
            links += [(one, other) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``src``, ``dst``) that connect the distinct fingerprints of column
    ``fingerprint`` exactly as all pairs within ``distance`` bits would."""
    if not 0 <= distance <= 3:
        raise ValueError("variants of one bit reach a distance of 3 at most")
    masks = F.array(*[F.struct(F.lit(k).alias("kept"), F.lit(f).alias("flip")) for k, f in variant_masks()])
    variants = prints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("fingerprint").bitwiseAND(F.col("m.kept")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_v, held_f = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(v: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            again = np.flatnonzero(v[1:] == v[:-1])
            links = []
            if len(again):
                breaks = np.flatnonzero(np.diff(again) > 1) + 1
                for group in np.split(again, breaks):
                    links += forest(np.unique(f[group[0] : group[-1] + 2]), distance)
            pairs = np.array(sorted({(min(a, b), max(a, b)) for a, b in links}), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

        for batch in batches:
            v = np.concatenate([held_v, batch.column("variant").to_numpy()])
            f = np.concatenate([held_f, batch.column("fingerprint").to_numpy()])
            if not len(v):
                continue
            last = np.searchsorted(v, v[-1])  # the last variant may go on in the next batch
            yield linked(v[:last], f[:last])
            held_v, held_f = v[last:], f[last:]
        if len(held_v):
            yield linked(held_v, held_f)

    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(run, "src long, dst long").distinct()


def near_duplicates(df: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 3, distance: int = 3) -> DataFrame:
    """Returns a row per document: ``doc``, its ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc`` that links reach from it.

    Documents without words have fingerprint zero and are linked like any
    other. Rows with a null ``doc`` take part but never name a component,
    unless it has no other. Repeated rows are each returned.
    """
    docs = written(with_fingerprints(df.select(F.col(doc).alias("_doc"), F.col(text).alias("_text")), "_text", size=size), "fingerprints")
    prints = written(docs.groupBy("fingerprint").agg(F.min("_doc").alias("_first")), "distinct-fingerprints")
    linked = link_components(near_links(prints, distance))  # fingerprint -> component
    classes = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_class"))
    named = classes.groupBy("_class").agg(F.min("_first").alias("component_id"))
    names = written(classes.join(named, "_class").select("fingerprint", "component_id"), "components")
    return docs.join(names, "fingerprint").select(
        F.col("_doc").alias(doc), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
