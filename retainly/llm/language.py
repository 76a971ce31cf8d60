"""Language identification by fusing evidence.

Four kinds of evidence are combined as a Bayesian posterior over the languages:

* the text, by likelihoods of its character trigrams;
* the language that the markup (or a metadata column) declares, weighted by how
  often such declarations agree with the text;
* the address suffix and the host, as priors: grouped counts per host are
  smoothed towards those of its suffix, and these towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.llm.storage import written

BUCKETS = 1 << 14
TEXTS_PER_LANGUAGE = 5000  # about as many declared texts of each language are learned from, or all there are
SHARED = 0.05  # share of all languages' common trigrams in each one's, so that strange text tells nothing
TRIGRAMS_WORTH = 0.05  # neighbouring trigrams overlap, so each counts as this much independent evidence
PRIOR_WEIGHT = 20.0  # rows that a host's or suffix's prior is worth before it has any
CHARS_AT_ONCE = 1 << 22


def trigram_counts(text: str) -> np.ndarray:
    """Hashed trigram counts of the letters of a text, in blocks."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[max(0, at - 2) : at + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = (codes > 96) & ((codes < 123) | (codes > 191))
        codes = np.where(letter, codes, 32).astype(np.int64)
        hashed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2654435761 >> 7 & BUCKETS - 1
        counts += np.bincount(hashed[letter[1:-1]], minlength=BUCKETS)
    return counts


def fit_trigrams(df: DataFrame, languages: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each trigram bucket per language, and which languages
    have any text to learn from. ``languages`` has the number of rows that
    declare each; whatever that is, about ``TEXTS_PER_LANGUAGE`` are drawn."""
    parts = 1 << 30
    large = {lang: int(parts * TEXTS_PER_LANGUAGE / n) for lang, n in languages.items() if n > TEXTS_PER_LANGUAGE}
    share = F.lit(parts)
    if large:
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in large.items() for x in pair]), F.col("declared")), share)
    chosen = df.where(F.col("declared").isNotNull()).where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) < share)

    def row(lang: str, counts: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(counts).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([at.tobytes()]), pa.array([counts[at].tobytes()])], names=["lang", "at", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("declared").to_pylist()):
                counts = trigram_counts(text.as_py())
                sums[lang] = sums.get(lang, 0) + counts / max(1.0, counts.sum() ** 0.5)
        yield from (row(*s) for s in sums.items())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, at, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums.setdefault(lang, np.zeros(BUCKETS))[np.frombuffer(at, np.int32)] += np.frombuffer(counts)
        yield from (row(*s) for s in sums.items())

    kind, numbers = "lang string, at binary, counts binary", {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((len(languages), BUCKETS), np.float32)
    # One row per language.
    for lang, at, counts in chosen.select("text", "declared").mapInArrow(count, kind).repartition("lang").mapInArrow(add, kind).collect():
        table[numbers[lang], np.frombuffer(bytes(at), np.int32)] = np.frombuffer(bytes(counts))
    sizes = table.sum(1, keepdims=True)
    table /= np.maximum(sizes, 1e-9)
    common = table.sum(0) + 1e-6
    table *= 1 - SHARED
    table += SHARED * common / common.sum()
    return np.log(table, out=table), sizes[:, 0] > 0


def identify(
    df: DataFrame, text: Column, declared: Column, suffix: Column, host: Column, keep: list[str]
) -> DataFrame:
    """The most probable language per row.

    ``text``, ``declared``, ``suffix`` and ``host`` are expressions over ``df``;
    any of them may be null, which is no evidence. Returns the columns ``keep``,
    then ``language``, ``confidence`` (its posterior probability),
    ``text_language`` (what the text alone says) and ``declared``. The languages
    are all those declared in ``df``. Where neither text, declaration, suffix nor
    host says anything, ``language`` is the most frequent one; where no row
    declares any, it is null with confidence 0.
    """
    rows = df.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], F.coalesce(text, F.lit("")).alias("text"),
                     F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)).alias("declared"), suffix.alias("suffix"), host.alias("host"))
    rows = rows.withColumn("declared", F.nullif("declared", F.lit("")))
    seen = {r["declared"]: r["count"] for r in rows.where("declared is not null").groupBy("declared").count().collect()}
    languages = sorted(seen)
    if not languages:
        kept = [F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)]
        return rows.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"), "declared")
    size = len(languages)
    table, learned = fit_trigrams(rows, {lang: seen[lang] for lang in languages})
    table = table.T.copy()

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, best = np.zeros((len(batch), size), np.float32), []
            for i, text in enumerate(batch.column("text")):  # one Python string at a time
                counts = trigram_counts(text.as_py())
                at = np.flatnonzero(counts)
                told = TRIGRAMS_WORTH * (counts[at] @ table[at])
                heard = told[learned]
                if not len(at) or not len(heard) or size > 1 and np.ptp(told) < 1e-3:
                    best.append(None)
                    continue
                # A language without text to learn from is neither likely nor unlikely.
                told[~learned] = heard.mean()
                best.append(int(np.flatnonzero(learned)[heard.argmax()]))
                evidence[i] = told - told.max()
            names = [n for n in batch.schema.names if n != "text"]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * size), pa.array(evidence.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], lists, pa.array(best, pa.int32())], names=[*names, "evidence", "best"])
            del batch, lists, evidence
            pa.default_memory_pool().release_unused()

    kind = rows.drop("text").withColumns({"evidence": F.array(F.lit(0.0).cast("float")), "best": F.lit(None).cast("int")}).schema
    scored = written(rows.mapInArrow(likelihoods, kind), "language-evidence")

    # How declarations and texts agree: only pairs that occur are held.
    numbers = {lang: i for i, lang in enumerate(languages)}
    agree: dict[str, list[tuple[int, int]]] = {}
    heard_rows = np.full(size, 0.5 * size + 2)
    for told, heard, n in scored.where("declared is not null and best is not null").groupBy("declared", "best").count().collect():
        agree.setdefault(told, []).append((heard, n))
        heard_rows[heard] += n

    votes = scored.where("best is not null").groupBy("suffix", "host", "best").count()
    lists = lambda of: [F.collect_list("best").alias(f"{of}_best"), F.collect_list("count").alias(f"{of}_count")]
    suffixes = votes.groupBy("suffix", "best").agg(F.sum("count").alias("count")).groupBy("suffix").agg(*lists("suffix"))
    hosts = votes.groupBy("suffix", "host").agg(*lists("host"))
    priors = hosts.join(suffixes, hosts.suffix.eqNullSafe(suffixes.suffix)).drop(suffixes.suffix)
    priors = written(priors, "host-priors").withColumnsRenamed({"suffix": "_suffix", "host": "_host"})
    world = np.ones(size)
    for heard, n in votes.groupBy("best").agg(F.sum("count")).collect():
        world[heard] += n
    world /= world.sum()

    def smoothed(heard: list[int] | None, counts: list[int] | None, prior: np.ndarray) -> np.ndarray:
        if not heard:
            return prior
        out = PRIOR_WEIGHT * prior
        out[heard] += counts
        return out / (sum(counts) + PRIOR_WEIGHT)

    def declaring(told: str) -> np.ndarray:
        """Log-probability that a row of each language declares ``told``."""
        out = np.full(size, 0.5)
        out[numbers[told]] += 2
        for heard, n in agree.get(told, ()):
            out[heard] += n
        return np.log(out / heard_rows)

    kept = [f"_keep{i}" for i in range(len(keep))]
    names = [*kept, "language", "confidence", "text_language", "declared"]

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = batch.column("evidence").flatten().to_numpy().reshape(-1, size).astype(float)
            declared = batch.column("declared").to_pylist()
            says = {told: declaring(told) for told in set(declared) if told is not None}
            counted = (batch.column(c).to_pylist() for c in ("host_best", "host_count", "suffix_best", "suffix_count"))
            for i, (told, host, host_n, suffix, suffix_n) in enumerate(zip(declared, *counted)):
                odds[i] += np.log(smoothed(host, host_n, smoothed(suffix, suffix_n, world))) + says.get(told, 0)
            sure = 1 / np.exp(odds - odds.max(1, keepdims=True)).sum(1) if len(odds) else np.zeros(0)
            top = pa.array([languages[i] for i in odds.argmax(1)], pa.string())
            heard = pa.array([None if i is None else languages[i] for i in batch.column("best").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], top, pa.array(sure), heard, batch.column("declared")], names=names)

    joined = scored.join(priors, scored.suffix.eqNullSafe(priors._suffix) & scored.host.eqNullSafe(priors._host), "left").drop("suffix", "host", "_suffix", "_host")
    kind = joined.select(*kept, F.lit("").alias("language"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"), "declared").schema
    return joined.mapInArrow(fuse, kind).withColumnsRenamed(dict(zip(kept, keep)))


def identify_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Languages of web pages (``url``, ``html``): text outside tags, scripts
    and styles, the ``lang`` of the root element, the address's last label and
    its host."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.nullif(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    declared = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z]+)""", 1)
    return identify(pages, visible, declared, F.substring_index(host, ".", -1), host, keep)
