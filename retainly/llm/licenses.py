"""Finds passages of known licences in texts.

Every template is cut into runs of three words; of each few neighbouring runs
the one with the smallest hash is kept (winnowing), and an inverted index maps it
to its places. Texts are winnowed the same way, so that any passage of four words
they share with a template leads to a common entry. Entries on nearly the same
diagonal make a candidate, and an alignment within a band around that diagonal
tells how much of the template is there, and where. Where text was inserted or left
out, the rest of a template lies on another diagonal: parts that follow each other
in both text and template count together. Words that a template has in double
brackets, such as name and version, must be there without a gap.

The index is as large as the templates, a few thousand entries, and goes to all
tasks; texts are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 3
WINDOW = 2
BAND = 8  # at most; a quarter of a short template, so that its neighbouring copies stay apart
MIN_COVERAGE = 0.8
KEY = re.compile(r"\[\[(.*?)\]\]", re.S)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
Part = tuple[int, int, int, int, int]  # matched words, first and last word in the text, then in the template
Match = tuple[str, float, int, int]  # template, share of its words, first and last word in the text


def default_templates() -> dict[str, str]:
    """Common licence notices and texts by name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "templates").glob("*.txt"))}


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of the letters and digits of each word, in lower case; zero for a
    word without any. Version 3.0 is the same as version 3."""
    coded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"^([^0-9]*[0-9]+)\.0([^0-9]*)$", r"\1\2")
    plain = pc.replace_substring_regex(plain, r"[^\pL\pN]+", "").to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w) | 1 if w else 0 for w in plain], np.uint64)
    return hashes[coded.indices.to_numpy()] if len(words) else hashes


def winnowed(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs kept; ``text`` numbers the text of each word."""
    n = len(words) - RUN + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN):
        runs = (runs ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs[text[:n] != text[RUN - 1 :]] = np.iinfo(np.uint64).max  # across two texts
    padded = np.concatenate([np.full(WINDOW - 1, np.iinfo(np.uint64).max), runs, np.full(WINDOW - 1, np.iinfo(np.uint64).max)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    kept = np.unique(np.arange(len(windows)) + windows.argmin(1)) - (WINDOW - 1)
    kept = kept[(kept >= 0) & (kept < n)]
    kept = kept[text[kept] == text[kept + RUN - 1]]
    return kept, runs[kept]


def align(template: list[int], words: list[int], diagonal: int, band: int) -> Part:
    """Local alignment within ``band`` words of ``diagonal`` (place in the text
    less place in the template). A match is worth 2, a word changed, missing or
    added costs 1."""
    none = (0, 0, -1, -1, -1, -1)  # score, then the part matched
    best, row = none, {}
    for i, word in enumerate(template):
        now = {}
        for j in range(max(0, i + diagonal - band), min(len(words), i + diagonal + band + 1)):
            diagonally = row.get(j - 1, none)
            if word == words[j]:
                score, hits, first, _, start, _ = diagonally
                cell = (score + 2, hits + 1, j if first < 0 else first, j, i if start < 0 else start, i)
            else:
                cell = max(diagonally, row.get(j, none), now.get(j - 1, none))
                cell = (cell[0] - 1, *cell[1:]) if cell[0] > 1 else none
            if cell[0]:
                now[j] = cell
                best = max(best, cell)
        row = now
    return best[1:]


def chained(parts: list[Part], size: int) -> list[tuple[int, int, int]]:
    """The best chains of parts of one template with ``size`` words, each as matched
    words and the first and last word in the text. A part follows another if it
    comes later in both text and template, after no more words than the template
    has; words that both claim count once."""
    ends: list[tuple[int, int, Part]] = []  # matched words and first word of the best chain up to each part
    for part in sorted(parts, key=lambda p: p[1:]):
        matched, first, last, start, stop = part
        best = matched, first
        for before, opens, (_, _, text_end, _, template_end) in reversed(ends):
            if first - text_end > size:
                break
            shared = max(0, text_end + 1 - first, template_end + 1 - start)
            if text_end < last and template_end < stop and shared < matched:
                best = max(best, (before + matched - shared, opens))
        ends.append((*best, part))
    return [(matched, first, part[2]) for matched, first, part in ends]


class Scanner:
    """The inverted index of the templates."""

    def __init__(self, templates: dict[str, str]):
        self.names = sorted(templates)
        hashed = lambda text: [h for h in word_hashes(pa.array(WORD.findall(text), pa.string())).tolist() if h]
        self.words = [hashed(templates[n]) for n in self.names]
        self.keys = [[hashed(k) for k in KEY.findall(templates[n])] for n in self.names]
        places = defaultdict(list)
        for number, words in enumerate(self.words):
            for place, run in zip(*(x.tolist() for x in winnowed(np.array(words, np.uint64), np.zeros(len(words))))):
                places[run].append((number, place))
        self.places = dict(places)
        self.runs = np.array(sorted(places), np.uint64)

    def matches(self, words: list[int], hits: list[tuple[int, int]], least: float) -> list[Match]:
        """Matches in one text from its index ``hits`` (place, run); of matches
        that overlap, the one with the most words is kept."""
        diagonals = defaultdict(list)
        for place, run in hits:
            for number, at in self.places[run]:
                diagonals[number].append(place - at)
        found = []
        for number, starts in diagonals.items():
            template, done, parts = self.words[number], None, []
            band = min(BAND, len(template) // 4)
            for start in sorted(starts):
                if done is not None and start - done <= band // 2:
                    continue
                done = start
                low = max(0, start - band)
                matched, first, last, *places = align(template, words[low : start + len(template) + band + 1], start - low, band)
                parts.append((matched, low + first, low + last, *places))
            enough = least * len(template)
            whole = [p[:3] for p in parts if p[0] >= enough]
            for matched, first, last in whole + chained([p for p in parts if 0 < p[0] < enough], len(template)):
                passage = words[first : last + 1]
                if matched >= enough and all(any(passage[i : i + len(k)] == k for i in range(len(passage))) for k in self.keys[number]):
                    found.append((matched / len(template), matched, self.names[number], first, last))
        found.sort(key=lambda m: (-m[1], -m[0], m[2], m[3]))
        return self._apart(found)

    @staticmethod
    def _apart(found: list[tuple[float, int, str, int, int]]) -> list[Match]:
        taken: set[int] = set()
        kept = []
        for coverage, _, name, first, last in found:
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                kept.append((name, coverage, first, last))
        return sorted(kept, key=lambda m: m[2])


def license_matches(df: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for every passage of ``text`` that holds at least ``min_coverage``
    of the words of a template: ``doc``, ``license`` (the template's name),
    ``coverage``, ``start`` and ``end`` (characters before the passage and
    through its end) and ``passage``.

    Case and punctuation do not matter. Null and empty texts have no rows; a null
    ``doc`` and repeated rows are kept as they are; other columns are left out.
    """
    scanner = Scanner(default_templates() if templates is None else templates)
    rows = df.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    names = ["doc", "license", "coverage", "start", "end", "passage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            lists = pc.ascii_split_whitespace(texts)
            words, row = lists.flatten(), np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            hashes = word_hashes(words)
            word = np.flatnonzero(hashes)
            hashes, row = hashes[word], row[word]
            places, runs = winnowed(hashes, row)
            known = np.isin(runs, scanner.runs)
            hits = defaultdict(list)
            for place, found in zip(places[known].tolist(), runs[known].tolist()):
                hits[int(row[place])].append((place, found))
            out = []
            for number, own in hits.items():
                first, end = np.searchsorted(row, [number, number + 1])
                matches = scanner.matches(hashes[first:end].tolist(), [(p - first, r) for p, r in own], min_coverage)
                if matches:
                    whole = texts[number].as_py()
                    # An empty word stands before white space that opens a text.
                    opens = int(lists.offsets[number].as_py()) + (WORD.match(whole) is None)
                    spans = [m.span() for m in WORD.finditer(whole)]
                    for name, coverage, a, b in matches:
                        start, stop = spans[word[first + a] - opens][0], spans[word[first + b] - opens][1]
                        out.append((number, name, coverage, start, stop, whole[start:stop]))
            if out:
                number, *rest = zip(*out)
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(number)), *map(pa.array, rest, kinds)], names=names)

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, license string, coverage double, start long, end long, passage string"
    return rows.mapInArrow(run, schema).withColumnRenamed("doc", doc)
