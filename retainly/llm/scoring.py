"""Language-model scores of whole texts by logistic context mixing.

A text is predicted word after word, in order, and each word bit by bit: frequent
words have short binary codes. Several predictors, each looking at a hashed
context of the words before and the bits of the current one, guess the next bit.
A mixer weighs their guesses on the logistic scale; which weights it uses is
gated by how many of the contexts have been seen before. The weights are learned
online, and an adaptive map then corrects the mixed probability by what followed
such predictions.

All words without a code share one, the first. Which of them it is costs its
frequency among them or, as every text must have a probability, its spelling: a
second mixer of the same kind predicts the bits of its letters.

Codes and frequencies reach the texts by a join. Each block of documents becomes
a dictionary of its words and lists of numbers in it; dictionaries are joined with
the vocabulary, so a word crosses the network once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.llm.storage import written

LETTERS_BACK = (1, 2, 3, 4, 6)  # contexts of a letter: so many letters before it
WORDS_BACK = (0, 1, 2)  # contexts of a word: so many words before it
COMMON_WORDS = 100  # another one is the last word before it that is among these; it tells the language
CODED_WORDS = (1 << 16) - 1  # the most frequent ones have codes; the others are spelled or told by frequency
CODED_FROM = 5  # occurrences that a word with a code has at least
CODED_LENGTH = 64  # characters that it has at most
SLOT_BITS = 20
PARTS = 32  # that a table of counts is summed in
PLACES = 16  # bits of a code with weights of their own; later ones share the last
CHUNK = 1 << 17  # symbols whose contexts are hashed at a time
STEP = 1 << 13  # symbols whose bits are looked up at a time, between two updates of the weights
RATE = 0.02
DOCS_AT_ONCE = 500  # texts split into words at a time
ROWS_AT_ONCE = 1 << 15  # entries handed to Spark at a time
FINE = 128  # steps that mixed predictions are priced in, per unit of the logistic scale
LEVELS = 33  # of the adaptive map, between -8 and 8 on the logistic scale

squash = lambda x: 1 / (1 + np.exp(-x))


def short_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of symbols and their lengths, about -log2 of their shares, of
    which none opens another. Very rare symbols count a little more than they
    occur, so that no code has over 25 bits."""
    weights = counts + max(counts.sum(), 1) / (1 << 24)
    order = np.argsort(-weights, kind="stable")
    share = weights[order] / weights.sum()
    length = np.ceil(-np.log2(share)).astype(np.int64)
    before = np.concatenate([[0.0], np.cumsum(share)[:-1]])
    codes, lengths = np.zeros(len(counts), np.uint32), np.zeros(len(counts), np.uint32)
    codes[order], lengths[order] = np.floor(before * 2.0**length), length
    return codes, lengths


def scattered(values: np.ndarray) -> np.ndarray:
    """Hashes of which all bits depend on all bits of ``values``."""
    values = (values ^ values >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    values = (values ^ values >> np.uint32(12)) * np.uint32(0x297A2D39)
    return values ^ values >> np.uint32(15)


class Mixer:
    """Predicts sequences of symbols. A sequence is a binary value that holds the
    symbols' numbers: single bytes for up to 256 symbols, otherwise two bytes each."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, back: tuple[int, ...], common: int = 0):
        self.back, self.common = back, common
        self.orders = len(back) + (common > 0)
        self.kind = np.dtype(np.uint8 if len(codes) <= 256 else np.uint16)
        # The codes bit by bit, one after another: place, value and a hash of the bits before.
        self.lengths = lengths.astype(np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        code, place = np.repeat(codes.astype(np.int64), self.lengths), np.arange(self.lengths.sum()) - np.repeat(self.first, self.lengths)
        left = np.repeat(self.lengths, self.lengths) - place
        self.nodes = scattered((1 << place | code >> left).astype(np.uint32))
        self.values = (code >> (left - 1) & 1).astype(np.uint8)
        self.places = np.minimum(place, PLACES - 1).astype(np.uint8)
        # Per predictor and slot its guess in steps of 1/1024; the lowest bit tells
        # whether the context has been seen before. Learned by fit.
        self.table = np.zeros((self.orders, 1 << SLOT_BITS), np.int16)
        # A set of weights per place in a code and number of contexts seen.
        self.weights = np.full((PLACES * (self.orders + 1), self.orders), 1.5 / self.orders)
        self.map = np.tile(squash(np.linspace(-8, 8, LEVELS)), (PLACES, 1))

    def blocks(self, sequences: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Blocks of whole sequences as (first one, start of each, symbols, the
        last common symbol before each or 0, hashes of the other contexts). No
        context reaches back beyond the start."""
        whole = sequences.cast(pa.large_binary())
        ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1] // self.kind.itemsize
        data, first = np.frombuffer(whole.buffers()[2] or b"", self.kind), 0
        while first < len(whole):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
            symbols, starts = data[ends[first] : ends[last]], ends[first:last] - ends[first]
            place = np.arange(len(symbols)) - np.repeat(starts, np.diff(ends[first : last + 1]))
            hashed, contexts = np.zeros(len(symbols), np.uint32), []
            for back in range(1, max(self.back) + 1):
                before = np.zeros(len(symbols), np.uint32)
                before[back:] = symbols[:-back]
                before[place < back] = 1 << 16
                hashed = (hashed ^ before) * np.uint32(0x9E3779B1) + np.uint32(back)
                if back in self.back:
                    contexts.append(scattered(hashed))
            group = np.zeros(len(symbols), np.uint32)
            if self.common:
                at = np.arange(len(symbols))
                last_common = np.maximum.accumulate(np.where((symbols > 0) & (symbols <= self.common), at, -1))
                last_common = np.concatenate([[-1], last_common[:-1]])
                group = np.where(last_common >= at - place, symbols[last_common], 0).astype(np.uint32)
            yield first, starts, symbols, group, contexts
            first = last

    def broad(self, group: np.ndarray) -> list[np.ndarray]:
        """Hashes of the contexts that very many symbols share: none at all, and
        the last common symbol."""
        return [np.zeros(len(group), np.uint32)] * (0 in self.back) + [scattered(group + np.uint32(1 << 20))] * (self.common > 0)

    def bits(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """All bits of the symbols' codes, ``STEP`` symbols at a time: how many
        each symbol has, their places in the code, their values, and the slots of
        every context."""
        for a in range(0, len(symbols), STEP):
            some = symbols[a : a + STEP]
            n = self.lengths.take(some)
            at = np.repeat(self.first.take(some) - np.cumsum(n) + n, n)
            at += np.arange(len(at))
            node, slots = self.nodes.take(at, mode="clip"), []
            for context in contexts:
                slot = np.repeat(context[a : a + STEP], n)
                slot ^= node
                slot *= np.uint32(0x9E3779B1)
                slot >>= np.uint32(32 - SLOT_BITS)
                slots.append(slot)
            yield n, self.places.take(at, mode="clip"), self.values.take(at, mode="clip"), slots

    def inputs(self, place: np.ndarray, slots: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The set of weights to use for each bit, and the predictors' guesses in
        steps of 1/1024."""
        guesses = [held.take(s, mode="wrap") for held, s in zip(self.table, slots)]  # faster than the default; no slot lies outside
        gate = place * np.uint8(self.orders + 1)
        for guess in guesses:
            gate += guess.astype(np.uint8) & np.uint8(1)
        return gate.astype(np.intp), guesses

    @staticmethod
    def level(x: np.ndarray) -> np.ndarray:
        return ((np.clip(x, -8, 8) + 8) * ((LEVELS - 1) / 16) + 0.5).astype(np.intp)

    def log2(self, sequences: pa.Array) -> np.ndarray:
        """Log-probability of every sequence, in bits."""
        out, weights = np.zeros(len(sequences)), np.ascontiguousarray(self.weights.T * (FINE / 1024), np.float32)
        # What either bit value costs, per place and mixed prediction from -12 to 12.
        mixes = np.arange(-12 * FINE, 12 * FINE + 1) / FINE
        one = (squash(mixes) + self.map[:, self.level(mixes)]) / 2
        prices = np.log2(np.maximum(np.stack([1 - one, one], 1), 1e-6)).ravel()
        for first, starts, symbols, group, contexts in self.blocks(sequences):
            told = []
            for n, place, bit, slots in self.bits(symbols, self.broad(group) + contexts):
                gate, guesses = self.inputs(place, slots)
                mixed = np.full(len(gate), 12 * FINE + 0.5, np.float32)
                for w, guess in zip(weights, guesses):
                    mixed += w.take(gate, mode="clip") * guess
                cell = np.clip(mixed, 0, 24 * FINE, out=mixed).astype(np.int32)
                cell += (place * np.int32(2) + bit) * np.int32(len(mixes))
                told.append(np.add.reduceat(prices.take(cell, mode="clip"), np.cumsum(n) - n))
            out[first : first + len(starts)] = np.add.reduceat(np.concatenate(told), starts)
        return out

    def fit(self, df: DataFrame) -> Mixer:
        """Learns from column ``sequence`` of all rows. Weights are learned on the
        rows marked ``tuning``, while the predictors know only the other ones;
        then these rows join what the predictors know."""
        counted = self._count(df)
        self._set(counted, "known")
        self._tune(df.where("tuning"))
        self._set(counted, "all")
        return self

    def _set(self, counted: list, which: str) -> None:
        self.table = np.zeros((self.orders, PARTS, (1 << SLOT_BITS) // PARTS), np.int16)
        for row in counted:
            self.table[divmod(row["part"], PARTS)] = np.frombuffer(row[which], np.int16)
        self.table = self.table.reshape(self.orders, -1)

    def _count(self, df: DataFrame) -> list:
        """How often each bit value followed each context slot, as guesses. Gives
        as many rows as there are parts of the table, whatever the input."""
        size, orders = 2 << SLOT_BITS, self.orders

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros((orders, 2, size), np.uint32)
            # Broad contexts are counted by whole symbols first.
            met = np.zeros((2, (self.common + 1) * len(self.lengths)), np.uint32)
            few = len(self.broad(np.zeros(0, np.uint32)))
            for batch in batches:
                tuning = batch.column("tuning").to_numpy(zero_copy_only=False).astype(bool)
                for t in (0, 1):
                    for _, _, symbols, group, contexts in self.blocks(batch.column("sequence").filter(pa.array(tuning == t))):
                        if few:
                            np.add.at(met[t], group.astype(np.intp) * len(self.lengths) + symbols, np.uint32(1))
                        for _, _, bit, slots in self.bits(symbols, contexts):
                            for k, s in enumerate(slots, few):
                                np.add.at(table[k, t], (s * np.uint32(2) + bit).astype(np.intp), np.uint32(1))
                del batch
                pa.default_memory_pool().release_unused()
            for t in (0, 1):
                at = np.flatnonzero(met[t])
                group, symbols = np.divmod(at, len(self.lengths))
                for a, (n, _, bit, slots) in enumerate(self.bits(symbols, self.broad(group.astype(np.uint32)))):
                    times = np.repeat(met[t][at[a * STEP : (a + 1) * STEP]], n)
                    for k, s in enumerate(slots):
                        np.add.at(table[k, t], (s * np.uint32(2) + bit).astype(np.intp), times)
            for k in range(orders):
                for part in range(PARTS):
                    held = np.ascontiguousarray(table[k, :, part * (size // PARTS) : (part + 1) * (size // PARTS)])
                    if held.any():
                        yield pa.RecordBatch.from_arrays([pa.array([k * PARTS + part], pa.int32()), pa.array([pa.compress(held, "zstd", asbytes=True)])], names=["part", "counts"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                    held = np.frombuffer(pa.decompress(counts.as_buffer(), size // PARTS * 8, "zstd"), np.uint32)
                    sums[part] = sums.get(part, 0) + held.astype(np.int64)
            for part, counts in sums.items():
                known, tuning = counts.reshape(2, -1, 2)
                told = []
                for n in (known, known + tuning):
                    guess = np.clip(np.log((n[:, 1] + 0.4) / (n[:, 0] + 0.4)), -15, 15)
                    told.append((np.rint(guess * 512).astype(np.int16) * 2 + (n.sum(1) > 1)).astype(np.int16).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([x]) for x in told]], names=["part", "known", "all"])

        parts = df.select("sequence", "tuning").mapInArrow(count, "part int, counts binary").repartition("part")
        return parts.mapInArrow(add, "part int, known binary, all binary").collect()

    def _tune(self, df: DataFrame) -> None:
        """Every task goes through its rows and corrects the weights after every
        few symbols; the tasks' weights are averaged by the bits behind them. The
        adaptive map is fitted to the mixed predictions on the way."""
        shared = df.sparkSession.sparkContext.broadcast(self)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            weights, gates = model.weights.copy(), len(model.weights)
            behind, hits, tries = np.zeros(gates), np.zeros(model.map.size), np.zeros(model.map.size)
            for batch in batches:
                for _, _, symbols, group, contexts in model.blocks(batch.column("sequence")):
                    for _, place, bit, slots in model.bits(symbols, model.broad(group) + contexts):
                        gate, guesses = model.inputs(place, slots)
                        guesses = [g * np.float32(1 / 1024) for g in guesses]
                        mixed = sum(weights[:, k].take(gate) * g for k, g in enumerate(guesses))
                        error, n = bit - squash(mixed), np.bincount(gate, minlength=gates)
                        for k, g in enumerate(guesses):
                            weights[:, k] += RATE * np.bincount(gate, error * g, gates) / np.sqrt(1 + n)
                        cell = place * np.intp(LEVELS) + model.level(mixed)
                        behind += n
                        hits += np.bincount(cell, bit, len(hits))
                        tries += np.bincount(cell, minlength=len(tries))
            values = np.concatenate([(weights * behind[:, None]).ravel(), behind, hits, tries])
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values[at])], names=["at", "value"])

        gates, orders = self.weights.shape
        sums = np.zeros(gates * (orders + 1) + 2 * self.map.size)
        for at, value in df.select("sequence").mapInArrow(learn, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
            sums[at] = value
        weights, behind, hits, tries = np.split(sums, np.cumsum([gates * orders, gates, self.map.size]))
        self.weights = np.where(behind[:, None] > 0, weights.reshape(gates, orders) / np.maximum(behind, 1)[:, None], self.weights)
        self.map = ((hits + 20 * self.map.ravel()) / (tries + 20)).reshape(self.map.shape)


def byte_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones and so on:
    small numbers leave long runs of zeros, which compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_byte_planes(held: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def block_dictionaries(docs: DataFrame) -> DataFrame:
    """Splits texts into words, block by block. Per distinct word of a block: its
    number ``at`` and how often rows to learn from (``c``) and those of fold 1
    (``tuned``) have it. Per document, ``word`` null: the numbers of its words in
    order (``ats``, as :func:`byte_planes`). The empty word, number 0, is the end of a text."""
    kind = docs.schema["_doc"].dataType.simpleString()
    schema = f"block long, at int, word string, c long, tuned long, _doc {kind}, fold int, n_bytes long, ats binary"
    names = [x.split(" ")[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            if not len(batch):
                continue
            texts, fold = batch.column("_text").fill_null(""), batch.column("_fold").to_numpy()
            lists, words = [], []
            for a in range(0, len(batch), DOCS_AT_ONCE):
                # A copy, as Arrow misreads the offsets of a lower-cased slice.
                some = texts.take(pa.array(range(a, min(a + DOCS_AT_ONCE, len(batch))))).cast(pa.large_string())
                found = pc.ascii_split_whitespace(pc.ascii_lower(some))
                lists.append(np.diff(found.offsets.to_numpy()))
                words.append(found.flatten().dictionary_encode())
            end = pa.array([""], pa.large_string()).dictionary_encode()
            words = pa.chunked_array([end, *words]).unify_dictionaries().chunks[1:]
            dictionary = words[0].dictionary
            size = len(dictionary)
            counted, ats = np.zeros((2, size), np.int64), []
            for a, lengths, part in zip(range(0, len(batch), DOCS_AT_ONCE), lists, words):
                at, row = part.indices.to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
                at, row = at[at > 0], row[at > 0]  # outer white space leaves empty words
                ends = np.searchsorted(row, np.arange(len(lengths)), "right")
                at, row = np.insert(at, ends, 0).astype(np.int32), np.insert(row, ends, np.arange(len(lengths)))
                for c, least, most in ((0, 1, np.inf), (1, 1, 1)):
                    of = fold[a + row]
                    counted[c] += np.bincount(at[(of >= least) & (of <= most)], minlength=size)
                ats += [byte_planes(x) for x in np.split(at, ends[:-1] + np.arange(1, len(ends)))]
            nulls = lambda n, *columns: [pa.nulls(n, t) for t in columns]
            told = [pa.array(np.full(size, block)), pa.array(np.arange(size, dtype=np.int32)), dictionary.cast(pa.string()), *map(pa.array, counted)]
            entries = pa.RecordBatch.from_arrays([*told, *nulls(size, batch.column("_doc").type, pa.int32(), pa.int64(), pa.binary())], names=names)
            del words, told, counted
            for a in range(0, size, ROWS_AT_ONCE):
                yield entries.slice(a, ROWS_AT_ONCE)
            n = len(batch)
            told = [batch.column("_doc"), batch.column("_fold"), pc.binary_length(texts).cast(pa.int64()), pa.array(ats, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *nulls(n, pa.int32(), pa.string(), pa.int64(), pa.int64()), *told], names=names)
            block += 1
            del texts, dictionary, entries, ats, told
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def coded_texts(blocks: DataFrame, prices: DataFrame, tokens: int, distinct: int) -> DataFrame:
    """Per document its ``sequence`` of word codes, and sums over its words: how
    many there are and are known, the base score, and ``rest``, the log10
    probability of words without a code, once it is known that they have none.
    ``prices`` has every word's count ``c``, ``number`` and ``rest``."""
    priced = blocks.where("word is not null").select("block", "at", "word").join(prices, "word").drop("word")
    texts = blocks.where("word is null").select("block", "_doc", "fold", "n_bytes", "ats")
    kind = blocks.schema["_doc"].dataType.simpleString()
    schema = f"_doc {kind}, fold int, n_bytes long, n_tokens long, n_known long, base_score double, rest double, sequence binary"
    names = [x.split(" ")[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, table = None, [], None
        for batch in batches:
            blocks_here = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks_here)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if blocks_here[a] != block:
                    block, held, table = blocks_here[a], [], None
                part = batch.slice(a, b - a)
                words, rows = part.filter(pc.is_valid(part.column("at"))), part.filter(pc.is_null(part.column("at")))
                if len(words):
                    held.append([words.column(n).to_numpy(zero_copy_only=False) for n in ("at", "c", "number", "rest")])
                if not len(rows):
                    continue
                if table is None:
                    at, c, number, rest = map(np.concatenate, zip(*held))
                    table, numbers, held = np.empty((len(at), 3)), np.empty(len(at), np.uint16), []
                    table[at] = np.column_stack([c > 0, np.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1))), rest])
                    numbers[at] = number
                sums, sequences = np.empty((len(rows), 4)), []
                for i, ats in enumerate(rows.column("ats")):
                    at = from_byte_planes(ats.as_buffer())
                    sums[i] = len(at), *table[at].sum(0)
                    sequences.append(numbers[at].tobytes())
                whole = [pa.array(sums[:, i].astype(np.int64)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*[rows.column(n) for n in names[:3]], *whole, *map(pa.array, (sums[:, 2], sums[:, 3])), pa.array(sequences, pa.binary())], names=names)
                del part, words, rows, sequences
                pa.default_memory_pool().release_unused()

    together = priced.unionByName(texts, allowMissingColumns=True)
    # A block's words come before its documents.
    return together.repartition("block").sortWithinPartitions("block", F.col("at").isNull()).mapInArrow(run, schema)


def score_texts(df: DataFrame, fold: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model learned from the rows of ``df`` whose
    ``fold`` is not 0; those of fold 1 also serve to learn the mixing weights.

    A text is its words, lower-cased in A-Z and cut at ASCII white space, then an
    end. Returns per row: ``doc``, ``held_out`` (fold 0), ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (a
    smoothed unigram model's log10 probability), ``score`` (this model's) and
    ``bits_per_byte`` of the text. A null text is an empty one; a null fold is
    held out. Repeated rows are each scored; no other column is used.
    """
    docs = df.select(F.col(doc).alias("_doc"), F.col(text).alias("_text"), F.coalesce(fold.cast("int"), F.lit(0)).alias("_fold"))
    blocks = written(block_dictionaries(docs), "word-blocks", "zstd")
    vocabulary = written(blocks.where("word is not null").groupBy("word").agg(F.sum("c").alias("c"), F.sum("tuned").alias("tuned")), "vocabulary")
    frequent = vocabulary.where((F.col("c") >= CODED_FROM) & (F.length("word") <= CODED_LENGTH)).orderBy(F.desc("c"), "word").limit(CODED_WORDS).select("word", "c").collect()
    coded = df.sparkSession.createDataFrame([(r.word, i + 1) for i, r in enumerate(frequent)], "word string, number int")
    vocabulary = vocabulary.join(F.broadcast(coded), "word", "left").withColumn("number", F.coalesce("number", F.lit(0)))

    other, new = F.col("number") == 0, (F.col("c") == F.col("tuned")) & (F.col("tuned") > 0)
    sums = [F.sum("c"), F.count_if(F.col("c") > 0), F.sum(F.when(other, F.col("c"))), F.sum(F.when(other, F.col("tuned"))), F.sum(F.when(other & new, F.col("c")))]
    tokens, distinct, others, tuned, novel = (x or 0 for x in vocabulary.agg(*sums).first())
    unseen = (novel + 1) / (tuned + 2)  # share of words without a code that no earlier text has

    spelling = F.encode(F.concat("word", F.lit(" ")), "UTF-8").alias("sequence")
    letters = Mixer(np.arange(256, dtype=np.uint32), np.full(256, 8, np.uint32), LETTERS_BACK)
    letters.fit(vocabulary.where("c > 0").select(spelling, new.alias("tuning")))
    frequency = F.col("c") * ((1 - unseen) / max(others, 1))
    spelled = with_log2(vocabulary.select("word", "c", "number", spelling), letters, "bits")
    rest = F.when(other, F.log10(frequency + unseen * F.pow(F.lit(2.0), F.greatest("bits", F.lit(-1000.0))))).otherwise(0.0)
    texts = written(coded_texts(blocks, spelled.select("word", "c", "number", rest.alias("rest")), tokens, distinct), "coded-texts", "zstd")

    words = Mixer(*short_codes(np.array([others + 1, *[r.c for r in frequent], *[0] * (CODED_WORDS - len(frequent))], float)), WORDS_BACK, COMMON_WORDS)
    words.fit(texts.where("fold > 0").select("sequence", (F.col("fold") == 1).alias("tuning")))
    score = F.col("bits") * float(np.log10(2)) + F.col("rest")
    return with_log2(texts, words, "bits").select(
        F.col("_doc").alias(doc),
        (F.col("fold") == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        score.alias("score"),
        (-score * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def with_log2(df: DataFrame, mixer: Mixer, out: str) -> DataFrame:
    """Replaces column ``sequence`` by its log-probability in bits."""
    shared = df.sparkSession.sparkContext.broadcast(mixer)
    kept = [c for c in df.columns if c != "sequence"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array(shared.value.log2(batch.column("sequence")))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], bits], names=[*kept, out])
            del batch, bits
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, df.select(*kept, F.lit(0.0).alias(out)).schema)
