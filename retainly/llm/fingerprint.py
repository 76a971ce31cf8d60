"""Document fingerprints by a homomorphic multiset hash.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. The order of paragraphs
therefore does not matter, and paragraphs can be added to or taken from a
fingerprint without the rest of the text (:func:`plus`, :func:`minus`).

A vector has two parts:

* four lanes hold hashes of the whole paragraph: fingerprints of different
  multisets of paragraphs differ there but for a chance of about 2**-248;
* 63 small counters sum the hash bits of the paragraph's word pairs. Their
  signs are random projections, so the cosine of two fingerprints estimates how
  much of the texts' wording is shared. Scripts without spaces, and whatever
  else goes on for long without one, count by short runs of characters.

Everything is an expression over columns: no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_LANES = 4
EXACT_MASK = (1 << 62) - 1  # lanes are sums modulo 2**62
# Three counters share a 64-bit integer, each modulo 2**20 with a spare bit
# above it that takes the carry before it is cleared.
COUNTER_BITS = 20
FIELD = COUNTER_BITS + 1
COUNTER_MASK = sum(((1 << COUNTER_BITS) - 1) << (FIELD * i) for i in range(3))
LOW_BITS = sum(1 << (FIELD * i) for i in range(3))
PACKED = 21
RUN = 127  # hashes whose bits fit fields of eight bits, sign included
LANES = EXACT_LANES + PACKED + 1  # the last one counts word pairs
MASKS = [EXACT_MASK] * EXACT_LANES + [COUNTER_MASK] * PACKED + [EXACT_MASK]

# A character with no space to wait for: of a script without them (Thai to
# Burmese, Khmer, Japanese, Chinese), or far into a stretch without any. The next three complete its run.
UNSPACED = r"(?:[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]|(?<=\S{32})\S)(?=(\S{0,3}))"


def paragraph_lane(paragraphs: Column, lane: int) -> Column:
    """The sum of the paragraphs' hashes, seeded by the number of the lane."""
    mask = F.lit(EXACT_MASK)
    add = lambda held, p: (held + F.xxhash64(F.lit(lane), p).bitwiseAND(mask)).bitwiseAND(mask)
    return F.aggregate(paragraphs, F.lit(0).cast("long"), add)


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "lanes") -> DataFrame:
    """Adds column ``out``, the fingerprint of ``text`` as an array of 26 longs.

    Paragraphs are the lines of a text. A null text counts as an empty one,
    whose only paragraph is empty. Other columns are kept; an existing column
    named ``out`` is replaced.
    """
    line = F.concat(F.lit("\n"), F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, "$0$1 "))
    # Each word that opens a paragraph carries the line break, so that pairs
    # never reach across paragraphs.
    words = F.split(F.replace(line, F.lit("\n"), F.lit(" \n")), " ")
    # The first word is the empty one before the first line break.
    before, after = F.slice("_words", 1, F.size("_words") - 1), F.slice("_words", 2, F.size("_words") - 1)
    pairs = F.zip_with(before, after, lambda a, b: F.when(F.startswith(b, F.lit("\n")), F.xxhash64(b)).otherwise(F.xxhash64(a, b)))
    exact = [paragraph_lane(F.split(F.coalesce(text, F.lit("")), "\n"), i) for i in range(EXACT_LANES)]
    kept = df.drop(out)
    counted = kept.withColumn("_words", words).withColumn("_pairs", pairs).withColumn("_counts", bit_counts("_pairs"))
    return counted.withColumn(out, F.array(*exact, *[F.col("_counts")[f"c{i}"] for i in range(PACKED)], F.size("_pairs").cast("long"))).drop("_words", "_pairs", "_counts")


def bit_counts(hashes: str) -> Column:
    """How often each of the lower 63 bits is set in the array ``hashes``, as
    packed counters. Runs of hashes are first summed in fields of eight bits,
    which takes few operations per hash."""
    zeros = lambda n: F.struct(*[F.lit(0).cast("long").alias(f"c{i}") for i in range(n)])
    every_eighth = F.lit(0x0101010101010101)
    add_bits = lambda held, h: F.struct(*[(held[f"c{i}"] + F.shiftrightunsigned(h, i).bitwiseAND(every_eighth)).alias(f"c{i}") for i in range(8)])
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / RUN).cast("int")), lambda i: F.aggregate(F.slice(hashes, i * RUN + 1, RUN), zeros(8), add_bits))
    count = lambda run, bit: F.shiftright(run[f"c{bit % 8}"], bit // 8 * 8).bitwiseAND(F.lit(0xFF))
    three = lambda run, i: count(run, 3 * i) + F.shiftleft(count(run, 3 * i + 1), FIELD) + F.shiftleft(count(run, 3 * i + 2), 2 * FIELD)
    widen = lambda held, run: F.struct(*[(held[f"c{i}"] + three(run, i)).bitwiseAND(F.lit(COUNTER_MASK)).alias(f"c{i}") for i in range(PACKED)])
    return F.aggregate(runs, zeros(PACKED), widen)


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.array(*[(a[i] + b[i]).bitwiseAND(F.lit(m)) for i, m in enumerate(MASKS)])


def minus(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    # The spare bits lend what a counter is short of.
    spare = [EXACT_MASK + 1] * EXACT_LANES + [LOW_BITS << COUNTER_BITS] * PACKED + [0]
    return F.array(*[(a[i].bitwiseOR(F.lit(s)) - b[i]).bitwiseAND(F.lit(m)) for i, (m, s) in enumerate(zip(MASKS, spare))])


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each lane."""
    return F.concat(*[F.lower(F.lpad(F.hex(lanes[i]), 16, "0")) for i in range(LANES)])


def signs(lanes: Column) -> Column:
    """The projections in a fingerprint: how much more often than not a hash
    bit was set, from its counter modulo 2**20 and the number of pairs."""
    turn = 1 << FIELD
    fields = [F.shiftright(lanes[EXACT_LANES + i], FIELD * k).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) for i in range(PACKED) for k in range(3)]
    half = F.lit(turn // 2)
    return F.transform(F.array(*fields), lambda c: (F.pmod(2 * c - lanes[LANES - 1] + half, F.lit(turn)) - half).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the word pairs of two texts from their signs, between
    0 and 1; a text without any differs from all others."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b))), F.lit(0.0))))


def with_next(df: DataFrame, order: str, columns: dict[str, str], parts: int) -> DataFrame:
    """Adds columns of the next row in ascending ``order`` (an integer column);
    after the last row comes the first. ``columns`` maps each to its new name.

    Rows go to about ``parts`` ranges of ``order``, and each range's first row
    is also placed at the end of the range before it. Nulls come first; rows
    with equal ``order`` are taken in the order of a hash of ``columns``.
    """
    steps = [i / parts for i in range(1, parts)]
    least, nulls, cuts = df.agg(F.min(order), F.count_if(F.col(order).isNull()), F.percentile_approx(order, steps or [0.5], 100 * parts)).first()
    cuts = sorted({c for c in cuts or [] if c > least or nulls}) if steps else []
    first = F.col(order).isNull() if nulls else F.col(order) == F.lit(least)
    # Binary search over the cuts: the number of them that are not above the row.
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array(F.lit(None).cast("long"))
    widths = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))] or [F.lit(1)])
    part = F.aggregate(widths, F.lit(0), lambda at, w: at + F.when(F.get(bounds, at + w - 1) <= F.col(order), w).otherwise(0))
    place = lambda at, copy: F.struct(at.cast("int").alias("part"), F.lit(copy).alias("copy"))
    opens = F.get(bounds, F.col("_part") - 1) == F.col(order)
    places = F.array_compact(F.array(place(F.col("_part"), False), F.when(opens, place(F.col("_part") - 1, True)), F.when(first, place(F.lit(len(cuts)), True))))
    dealt = df.withColumn("_part", part).withColumn("_place", F.explode(places))
    ranged = Window.partitionBy("_place.part").orderBy("_place.copy", F.asc_nulls_first(order), F.xxhash64(*columns))
    return dealt.withColumns({new: F.lead(c).over(ranged) for c, new in columns.items()}).where("not _place.copy").drop("_part", "_place")
