"""Relational building blocks that stay balanced under skewed keys.

The loan tables have hot keys: one payment account may hold a large share of
all payment rows. The operators here never put all rows of one key into one
task: they aggregate per key (or per key and day) with map-side partial
aggregation first, and only window or join the aggregated, bounded result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def daily_totals(df: DataFrame, key: str, day: str, sums: dict[str, str], **extremes: tuple[Callable[[str], Column], str]) -> DataFrame:
    """One row per ``key`` and ``day`` of ``df`` with running totals: each column
    in ``sums`` adds up the column it names over the key's rows up to that day. A
    NULL day comes after every date.

    ``extremes`` adds columns that hold for the whole key, each as ``F.min`` or
    ``F.max`` and the column it is of. ``df`` is partially aggregated per key and
    day -- a hot key shrinks to one row per day before any shuffle -- and the
    windows run over those rows, whose count per key is bounded by the calendar.
    """
    daily = df.groupBy(key, day).agg(*[F.sum(c).alias(out) for out, c in sums.items()], *[f(c).alias(name) for name, (f, c) in extremes.items()])
    whole = Window.partitionBy(key)
    upto = whole.orderBy(F.col(day).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(key, day, *[F.sum(out).over(upto).alias(out) for out in sums], *[f(name).over(whole).alias(name) for name, (f, _) in extremes.items()])


def running_total_by_day(
    df: DataFrame,
    key: str,
    day: str,
    value: str,
    out: str = "total_paid",
    hot_from: DataFrame | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over rows of the same ``key`` whose
    ``day`` is on or before this row's, like a RANGE frame ordered by ``day``.

    Rows sharing a day share one total; rows with a NULL day sort after every
    date and get the key's full total. The totals of :func:`daily_totals` are
    joined back with heavy (key, day) pairs salted (:func:`salted_join`, which
    explains ``hot_from`` and ``spread``).
    """
    return salted_join(df, daily_totals(df, key, day, {out: value}), [key, day], "left", null_safe=True, hot_from=hot_from, spread=spread)


def in_order(df: DataFrame, key: str, day: str, value: str, order: Sequence[Column], place: str = "_place", total: str = "_total") -> DataFrame:
    """Numbers the rows of each ``key`` by ``day`` and then ``order`` (``place``,
    from 1) and adds up ``value`` in that order (``total``).

    Both are accumulated per day and then within a day, so a key with very many
    rows is spread over its days. No ``key`` or ``day`` may be NULL.
    """
    days = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, day, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_sum")])
    within = Window.partitionBy(key, day).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumns({place: F.row_number().over(within), total: F.sum(value).over(upto)}).join(days, [key, day])
    return rows.withColumns({place: F.col(place) + F.col("_rows_before"), total: F.col(total) + F.col("_sum_before")}).drop("_rows_before", "_sum_before")


SALT = "_salt"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(k) for k in keys])


def hot_key_hashes(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> dict[int, int]:
    """Hashes of the heavy-hitter keys of ``df``, those that hold more than one
    partition's even share of the rows, with the number of shares each holds,
    rounded up to a power of two. There are fewer of them than partitions,
    whatever the data, and their shares add up to less than twice as many."""
    counts = df.groupBy(_key_hash(keys).alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    share = df.count() / _partitions(df, partitions)
    heavy = counts.where(F.col("_n") > share).collect()
    return {r["_h"]: 1 << (ceil(r["_n"] / share) - 1).bit_length() for r in heavy}


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Whether a row's key is among ``hashes``, as :func:`hot_key_hashes` gives them."""
    return _key_hash(keys).isin(list(hashes))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot: dict[int, int] | None = None,
    partitions: int | None = None,
    hot_from: DataFrame | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Equi-joins ``big`` with ``small`` on same-named ``keys`` so that no
    key of ``big``, however many rows it holds, lands in a single task.

    Rows of heavy-hitter keys (:func:`hot_key_hashes`) get one of as many salts
    as the key has shares, and the ``small`` rows of those keys are repeated once
    per salt; every other key keeps salt 0 and joins as usual. Rows with a NULL
    key, which match nothing, are salted as well where the join keeps them.
    ``small`` must hold few rows per key (a per-key aggregate, a loan's
    instalments). Works for inner, left, left_semi and left_anti joins, with
    ``big`` on the left. This matters where adaptive skew handling cannot act,
    e.g. when ``small`` is an aggregate whose partitioning the join reuses.

    Salts come from a hash of the row, so that a task that runs again deals its
    rows out as before. Equal rows then stay together; where ``big`` is a table
    scan, pass ``spread=scan_position()`` to deal these out too.

    Heavy keys are counted in ``hot_from`` (default ``big``); pass the raw
    table the rows come from, so the count is a pruned scan of the key
    columns instead of a second run of the plan that built ``big``. ``hot={}``
    says that there are none.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_key_hashes(hot_from if hot_from is not None else big, keys, partitions)
    keeps_nulls = not null_safe and how in ("left", "left_anti")
    if not hot and not null_safe and not keeps_nulls:
        return big.join(small, keys, how)
    salts = F.lit(1)
    for shares in sorted(set(hot.values() if hot else ())):
        salts = F.when(has_key_hash(keys, [h for h, n in hot.items() if n == shares]), F.lit(shares)).otherwise(salts)
    own = salts
    if keeps_nulls:
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        own = F.when(missing, F.lit(_partitions(big, partitions))).otherwise(salts)
    dealt = F.xxhash64(*big.columns) if spread is None else spread
    big_s = big.withColumn(SALT, F.pmod(dealt, own.cast("long")).cast("int"))
    small_s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1)) if hot else F.lit(0))
    if not null_safe:
        return big_s.join(small_s, keys + [SALT], how).drop(SALT)
    renamed = small_s.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys or c == SALT else F.col(c) for c in small_s.columns]
    )
    cond = [big_s[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys] + [big_s[SALT] == renamed[f"_r_{SALT}"]]
    joined = big_s.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(SALT)
    return joined.drop(SALT, *[f"_r_{k}" for k in keys + [SALT]])


def scan_position() -> Column:
    """A number per row that is the same whenever a table scan's task runs again."""
    return F.monotonically_increasing_id()


def spread_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-spreads a small per-key relation over a fixed number of partitions
    before it is expanded (for example into one row per day), so the
    expansion runs in parallel instead of in the few partitions adaptive
    execution would coalesce the small input into."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def day_series(start: Column, end: Column) -> Column:
    """Every date from ``start`` through ``end`` inclusive, or NULL when the
    range is empty (``sequence`` would otherwise count backwards)."""
    return F.when(start <= end, F.sequence(start, end))


def timestamp_day_steps(start: Column, end: Column, as_dates: bool = False) -> Column:
    """Timestamps ``start + k days`` for k >= 0 while not after ``end``;
    NULL when ``start`` is after ``end``.

    ``as_dates`` gives the date of each step instead. Spark counts dates up as
    whole numbers, while each timestamp costs calendar arithmetic and a cast.
    """
    if as_dates:
        time_of_day = start - F.to_date(start).cast("timestamp_ntz")
        return F.when(start <= end, F.sequence(F.to_date(start), F.to_date(end - time_of_day)))
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order``, NULLs last (like
    ``DISTINCT ON (keys) ... ORDER BY order DESC NULLS LAST``).

    Written as a ``max`` over a struct led by "order is present" and the
    order value, which Spark aggregates partially on the map side -- unlike
    ``row_number()`` over a window, a key holding a large share of the rows
    never has to sit in one task. Ties on ``order`` keep the row that is
    greatest in the remaining columns, so the choice is deterministic. A key
    whose rows all lack ``order`` still yields one row.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    ranked = F.struct(
        F.col(order).isNotNull().alias("_has"), F.col(order).alias(order), *[F.col(c) for c in rest]
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{c}").alias(c) for c in rest])
