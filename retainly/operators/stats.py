"""Distribution statistics: rates, class counts, histograms, densities,
correlations and quantiles.

Each statistic is a partial aggregate, a shuffle on the (few) group keys and
a final aggregate. Where a statistic needs a global scalar first (the pooled
range of a histogram), one aggregate row is computed and its two numbers are
used as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def rate_by(df: DataFrame, keys: Sequence[str], flag: str = "ChurnNumeric") -> DataFrame:
    """Per segment: ``customers`` rows, ``churned`` rows with flag 1 and
    ``churn_rate`` = churned / rows with a known flag (NULL if none)."""
    known = F.count(F.col(flag))
    churned = F.count(F.when(F.col(flag) == 1, True))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        churned.alias("churned"),
        F.when(known > 0, churned.cast("double") / known).alias("churn_rate"),
    )


def count_by_class(df: DataFrame, category: str, label: str, out: str = "n") -> DataFrame:
    """Counts each (category, label) pair, leaving out NULLs of either."""
    return (
        df.where(F.col(category).isNotNull() & F.col(label).isNotNull())
        .groupBy(category, label)
        .agg(F.count(F.lit(1)).alias(out))
    )


def pooled_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Minimum and maximum of ``col`` over all rows (one aggregate row)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram_by_class(df: DataFrame, col: str, label: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram per class over the pooled range.

    Bins are left-closed and the last one also holds the maximum; a constant
    column is widened by 0.5 on each side. Every class gets every bin, with
    ``n = 0`` for empty ones. Returns ``label, bin, lo, hi, n``.
    """
    lo0, hi0 = pooled_range(df, col)
    spark = df.sparkSession
    if lo0 is None:
        return spark.createDataFrame([], f"{label} string, bin int, lo double, hi double, n bigint")
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    width = (hi0 - lo0) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo0)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (
        df.select(label)
        .distinct()
        .select(label, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    )
    return grid.join(counts, [label, "bin"], "left").select(
        F.col(label),
        F.col("bin").cast("int"),
        (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def kde_by_class(df: DataFrame, col: str, label: str, grid: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density per class, on ``grid`` points over the pooled
    range, with Scott's bandwidth ``h = s * n^(-1/5)``.

    ``scaled`` = density * n * (pooled range / bins), the curve drawn over a
    count histogram. Classes with fewer than two rows or no spread give no
    rows. Values are first counted per distinct (class, value), so repeated
    values cost one kernel evaluation per grid point; the grid expansion is a
    per-row generator followed by a partial aggregation, so each task emits
    at most classes x grid partial sums.
    """
    lo0, hi0 = pooled_range(df, col)
    spark = df.sparkSession
    schema = f"{label} string, grid_index int, x double, density double, scaled double"
    if lo0 is None:
        return spark.createDataFrame([], schema)
    step = (hi0 - lo0) / (grid - 1)
    per_class = (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(col).alias("_s"))
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .select(label, "_n", (F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))).alias("_h"))
    )
    values = df.groupBy(label, F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    j = F.col("grid_index")
    x = F.lit(lo0) + j * F.lit(step)
    z = (x - F.col("_v")) / F.col("_h")
    kernel_sum = (
        values.join(per_class, label)
        .select(label, "_v", "_c", "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"))
        .groupBy(label, "grid_index", "_n", "_h")
        .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return kernel_sum.select(
        F.col(label),
        F.col("grid_index").cast("int"),
        (F.lit(lo0) + F.col("grid_index") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.col("_n") * F.lit((hi0 - lo0) / bins)).alias("scaled"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than two rows or no spread."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlations_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """One row per feature: ``feature, corr, n`` against ``target``, each
    over the rows where both are present (NaN counts as missing). All
    features are computed in a single aggregation pass."""
    aggs = []
    for name in features:
        both = F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double")) & F.col(target).isNotNull()
        fx = F.when(both, F.col(name).cast("double"))
        fy = F.when(both, F.col(target).cast("double"))
        aggs += [pearson(fx, fy).alias(f"c_{name}"), F.count(fx).alias(f"n_{name}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.col(f"c_{n}").alias("corr"), F.col(f"n_{n}").alias("n"))
            for n in features
        ]
    )
    return wide.select(F.inline(rows)).select("feature", "corr", F.col("n").cast("bigint"))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group: one row per group and ``q``.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1/accuracy) and merges sketches map-side, so a hot group
    never has to be materialised in one task.
    """
    arr = F.percentile_approx(col, list(qs), accuracy)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (
        df.groupBy(*keys)
        .agg(arr.alias("_vals"))
        .select(*keys, F.inline(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: ``column_name, data_type, non_null, rows``.

    NaN counts as missing; empty or blank text counts as present. All counts
    come from one aggregation pass, unpivoted with ``inline``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        present = F.col(f.name).isNotNull()
        if f.dataType.simpleString() in ("double", "float"):
            present = present & ~F.isnan(F.col(f.name))
        aggs.append(F.count(F.when(present, True)).alias(f"_nn_{f.name}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{f.name}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for f in df.schema.fields
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))
