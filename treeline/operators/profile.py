"""Profiling: the tables behind the exploration notebook's summaries and plots.

Each function takes a DataFrame and returns a small, bounded result table.
Measurements are unpivoted to ``(feature, value)`` once so that one
aggregation pass covers every column, and every aggregate used here has a
partial (map-side) phase, so a hot label or column does not land whole on
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import (
    MEASUREMENTS,
    all_clean_measurements,
    canonical_label,
    is_finite,
    is_known_label,
    nan_to_null,
)
from treeline.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, fits

QUARTILES = (0.25, 0.5, 0.75)


def unpivot_measurements(df: DataFrame, keys: Sequence[str] = (), cols: Sequence[str] = MEASUREMENTS,
                         name: str = "feature") -> DataFrame:
    """One row per (input row, measurement): keys, ``name`` and ``value``."""
    return df.unpivot(list(keys), list(cols), name, "value")


def labelled(df: DataFrame, known_only: bool = False) -> DataFrame:
    """Adds ``label``, the canonical species, and drops rows without one."""
    out = df.withColumn("label", canonical_label("species"))
    out = out.filter(F.col("label").isNotNull() & (F.col("label") != ""))
    if known_only:
        out = out.filter(is_known_label(F.col("label")))
    return out


# ---------------------------------------------------------------------------
# Exact quantiles without sorting a whole group on one task.

def exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float] = QUARTILES,
                    interpolate: bool = True, accuracy: int = 20_000) -> DataFrame:
    """Linearly interpolated quantiles per group, exactly.

    ``values`` has the ``keys`` and a non-null ``value``. The quantile at p is
    the value at 0-based position p*(n-1) of the sorted values, interpolated
    between neighbours. An approximate pass puts a cut a little below and a
    little above each quantile. Exact counts between the cuts tell which ranges
    hold the wanted ranks, and only the values of those ranges, a few in
    ``accuracy`` of the group, are shuffled and ranked. The cuts decide how much
    work is left, never the result. Returns ``keys``, ``n`` and one column
    ``q<i>`` per probability. With ``interpolate=False`` each quantile is the
    value at the rank nearest to p*(n-1), a value that occurs.
    """
    keys = list(keys)
    cuts = sorted({min(max(p + side * 4 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)})
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", cuts, accuracy).alias("_cuts")
    )
    # A group has one row of cuts and at most two ranges per probability.
    few_groups = fits(values.select(*keys).distinct(), BROADCAST_MAX_ROWS // (2 * len(probs)))
    small = F.broadcast if few_groups else (lambda df: df)
    below = sum(((F.col("_cuts")[i] < F.col("value")).cast("int") for i in range(len(cuts))), F.lit(0))
    placed = values.join(small(bounds), keys).select(*keys, "n", "value", below.alias("_b"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys, "n", "_b").agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_start", F.coalesce(F.sum("_size").over(before), F.lit(0))
    )
    wanted = F.lit(False)
    for p in probs:
        pos = F.lit(p) * (F.col("n") - 1)
        for rank in (F.floor(pos), F.ceil(pos)):
            wanted |= (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_size"))
    near = placed.join(small(ranges.filter(wanted).select(*keys, "_b", "_start")), [*keys, "_b"])
    ranked = near.groupBy(*keys, "n", "_b", "_start", "value").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_upto",
        F.col("_start") + F.sum("_c").over(
            Window.partitionBy(*keys, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    # Value at each needed 0-based rank: the one whose rank range covers it.
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = (rank >= F.col("_upto") - F.col("_c")) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(covers, F.col("value"))).alias(f"_{side}{i}"))
    picked = ranked.groupBy(*keys, "n").agg(*aggs)
    out = []
    for i, p in enumerate(probs):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        if not interpolate:
            frac = F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))
            out.append(F.when(frac <= 0.5, lo).otherwise(hi).alias(f"q{i}"))
            continue
        frac = F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))
        # Interpolate from the nearer neighbour, as NumPy does, so a midpoint
        # of one-decimal values comes out as the one-decimal value.
        between = F.when(frac < 0.5, lo + (hi - lo) * frac).otherwise(hi - (hi - lo) * (1 - frac))
        out.append(F.when((frac == 0) | (lo == hi), lo).otherwise(between).alias(f"q{i}"))
    return picked.select(*keys, "n", *out)


def _summary(long: DataFrame, keys: Sequence[str], exact: bool, accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev, min, q25, q50, q75, max of ``value`` per keys."""
    keys = list(keys)
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([] if exact else [F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")]),
    )
    if exact:
        q = exact_quantiles(long.filter(F.col("value").isNotNull()), keys)
        stats = stats.join(q.drop("n"), keys, "left").select(
            *keys, "count", "mean", "stddev", "min",
            F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
        )
    else:
        stats = stats.select(
            *keys, "count", "mean", "stddev", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
        )
    return stats


def describe_numeric(df: DataFrame, cols: Sequence[str] = MEASUREMENTS, exact: bool = True) -> DataFrame:
    """Per column: count, mean, sample stddev, min, quartiles, max.

    Null and NaN are missing; infinities are values. With ``exact=False`` the
    quartiles come from ``percentile_approx`` (rank error well under 1%).
    """
    long = unpivot_measurements(df, (), cols, "column_name").withColumn("value", nan_to_null("value"))
    out = _summary(long, ["column_name"], exact)
    return out.select(
        "column_name", F.col("count").cast("long"), "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def describe_by_label(df: DataFrame, cols: Sequence[str] = MEASUREMENTS, exact: bool = True) -> DataFrame:
    """:func:`describe_numeric` per known label and measurement."""
    long = unpivot_measurements(labelled(df, known_only=True), ["label"], cols).withColumn(
        "value", nan_to_null("value")
    )
    out = _summary(long, ["label", "feature"], exact)
    return out.select(
        "label", "feature", F.col("count").cast("long"), "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def approx_quartiles_by_label(df: DataFrame, cols: Sequence[str] = MEASUREMENTS,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of finite values per known label and measurement."""
    long = unpivot_measurements(labelled(df, known_only=True), ["label"], cols).filter(is_finite("value"))
    return long.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
    ).select("label", "feature", "n", *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)])


def class_value_spread(df: DataFrame, value: str = "petal_length") -> DataFrame:
    """How often each value of one measurement occurs per label (swarm plot data)."""
    rows = labelled(df).filter(F.col(value).isNotNull() & ~F.isnan(value))
    return rows.groupBy(F.col("label").alias("species"), F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def value_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of the finite values of each column, in one aggregate pass."""
    aggs = []
    for c in cols:
        v = F.when(is_finite(c), F.col(c))
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def bin_of(value, lo: float, hi: float, bins: int):
    """Equal-width bin of a value over [lo, hi]; hi falls in the last bin."""
    if hi == lo:
        return F.lit(0)
    width = (hi - lo) / bins
    return F.least(F.floor((value - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))


def class_value_histogram(df: DataFrame, value: str = "petal_length", bins: int = 20) -> DataFrame:
    """Per label, counts over equal-width bins shared by all labels."""
    rows = labelled(df)
    lo, hi = value_bounds(rows, [value])[value]
    schema = "species string, bin int, lower double, upper double, n bigint"
    if lo is None:
        return rows.sparkSession.createDataFrame([], schema)
    width = 0.0 if hi == lo else (hi - lo) / bins
    counted = rows.filter(is_finite(value)).groupBy(
        F.col("label").alias("species"), bin_of(F.col(value), lo, hi, bins).alias("bin")
    ).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        "species", "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        "n",
    )


def feature_pairs(cols: Sequence[str] = MEASUREMENTS) -> list[tuple[str, str]]:
    return [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def pairwise_class_bins(df: DataFrame, bins: int = 10, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per label, joint bin counts of every measurement pair (pair plot data)."""
    rows = labelled(df)
    bounds = value_bounds(rows, cols)
    binned = {}
    for c in cols:
        lo, hi = bounds[c]
        binned[c] = None if lo is None else F.when(is_finite(c), bin_of(F.col(c), lo, hi, bins))
    pairs = [
        F.struct(F.lit(x).alias("x_feature"), F.lit(y).alias("y_feature"),
                 binned[x].alias("x_bin"), binned[y].alias("y_bin"))
        for x, y in feature_pairs(cols) if binned[x] is not None and binned[y] is not None
    ]
    if not pairs:
        return rows.sparkSession.createDataFrame(
            [], "species string, x_feature string, y_feature string, x_bin int, y_bin int, n bigint")
    exploded = rows.select(F.col("label").alias("species"), F.inline(F.array(*pairs)))
    return exploded.filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull()).groupBy(
        "species", "x_feature", "y_feature", "x_bin", "y_bin"
    ).agg(F.count(F.lit(1)).alias("n"))


def class_density_curves(df: DataFrame, grid: int = 100, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Gaussian kernel density per label and measurement on a grid of points.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)``; the grid spans
    ``[min - 3h, max + 3h]``. Values are first reduced to distinct values
    with counts, so the kernel is evaluated once per distinct value and grid
    point, and the sums are combined map-side.
    """
    long = unpivot_measurements(labelled(df), ["label"], cols).filter(is_finite("value"))
    long = long.withColumnRenamed("label", "species")
    stats = long.groupBy("species", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("x0", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", ((F.col("hi") + 3 * F.col("h")) - F.col("x0")) / F.lit(grid - 1)
    )
    distinct = long.groupBy("species", "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    # One row per label and measurement; broadcast when that is small.
    joined = distinct.join(broadcast_if_small(stats), ["species", "feature"])
    points = joined.select(
        "species", "feature", "n", "h", "x0", "step", "value", "c",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"),
    ).withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.exp(-(z * z) / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return points.groupBy("species", "feature", "point").agg(
        F.first("x").alias("x"),
        (F.sum(F.col("c") * kernel) / F.first("n")).alias("density"),
    ).select("species", "feature", F.col("point").cast("int"), "x", "density")


def feature_correlation_by_class(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Pearson correlation of every measurement pair within each known label,
    over clean rows (finite, positive measurements)."""
    rows = labelled(df, known_only=True).filter(all_clean_measurements(cols))
    pairs = [
        F.struct(F.lit(x).alias("x_feature"), F.lit(y).alias("y_feature"),
                 F.col(x).alias("x"), F.col(y).alias("y"))
        for x, y in feature_pairs(cols)
    ]
    long = rows.select("label", F.inline(F.array(*pairs)))
    out = long.groupBy("label", "x_feature", "y_feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("r"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("r"), F.col("r"))
    return out.select("label", "x_feature", "y_feature", "n", r.alias("r"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in declared order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def feature_drift(current: DataFrame, reference: DataFrame, keys: Sequence[str],
                  cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """How far each measurement's median moves from a reference table's.

    Per ``keys`` and measurement: n, the median of the finite positive values
    of ``current``, the reference median and standard deviation over the
    same kind of values, the shift (median minus reference median) and the
    shift in reference standard deviations. Medians are exact and computed
    without sorting a group on one task.
    """
    def usable(df: DataFrame, k: list) -> DataFrame:
        return unpivot_measurements(df, k, cols).filter(is_finite("value") & (F.col("value") > 0))

    now = exact_quantiles(usable(current, list(keys)), [*keys, "feature"], (0.5,)).withColumnRenamed("q0", "median")
    ref_values = usable(reference, [])
    ref = exact_quantiles(ref_values, ["feature"], (0.5,)).select("feature", F.col("q0").alias("reference_median"))
    spread = ref_values.groupBy("feature").agg(F.stddev_samp("value").alias("reference_stddev"))
    out = now.join(broadcast_if_small(ref.join(spread, "feature")), "feature")
    shift = F.col("median") - F.col("reference_median")
    return out.select(
        *keys, "feature", "n", "median", "reference_median", "reference_stddev", shift.alias("shift"),
        F.when(F.col("reference_stddev") > 0, shift / F.col("reference_stddev")).alias("shift_sd"),
    )
