"""Data quality: validation, quarantine, duplicates and current state.

Reductions to one row per key use ``max_by``/``min_by`` aggregates rather
than ranking windows: they combine map-side, so a key that holds a large
share of the rows is reduced before the shuffle instead of sorted whole on
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.columns import (
    MEASUREMENTS,
    canonical_label,
    is_finite,
    is_known_label,
)


def _any(cols: Sequence[str], pred) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | pred(F.col(c))
    return out


def measurement_reason(cols: Sequence[str] = MEASUREMENTS) -> F.Column:
    """First failing measurement check: missing_value, non_finite, non_positive."""
    return (
        F.when(_any(cols, lambda x: x.isNull() | F.isnan(x)), "missing_value")
        .when(_any(cols, lambda x: ~is_finite(x)), "non_finite")
        .when(_any(cols, lambda x: x <= 0), "non_positive")
    )


def validate_specimens(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Every specimen with its canonical ``label`` and first failing ``reason``.

    Checks, in order: missing_label, unknown_label, missing_value, non_finite,
    non_positive; ``reason`` is null for clean rows.
    """
    label = canonical_label("species")
    out = df.withColumn("label", label)
    lab = F.col("label")
    m = measurement_reason(cols)
    reason = (
        F.when(lab.isNull() | (lab == ""), "missing_label")
        .when(~is_known_label(lab), "unknown_label")
        .otherwise(m)
    )
    return out.withColumn("reason", reason)


def reason_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def species_label_counts(df: DataFrame) -> DataFrame:
    """Rows per canonical label and the number of raw spellings of each."""
    return df.groupBy(canonical_label("species").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        # Distinct raw values, null counted as one value.
        (F.count_distinct("species") + F.max(F.col("species").isNull().cast("int"))).alias("spellings"),
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct full rows occurring more than once, with ``copies``.

    Grouping compares null with null and NaN with NaN as equal.
    """
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def observation_quality(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per measurement: rows, nulls, NaNs, infinities, non-positive, usable."""
    long = df.unpivot([], list(cols), "column_name", "value")
    v = F.col("value")
    kind = (
        F.when(v.isNull(), "nulls").when(F.isnan(v), "nans").when(~is_finite(v), "infinite")
        .when(v <= 0, "non_positive").otherwise("usable")
    )
    counted = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(kind == k, 1)).alias(k) for k in ("nulls", "nans", "infinite", "non_positive", "usable")],
    )
    return counted


def observation_reason(cols: Sequence[str] = MEASUREMENTS) -> F.Column:
    """First failing check of an observation, or null."""
    return (
        measurement_reason(cols)
        .when(F.col("observed_at").isNull(), "missing_time")
        .when(F.col("model_name").isNull(), "missing_model")
    )


def quarantine_observations(df: DataFrame) -> DataFrame:
    """Observation rows that cannot be scored or placed in time, with reason."""
    return df.select("obs_id", "loaded_at", observation_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def latest_per_key(df: DataFrame, key: str, order: str, largest: bool = True,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest (or smallest) ``order``.

    Rows tied on key and order must be identical, so the choice is exact.
    ``cols`` limits the columns carried (the key is always kept), so the
    scan reads only what the caller needs.
    """
    cols = list(df.columns) if cols is None else [key, *[c for c in cols if c != key]]
    pick = F.max_by if largest else F.min_by
    return df.groupBy(key).agg(pick(F.struct(*cols), F.col(order)).alias("_r")).select("_r.*")


def dedupe_observations(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Current state: the latest delivery (greatest loaded_at) per obs_id."""
    return latest_per_key(df, "obs_id", "loaded_at", largest=True, cols=cols)


def first_deliveries(df: DataFrame) -> DataFrame:
    """The first delivery (smallest loaded_at) per obs_id."""
    return latest_per_key(df, "obs_id", "loaded_at", largest=False)
