"""Feature preparation: row ids, feature and target tables, pairing, vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS, is_finite


def assign_row_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Adds a unique 64-bit ``key`` (replacing a column of that name).

    Ids come from ``monotonically_increasing_id``: unique and computed in
    place, with no shuffle, but not consecutive and dependent on the
    partitioning, so a keyed snapshot must be written once before two tables
    are derived from it.
    """
    return df.drop(key).withColumn(key, F.monotonically_increasing_id())


def project_features(df: DataFrame, key: str = "id", features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    return df.select(key, *features)


def project_target(df: DataFrame, key: str = "id", label: str = "species") -> DataFrame:
    return df.select(key, label)


def align_training_set(features: DataFrame, target: DataFrame, key: str = "id",
                       cols: Sequence[str] = MEASUREMENTS, label: str = "species") -> DataFrame:
    """Pairs feature rows with target rows by key and flags every key.

    One row per key found in either table: the measurements (from any copy
    when repeated), the label and ``status``: 'repeated' when the key occurs
    more than once in either table, else 'missing_target', else
    'missing_features', else 'paired'. Both sides are reduced to one row per
    key with map-side combining before the full outer join.
    """
    f = features.groupBy(key).agg(
        F.count(F.lit(1)).alias("_fn"), *[F.first(c).alias(c) for c in cols]
    )
    t = target.groupBy(key).agg(F.count(F.lit(1)).alias("_tn"), F.first(label).alias(label))
    j = f.join(t, key, "full_outer")
    status = (
        F.when((F.col("_fn") > 1) | (F.col("_tn") > 1), "repeated")
        .when(F.col("_tn").isNull(), "missing_target")
        .when(F.col("_fn").isNull(), "missing_features")
        .otherwise("paired")
    )
    return j.select(key, *cols, label, status.alias("status"))


# Ids that differ only in so many low bits are matched together.
MATCHED_BITS = 20


def match_copies(before: DataFrame, now: DataFrame, cols: Sequence[str], key: str = "id") -> DataFrame:
    """Matches the rows of two tables that are equal in ``cols``, each at most once.

    Null equals null and NaN equals NaN. Returns ``key``, the columns and
    ``status``: of a row found m times before and n times now, min(m, n) copies of
    ``before`` are 'kept' and its others 'removed'; further copies of ``now`` are
    'new'. Ids must be unique within each table. Copies are counted by ranges of
    ids first, so no task holds more than one range of them, however often a row occurs.
    """
    rows = before.select(key, *cols, F.lit(False).alias("_now")).union(now.select(key, *cols, F.lit(True).alias("_now")))
    rows = rows.withColumn("_row", F.struct(*cols)).withColumn("_range", F.shiftright(key, MATCHED_BITS))
    lot = ["_row", "_now", "_range"]
    counts = rows.groupBy(*lot).agg(F.count(F.lit(1)).alias("_n"))
    equal = Window.partitionBy("_row")
    earlier = Window.partitionBy("_row", "_now").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    in_now = F.sum(F.when(F.col("_now"), F.col("_n")).otherwise(0)).over(equal)
    in_before = F.sum(F.when(~F.col("_now"), F.col("_n")).otherwise(0)).over(equal)
    # How many copies of a range, the lowest ids first, have a partner in the other table.
    partners = F.when(F.col("_now"), in_before).otherwise(in_now) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    matched = rows.join(counts.select(*lot, partners.alias("_partners")), lot).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*lot).orderBy(key))
    )
    has_partner = F.col("_copy") <= F.col("_partners")
    status = F.when(F.col("_now"), "new").when(has_partner, "kept").otherwise("removed")
    return matched.filter(~(F.col("_now") & has_partner)).select(key, *cols, status.alias("status"))


class UnpairedTrainingSet(ValueError):
    """Feature and target tables do not pair one-to-one."""


def check_paired(aligned: DataFrame) -> None:
    """Raise unless every key is 'paired'; reports counts per status."""
    bad = aligned.filter(F.col("status") != "paired").groupBy("status").count().collect()
    if bad:
        detail = ", ".join(f"{r['status']}={r['count']}" for r in bad)
        raise UnpairedTrainingSet(f"feature and target tables do not pair one-to-one: {detail}")


def assemble_features(df: DataFrame, key: str = "id", features: Sequence[str] = MEASUREMENTS):
    """Ordered ``array<double>`` model input per row, for rows a tree can use.

    Returns ``(vectors, rejected)``: ``vectors`` has ``key`` and ``features``;
    ``rejected`` has one row per left-out row and offending column
    (``column``, ``problem`` in null, nan, infinite), so a report can count
    them per column.
    """
    ok = F.lit(True)
    for c in features:
        ok = ok & is_finite(c)
    vectors = df.filter(ok).select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))
    problems = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.col(c).isNull(), "null").when(F.isnan(c), "nan")
            .when(~is_finite(c), "infinite").alias("problem"),
        )
        for c in features
    ])
    rejected = df.filter(~ok).select(key, F.inline(problems)).filter(F.col("problem").isNotNull())
    return vectors, rejected


def rejected_counts(rejected: DataFrame) -> DataFrame:
    """Left-out rows per offending column and problem."""
    return rejected.groupBy("column", "problem").agg(F.count(F.lit(1)).alias("rows"))
