"""Finds measurements recorded in millimetres and brings them back to centimetres."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS, canonical_label, is_finite
from treeline.operators.profile import exact_quantiles, labelled, unpivot_measurements


def repair_units(specimens: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Every specimen with its measurements in centimetres, and the names of those that were ``repaired``.

    A value counts as millimetres when it is nearer in ratio to ten times the
    median of its label than to the median itself. Rows of unknown labels and
    values that are missing, infinite or not positive stay as they are.
    """
    usable = unpivot_measurements(labelled(specimens, known_only=True), ["label"], cols).filter(
        is_finite("value") & (F.col("value") > 0)
    )
    limits: dict[str, list] = {c: [] for c in cols}
    for row in exact_quantiles(usable, ["label", "feature"], (0.5,)).collect():  # one a known label and measurement
        limits[row["feature"]] += [F.lit(row["label"]), F.lit(row["q0"] * math.sqrt(10))]
    label = canonical_label("species")
    in_mm = {
        c: F.coalesce(is_finite(c) & (F.col(c) > F.create_map(*limits[c])[label]), F.lit(False)) if limits[c] else F.lit(False)
        for c in cols
    }
    repaired = F.filter(F.array(*[F.when(in_mm[c], F.lit(c)) for c in cols]), lambda name: name.isNotNull())
    return specimens.select(
        *[F.when(in_mm[c], F.col(c) / 10).otherwise(F.col(c)).alias(c) if c in in_mm else c for c in specimens.columns],
        repaired.cast("array<string>").alias("repaired"),
    )


def repaired_counts(repaired: DataFrame) -> DataFrame:
    """Repaired values per label and measurement."""
    return repaired.select(canonical_label("species").alias("label"), F.explode("repaired").alias("feature")).groupBy(
        "label", "feature"
    ).agg(F.count(F.lit(1)).alias("n"))
