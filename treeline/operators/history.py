"""Predictions over time: one row per stretch of scoring runs that predicted the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = ("obs_id", "prediction", "valid_from", "valid_to", "runs")


def extend_history(history: DataFrame, scored: DataFrame, at: dt.datetime) -> DataFrame:
    """The history after one more run, made at ``at`` and later than all before.

    ``scored`` has one row per obs_id with its ``prediction``. A prediction equal to
    the open stretch of its obs_id (null equals null) lengthens it. Any other ends
    the stretch and opens a new one; an obs_id that the run lacks ends it as well.
    Ended stretches pass through without a shuffle.
    """
    now = F.lit(at).cast("timestamp")
    last = history.filter("valid_to IS NULL").select(F.struct(*STRETCH).alias("was"))
    new = scored.select(F.struct("obs_id", "prediction").alias("now"))
    both = last.join(new, F.col("was.obs_id").eqNullSafe(F.col("now.obs_id")), "full_outer")
    goes_on = F.col("was").isNotNull() & F.col("now").isNotNull() & F.col("was.prediction").eqNullSafe(F.col("now.prediction"))
    ended = F.when(F.col("was").isNotNull(), F.struct(
        "was.obs_id", "was.prediction", "was.valid_from", F.when(~goes_on, now).alias("valid_to"),
        (F.col("was.runs") + goes_on.cast("bigint")).alias("runs"),
    ))
    opened = F.when(F.col("now").isNotNull() & ~goes_on, F.struct(
        "now.obs_id", "now.prediction", now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).cast("bigint").alias("runs"),
    ))
    stretches = both.select(F.explode(F.array(ended, opened)).alias("s")).filter("s IS NOT NULL").select("s.*")
    return history.filter("valid_to IS NOT NULL").select(*STRETCH).unionByName(stretches)
