"""Scoring rows with stored trees, and reports over the predictions.

Stored trees are walked as flat arrays (see :mod:`treeline.functions.trees`), so
scoring is a projection: the rows are read once and never shuffled, and only the
measurements pass through Python, in Arrow batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS, utc_day
from treeline.functions.trees import Forest, load_forest, resolve_version
from treeline.operators.registry import resolve_references


def score_with_tree(df: DataFrame, tree_nodes: DataFrame, model_name: str, version: int,
                    output: str = "prediction") -> DataFrame:
    """Adds ``output``, the class a stored tree version predicts for each row."""
    forest = load_forest(tree_nodes, model_name, [version])
    return df.withColumn(output, forest.predict(forest.root(model_name, version)))


def leaf_of(df: DataFrame, tree_nodes: DataFrame, model_name: str, version: int) -> DataFrame:
    """Adds ``leaf``, ``depth`` and ``prediction`` of the leaf each row reaches
    (all null when a null or NaN is met on the way)."""
    forest = load_forest(tree_nodes, model_name, [version])
    return df.withColumn("_walk", forest.leaf(forest.root(model_name, version))).select(
        *df.columns, F.col("_walk.leaf").alias("leaf"), F.col("_walk.depth").alias("depth"),
        F.col("_walk.prediction").alias("prediction"),
    )


def score_by_model_key(df: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame,
                       name_col: str = "model_name", selector_col: str = "model_selector") -> DataFrame:
    """Scores each row with the version its own (name, selector) resolves to.

    Adds ``model_version`` (null when unresolved) and ``prediction``. Every row
    starts at the root of its own tree, so many models are applied in a single
    pass over the rows.
    """
    resolved = resolve_references(df, model_versions, name_col, selector_col)
    forest = load_forest(tree_nodes)
    roots = forest.root_table(df.sparkSession).select(
        F.col("model_name").alias("_name"), F.col("version").alias("_version"), F.col("root").alias("_root")
    )
    own_tree = (resolved[name_col] == roots["_name"]) & (resolved["model_version"] == roots["_version"])
    started = resolved.join(roots, own_tree, "left")
    return started.withColumn("prediction", forest.predict(F.col("_root"))).drop("_name", "_version", "_root")


def stamp_provenance(df: DataFrame, model_name: str, model_version, at: dt.datetime | None = None) -> DataFrame:
    """Adds model_name, model_version (as text) and serving_datetime.

    ``at`` fixes the serving time; by default it is the query's current
    timestamp, one instant for the whole run.
    """
    when = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({
        "model_name": F.lit(model_name).cast("string"),
        "model_version": F.lit(str(model_version)).cast("string"),
        "serving_datetime": when,
    })


def resolve_and_score(df: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame,
                      model_name: str, selector: str) -> tuple[int, DataFrame]:
    """Resolves one reference once, then scores every row with it."""
    version = resolve_version(model_versions, model_name, selector)
    return version, score_with_tree(df, tree_nodes, model_name, version)


def prediction_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))


def prediction_counts_by_site_day(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("observed_at").isNotNull()).groupBy(
        "site_code", utc_day("observed_at").alias("day"), "prediction"
    ).agg(F.count(F.lit(1)).alias("n"))


def version_disagreement(df: DataFrame, tree_nodes: DataFrame, model_name: str,
                         version_a: int, version_b: int) -> DataFrame:
    """Counts of (prediction_a, prediction_b) pairs of two versions."""
    forest = load_forest(tree_nodes, model_name, [version_a, version_b])
    a, b = (forest.predict(forest.root(model_name, version)) for version in (version_a, version_b))
    pairs = df.select(a.alias("prediction_a"), b.alias("prediction_b"))
    return pairs.groupBy("prediction_a", "prediction_b").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "agree", F.coalesce(F.col("prediction_a") == F.col("prediction_b"), F.lit(False))
    )


def daily_prediction_mix(scored: DataFrame) -> DataFrame:
    """Per day and model version used: counts and shares of each prediction.

    ``scored`` comes from :func:`score_by_model_key`; unresolved rows and
    rows without observed_at are left out.
    """
    rows = scored.filter(F.col("model_version").isNotNull() & F.col("observed_at").isNotNull())
    counts = rows.groupBy(utc_day("observed_at").alias("day"), "model_name", "model_version", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("day", "model_name", "model_version").agg(F.sum("n").alias("_total"))
    return counts.join(totals, ["day", "model_name", "model_version"]).select(
        "day", "model_name", "model_version", "prediction", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def confusion_matrix(scored: DataFrame, label: str = "label") -> DataFrame:
    return scored.groupBy(F.col(label).alias("label"), "prediction").agg(F.count(F.lit(1)).alias("n"))


def accuracy(scored: DataFrame, label: str = "label") -> float:
    """Share of rows whose prediction equals the label (0.0 for no rows)."""
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce((F.col("prediction") == F.col(label)).cast("int"), F.lit(0))).alias("hit"),
    ).first()
    return 0.0 if not row["n"] else float(row["hit"]) / float(row["n"])


def tree_accuracies(rows: DataFrame, forest: Forest, label: str = "label") -> DataFrame:
    """model_name, version and accuracy of every tree of a forest over labelled rows, in one pass.

    Equal rows are counted first, as measurements of one decimal repeat a lot, and
    each is then walked down all trees. No rows, no accuracies.
    """
    trees = list(forest.roots.items())
    equal = rows.groupBy(F.col(label).alias("label"), *[F.col(f).cast("double").alias(f) for f in forest.features]).agg(
        F.count(F.lit(1)).alias("rows")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, hits = 0, np.zeros(len(trees), np.int64)
        for batch in batches:
            values, labels, rows = batch[forest.features].to_numpy(float), batch["label"].to_numpy(), batch["rows"].to_numpy()
            n += rows.sum()
            for i, (_, root) in enumerate(trees):
                reached = forest.walk(values, np.full(len(batch), root))
                hits[i] += rows[forest.prediction[reached] == labels].sum()
        names, versions = zip(*(tree for tree, _ in trees)) if trees else ((), ())
        yield pd.DataFrame({"model_name": names, "version": versions, "rows": n, "hits": hits})

    counted = equal.mapInPandas(count, "model_name string, version bigint, rows bigint, hits bigint")
    return counted.groupBy("model_name", "version").agg((F.sum("hits") / F.sum("rows")).alias("accuracy"),
                                                        F.sum("rows").alias("rows")).filter("rows > 0").drop("rows")


def restated_counts(observations: DataFrame, tree_nodes: DataFrame, model_name: str, version: int) -> DataFrame:
    """Per site, UTC day of observation and predicted class: the count as published and as known now.

    A day is published at the midnight that ends it, from what had arrived by
    then; the latest delivery of each observation counts. Of the deliveries that
    arrived on one day only the last can be the latest at a midnight, so one
    row per observation and day of arrival is kept. It is valid until the day of
    the next one, and no rows are copied per published day.
    """
    arrived = utc_day("loaded_at").alias("_arrived")
    last = observations.groupBy("obs_id", arrived).agg(
        F.max_by(F.struct("site_code", "observed_at", *MEASUREMENTS), "loaded_at").alias("_row")
    )
    following = F.lead("_arrived").over(Window.partitionBy("obs_id").orderBy("_arrived"))
    valid = last.withColumn("_until", following).select("_arrived", "_until", "_row.*").withColumn("day", utc_day("observed_at"))
    published = (F.col("_arrived") <= F.col("day")) & F.coalesce(F.col("_until") > F.col("day"), F.lit(True))
    counting = valid.withColumn("_published", published).withColumn("_restated", F.col("_until").isNull()).filter(
        F.col("day").isNotNull() & (F.col("_published") | F.col("_restated"))
    )
    return score_with_tree(counting, tree_nodes, model_name, version).groupBy("site_code", "day", "prediction").agg(
        F.count_if("_published").alias("published"), F.count_if("_restated").alias("restated")
    )


def reference_coverage(resolved: DataFrame, name_col: str = "model_name") -> DataFrame:
    """Per UTC day of observation: rows, and how many model references resolve.

    ``resolved`` comes from ``resolve_references``. Unresolved rows are split
    into those without a model name and those naming no registered version.
    """
    day = utc_day("observed_at")
    ok = F.col("model_version").isNotNull()
    return resolved.filter(F.col("observed_at").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, 1)).alias("resolved"),
        F.count(F.when(F.col(name_col).isNull(), 1)).alias("no_model_name"),
        F.count(F.when(~ok & F.col(name_col).isNotNull(), 1)).alias("no_version"),
    ).withColumn("share_resolved", F.col("resolved") / F.col("rows"))
