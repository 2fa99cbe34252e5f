"""The experiment run log and the model registry as tables.

Runs are ``(run_id, experiment, status, start_time, end_time, params)`` with
parameters in a ``map<string,string>``; the registry is ``(name, version,
stage, run_id, source, created_at)``. Model references follow
:mod:`treeline.functions.trees`: digits name a version, other text a stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import seconds_between
from treeline.functions.trees import reference_keys, reference_table
from treeline.operators.profile import exact_quantiles
from treeline.operators.sizing import broadcast_if_small
from treeline.sources.tables import written_once

EXPERIMENT_PREFIX = "/Experiments/"


def param(key: str) -> F.Column:
    """A logged parameter by key; null when absent."""
    return F.try_element_at(F.col("params"), F.lit(key))


def ordered_position(df: DataFrame, order: Sequence[F.Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in a total order, without a single-task window.

    The rows are range-partitioned by a global sort; each partition's rows
    are numbered locally and offset by the counts of the partitions before
    it (one small row per partition). ``order`` must be a total order. The
    sorted rows are written once, because a second sort may cut the
    partitions elsewhere.
    """
    sorted_df = written_once(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off", "_first")
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_mid") - F.col("_first") + 1
    )
    return out.drop("_pid", "_mid", "_off", "_first")


def search_runs(runs: DataFrame, experiment: str, params: Sequence[str] = ("criterion", "splitter", "max_depth"),
                limit: int | None = None) -> DataFrame:
    """Runs of one experiment, any status, parameters as columns, newest first.

    ``position`` ranks by start_time descending, ties by run_id.
    """
    rows = runs.filter(F.col("experiment") == F.lit(experiment)).select(
        "run_id", "status", "start_time", "end_time", *[param(p).alias(p) for p in params]
    )
    ranked = ordered_position(rows, [F.col("start_time").desc(), F.col("run_id").asc()])
    if limit is not None:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select(F.col("position").cast("int"), "run_id", "status", "start_time", "end_time", *params)


def resolve_references(refs: DataFrame, model_versions: DataFrame, name_col: str = "model_name",
                       selector_col: str = "model_selector") -> DataFrame:
    """Adds ``model_version`` (null when unresolved) to rows naming a model.

    The lookup table is derived from the registry alone and is broadcast
    when its size is within bounds, so the rows are never shuffled.
    """
    table = reference_table(model_versions).withColumnRenamed("version", "model_version")
    kind, key = reference_keys(F.col(selector_col))
    keyed = refs.withColumn("_kind", kind).withColumn("_key", key)
    lookup = broadcast_if_small(table)
    cond = (
        (keyed[name_col] == lookup["name"]) & (keyed["_kind"] == lookup["kind"]) & (keyed["_key"] == lookup["key"])
    )
    return keyed.join(lookup, cond, "left").drop("_kind", "_key", "name", "kind", "key")


def resolve_model_refs(observations: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Each distinct (model_name, model_selector) with the version it resolves to."""
    pairs = observations.groupBy("model_name", "model_selector").agg(F.count(F.lit(1)).alias("rows"))
    resolved = resolve_references(pairs, model_versions)
    return resolved.select(
        "model_name", "model_selector", F.col("model_version").alias("version"),
        F.col("model_version").isNotNull().alias("resolved"), "rows",
    )


def latest_version_per_stage(model_versions: DataFrame) -> DataFrame:
    """Per (name, stage): the version a stage reference means, and the count."""
    mv = model_versions.dropDuplicates(["name", "version"])
    return mv.groupBy("name", "stage").agg(
        F.max("version").alias("latest_version"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("created_at", "version").alias("latest_created_at"),
    )


def registry_with_run_params(model_versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Every registered version with its run's experiment, status and params."""
    r = runs.select(
        F.col("run_id").alias("_rid"), "experiment", "status",
        param("criterion").alias("criterion"), param("splitter").alias("splitter"),
    )
    mv = model_versions.dropDuplicates(["name", "version"])
    j = mv.join(r, mv["run_id"] == r["_rid"], "left")
    return j.select(
        "name", "version", "stage", "run_id", "created_at", "experiment", "status",
        "criterion", "splitter", F.col("_rid").isNotNull().alias("run_found"),
    )


def runs_by_experiment_status(runs: DataFrame) -> DataFrame:
    """Run counts per experiment and status with start range and mean duration."""
    dur = F.when(F.col("end_time").isNotNull(), seconds_between("start_time", "end_time"))
    return runs.groupBy("experiment", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count("end_time").alias("ended"),
        F.avg(dur).alias("mean_duration_s"),
    )


def finished_runs_without_version(runs: DataFrame, model_versions: DataFrame) -> DataFrame:
    """FINISHED runs of a registered model's experiment that produced no version."""
    names = model_versions.select(F.concat(F.lit(EXPERIMENT_PREFIX), "name").alias("experiment")).distinct()
    produced = model_versions.select("run_id").distinct()
    finished = runs.filter(F.col("status") == "FINISHED").select("run_id", "experiment", "start_time")
    return finished.join(names, "experiment", "left_semi").join(produced, "run_id", "left_anti").select(
        "run_id", "experiment", "start_time"
    )


def run_duration_quantiles(runs: DataFrame) -> DataFrame:
    """Median and 95th percentile duration of finished runs per experiment.

    Each is a duration that occurs, at the rank nearest to p*(runs-1): with
    few runs per experiment a sketch's rank error would be larger than the
    gap between neighbouring runs.
    """
    done = runs.filter((F.col("status") == "FINISHED") & F.col("end_time").isNotNull()).select(
        "experiment", seconds_between("start_time", "end_time").alias("value")
    )
    q = exact_quantiles(done, ["experiment"], (0.5, 0.95), interpolate=False)
    return q.select("experiment", F.col("n").alias("runs"), F.col("q0").alias("p50_s"), F.col("q1").alias("p95_s"))


def promoted_stages(model_versions: DataFrame, accuracies: DataFrame) -> DataFrame:
    """The registry with each version's ``accuracy`` and ``new_stage``.

    Per name the most accurate version goes to Production, the highest one on a
    tie, and the others that are there are archived. A name of which nothing was
    measured keeps its stages. ``accuracies`` has model_name, version and accuracy.
    """
    measured = accuracies.select(F.col("model_name").alias("_name"), F.col("version").alias("_version"), "accuracy")
    rows = model_versions.join(
        measured, (F.col("name") == F.col("_name")) & (F.col("version") == F.col("_version")), "left"
    ).drop("_name", "_version")
    best = rows.filter(F.col("accuracy").isNotNull()).groupBy(F.col("name").alias("_name")).agg(
        F.max_by("version", F.struct("accuracy", "version")).alias("_best")
    )
    stage = (
        F.when(F.col("version") == F.col("_best"), "Production")
        .when(F.col("_best").isNotNull() & (F.col("stage") == "Production"), "Archived")
        .otherwise(F.col("stage"))
    )
    return rows.join(best, F.col("name") == F.col("_name"), "left").withColumn("new_stage", stage).drop("_name", "_best")
