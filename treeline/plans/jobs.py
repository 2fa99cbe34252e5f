"""The lifecycle jobs: ingest, publish features, train and register, serve.

Jobs compose the operators and add I/O on a :class:`Workspace`. They talk to
each other only through its tables: ``raw``, ``features``, ``target``,
``runs``, ``model_versions``, ``tree_nodes`` and ``results``. Clocks and ids
are parameters so that runs can be reproduced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS
from treeline.functions.trees import Forest, load_forest, resolve_version
from treeline.operators.features import (
    align_training_set,
    assign_row_id,
    check_paired,
    match_copies,
    project_features,
    project_target,
)
from treeline.operators.history import extend_history
from treeline.operators.pruning import prune_trees
from treeline.operators.quality import latest_per_key
from treeline.operators.registry import EXPERIMENT_PREFIX, promoted_stages
from treeline.operators.scoring import (
    accuracy,
    restated_counts,
    score_by_model_key,
    score_with_tree,
    stamp_provenance,
    tree_accuracies,
)
from treeline.operators.training import (
    clean_training_rows,
    cut_tree,
    fit_tree,
    fitted_nodes,
    save_model,
    split_rows,
    stored_tree_nodes,
)
from treeline.operators.units import repair_units
from treeline.sources.once import OnceFolder
from treeline.sources.tables import Workspace, written_once

RAW, FEATURES, TARGET, KEYED = "raw", "features", "target", "keyed_specimens"
DELIVERED, REFRESHED, HIGHEST_ID = "delivered_specimens", "refreshed_specimens", "highest_id"
RUNS, VERSIONS, NODES, RESULTS = "runs", "model_versions", "tree_nodes", "results"

SPECIMEN_COLUMNS = (*MEASUREMENTS, "species")


def utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ingest(ws: Workspace, source: DataFrame, table: str = RAW) -> int:
    """Copies a source into the raw table, unchanged, replacing earlier rows.

    Returns the number of rows written, counted in the same pass as the
    write. A failed write leaves the previous table in place.
    """
    seen = Observation("ingest")
    ws.overwrite(source.select(*SPECIMEN_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows")), table)
    return int(seen.get["rows"])


def publish_feature_tables(ws: Workspace, raw: str = RAW, features: str = FEATURES, target: str = TARGET,
                           key: str = "id", buckets: int | None = None) -> None:
    """Gives every raw row a unique id and writes the feature and target tables.

    The keyed snapshot is written once, so the two tables are projections of
    the same stored ids, and both are replaced in one step. Both are bucketed and
    sorted by id, so pairing them again is a join without a shuffle.
    """
    ws.overwrite(assign_row_id(ws.read(raw), key), KEYED)
    keyed = ws.read(KEYED)
    n = buckets or int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    ws.overwrite_together({features: project_features(keyed, key), target: project_target(keyed, key)}, (n, key))


def refresh_feature_tables(ws: Workspace, delivery: DataFrame, buckets: int | None = None) -> DataFrame:
    """Republishes the feature and target tables from a new delivery of all specimens.

    Rows that are still there keep their ids, so results stored under an id stay
    attached to their specimen. New rows get ids above every one used so far,
    those of removed rows included. Both tables are replaced in one step, with the
    highest id. Returns every row with its id and whether it was kept, new or removed.
    """
    features, target = ws.read_together(FEATURES, TARGET)
    used = [features.agg(F.max("id")).first()[0]]
    if ws.exists(HIGHEST_ID):
        used.append(ws.read(HIGHEST_ID).first()["id"])
    first_free = max((i for i in used if i is not None), default=-1) + 1
    ws.overwrite(assign_row_id(delivery.select(*SPECIMEN_COLUMNS)), DELIVERED)
    now = ws.read(DELIVERED).withColumn("id", F.col("id") + first_free)
    ws.overwrite(match_copies(features.join(target, "id"), now, SPECIMEN_COLUMNS), REFRESHED)
    refreshed = ws.read(REFRESHED)
    current = refreshed.filter("status <> 'removed'")
    highest = refreshed.agg(F.greatest(F.max("id"), F.lit(first_free - 1)).alias("id"))
    n = buckets or int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    ws.overwrite_together(
        {FEATURES: project_features(current), TARGET: project_target(current), HIGHEST_ID: highest}, (n, "id")
    )
    return refreshed


def seed_registry(ws: Workspace, runs: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame) -> None:
    """Copies the run log and the registry into the workspace."""
    ws.overwrite_together({RUNS: runs, VERSIONS: model_versions, NODES: tree_nodes})


def prune_registered_trees(ws: Workspace, rows: DataFrame, pruned: str = "pruned_tree_nodes") -> DataFrame:
    """Stores every registered tree without its needless splits in a table of its own; the registry stays as it is."""
    ws.overwrite(prune_trees(ws.read(NODES), rows), pruned)
    return ws.read(pruned)


@dataclass
class TrainingResult:
    name: str
    version: int
    run_id: str
    training_rows: int
    left_out: int
    training_accuracy: float
    model_path: str

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.name, self.version, "None", self.run_id, "gini", "best", self.training_rows,
              self.training_accuracy)],
            "name string, version bigint, stage string, run_id string, criterion string, "
            "splitter string, training_rows bigint, training_accuracy double",
        )


def claim_version(ws: Workspace, name: str) -> int:
    """The model's next version number, for this caller alone.

    Trainings that run at the same time get different numbers; a number whose
    training fails is not used again.
    """
    claims = OnceFolder(ws.spark, ws.path("claims", sha256(name.encode()).hexdigest()))
    registered = ws.read(VERSIONS).filter(F.col("name") == name).agg(F.max("version")).first()[0]
    version = max(int(registered or 0), *map(int, claims.names()), 0) + 1
    while not claims.create(f"{version:012d}"):
        version += 1
    return version


def finished_run(spark: SparkSession, run_id: str, name: str, started: dt.datetime, finished: dt.datetime,
                 params: dict) -> DataFrame:
    """The run log's row of a finished training."""
    logged = F.create_map(*[F.lit(str(text)) for pair in params.items() for text in pair])
    return spark.range(1).select(
        F.lit(run_id).alias("run_id"), F.lit(EXPERIMENT_PREFIX + name).alias("experiment"),
        F.lit("FINISHED").alias("status"), F.lit(started).cast("timestamp").alias("start_time"),
        F.lit(finished).cast("timestamp").alias("end_time"), logged.alias("params"),
    )


def train_and_register(ws: Workspace, name: str, features: str = FEATURES, target: str = TARGET,
                       clock=utcnow, **tree_params) -> TrainingResult:
    """Fits a tree on the paired tables, logs a run and registers a version.

    Refuses to train when ids are repeated or unpaired. The model is stored and
    its tree is scored before anything refers to it. The tree, the run and the
    version are then added in one step, so a registered version can always be
    scored.
    """
    spark = ws.spark
    started = clock()
    aligned = align_training_set(*ws.read_together(features, target))
    check_paired(aligned)
    paired = aligned.select(*SPECIMEN_COLUMNS)
    seen = Observation("paired")
    run_id = uuid.uuid4().hex
    # The training input is written once: the fit and the accuracy check
    # read it instead of pairing the tables again.
    training_input = f"training_input_{run_id}"
    ws.overwrite(clean_training_rows(paired.observe(seen, F.count(F.lit(1)).alias("all"))), training_input)
    clean = ws.read(training_input)
    paired_rows = int(seen.get["all"])
    fitted = fit_tree(clean, **tree_params)
    version = claim_version(ws, name)
    model_path = ws.path("models", name, str(version))
    save_model(fitted, model_path)
    nodes = fitted_nodes(clean, fitted, model_path).select(
        F.lit(name).alias("model_name"), F.lit(version).cast("bigint").alias("version"), "*"
    )
    stats = score_with_tree(clean, nodes, name, version).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce((F.col("prediction") == F.col("label")).cast("double"), F.lit(0.0))).alias("acc"),
    ).first()
    ws.drop(training_input)
    finished = clock()
    params = {"criterion": fitted.params["impurity"], "splitter": "best", "max_depth": fitted.params["maxDepth"]}
    registered = spark.range(1).select(
        F.lit(name).alias("name"), F.lit(version).cast("bigint").alias("version"), F.lit("None").alias("stage"),
        F.lit(run_id).alias("run_id"), F.lit(model_path).alias("source"),
        F.lit(finished).cast("timestamp").alias("created_at"),
    )
    ws.update({
        NODES: lambda rows: rows.unionByName(nodes),
        RUNS: lambda rows: rows.unionByName(finished_run(spark, run_id, name, started, finished, params)),
        VERSIONS: lambda rows: rows.unionByName(registered),
    })
    return TrainingResult(name, version, run_id, int(stats["rows"]), paired_rows - int(stats["rows"]),
                          float(stats["acc"] or 0.0), model_path)


def score_rows(rows: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame, name: str, selector: str,
               at: dt.datetime | None = None) -> tuple[int, DataFrame]:
    """Resolves (name, selector) once, scores the rows and stamps provenance."""
    version = resolve_version(model_versions, name, selector)
    scored = score_with_tree(rows, tree_nodes, name, version)
    return version, stamp_provenance(scored, name, version, at)


OBSERVATION_OUTPUT = (
    "obs_id", "site_code", "observed_at", "loaded_at", *MEASUREMENTS,
)


def serve(ws: Workspace, observations: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame,
          name: str = "petal_tree", selector: str = "None", at: dt.datetime | None = None,
          results: str = RESULTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The scoring job: scores every row with one resolved version and appends.

    Each run appends a full copy; ``keep`` names further input columns to
    carry into the results, which widen the table by column name. Returns
    the results table as read back by SQL after the write.
    """
    rows = observations.select(*OBSERVATION_OUTPUT, *keep)
    _, stamped = score_rows(rows, model_versions, tree_nodes, name, selector, at)
    stamped = stamped.select(*OBSERVATION_OUTPUT, "prediction", "model_name", "model_version",
                             "serving_datetime", *keep)
    ws.append(stamped, results)
    return ws.sql("SELECT * FROM {" + results + "}")


def training_accuracy(rows: DataFrame, tree_nodes: DataFrame, name: str, version: int) -> float:
    return accuracy(score_with_tree(rows, tree_nodes, name, version))


def promote_best_versions(ws: Workspace, clean: DataFrame) -> DataFrame:
    """Puts each model's most accurate version into Production and archives the one it replaces.

    All versions are measured on ``clean`` labelled rows in one pass. All stages
    change in one step, from the registry as it is then. Returns name, version,
    accuracy, old_stage and new_stage; a second run changes nothing.
    """
    accuracies = written_once(tree_accuracies(clean, load_forest(ws.read(NODES))))
    before = ws.update({VERSIONS: lambda rows: promoted_stages(rows, accuracies).select(
        *[F.col("new_stage" if c == "stage" else c).alias(c) for c in rows.columns]
    )})
    return promoted_stages(before[VERSIONS], accuracies).select(
        "name", "version", "accuracy", F.col("stage").alias("old_stage"), "new_stage"
    )


def serve_own_models(ws: Workspace, observations: DataFrame, at: dt.datetime | None = None, results: str = RESULTS) -> None:
    """Scores every observation with the version that it names itself and appends it to the results.

    Observations whose reference means no registered version are left out.
    """
    scored = score_by_model_key(observations, ws.read(VERSIONS), ws.read(NODES)).filter(F.col("model_version").isNotNull())
    ws.append(scored.select(
        *OBSERVATION_OUTPUT, "prediction", "model_name", F.col("model_version").cast("string").alias("model_version"),
        (F.current_timestamp() if at is None else F.lit(at).cast("timestamp")).alias("serving_datetime"),
    ), results)


def recall_version(ws: Workspace, name: str, version: int, at: dt.datetime | None = None, results: str = RESULTS) -> DataFrame:
    """Replaces the results of a faulty version: rescores them and archives the version.

    The fallback is the model's highest other version in Production; without one
    this is an error that changes nothing. Rescored rows are appended, with the
    version and the serving time that they stand in for, and the faulty rows stay
    as history. A recall that stopped halfway can be run again: a scoring run is
    replaced once. Returns obs_id, loaded_at, old_prediction, new_prediction,
    new_version and changed for every result of the version.
    """
    mine = F.col("name") == name
    others = ws.read(VERSIONS).filter(mine & (F.col("stage") == "Production") & (F.col("version") != version))
    fallback = others.agg(F.max("version")).first()[0]
    if fallback is None:
        raise LookupError(f"model {name!r} has no version in Production to replace version {version}")
    stored = ws.read(results)
    faulty = stored.filter((F.col("model_name") == name) & (F.col("model_version") == str(version)))
    faulty = faulty.withColumnRenamed("prediction", "old_prediction")
    report = f"recalled_{uuid.uuid4().hex}"
    ws.overwrite(score_with_tree(faulty, ws.read(NODES), name, fallback), report)
    rescored = ws.read(report)
    todo = rescored
    if "replaces_version" in stored.columns:
        done = stored.filter((F.col("model_name") == name) & (F.col("replaces_version") == str(version)))
        todo = rescored.join(done.select(F.col("replaces_serving").alias("serving_datetime")).distinct(),
                             "serving_datetime", "left_anti")
    replacing = todo.withColumns({"replaces_version": F.col("model_version"), "replaces_serving": F.col("serving_datetime")})
    ws.append(stamp_provenance(replacing, name, fallback, at).drop("old_prediction"), results)
    archived = F.when(mine & (F.col("version") == version), "Archived").otherwise(F.col("stage"))
    ws.update({VERSIONS: lambda rows: rows.withColumn("stage", archived)})
    return rescored.select(
        "obs_id", "loaded_at", "old_prediction", F.col("prediction").alias("new_prediction"),
        F.lit(fallback).cast("bigint").alias("new_version"),
        (~F.col("old_prediction").eqNullSafe(F.col("prediction"))).alias("changed"),
    )


SITE_DAY_COUNTS, SITE_DAY_CHANGES = "site_day_counts", "site_day_changes"


def restate_site_day_counts(ws: Workspace, observations: DataFrame, model_versions: DataFrame, tree_nodes: DataFrame,
                            name: str, selector: str = "Production") -> DataFrame:
    """Corrects the daily class counts per site for late rows and corrections.

    Writes the corrected counts and, in the same step, the figures that differ
    from those published. Returns the latter.
    """
    version = resolve_version(model_versions, name, selector)
    both = f"{SITE_DAY_COUNTS}_draft"
    ws.overwrite(restated_counts(observations, tree_nodes, name, version), both)
    counts = ws.read(both)
    ws.overwrite_together({
        SITE_DAY_COUNTS: counts.filter("restated > 0").select("site_code", "day", "prediction", F.col("restated").alias("n")),
        SITE_DAY_CHANGES: counts.filter("published <> restated"),
    })
    ws.drop(both)
    return ws.read(SITE_DAY_CHANGES)


CANDIDATES, CANDIDATE_NODES = "candidates", "candidate_nodes"


def train_candidates(ws: Workspace, clean: DataFrame, name: str, max_depths: Sequence[int] = (2, 5, 10, 30),
                     clock=utcnow) -> DataFrame:
    """Compares trees of several maximum depths on rows held out from their training.

    The rows are split once, equal rows on the same side. One tree is fitted to
    the greatest depth and cut to the others. Every candidate's tree is stored
    under its maximum depth as version, and logged as a run. Returns max_depth,
    depth, train_rows, heldout_rows, train_accuracy, heldout_accuracy and chosen,
    true for the best on the rows held out and the smaller of equally good ones.
    """
    spark, started = ws.spark, clock()
    rows = f"candidate_rows_{uuid.uuid4().hex}"
    ws.overwrite(clean.select(*MEASUREMENTS, "label"), rows)
    train, heldout = split_rows(ws.read(rows), (*MEASUREMENTS, "label"))
    fitted = fit_tree(train, maxDepth=max(max_depths))
    path = ws.path("models", f"candidates-{uuid.uuid4().hex}")
    save_model(fitted, path)
    whole = stored_tree_nodes(spark, path, fitted.features, fitted.labels)
    grown = whole.toPandas()
    trees = {d: cut_tree(grown, d).assign(model_name=name, version=d) for d in sorted(set(max_depths))}
    forest = Forest(pd.concat(trees.values()))
    schema = "model_name string, version bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    nodes = spark.createDataFrame(pd.concat(trees.values())[["model_name", "version", *grown.columns]], schema)
    train_rows, heldout_rows = train.count(), heldout.count()
    measured = {(part, r["version"]): r["accuracy"] for part, side in (("train", train), ("heldout", heldout))
                for r in tree_accuracies(side, forest).collect()}
    best = max(trees, key=lambda d: (measured.get(("heldout", d), 0.0), -d))
    finished = clock()
    compared = spark.createDataFrame([
        (d, int(Forest(tree).depth.max()), train_rows, heldout_rows, measured.get(("train", d)), measured.get(("heldout", d)),
         d == best) for d, tree in trees.items()
    ], "max_depth int, depth int, train_rows bigint, heldout_rows bigint, train_accuracy double, heldout_accuracy double, "
       "chosen boolean")
    runs = [finished_run(spark, uuid.uuid4().hex, name, started, finished,
                         {"criterion": fitted.params["impurity"], "splitter": "best", "max_depth": d}) for d in trees]
    ws.overwrite_together({CANDIDATES: compared, CANDIDATE_NODES: nodes})
    ws.update({RUNS: lambda log: reduce(DataFrame.unionByName, runs, log)})
    ws.drop(rows)
    return ws.read(CANDIDATES)


REPAIRED = "repaired_specimens"


def repair_specimens(ws: Workspace, specimens: DataFrame, table: str = REPAIRED) -> DataFrame:
    """Writes the specimens with all measurements in centimetres, for the feature job to read."""
    ws.overwrite(repair_units(specimens.select(*SPECIMEN_COLUMNS)), table)
    return ws.read(table)


HISTORY, HISTORY_RUNS = "prediction_history", "prediction_history_runs"


def record_predictions(ws: Workspace, observations: DataFrame, tree_nodes: DataFrame, name: str, version: int,
                       at: dt.datetime) -> DataFrame:
    """Scores the observations as known at ``at`` and adds the run to the prediction history.

    The latest row of each obs_id loaded before ``at`` counts. The history and the
    list of its runs change in one step. A run that is already in it changes
    nothing; one earlier than the last is refused. Returns the history.
    """
    known = latest_per_key(observations.filter(F.col("loaded_at") < F.lit(at)), "obs_id", "loaded_at", cols=MEASUREMENTS)
    scored = score_with_tree(known, tree_nodes, name, version).select("obs_id", "prediction")
    run = ws.spark.range(1).select(F.lit(at).cast("timestamp").alias("at"), F.lit(name).alias("model_name"),
                                   F.lit(version).cast("bigint").alias("version"))
    if ws.exists(HISTORY):
        history, runs = ws.read_together(HISTORY, HISTORY_RUNS)
        state = runs.agg(F.max(F.col("at") == F.lit(at)).alias("done"), F.max(F.col("at") > F.lit(at)).alias("later")).first()
        if state["done"]:
            return history
        if state["later"]:
            raise ValueError(f"the prediction history has runs later than {at}")
        run = runs.unionByName(run)
    else:
        history = ws.spark.createDataFrame(
            [], "obs_id bigint, prediction string, valid_from timestamp, valid_to timestamp, runs bigint"
        )
    ws.overwrite_together({HISTORY: extend_history(history, scored, at), HISTORY_RUNS: run})
    return ws.read(HISTORY)
