"""Named reports and jobs over a folder of delivered tables.

Every function here takes ``(spark, data_dir)``, reads the delivered tables
it needs from ``data_dir`` and returns a DataFrame. Jobs that write tables
do so in a fresh :class:`~treeline.sources.tables.Workspace` under the
cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS, seconds_between, utc_day
from treeline.functions.signing import rfc1123
from treeline.functions.trees import load_forest, resolve_version
from treeline.operators import features as feat
from treeline.operators import logs, profile, quality, registry, requests, scoring, tree_analysis
from treeline.operators.training import clean_training_rows, fit_tree, fitted_nodes, save_model
from treeline.operators.units import repaired_counts
from treeline.plans import jobs
from treeline.sources.tables import Workspace, read_table
from treeline.streaming import jobs as streams

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
# Serving times of the two scoring runs the results-table reports replay.
FIRST_SERVING = dt.datetime(2026, 9, 2, tzinfo=UTC)
SECOND_SERVING = dt.datetime(2026, 9, 3, tzinfo=UTC)
# Default signing time of the log export reports.
SIGNING_TIME = dt.datetime(2000, 1, 1, tzinfo=UTC)

DEFAULT_MODEL = "petal_tree"
DEFAULT_EXPERIMENT = "/Experiments/petal_tree"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------
# Profiling

def describe_specimens(spark, data_dir):
    """Per measurement column of the specimens: count, mean, sample standard deviation, extremes and
    exactly interpolated quartiles; null and NaN are missing, infinities count.
    """
    return profile.describe_numeric(_t(spark, data_dir, "specimens"))


def describe_specimens_approx(spark, data_dir):
    """The column summary with quartiles from a mergeable sketch, for tables too large to rank each
    column exactly.
    """
    return profile.describe_numeric(_t(spark, data_dir, "specimens"), exact=False)


def describe_by_species(spark, data_dir):
    """The column summary per known label and measurement, with exact quartiles."""
    return profile.describe_by_label(_t(spark, data_dir, "specimens"))


def approx_quartiles_by_class(spark, data_dir):
    """Sketch quartiles of the finite values of each measurement per known label."""
    return profile.approx_quartiles_by_label(_t(spark, data_dir, "specimens"))


def class_value_spread(spark, data_dir, value: str = "petal_length"):
    """How often each value of one measurement occurs per canonical label (the data of a swarm plot)."""
    return profile.class_value_spread(_t(spark, data_dir, "specimens"), value)


def class_value_histogram(spark, data_dir, value: str = "petal_length", bins: int = 20):
    """Per label, counts of one measurement over equal-width bins shared by all labels."""
    return profile.class_value_histogram(_t(spark, data_dir, "specimens"), value, bins)


def pairwise_class_bins(spark, data_dir, bins: int = 10):
    """Per label, joint bin counts of every pair of measurements (the off-diagonal data of a pair
    plot).
    """
    return profile.pairwise_class_bins(_t(spark, data_dir, "specimens"), bins)


def class_density_curves(spark, data_dir, grid: int = 100):
    """Per label and measurement, a Gaussian kernel density on a grid (the diagonal data of a pair
    plot).
    """
    return profile.class_density_curves(_t(spark, data_dir, "specimens"), grid)


def feature_correlation_by_class(spark, data_dir):
    """Pearson correlation of every measurement pair within each known label, over clean rows."""
    return profile.feature_correlation_by_class(_t(spark, data_dir, "specimens"))


def preview_rows(spark, data_dir, n: int = 5):
    """The first few specimen rows, unchanged, for a quick look."""
    return profile.preview(_t(spark, data_dir, "specimens"), n)


# ---------------------------------------------------------------------------
# Specimen quality and features

def assign_row_ids(spark, data_dir):
    """Every specimen with a unique 64-bit id, so repeated rows become distinguishable."""
    return feat.assign_row_id(_t(spark, data_dir, "specimens"))


def specimen_duplicate_rows(spark, data_dir):
    """Specimen rows delivered more than once and how often, to size de-duplication."""
    return quality.duplicate_rows(_t(spark, data_dir, "specimens"))


def species_label_counts(spark, data_dir):
    """Rows per canonical label and the number of raw spellings each arrived in."""
    return quality.species_label_counts(_t(spark, data_dir, "specimens"))


def validate_specimens(spark, data_dir):
    """Every specimen with its label and reason; clean rows and the
    quarantine are written as tables and counts per reason are logged."""
    ws = Workspace(spark)
    checked = quality.validate_specimens(_t(spark, data_dir, "specimens"))
    ws.overwrite(checked, "validated_specimens")
    validated = ws.read("validated_specimens")
    ws.overwrite(validated.filter(F.col("reason").isNull()).drop("reason"), "training_input")
    ws.overwrite(validated.filter(F.col("reason").isNotNull()), "specimen_quarantine")
    for r in quality.reason_counts(validated).collect():
        log.info("specimens with reason %s: %d", r["reason"], r["rows"])
    return validated


def repair_specimen_units(spark, data_dir):
    """The repair job: specimens with measurements recorded in millimetres brought back to centimetres,
    before they reach training.
    """
    repaired = jobs.repair_specimens(Workspace(spark), _t(spark, data_dir, "specimens"))
    for r in repaired_counts(repaired).collect():
        log.info("repaired %d values of %s in specimens of %s", r["n"], r["feature"], r["label"])
    return repaired


def ingest_specimens(spark, data_dir):
    """The ingest job: copy the delivered specimens unchanged into the raw table, replacing it."""
    ws = Workspace(spark)
    rows = jobs.ingest(ws, _t(spark, data_dir, "specimens"))
    log.info("ingested %d specimen rows into %s", rows, ws.name(jobs.RAW))
    return ws.read(jobs.RAW)


def _published(spark, data_dir) -> Workspace:
    ws = Workspace(spark)
    jobs.ingest(ws, _t(spark, data_dir, "specimens"))
    jobs.publish_feature_tables(ws)
    return ws


def publish_feature_tables(spark, data_dir):
    """The feature job: id every raw row and publish feature and target tables whose ids pair one-to-one."""
    ws = _published(spark, data_dir)
    features, target = ws.read_together(jobs.FEATURES, jobs.TARGET)
    return features.join(target, "id")


def assemble_feature_vectors(spark, data_dir):
    """The ordered model input per feature row, leaving out and reporting rows a tree cannot use."""
    ws = _published(spark, data_dir)
    vectors, rejected = feat.assemble_features(ws.read(jobs.FEATURES))
    ws.overwrite(rejected, "rejected_feature_rows")
    for r in feat.rejected_counts(ws.read("rejected_feature_rows")).collect():
        log.info("left out of the model input: %d rows with %s %s", r["rows"], r["problem"], r["column"])
    return vectors


# ---------------------------------------------------------------------------
# Runs and registry

def search_runs(spark, data_dir, experiment: str = DEFAULT_EXPERIMENT):
    """Runs of one experiment with their parameters as columns, newest first."""
    return registry.search_runs(_t(spark, data_dir, "runs"), experiment)


def registry_with_run_params(spark, data_dir):
    """Every registered model version with the experiment, status and parameters of its run."""
    return registry.registry_with_run_params(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "runs"))


def latest_version_per_stage(spark, data_dir):
    """Per model and stage, the version a stage reference resolves to and how many versions are in it."""
    return registry.latest_version_per_stage(_t(spark, data_dir, "model_versions"))


def runs_by_experiment_status(spark, data_dir):
    """Run counts per experiment and status, with start range and mean duration of ended runs."""
    return registry.runs_by_experiment_status(_t(spark, data_dir, "runs"))


def finished_runs_without_version(spark, data_dir):
    """Finished runs of a registered model's experiment that never registered a version."""
    return registry.finished_runs_without_version(_t(spark, data_dir, "runs"), _t(spark, data_dir, "model_versions"))


def run_duration_quantiles_approx(spark, data_dir):
    """Median and 95th percentile duration of finished runs per experiment, to spot slow training."""
    return registry.run_duration_quantiles(_t(spark, data_dir, "runs"))


def resolve_model_refs(spark, data_dir):
    """Each distinct model reference the observations use, with the registered version it means."""
    return registry.resolve_model_refs(_t(spark, data_dir, "observations"), _t(spark, data_dir, "model_versions"))


# ---------------------------------------------------------------------------
# Training

def train_tree(spark, data_dir):
    """A decision tree fitted on all clean specimens, returned as node rows."""
    ws = Workspace(spark)
    clean = clean_training_rows(_t(spark, data_dir, "specimens"))
    fitted = fit_tree(clean)
    path = ws.path("models", "candidate")
    save_model(fitted, path)
    nodes = fitted_nodes(clean, fitted, path)
    return nodes.select("node_id", "left_child", "right_child", "feature", "threshold", "prediction")


def _registry(spark, data_dir, ws: Workspace | None = None) -> Workspace:
    ws = ws or Workspace(spark)
    jobs.seed_registry(ws, _t(spark, data_dir, "runs"), _t(spark, data_dir, "model_versions"),
                       _t(spark, data_dir, "tree_nodes"))
    return ws


def _seeded(spark, data_dir) -> Workspace:
    return _registry(spark, data_dir, _published(spark, data_dir))


def train_and_register_tree(spark, data_dir, name: str = DEFAULT_MODEL):
    """The training job: pair the feature and target tables, fit, log the run and register the next
    version.
    """
    ws = _seeded(spark, data_dir)
    result = jobs.train_and_register(ws, name)
    ws.drop_replaced()
    log.info("trained %s v%d on %d rows, %d left out", name, result.version, result.training_rows, result.left_out)
    return result.as_frame(spark)


def retrain_compare_production(spark, data_dir, name: str = DEFAULT_MODEL):
    """Candidate tree on clean specimens against the production version."""
    ws = Workspace(spark)
    clean = clean_training_rows(_t(spark, data_dir, "specimens"))
    ws.overwrite(clean, "clean_specimens")
    clean = ws.read("clean_specimens")
    fitted = fit_tree(clean)
    path = ws.path("models", "candidate")
    save_model(fitted, path)
    candidate_nodes = fitted_nodes(clean, fitted, path).withColumns(
        {"model_name": F.lit("candidate"), "version": F.lit(0).cast("bigint")}
    )
    tree_nodes = _t(spark, data_dir, "tree_nodes")
    version = resolve_version(_t(spark, data_dir, "model_versions"), name, "Production")
    rows = clean.count()
    production = scoring.accuracy(scoring.score_with_tree(clean, tree_nodes, name, version))
    candidate = scoring.accuracy(scoring.score_with_tree(clean, candidate_nodes, "candidate", 0))
    promote = candidate > production
    return spark.createDataFrame(
        [("production", version, rows, production, promote), ("candidate", None, rows, candidate, promote)],
        "model string, version bigint, rows bigint, accuracy double, promote boolean",
    )


def promote_best_version(spark, data_dir):
    """The promotion job: every registered version measured on the clean specimens, and each model's
    best put into Production.
    """
    ws = _registry(spark, data_dir)
    return jobs.promote_best_versions(ws, clean_training_rows(_t(spark, data_dir, "specimens")))


def prune_registered_trees(spark, data_dir):
    """The pruning job: every registered tree cut down to the smallest one that predicts the clean specimens best."""
    ws = _registry(spark, data_dir)
    return jobs.prune_registered_trees(ws, clean_training_rows(_t(spark, data_dir, "specimens")))


def retrain_candidates_by_depth(spark, data_dir, name: str = DEFAULT_MODEL, max_depths=(2, 5, 10, 30)):
    """Trees of several maximum depths compared on specimens held out from training, to pick the
    depth before promoting.
    """
    ws = Workspace(spark)
    ws.overwrite(_t(spark, data_dir, "runs"), jobs.RUNS)
    return jobs.train_candidates(ws, clean_training_rows(_t(spark, data_dir, "specimens")), name, max_depths)


def training_confusion_matrix(spark, data_dir, name: str = DEFAULT_MODEL, version: int = 11):
    """Counts of true label against a registered version's prediction over the clean specimens."""
    clean = clean_training_rows(_t(spark, data_dir, "specimens"))
    scored = scoring.score_with_tree(clean, _t(spark, data_dir, "tree_nodes"), name, version)
    return scoring.confusion_matrix(scored)


# ---------------------------------------------------------------------------
# Observations and scoring

def observation_quality_report(spark, data_dir):
    """Missing, non-finite and non-positive values per measurement of the observations."""
    return quality.observation_quality(_t(spark, data_dir, "observations"))


def dedupe_observations(spark, data_dir):
    """The current state of the observations: the latest delivery of each obs_id."""
    return quality.dedupe_observations(_t(spark, data_dir, "observations"))


def quarantine_bad_observations(spark, data_dir):
    """Observation rows that cannot be scored or placed in time, with the reason, written to a
    quarantine table.
    """
    ws = Workspace(spark)
    ws.overwrite(quality.quarantine_observations(_t(spark, data_dir, "observations")), "observation_quarantine")
    return ws.read("observation_quarantine")


def observation_arrival_lag(spark, data_dir):
    """How late observations arrive per UTC day, to size how long streams wait for late rows."""
    obs = _t(spark, data_dir, "observations").filter(F.col("observed_at").isNotNull())
    lag = seconds_between("observed_at", "loaded_at")
    return obs.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > 86400, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("mean_lag_s"),
    )


SCORED_OBSERVATION = ("obs_id", "site_code", "observed_at", "loaded_at", *MEASUREMENTS, "prediction")


def score_with_tree(spark, data_dir, name: str = DEFAULT_MODEL, version: int = 11):
    """Every observation scored with one named version of a stored tree."""
    scored = scoring.score_with_tree(_t(spark, data_dir, "observations"), _t(spark, data_dir, "tree_nodes"), name, version)
    return scored.select(*SCORED_OBSERVATION)


def score_by_model_key(spark, data_dir):
    """Every observation scored with the version its own model reference resolves to, all models in one
    pass.
    """
    scored = scoring.score_by_model_key(
        _t(spark, data_dir, "observations"), _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "tree_nodes")
    )
    return scored.select("obs_id", "site_code", "loaded_at", *MEASUREMENTS, "model_name", "model_selector",
                         "model_version", "prediction")


CURRENT_FOR_SCORING = ("obs_id", *MEASUREMENTS)


def _current(spark, data_dir, *extra: str) -> DataFrame:
    """Latest delivery per observation, carrying only the columns a report needs."""
    return quality.dedupe_observations(_t(spark, data_dir, "observations"), [*CURRENT_FOR_SCORING, *extra])


def _current_scored(spark, data_dir, name: str, selector: str, *extra: str) -> DataFrame:
    current = _current(spark, data_dir, *extra)
    _, scored = scoring.resolve_and_score(
        current, _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "tree_nodes"), name, selector
    )
    return scored


def prediction_counts_by_class(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "Production"):
    """Current observations per class predicted by the production model: the headline question."""
    return scoring.prediction_counts(_current_scored(spark, data_dir, name, selector))


def prediction_counts_by_site_day(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "Production"):
    """Daily counts of predicted classes per collecting site under the production model."""
    return scoring.prediction_counts_by_site_day(_current_scored(spark, data_dir, name, selector, "site_code", "observed_at"))


def model_version_disagreement(spark, data_dir, name: str = DEFAULT_MODEL, version_a: int = 11, version_b: int = 12):
    """How often each pair of predictions of two versions occurs on the current observations."""
    current = _current(spark, data_dir)
    return scoring.version_disagreement(current, _t(spark, data_dir, "tree_nodes"), name, version_a, version_b)


def daily_prediction_mix(spark, data_dir):
    """Daily share of each predicted class per model version used, to watch for drift."""
    current = _current(spark, data_dir, "observed_at", "model_name", "model_selector")
    scored = scoring.score_by_model_key(current, _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "tree_nodes"))
    return scoring.daily_prediction_mix(scored)


def leaf_assignment(spark, data_dir, name: str = DEFAULT_MODEL, version: int = 11):
    """The leaf of a stored tree each current observation reaches, to explain predictions."""
    current = _current(spark, data_dir)
    walked = scoring.leaf_of(current, _t(spark, data_dir, "tree_nodes"), name, version)
    return walked.select("obs_id", "leaf", "depth", "prediction")


def serve_observations(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "None",
                       at: dt.datetime = FIRST_SERVING):
    """The scoring job: score every observation with one resolved version and append with provenance."""
    ws = Workspace(spark)
    return jobs.serve(ws, _t(spark, data_dir, "observations"), _t(spark, data_dir, "model_versions"),
                      _t(spark, data_dir, "tree_nodes"), name, selector, at)


def _two_runs(spark, data_dir, extra_second: bool = False) -> Workspace:
    ws = Workspace(spark)
    obs, mv, tn = (_t(spark, data_dir, n) for n in ("observations", "model_versions", "tree_nodes"))
    jobs.serve(ws, obs, mv, tn, DEFAULT_MODEL, "None", FIRST_SERVING)
    keep: tuple[str, ...] = ()
    if extra_second:
        walk = scoring.leaf_of(obs.select(*jobs.OBSERVATION_OUTPUT), tn, DEFAULT_MODEL, 11)
        obs, keep = walk.select(*jobs.OBSERVATION_OUTPUT, "leaf"), ("leaf",)
    jobs.serve(ws, obs, mv, tn, DEFAULT_MODEL, "Production", SECOND_SERVING, keep=keep)
    return ws


def read_back_results(spark, data_dir):
    """Two scoring runs appended to an empty results table, read back with SQL."""
    return _two_runs(spark, data_dir).sql("SELECT * FROM {" + jobs.RESULTS + "}")


def append_results_evolving(spark, data_dir):
    """Two scoring runs where the second adds a column, widening the results table by name."""
    return _two_runs(spark, data_dir, extra_second=True).sql("SELECT * FROM {" + jobs.RESULTS + "}")


def latest_prediction_per_observation(spark, data_dir):
    """From the results history, the latest prediction of each observation's latest delivery."""
    results = _two_runs(spark, data_dir).read(jobs.RESULTS)
    latest = results.groupBy("obs_id").agg(
        F.max_by(F.struct("obs_id", "loaded_at", "prediction", "model_version", "serving_datetime"),
                 F.struct("serving_datetime", "loaded_at")).alias("_r")
    )
    return latest.select("_r.*")


# Monthly scoring runs and the model version that each used.
MONTHLY_RUNS = [(dt.datetime(2026, month, 1, tzinfo=UTC), month + 3) for month in range(4, 10)]


def build_prediction_history(spark, data_dir, name: str = DEFAULT_MODEL):
    """Six monthly scoring runs kept as one row per observation and stretch of runs that predicted the
    same, so that past predictions can be looked up without a copy per run.
    """
    ws = Workspace(spark)
    for at, version in MONTHLY_RUNS:
        jobs.record_predictions(ws, _t(spark, data_dir, "observations"), _t(spark, data_dir, "tree_nodes"), name, version, at)
        ws.drop_replaced()
    return ws.read(jobs.HISTORY)


def recall_model_version(spark, data_dir, name: str = DEFAULT_MODEL, version: int = 11):
    """The recall job: after all observations were scored with their own models, every result of a
    faulty version rescored with the one that replaces it.
    """
    ws = _registry(spark, data_dir)
    jobs.serve_own_models(ws, _t(spark, data_dir, "observations"), FIRST_SERVING)
    return jobs.recall_version(ws, name, version, SECOND_SERVING)


def restate_site_day_counts(spark, data_dir, name: str = DEFAULT_MODEL):
    """Published daily class counts per site that late rows and corrections have changed, with the
    corrected figures.
    """
    return jobs.restate_site_day_counts(Workspace(spark), _t(spark, data_dir, "observations"),
                                        _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "tree_nodes"), name)


def score_feature_table(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "None",
                        at: dt.datetime = FIRST_SERVING):
    """The published feature table scored with one resolved version and appended, keeping the id."""
    ws = _published(spark, data_dir)
    _, stamped = jobs.score_rows(ws.read(jobs.FEATURES), _t(spark, data_dir, "model_versions"),
                                 _t(spark, data_dir, "tree_nodes"), name, selector, at)
    ws.append(stamped.select("id", *MEASUREMENTS, "prediction", "model_name", "model_version", "serving_datetime"),
              "feature_results")
    return ws.read("feature_results")


def retrain_and_rescore(spark, data_dir, name: str = DEFAULT_MODEL, at: dt.datetime = FIRST_SERVING):
    """The whole lifecycle: ingest, publish, train and register, then score every observation with the
    new version.
    """
    ws = _seeded(spark, data_dir)
    result = jobs.train_and_register(ws, name)
    ws.drop_replaced()
    return jobs.serve(ws, _t(spark, data_dir, "observations"), ws.read(jobs.VERSIONS), ws.read(jobs.NODES),
                      name, str(result.version), at)


def feature_drift_by_site(spark, data_dir):
    """Per collecting site and UTC month of observation, how far each
    measurement's median in the current observations moves from the clean
    training specimens' median, to decide when a model needs retraining."""
    current = _current(spark, data_dir, "site_code", "observed_at").filter(F.col("observed_at").isNotNull())
    current = current.withColumn("month", F.trunc(utc_day("observed_at"), "month"))
    reference = clean_training_rows(_t(spark, data_dir, "specimens"))
    return profile.feature_drift(current, reference, ["site_code", "month"])


def model_reference_coverage(spark, data_dir):
    """Per UTC day of observation, how many rows' own model reference resolves
    to a registered version, and why the others do not."""
    resolved = registry.resolve_references(_t(spark, data_dir, "observations"), _t(spark, data_dir, "model_versions"))
    return scoring.reference_coverage(resolved)


# ---------------------------------------------------------------------------
# Scoring requests

def _parsed_requests(spark, data_dir) -> DataFrame:
    return requests.parse_requests(requests.first_deliveries(_t(spark, data_dir, "scoring_requests")))


def decode_requests(spark, data_dir):
    """One typed row per data entry of each valid scoring request, matched to the measurements by name."""
    return requests.decode_requests(_parsed_requests(spark, data_dir))


def answer_scoring_requests(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "None"):
    """Each request answered with its columns, index and rows plus a predicted class per row, or an
    error.
    """
    version = resolve_version(_t(spark, data_dir, "model_versions"), name, selector)
    forest = load_forest(_t(spark, data_dir, "tree_nodes"), name, [version])
    return requests.answer_requests(_parsed_requests(spark, data_dir), forest, forest.root(name, version))


def request_rejects(spark, data_dir):
    """Requests that cannot be answered, with the first failing check, written to a quarantine table."""
    ws = Workspace(spark)
    ws.overwrite(requests.rejects(_parsed_requests(spark, data_dir)), "request_quarantine")
    return ws.read("request_quarantine")


def redelivered_requests(spark, data_dir):
    """Request ids delivered more than once and whether the copies agree."""
    return requests.redelivered(_t(spark, data_dir, "scoring_requests"))


def request_volume_by_client(spark, data_dir):
    """Hourly requests, rejected requests and rows to score per caller."""
    return requests.volume_by_client(_parsed_requests(spark, data_dir))


def request_prediction_counts(spark, data_dir, name: str = DEFAULT_MODEL, selector: str = "None"):
    """Predicted classes across all rows of all valid requests, to see what callers are told."""
    decoded = requests.decode_requests(_parsed_requests(spark, data_dir))
    _, scored = scoring.resolve_and_score(decoded, _t(spark, data_dir, "model_versions"),
                                          _t(spark, data_dir, "tree_nodes"), name, selector)
    return scored.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("requests")
    )


def request_latency_by_client(spark, data_dir):
    """Per caller, how long requests take from sending to receipt (exact median
    and 95th percentile) and the share over a day late, to size how long the
    request stream waits for late rows."""
    return requests.latency_by_client(requests.first_deliveries(_t(spark, data_dir, "scoring_requests")))


# ---------------------------------------------------------------------------
# Logs

def build_log_records(spark, data_dir):
    """Collector records (id, tracker, level, category, message) for every distinct log event."""
    return logs.build_log_records(_t(spark, data_dir, "log_events"), _t(spark, data_dir, "log_targets"))


def sign_log_requests(spark, data_dir, app: str = "hosting", at: dt.datetime = SIGNING_TIME):
    """Every log record signed for one workspace: JSON body, RFC 1123 date, shared-key authorization,
    headers.
    """
    records = logs.build_log_records(_t(spark, data_dir, "log_events"), _t(spark, data_dir, "log_targets"))
    target = _t(spark, data_dir, "log_targets").filter(F.col("app") == app)
    return logs.sign_records(records, target, rfc1123(at))


def export_log_records(spark, data_dir, at: dt.datetime = SIGNING_TIME):
    """The log export job: signed collector requests for events of configured apps, appended to an
    outbox.
    """
    ws = Workspace(spark)
    signed = logs.export_records(_t(spark, data_dir, "log_events"), _t(spark, data_dir, "log_targets"), rfc1123(at))
    ws.append(signed, "outbox")
    return ws.read("outbox")


def log_level_counts(spark, data_dir):
    """Distinct log events per app, normalised level and UTC day."""
    return logs.level_counts(_t(spark, data_dir, "log_events"))


def log_export_gaps(spark, data_dir):
    """Per app, events that would be exported and events dropped for want of a target or log type."""
    return logs.export_gaps(_t(spark, data_dir, "log_events"), _t(spark, data_dir, "log_targets"))


def log_session_summary(spark, data_dir):
    """Per logging session: app, events, errors, span and null messages."""
    return logs.session_summary(_t(spark, data_dir, "log_events"))


# ---------------------------------------------------------------------------
# Stored trees

def tree_shape_summary(spark, data_dir):
    """Node and leaf counts, depth and predictable classes of every stored tree."""
    return tree_analysis.shape_summary(_t(spark, data_dir, "tree_nodes"))


def tree_feature_usage(spark, data_dir):
    """Which measurements each stored tree splits on, how often and over what thresholds."""
    return tree_analysis.feature_usage(_t(spark, data_dir, "tree_nodes"))


def tree_decision_rules(spark, data_dir):
    """Every leaf of every stored tree as the rule that leads to it from the root."""
    return tree_analysis.decision_rules(_t(spark, data_dir, "tree_nodes"))


# ---------------------------------------------------------------------------
# Streams: each runs over everything delivered so far and returns its sink.

def _stream_paths(ws: Workspace, name: str) -> tuple[str, str]:
    return ws.path("streams", name, "sink"), ws.path("streams", name, "checkpoint")


def _delivered(data_dir: str, name: str) -> str:
    """A table's path for a stream, be it one file or a folder of part files.

    Streams take a plain path for a folder; a pattern may match either.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def stream_score_observations(spark, data_dir):
    """Observations scored continuously as they arrive, each row appended exactly once across restarts."""
    ws = Workspace(spark)
    sink, ckpt = _stream_paths(ws, "scored_observations")
    q = streams.stream_score_observations(spark, _delivered(data_dir, "observations"), sink, ckpt,
                                          _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "tree_nodes"))
    q.awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def stream_first_delivery_observations(spark, data_dir):
    """Each observation id passed on once, as first delivered, from a continuous feed."""
    ws = Workspace(spark)
    sink, ckpt = _stream_paths(ws, "first_deliveries")
    streams.stream_first_deliveries(spark, _delivered(data_dir, "observations"), sink, ckpt).awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def stream_scoring_requests(spark, data_dir):
    """Scoring requests answered continuously, each request id once across restarts."""
    ws = Workspace(spark)
    sink, ckpt = _stream_paths(ws, "answers")
    streams.stream_answer_requests(spark, _delivered(data_dir, "scoring_requests"), sink, ckpt,
                                   _t(spark, data_dir, "model_versions"),
                                   _t(spark, data_dir, "tree_nodes")).awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def stream_export_logs(spark, data_dir):
    """Log events signed and appended to the outbox continuously, each event id once."""
    ws = Workspace(spark)
    sink, ckpt = _stream_paths(ws, "outbox")
    streams.stream_export_logs(spark, _delivered(data_dir, "log_events"), sink, ckpt,
                               _t(spark, data_dir, "log_targets")).awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def stream_prediction_counts(spark, data_dir):
    """Running hourly counts of predicted classes over the observation stream, late rows included."""
    ws = Workspace(spark)
    sink, ckpt = _stream_paths(ws, "hourly_counts")
    streams.stream_prediction_counts(spark, _delivered(data_dir, "observations"), sink, ckpt,
                                     _t(spark, data_dir, "model_versions"),
                                     _t(spark, data_dir, "tree_nodes")).awaitTermination()
    return streams.current_counts(spark, sink)
