"""Jobs and operators checked by brute force, round trips and laws."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import _norm, spark_rows
from tests.stored_trees import nodes_from_rows
from treeline.functions.trees import load_forest
from treeline.operators import features as feat
from treeline.operators import profile, registry, requests, scoring
from treeline.operators.current_state import merge_latest, read_current
from treeline.operators.quality import dedupe_observations
from treeline.plans import jobs, reports
from treeline.sources.tables import Workspace, read_table

UTC = dt.timezone.utc


def _multiset(df, cols):
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def test_overwrite_keeps_old_rows_when_the_write_fails(spark):
    ws = Workspace(spark)
    ws.overwrite(spark.range(3).withColumnRenamed("id", "x"), "t")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        ws.overwrite(failing, "t")
    assert sorted(r.x for r in ws.read("t").collect()) == [0, 1, 2]
    ws.overwrite(ws.read("t").filter(F.col("x") > 0), "t")
    assert sorted(r.x for r in ws.read("t").collect()) == [1, 2]


def test_append_widens_by_name_and_refuses_type_changes(spark):
    ws = Workspace(spark)
    ws.append(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    ws.append(spark.createDataFrame([("b", 2, 1.5)], "v string, k bigint, w double"), "t")
    assert spark_rows(ws.read("t")) == Counter({(1, "a", None): 1, (2, "b", 1.5): 1})
    with pytest.raises(TypeError):
        ws.append(spark.createDataFrame([(3.7,)], "k double"), "t")


def test_ingest_and_publish_round_trip(spark, small):
    ws = Workspace(spark)
    source = read_table(spark, small, "specimens")
    assert jobs.ingest(ws, source) == source.count()
    jobs.ingest(ws, source)
    cols = list(jobs.SPECIMEN_COLUMNS)
    assert _multiset(ws.read(jobs.RAW), cols) == _multiset(source, cols)
    jobs.publish_feature_tables(ws)
    f, t = ws.read(jobs.FEATURES), ws.read(jobs.TARGET)
    assert f.count() == f.select("id").distinct().count() == source.count()
    assert f.select("id").exceptAll(t.select("id")).count() == 0
    assert _multiset(f.join(t, "id"), cols) == _multiset(source, cols)


def test_align_training_set_flags_faults(spark):
    f = spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0), (2, 2.0, 2.0, 2.0, 2.0), (2, 2.0, 2.0, 2.0, 2.0),
                               (3, 3.0, 3.0, 3.0, 3.0), (5, 5.0, 5.0, 5.0, 5.0)],
                              "id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double")
    t = spark.createDataFrame([(1, "alba"), (2, "lutea"), (4, "rubra"), (5, "nivea"), (5, "nivea")], "id bigint, species string")
    got = {r.id: r.status for r in feat.align_training_set(f, t).collect()}
    assert got == {1: "paired", 2: "repeated", 3: "missing_target", 4: "missing_features", 5: "repeated"}
    with pytest.raises(feat.UnpairedTrainingSet):
        feat.check_paired(feat.align_training_set(f, t))


def test_train_register_and_serve(spark, small):
    ws = Workspace(spark)
    jobs.ingest(ws, read_table(spark, small, "specimens"))
    jobs.publish_feature_tables(ws)
    jobs.seed_registry(ws, read_table(spark, small, "runs"), read_table(spark, small, "model_versions"),
                       read_table(spark, small, "tree_nodes"))
    result = jobs.train_and_register(ws, "petal_tree")
    assert result.version == 13 and result.training_accuracy >= 0.95
    run = ws.read(jobs.RUNS).filter(F.col("run_id") == result.run_id).first()
    assert run.experiment == "/Experiments/petal_tree" and run.status == "FINISHED"
    assert run.params["criterion"] == "gini" and run.params["splitter"] == "best"
    stored = ws.read(jobs.NODES).filter((F.col("model_name") == "petal_tree") & (F.col("version") == 13))
    nodes = stored.collect()
    children = Counter(c for r in nodes for c in (r.left_child, r.right_child) if c != -1)
    assert set(children) == {r.node_id for r in nodes} - {0} and set(children.values()) == {1}
    obs = read_table(spark, small, "observations")
    at1, at2 = dt.datetime(2026, 9, 2, tzinfo=UTC), dt.datetime(2026, 9, 3, tzinfo=UTC)
    jobs.serve(ws, obs, ws.read(jobs.VERSIONS), ws.read(jobs.NODES), "petal_tree", "13", at1)
    out = jobs.serve(ws, obs, ws.read(jobs.VERSIONS), ws.read(jobs.NODES), "petal_tree", "Production", at2)
    versions = Counter(r.model_version for r in out.select("model_version").collect())
    assert versions == Counter({"13": obs.count(), "11": obs.count()})
    first = out.filter(F.col("model_version") == "13").select("prediction", "serving_datetime").distinct().collect()
    assert {r.prediction for r in first} <= {"alba", "lutea", "rubra", "nivea", None}
    assert {r.serving_datetime.astimezone(UTC) for r in first} == {at1}


def test_unresolved_reference_is_an_error(spark, small):
    with pytest.raises(LookupError):
        reports.serve_observations(spark, small, "petal_tree", "99")
    with pytest.raises(LookupError):
        reports.serve_observations(spark, small, "legacy_tree", "Production")


def _python_resolve(versions, name, selector):
    if name is None or selector is None:
        return None
    mine = [v for v in versions if v.name == name]
    if selector.isdigit():
        hit = [v.version for v in mine if v.version == int(selector)]
    else:
        hit = [v.version for v in mine if v.stage == selector]
    return max(hit) if hit else None


def _python_walk(nodes, row):
    n = nodes[0]
    while n.left_child != -1:
        if n.feature is None or n.threshold is None:
            return None
        v = row[n.feature]
        if v is None or math.isnan(v):
            return None
        n = nodes[n.left_child] if v <= n.threshold else nodes[n.right_child]
    return n.prediction


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_score_by_model_key_matches_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    versions = read_table(spark, data, "model_versions").collect()
    trees = {}
    for r in read_table(spark, data, "tree_nodes").collect():
        trees.setdefault((r.model_name, r.version), []).append(r)
    trees = {k: nodes_from_rows(v) for k, v in trees.items()}
    obs = read_table(spark, data, "observations")
    got = Counter(
        (r.obs_id, r.loaded_at, r.model_version, r.prediction)
        for r in reports.score_by_model_key(spark, data).collect()
    )
    want = Counter()
    for r in obs.collect():
        v = _python_resolve(versions, r.model_name, r.model_selector)
        p = None if v is None or (r.model_name, v) not in trees else _python_walk(trees[(r.model_name, v)], r.asDict())
        want[(r.obs_id, r.loaded_at, v, p)] += 1
    assert got == want


def test_request_reasons_and_answers(spark, small):
    cols = '["sepal_length", "sepal_width", "petal_length", "petal_width"]'
    # Made-up request bodies, one per check.
    bodies = {
        1: None,
        2: '{"columns": [',
        3: '[1, 2]',
        4: '{"columns": ["sepal_length", "sepal_length", "sepal_width", "petal_length", "petal_width"], "data": []}',
        5: '{"columns": ["sepal_length", "sepal_width", "petal_length"], "data": [[1, 2, 3]]}',
        6: '{"columns": %s, "data": [[1, 2, 3]]}' % cols,
        7: '{"columns": %s, "data": [[1, 2, "x", 4]]}' % cols,
        8: '{"columns": %s, "index": [0, 1], "data": [[1, 2, 3, 4]]}' % cols,
        9: '{"columns": %s, "data": []}' % cols,
        10: '{"columns": ["petal_width", "stem_length", "sepal_length", "sepal_width", "petal_length"], '
            '"index": [7, 9], "data": [[0.2, 11, 5.1, 3.5, 1.4], [2.3, null, 6.9, 3.1, null]]}',
    }
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    df = spark.createDataFrame([(k, "cl-1", at, at, b) for k, b in bodies.items()],
                               "request_id bigint, client_id string, sent_at timestamp, received_at timestamp, body string")
    parsed = requests.parse_requests(df)
    reasons = {r.request_id: r.reason for r in parsed.select("request_id", "reason").collect()}
    assert reasons == {1: "null_body", 2: "malformed_json", 3: "bad_shape", 4: "repeated_column",
                       5: "missing_column", 6: "ragged_row", 7: "bad_value", 8: "index_mismatch",
                       9: None, 10: None}
    nodes = nodes_from_rows(read_table(spark, small, "tree_nodes").filter(
        (F.col("model_name") == "petal_tree") & (F.col("version") == 11)).collect())
    forest = load_forest(read_table(spark, small, "tree_nodes"), "petal_tree", [11])
    answers = {r.request_id: r for r in requests.answer_requests(parsed, forest, forest.root("petal_tree", 11)).collect()}
    assert json.loads(answers[9].response) == {"columns": json.loads(cols) + ["prediction"], "index": [], "data": []}
    resp = json.loads(answers[10].response)
    assert resp["columns"][-1] == "prediction" and resp["index"] == [7, 9]
    for row in resp["data"]:
        named = dict(zip(resp["columns"][:-1], row[:-1]))
        assert row[-1] == _python_walk(nodes, {k: (float("nan") if v is None else float(v)) for k, v in named.items()})
    decoded = requests.decode_requests(parsed).orderBy("position").collect()
    assert [(r.index_label, r.sepal_length, r.petal_length) for r in decoded] == [(7, 5.1, 1.4), (9, 6.9, None)]


def test_search_runs_positions(spark, small):
    runs = read_table(spark, small, "runs")
    got = [(r.position, r.run_id) for r in registry.search_runs(runs, "/Experiments/petal_tree").collect()]
    mine = sorted((r for r in runs.collect() if r.experiment == "/Experiments/petal_tree"),
                  key=lambda r: (-r.start_time.timestamp(), r.run_id))
    assert sorted(got) == [(i + 1, r.run_id) for i, r in enumerate(mine)]


def test_ordered_position_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = registry.ordered_position(df, [F.col("v").desc()]).collect()
    assert sorted((r.position, r.v) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_merge_latest_equals_dedupe_and_is_idempotent(spark, small, scratch):
    obs = read_table(spark, small, "observations")
    split = dt.datetime(2026, 6, 1, tzinfo=UTC)
    early, late = obs.filter(F.col("loaded_at") < split), obs.filter(F.col("loaded_at") >= split)
    ws = Workspace(spark)
    path = ws.path("current")
    merge_latest(spark, path, late)
    merge_latest(spark, path, early)
    merge_latest(spark, path, late)
    cols = obs.columns
    assert _multiset(read_current(spark, path), cols) == _multiset(dedupe_observations(obs), cols)


def test_approx_quartiles_within_rank_tolerance(spark, small):
    specimens = read_table(spark, small, "specimens")
    approx = {r.column_name: r for r in profile.describe_numeric(specimens, exact=False).collect()}
    for c in ("sepal_length", "petal_width"):
        vals = sorted(v for (v,) in specimens.select(c).collect() if v is not None and not math.isnan(v))
        n = len(vals)
        for p, q in ((0.25, approx[c].q25), (0.5, approx[c].q50), (0.75, approx[c].q75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_leaf_assignment_agrees_with_prediction(spark, small):
    obs = dedupe_observations(read_table(spark, small, "observations"))
    nodes = read_table(spark, small, "tree_nodes")
    leaves = scoring.leaf_of(obs, nodes, "petal_tree", 11).select("obs_id", "prediction")
    scored = scoring.score_with_tree(obs, nodes, "petal_tree", 11).select("obs_id", "prediction")
    assert spark_rows(leaves) == spark_rows(scored)


def test_load_dataset_formats(spark, scratch):
    from treeline.sources.tables import load_dataset

    folder = f"{scratch}/formats-{id(spark)}"
    df = spark.createDataFrame([(5.1, "alba"), (6.2, None)], "petal_length double, species string")
    df.write.mode("overwrite").csv(f"{folder}/csv", header=True)
    df.write.mode("overwrite").json(f"{folder}/json")
    got_csv = load_dataset(spark, f"{folder}/csv", "csv", "petal_length double, species string")
    got_json = load_dataset(spark, f"{folder}/json", "json", "petal_length double, species string")
    assert spark_rows(got_csv) == spark_rows(df) == spark_rows(got_json)


def test_workspace_sql_names_tables_without_switching_database(spark):
    ws = Workspace(spark)
    ws.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), "left_rows")
    ws.overwrite(spark.createDataFrame([(2, 20.0), (3, 30.0)], "k bigint, w double"), "right_rows")
    before = spark.catalog.currentDatabase()
    out = ws.sql("SELECT l.k, l.v, r.w FROM {left_rows} l JOIN {right_rows} r ON l.k = r.k")
    assert [tuple(r) for r in out.collect()] == [(2, "b", 20.0)]
    assert spark.catalog.currentDatabase() == before
