"""Reports without reference SQL, checked against independent computations."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.stored_trees import nodes_from_rows
from treeline.plans import reports
from treeline.sources.tables import read_table

UTC = dt.timezone.utc
KNOWN = {"alba", "lutea", "rubra", "nivea"}
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _label(s):
    return None if s is None else s.strip().lower()


def _finite(v):
    return v is not None and math.isfinite(v)


def _walk(nodes, row):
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
def test_density_curves_match_numpy(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {(r.species, r.feature, r.point): (r.x, r.density)
           for r in reports.class_density_curves(spark, data).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, data, "specimens").collect():
        lab = _label(r.species)
        if not lab:
            continue
        for f in MEASURES:
            if _finite(r[f]):
                groups[(lab, f)].append(r[f])
    want = {}
    for (lab, f), vals in groups.items():
        v = np.array(vals)
        n, s = len(v), (np.std(v, ddof=1) if len(v) > 1 else 0.0)
        if n < 2 or s == 0:
            continue
        h = s * n ** (-0.2)
        xs = np.array([(v.min() - 3 * h) + k * ((v.max() + 3 * h) - (v.min() - 3 * h)) / 99 for k in range(100)])
        dens = np.exp(-(((xs[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        for k in range(100):
            want[(lab, f, k)] = (xs[k], dens[k])
    assert set(got) == set(want)
    for key, (x, d) in want.items():
        assert math.isclose(got[key][0], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[key][1], d, rel_tol=1e-7, abs_tol=1e-12)


def _rank_ok(values, q, p):
    """q occurs, at a rank near p*(n-1): within 1% of n, or at a neighbour of
    that position when no occurring value can be closer (small groups)."""
    vals = sorted(values)
    n = len(vals)
    ranks = [i for i, v in enumerate(vals) if v == q]
    return bool(ranks) and min(abs(i - p * (n - 1)) for i in ranks) <= max(0.01 * n, 0.5)


def test_approx_quartiles_by_class(spark, small):
    rows = reports.approx_quartiles_by_class(spark, small).collect()
    groups = defaultdict(list)
    for r in read_table(spark, small, "specimens").collect():
        lab = _label(r.species)
        if lab in KNOWN:
            for f in MEASURES:
                if _finite(r[f]):
                    groups[(lab, f)].append(r[f])
    assert {(r.label, r.feature) for r in rows} == set(groups)
    for r in rows:
        vals = groups[(r.label, r.feature)]
        assert r.n == len(vals) and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, p)


def test_run_duration_quantiles(spark, small):
    rows = reports.run_duration_quantiles_approx(spark, small).collect()
    groups = defaultdict(list)
    for r in read_table(spark, small, "runs").collect():
        if r.status == "FINISHED" and r.end_time is not None:
            groups[r.experiment].append((r.end_time - r.start_time).total_seconds())
    assert {r.experiment for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.experiment]
        assert r.runs == len(vals) and r.p50_s <= r.p95_s
        assert _rank_ok(vals, r.p50_s, 0.5) and _rank_ok(vals, r.p95_s, 0.95)


def test_export_log_records_match_python(spark, small):
    got = reports.export_log_records(spark, small).collect()
    targets = {t.app: t for t in read_table(spark, small, "log_targets").collect()}
    events = {e.event_id: e for e in read_table(spark, small, "log_events").collect()}
    want_ids = {i for i, e in events.items() if e.app in targets and targets[e.app].log_type is not None}
    assert sorted(r.event_id for r in got) == sorted(want_ids)
    for r in got:
        e, t = events[r.event_id], targets[events[r.event_id].app]
        body = json.dumps([{"id": str(e.event_id), "tracker": e.session_id, "level": e.level,
                            "category": t.category, "message": e.message}])
        text = f"POST\n{len(body)}\napplication/json\nx-ms-date:Sat, 01 Jan 2000 00:00:00 GMT\n/api/logs"
        sig = base64.b64encode(hmac.new(base64.b64decode(t.shared_key), text.encode(), hashlib.sha256).digest())
        assert (r.body, r.content_length, r.date, r.workspace_id, r.log_type) == (
            body, len(body), "Sat, 01 Jan 2000 00:00:00 GMT", t.workspace_id, t.log_type)
        assert r.authorization == f"SharedKey {t.workspace_id}:{sig.decode()}"


def test_sign_log_requests_headers_and_plan(spark, small):
    df = reports.sign_log_requests(spark, small)
    hosting = read_table(spark, small, "log_targets").filter(F.col("app") == "hosting").first()
    for r in df.limit(50).collect():
        assert r.headers == {"Content-Type": "application/json", "Authorization": r.authorization,
                             "Log-Type": hosting.log_type, "x-ms-date": r.date}
        assert json.loads(r.body)[0]["category"] == hosting.category
    plan = df._jdf.queryExecution().toString()
    assert hosting.shared_key not in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)


def test_results_table_reports(spark, small):
    n = read_table(spark, small, "observations").count()
    back = reports.read_back_results(spark, small)
    assert Counter((r.model_version, r.serving_datetime.astimezone(UTC)) for r in back.collect()) == Counter({
        ("10", reports.FIRST_SERVING): n, ("11", reports.SECOND_SERVING): n})
    widened = reports.append_results_evolving(spark, small)
    assert widened.columns[-1] == "leaf"
    leaves = Counter((r.model_version, r.leaf is None) for r in widened.collect())
    assert leaves[("10", True)] == n and leaves[("10", False)] == 0
    latest = reports.latest_prediction_per_observation(spark, small).collect()
    assert len(latest) == read_table(spark, small, "observations").select("obs_id").distinct().count()
    assert {(r.model_version, r.serving_datetime.astimezone(UTC)) for r in latest} == {("11", reports.SECOND_SERVING)}


def test_assemble_feature_vectors(spark, small):
    vectors = reports.assemble_feature_vectors(spark, small).collect()
    specimens = read_table(spark, small, "specimens").collect()
    usable = Counter(tuple(r[f] for f in MEASURES) for r in specimens if all(_finite(r[f]) for f in MEASURES))
    assert Counter(tuple(v.features) for v in vectors) == usable
    assert len({v.id for v in vectors}) == len(vectors)


def test_retrain_compare_production(spark, small):
    rows = {r.model: r for r in reports.retrain_compare_production(spark, small).collect()}
    nodes = nodes_from_rows(read_table(spark, small, "tree_nodes").filter(
        (F.col("model_name") == "petal_tree") & (F.col("version") == 11)).collect())
    clean = [r for r in read_table(spark, small, "specimens").collect()
             if _label(r.species) in KNOWN and all(_finite(r[f]) and r[f] > 0 for f in MEASURES)]
    hits = sum(_walk(nodes, r.asDict()) == _label(r.species) for r in clean)
    assert rows["production"].version == 11 and rows["production"].rows == len(clean)
    assert math.isclose(rows["production"].accuracy, hits / len(clean))
    assert rows["candidate"].accuracy >= max(0.95, rows["production"].accuracy)
    assert rows["candidate"].promote == (rows["candidate"].accuracy > rows["production"].accuracy)


def test_request_prediction_counts(spark, small):
    decoded = reports.decode_requests(spark, small).collect()
    nodes = nodes_from_rows(read_table(spark, small, "tree_nodes").filter(
        (F.col("model_name") == "petal_tree") & (F.col("version") == 10)).collect())
    want_n, want_req = Counter(), defaultdict(set)
    for r in decoded:
        p = _walk(nodes, {f: (float("nan") if r[f] is None else r[f]) for f in MEASURES})
        want_n[p] += 1
        want_req[p].add(r.request_id)
    got = {r.prediction: (r.n, r.requests) for r in reports.request_prediction_counts(spark, small).collect()}
    assert got == {p: (want_n[p], len(want_req[p])) for p in want_n}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_preview_returns_unchanged_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = Counter(map(repr, read_table(spark, data_dir, "specimens").collect()))
    for n in (0, 5, 10**6):
        got = reports.preview_rows(spark, data_dir, n)
        assert got.columns == [*MEASURES, "species"]
        shown = Counter(map(repr, got.collect()))
        assert shown.total() == min(n, stored.total()) and shown <= stored
