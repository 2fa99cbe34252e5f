"""Promotion, recall, restated counts and depth comparison against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.stored_trees import nodes_from_rows
from treeline.plans import jobs, reports
from treeline.sources.tables import Workspace, read_table

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
UTC = dt.timezone.utc


def walked(nodes, row):
    node = nodes[0]
    while node.left_child != -1:
        value = None if node.feature is None else row[node.feature]
        if value is None or value != value or node.threshold is None:
            return None
        node = nodes[node.left_child if value <= node.threshold else node.right_child]
    return node.prediction


def stored_trees(spark, folder):
    trees = defaultdict(list)
    for r in read_table(spark, folder, "tree_nodes").collect():
        trees[r.model_name, r.version].append(r)
    return {key: nodes_from_rows(rows) for key, rows in trees.items()}


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def restated(rows, nodes):
    def counts(days, used_before):
        found = Counter()
        for day in days:
            latest = {}
            for r in rows:
                if used_before(r, day) and (r.obs_id not in latest or r.loaded_at > latest[r.obs_id].loaded_at):
                    latest[r.obs_id] = r
            for r in latest.values():
                if r.observed_at is not None and r.observed_at.astimezone(UTC).date() == day:
                    found[r.site_code, day, walked(nodes, r)] += 1
        return found

    days = {r.observed_at.astimezone(UTC).date() for r in rows if r.observed_at}
    midnight = {day: dt.datetime.combine(day + dt.timedelta(1), dt.time(), UTC) for day in days}
    published = counts(days, lambda r, day: r.loaded_at.astimezone(UTC) < midnight[day])
    now = counts(days, lambda r, day: True)
    return {key: (published[key], now[key]) for key in published | now if published[key] != now[key]}, now


def test_restated_counts(spark, folder):
    obs = read_table(spark, folder, "observations")
    changes, now = restated(obs.collect(), stored_trees(spark, folder)["petal_tree", 11])
    ws, registry = Workspace(spark), [read_table(spark, folder, t) for t in ("model_versions", "tree_nodes")]
    for rows in (obs, obs.union(obs)):  # deliveries repeated exactly change nothing
        got = jobs.restate_site_day_counts(ws, rows, *registry, "petal_tree").collect()
        assert {(r.site_code, r.day, r.prediction): (r.published, r.restated) for r in got} == changes
        assert len(got) == len(changes)
        corrected = ws.read(jobs.SITE_DAY_COUNTS).collect()
        assert {(r.site_code, r.day, r.prediction): r.n for r in corrected} == now


def test_recall(spark, folder):
    versions = read_table(spark, folder, "model_versions").collect()
    trees = stored_trees(spark, folder)
    want = Counter()
    for r in read_table(spark, folder, "observations").collect():
        named = [v for v in versions if v.name == r.model_name]
        fits = [v.version for v in named if (str(v.version) == str(int(r.model_selector)) if r.model_selector.isdigit()
                                             else v.stage == r.model_selector)]
        if r.model_name == "petal_tree" and fits and max(fits) == 11:
            old, new = walked(trees["petal_tree", 11], r), walked(trees["petal_tree", 8], r)
            want[r.obs_id, r.loaded_at, old, new, 8, old != new] += 1
    assert Counter(map(tuple, reports.recall_model_version(spark, folder).collect())) == want


def test_recall_appends_once_and_needs_a_fallback(spark, small):
    ws = reports._registry(spark, small)
    jobs.serve_own_models(ws, read_table(spark, small, "observations"), reports.FIRST_SERVING)
    before = ws.read(jobs.RESULTS).count(), ws.listing()
    with pytest.raises(LookupError):
        jobs.recall_version(ws, "mini_tree", 1)
    assert (ws.read(jobs.RESULTS).count(), ws.listing()) == before
    recalled = jobs.recall_version(ws, "petal_tree", 11).count()
    assert recalled and ws.read(jobs.RESULTS).count() == before[0] + recalled
    again = jobs.recall_version(ws, "petal_tree", 11).count()
    assert again == recalled and ws.read(jobs.RESULTS).count() == before[0] + recalled
    stage = ws.read(jobs.VERSIONS).filter("name = 'petal_tree' and version = 11").first().stage
    assert stage == "Archived"


def test_lifecycle_reports(spark, small):
    scored = reports.score_feature_table(spark, small)
    nodes = stored_trees(spark, small)["petal_tree", 10]
    rows = scored.collect()
    assert len({r.id for r in rows}) == len(rows) == read_table(spark, small, "specimens").count()
    assert {(r.model_name, r.model_version) for r in rows} == {("petal_tree", "10")}
    assert all(r.prediction == walked(nodes, r) for r in rows)
    again = reports.retrain_and_rescore(spark, small)
    assert again.count() == read_table(spark, small, "observations").count()
    assert {r.model_version for r in again.select("model_version").distinct().collect()} == {"13"}
