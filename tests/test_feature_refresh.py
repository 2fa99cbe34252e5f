"""Refreshing the feature and target tables from a new delivery."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import _norm
from treeline.operators import features as feat
from treeline.plans import jobs
from treeline.sources.tables import Workspace, read_table

SCHEMA = "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
NAN = float("nan")


def row_of(r):
    return tuple(_norm(r[c]) for c in jobs.SPECIMEN_COLUMNS)


def published(spark, delivery):
    ws = Workspace(spark)
    jobs.ingest(ws, delivery)
    jobs.publish_feature_tables(ws)
    return ws


def stored(ws):
    features, target = ws.read_together(jobs.FEATURES, jobs.TARGET)
    assert features.count() == target.count()
    return {r.id: row_of(r) for r in features.join(target, "id").collect()}


def check_refresh(ws, delivery, used):
    """One refresh against the counts of each row before and now; returns its rows."""
    before = stored(ws)
    out = jobs.refresh_feature_tables(ws, delivery).collect()
    assert len({r.id for r in out}) == len(out)
    had, has = Counter(before.values()), Counter(map(row_of, delivery.collect()))
    found = {s: Counter(row_of(r) for r in out if r.status == s) for s in ("kept", "new", "removed")}
    assert found == {"kept": had & has, "new": has - had, "removed": had - has}
    for r in out:
        assert r.id not in used if r.status == "new" else before[r.id] == row_of(r)
    assert stored(ws) == {r.id: row_of(r) for r in out if r.status != "removed"}
    used.update(r.id for r in out)
    return out


@pytest.mark.parametrize("bits", [0, 2, 20])
def test_copies_nulls_and_nans(spark, monkeypatch, bits):
    monkeypatch.setattr(feat, "MATCHED_BITS", bits)
    a, b, c = (1.0, 2.0, 3.0, 4.0, "alba"), (None, NAN, 3.0, 4.0, None), (1.0, 2.0, 3.0, 4.0, "Alba ")
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA).repartition(3)
    ws = published(spark, frame([a] * 9 + [b] * 2 + [c]))
    used = set(stored(ws))
    check_refresh(ws, frame([a] * 4 + [b] * 5), used)
    check_refresh(ws, frame([a] * 7 + [c] * 2), used)
    check_refresh(ws, frame([]), used)
    check_refresh(ws, frame([a, b]), used)


def test_same_delivery_again_changes_no_id(spark, odd):
    specimens = read_table(spark, odd, "specimens")
    ws = published(spark, specimens.distinct().filter("NOT species <=> 'lutea'"))
    used, delivery = set(stored(ws)), specimens.filter("NOT species <=> 'alba'")
    check_refresh(ws, delivery, used)
    before = stored(ws)
    assert {r.status for r in check_refresh(ws, delivery, used)} == {"kept"}
    assert stored(ws) == before


def test_failed_refresh_leaves_both_tables(spark, small, monkeypatch):
    specimens = read_table(spark, small, "specimens")
    ws = published(spark, specimens)
    before = stored(ws)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "project_target", stop)
    with pytest.raises(RuntimeError):
        jobs.refresh_feature_tables(ws, specimens.limit(5))
    assert stored(ws) == before
