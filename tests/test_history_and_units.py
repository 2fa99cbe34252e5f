"""Prediction history and repaired units against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from math import isfinite, sqrt
from statistics import median

import pytest

from tests.compare import assert_rows_close, spark_rows, _norm
from tests.test_model_care import MEASURES, UTC, folder, stored_trees, walked
from treeline.plans import jobs, reports
from treeline.sources.tables import Workspace, read_table


def test_history(spark, folder):
    trees, runs = stored_trees(spark, folder), reports.MONTHLY_RUNS
    deliveries = defaultdict(list)
    for r in read_table(spark, folder, "observations").collect():
        deliveries[r.obs_id].append((r.loaded_at.astimezone(UTC), r))
    want = Counter()
    for obs_id, rows in deliveries.items():
        said = []
        for at, version in runs:
            if known := [pair for pair in rows if pair[0] < at]:
                said.append((at, walked(trees["petal_tree", version], max(known, key=lambda pair: pair[0])[1])))
        stretches = [(prediction, [at for at, _ in run]) for prediction, run in groupby(said, lambda pair: pair[1])]
        for (prediction, times), after in zip(stretches, [*stretches[1:], None]):
            want[tuple(map(_norm, (obs_id, prediction, times[0], after and after[1][0], len(times))))] += 1
    assert want and spark_rows(reports.build_prediction_history(spark, folder)) == want


def test_a_run_is_recorded_once_and_in_order(spark, small):
    ws, tables = Workspace(spark), [read_table(spark, small, t) for t in ("observations", "tree_nodes")]
    (first, _), (second, version) = reports.MONTHLY_RUNS[2:4]
    before = spark_rows(jobs.record_predictions(ws, *tables, "petal_tree", version, second))
    assert spark_rows(jobs.record_predictions(ws, *tables, "petal_tree", version, second)) == before
    with pytest.raises(ValueError):
        jobs.record_predictions(ws, *tables, "petal_tree", version, first)
    assert spark_rows(ws.read(jobs.HISTORY)) == before


def repaired(rows):
    def usable(value):
        return value is not None and isfinite(value) and value > 0

    def label(row):
        return row.species and row.species.strip().lower()

    known = ("alba", "lutea", "rubra", "nivea")
    values = defaultdict(list)
    for r in rows:
        for c in MEASURES:
            if label(r) in known and usable(r[c]):
                values[label(r), c].append(r[c])
    limits = {key: median(found) * sqrt(10) for key, found in values.items()}
    for r in rows:
        wrong = [c for c in MEASURES if usable(r[c]) and r[c] > limits.get((label(r), c), float("inf"))]
        yield (*(r[c] / 10 if c in wrong else r[c] for c in MEASURES), r.species, wrong)


def test_units(spark, folder):
    specimens = read_table(spark, folder, "specimens")
    want = Counter(tuple(map(_norm, row)) for row in repaired(specimens.collect()))
    assert_rows_close(spark_rows(reports.repair_specimen_units(spark, folder)), want)


def test_units_of_made_up_rows(spark):
    # Made up for the test: one value in millimetres, odd labels and values, and no rows at all.
    rows = [(5.0, 3.0, 1.0, 0.2, "alba")] * 4 + [
        (50.0, 3.0, -1.0, None, " ALBA\u00a0"), (50.0, 3.0, 1.0, 0.2, "other"), (float("inf"), float("nan"), 1.0, 2.0, "alba"), (50.0, 3.0, 1.0, 0.2, None),
    ]
    specimens = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in MEASURES) + ", species string")
    ws = Workspace(spark)
    got = jobs.repair_specimens(ws, specimens)
    assert sorted((r.repaired, r.species) for r in got.collect() if r.repaired) == [
        (["petal_width"], "alba"), (["sepal_length"], " ALBA\u00a0"),
    ]
    jobs.publish_feature_tables(ws, raw=jobs.REPAIRED)
    assert ws.read(jobs.FEATURES).count() == len(rows)
    assert jobs.repair_specimens(ws, specimens.limit(0)).count() == 0
