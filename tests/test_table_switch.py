"""Tables are replaced together or not at all, wherever a job stops."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from treeline.plans import jobs
from treeline.sources.once import OnceFolder
from treeline.sources.tables import Workspace

SPECIMENS = "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"


class Stop(Exception):
    pass


def specimens(spark, n, width):
    return spark.createDataFrame([(float(i + 1), 2.0, 3.0, width, "alba") for i in range(n)], SPECIMENS)


def test_a_stop_at_any_step_leaves_the_old_tables_paired(spark, monkeypatch):
    ws = Workspace(spark)
    jobs.ingest(ws, specimens(spark, 5, 1.0))
    jobs.publish_feature_tables(ws)
    before = {t: sorted(map(tuple, ws.read(t).collect())) for t in (jobs.FEATURES, jobs.TARGET)}
    jobs.ingest(ws, specimens(spark, 9, 2.0))
    # Every write to the catalog and to the list of tables is a step at which the job may stop.
    steps = [(Workspace, "_store"), (OnceFolder, "create")]
    stopped = 0
    for after in (False, True):
        for nth in range(1, 6):
            seen = 0
            with monkeypatch.context() as patch:
                for owner, name in steps:
                    def stopping(self, *args, original=getattr(owner, name), **named):
                        nonlocal seen
                        seen += 1
                        if seen == nth and not after:
                            raise Stop
                        done = original(self, *args, **named)
                        if seen == nth and after and nth < 5:
                            raise Stop
                        return done
                    patch.setattr(owner, name, stopping)
                try:
                    jobs.publish_feature_tables(ws)
                except Stop:
                    stopped += 1
                    again = Workspace(spark, ws.database, ws.location)
                    assert {t: sorted(map(tuple, again.read(t).collect())) for t in before} == before
    assert stopped == 9
    features, target = ws.read_together(jobs.FEATURES, jobs.TARGET)
    assert features.join(target, "id").filter("petal_width = 2").count() == 9


def test_readers_see_one_moment(spark):
    ws = Workspace(spark)
    ws.overwrite_together({"a": spark.range(1), "b": spark.range(1)})
    held = Workspace(spark, ws.database, ws.location).read_together("a", "b")
    Workspace(spark, ws.database, ws.location).overwrite_together({"a": spark.range(2), "b": spark.range(2)})
    assert [t.count() for t in held] == [1, 1]
    assert [t.count() for t in ws.read_together("a", "b")] == [2, 2]
    assert not ws.exists("c")
    with pytest.raises(KeyError):
        ws.read("c")


def test_versions_claimed_at_the_same_time_differ(spark):
    ws = Workspace(spark)
    ws.overwrite(spark.createDataFrame([("m", 7), ("other/name", 2)], "name string, version bigint"), jobs.VERSIONS)
    with ThreadPoolExecutor(4) as pool:
        claimed = list(pool.map(lambda _: jobs.claim_version(ws, "m"), range(8)))
    assert sorted(claimed) == list(range(8, 16))
    assert jobs.claim_version(ws, "other/name") == 3 and jobs.claim_version(ws, "new") == 1


def test_a_name_is_taken_once(spark, tmp_path):
    folder = OnceFolder(spark, str(tmp_path / "new"))
    assert folder.names() == []
    assert folder.create("1", "first ü") and not folder.create("1", "second")
    assert folder.read("1") == "first ü" and folder.names() == ["1"]


def test_two_trainings_at_once_register_two_versions(spark):
    ws = Workspace(spark)
    rows = specimens(spark, 20, 1.0).withColumn("species", F.when(F.col("sepal_length") > 9, "lutea").otherwise("alba"))
    jobs.ingest(ws, rows)
    jobs.publish_feature_tables(ws)
    jobs.seed_registry(
        ws, spark.createDataFrame([], "run_id string, experiment string, status string, start_time timestamp, "
                                      "end_time timestamp, params map<string,string>"),
        spark.createDataFrame([], "name string, version bigint, stage string, run_id string, source string, created_at timestamp"),
        spark.createDataFrame([], "model_name string, version bigint, node_id int, left_child int, right_child int, "
                                  "feature string, threshold double, prediction string, n_train bigint, impurity double"))
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(lambda _: jobs.train_and_register(ws, "m"), range(2)))
    assert {r.version for r in results} == {1, 2} and {r.training_accuracy for r in results} == {1.0}
    assert {r.version for r in ws.read(jobs.VERSIONS).collect()} == {1, 2}
