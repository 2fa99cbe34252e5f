"""Streams stopped and restarted over a landing folder give each row exactly once."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import _norm
from treeline.functions.trees import load_forest
from treeline.operators import requests
from treeline.operators.quality import first_deliveries
from treeline.sources.tables import read_table
from treeline.streaming import jobs as streams

UTC = dt.timezone.utc


def _land(df, order: str, parts: int) -> list:
    """Splits ``df`` into ``parts`` slices of rows in ``order``."""
    n = df.count()
    ranked = df.orderBy(order).collect()
    size = -(-n // parts)
    slices = [ranked[i:i + size] for i in range(0, n, size)]
    return slices


def _write_slice(spark, rows, schema, folder: str, i: int) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice{i:03d}")


def _counter(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def test_scoring_stream_survives_restarts(spark, small):
    base = tempfile.mkdtemp(prefix="stream-score-")
    obs = read_table(spark, small, "observations")
    mv, tn = read_table(spark, small, "model_versions"), read_table(spark, small, "tree_nodes")
    slices = _land(obs, "loaded_at", 4)
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    # Deliver the files in three steps, restarting the stream after each,
    # then restart once more with nothing new.
    for step in ([0], [1, 2], [3], []):
        for i in step:
            _write_slice(spark, slices[i], obs.schema, landing, i)
        streams.stream_score_observations(spark, f"{landing}/*", sink, ckpt, mv, tn,
                                          files_per_batch=1).awaitTermination()
    out = spark.read.parquet(sink).collect()
    cols = ["obs_id", "loaded_at", "sepal_length", "petal_width"]
    assert _counter(out, cols) == _counter(obs.collect(), cols)
    assert {r.model_version for r in out} == {"10"}


def test_first_delivery_stream_keeps_earliest_rows(spark, small):
    base = tempfile.mkdtemp(prefix="stream-first-")
    obs = read_table(spark, small, "observations")
    slices = _land(obs, "loaded_at", 3)
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    for step in ([0], [1], [2], []):
        for i in step:
            _write_slice(spark, slices[i], obs.schema, landing, i)
        streams.stream_first_deliveries(spark, f"{landing}/*", sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).drop("batch_id")
    cols = obs.columns
    assert _counter(got.collect(), cols) == _counter(first_deliveries(obs).collect(), cols)


def test_first_delivery_stream_reads_and_shuffles_a_batch_once(spark, small):
    base = tempfile.mkdtemp(prefix="stream-once-")
    obs = read_table(spark, small, "observations").orderBy("obs_id", "loaded_at").limit(50)
    without_id = obs.limit(1).withColumn("obs_id", F.lit(None).cast("bigint"))
    obs.union(obs).union(without_id).write.parquet(f"{base}/landing")
    query = streams.stream_first_deliveries(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt")
    query.awaitTermination()
    got = spark.read.parquet(f"{base}/sink").drop("batch_id")
    assert _counter(got.collect(), obs.columns) == _counter(first_deliveries(obs).collect(), obs.columns)
    plan = query._jsq.explainInternal(False)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_request_stream_answers_each_id_once(spark, small):
    base = tempfile.mkdtemp(prefix="stream-req-")
    reqs = read_table(spark, small, "scoring_requests")
    mv, tn = read_table(spark, small, "model_versions"), read_table(spark, small, "tree_nodes")
    slices = _land(reqs, "received_at", 3)
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    for step in ([0, 1], [2], []):
        for i in step:
            _write_slice(spark, slices[i], reqs.schema, landing, i)
        streams.stream_answer_requests(spark, f"{landing}/*", sink, ckpt, mv, tn,
                                       files_per_batch=1).awaitTermination()
    got = spark.read.parquet(sink).collect()
    assert len(got) == len({r.request_id for r in got}) == reqs.select("request_id").distinct().count()
    forest = load_forest(tn, "petal_tree", [10])
    batch = requests.answer_requests(requests.parse_requests(requests.first_deliveries(reqs)),
                                     forest, forest.root("petal_tree", 10), keep=("received_at",)).collect()
    cols = ["request_id", "received_at", "ok", "error", "response"]
    assert _counter(got, cols) == _counter(batch, cols)


def test_prediction_count_stream_resumes_its_state(spark, small):
    base = tempfile.mkdtemp(prefix="stream-counts-")
    obs = read_table(spark, small, "observations")
    mv, tn = read_table(spark, small, "model_versions"), read_table(spark, small, "tree_nodes")
    slices = _land(obs, "loaded_at", 2)
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    for step in ([0], [1]):
        for i in step:
            _write_slice(spark, slices[i], obs.schema, landing, i)
        streams.stream_prediction_counts(spark, f"{landing}/*", sink, ckpt, mv, tn).awaitTermination()
    got = {(r.window_start, r.prediction): r.n for r in streams.current_counts(spark, sink).collect()}
    from treeline.functions.columns import utc_hour
    from treeline.operators.scoring import score_with_tree

    want = score_with_tree(obs.filter(F.col("observed_at").isNotNull()), tn, "petal_tree", 11).groupBy(
        utc_hour("observed_at").alias("w"), "prediction").count().collect()
    assert got == {(r.w, r.prediction): r["count"] for r in want}


def test_log_export_stream_signs_each_event_once(spark, small):
    import base64
    import hashlib
    import hmac

    base = tempfile.mkdtemp(prefix="stream-logs-")
    events = read_table(spark, small, "log_events")
    targets = read_table(spark, small, "log_targets")
    slices = _land(events, "logged_at", 3)
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    clock = iter([dt.datetime(2026, 9, 1, h, tzinfo=UTC) for h in range(10)])
    for step in ([0], [1, 2], []):
        for i in step:
            _write_slice(spark, slices[i], events.schema, landing, i)
        streams.stream_export_logs(spark, f"{landing}/*", sink, ckpt, targets, files_per_batch=1,
                                   clock=lambda: next(clock)).awaitTermination()
    got = spark.read.parquet(sink).collect()
    keys = {t.app: t for t in targets.collect()}
    exportable = {r.event_id for r in events.collect() if keys.get(r.app) and keys[r.app].log_type is not None}
    assert sorted(r.event_id for r in got) == sorted(exportable)
    for r in got:
        target = next(t for t in keys.values() if t.workspace_id == r.workspace_id)
        text = f"POST\n{r.content_length}\napplication/json\nx-ms-date:{r.date}\n/api/logs"
        sig = base64.b64encode(hmac.new(base64.b64decode(target.shared_key), text.encode(), hashlib.sha256).digest())
        assert r.authorization == f"SharedKey {r.workspace_id}:{sig.decode()}"
        assert r.content_length == len(r.body)


def test_count_stream_writes_only_what_a_batch_changes(spark, small):
    base = tempfile.mkdtemp(prefix="stream-hours-")
    mv, tn = read_table(spark, small, "model_versions"), read_table(spark, small, "tree_nodes")
    obs = read_table(spark, small, "observations").filter("observed_at is not null").limit(200)
    first = obs.orderBy("observed_at").limit(1)
    written = []
    for i, rows in enumerate((obs, first, first.limit(0))):
        _write_slice(spark, rows.collect(), obs.schema, f"{base}/landing", i)
        streams.stream_prediction_counts(spark, f"{base}/landing/*", f"{base}/sink", f"{base}/ckpt", mv, tn).awaitTermination()
        written.append(spark.read.parquet(f"{base}/sink").count())
    assert written[1] == written[2] == written[0] + 1
    assert streams.current_counts(spark, f"{base}/sink").agg(F.sum("n")).first()[0] == 201


def test_a_million_remembered_ids_lie_on_disk(spark):
    base = tempfile.mkdtemp(prefix="stream-ids-")
    body = "cast(null as string) as body"
    ids = spark.range(1_000_000).selectExpr(
        "id as request_id", "'cl-1' as client_id", "timestamp'2026-03-01' as sent_at", "timestamp'2026-03-01' as received_at", body)
    tree = spark.createDataFrame([("m", 1, 0, -1, -1, None, None, "x")], "model_name string, version bigint, node_id int, "
                                 "left_child int, right_child int, feature string, threshold double, prediction string")
    versions = spark.createDataFrame([("m", 1, "None")], "name string, version bigint, stage string")
    for rows in (ids, ids.filter("request_id % 100 = 0").union(ids.limit(1).selectExpr("request_id - 1", "client_id", "sent_at", "received_at", body))):
        rows.write.mode("append").parquet(f"{base}/landing")
        streams.stream_answer_requests(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt", versions, tree, "m").awaitTermination()
    assert spark.read.parquet(f"{base}/sink").count() == 1_000_001
    assert list(Path(base, "ckpt", "state").rglob("*.zip")) or list(Path(base, "ckpt", "state").rglob("*.changelog"))
    assert spark.conf.get(streams.STATE_PROVIDER).endswith("HDFSBackedStateStoreProvider")
