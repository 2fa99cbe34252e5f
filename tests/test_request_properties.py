"""Request validation against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from treeline.operators import requests

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def python_reason(body):
    if body is None:
        return "null_body"
    try:
        v = json.loads(body)
    except ValueError:
        return "malformed_json"
    if (not isinstance(v, dict) or not isinstance(v.get("columns"), list) or not isinstance(v.get("data"), list)
            or any(not isinstance(r, list) for r in v["data"])):
        return "bad_shape"
    cols, data = v["columns"], v["data"]
    if len(cols) != len(set(cols)):
        return "repeated_column"
    if not all(m in cols for m in MEASURES):
        return "missing_column"
    if any(len(r) != len(cols) for r in data):
        return "ragged_row"
    if any(not (x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))) for r in data for x in r):
        return "bad_value"
    if "index" in v:
        idx = v["index"]
        if (not isinstance(idx, list) or len(idx) != len(data)
                or any(not isinstance(i, int) or isinstance(i, bool) for i in idx)):
            return "index_mismatch"
    return None


# Made-up request bodies for the test.
_value = st.one_of(st.none(), st.integers(-1000, 1000), st.floats(-100, 100, allow_nan=False).map(lambda f: round(f, 2)),
                   st.booleans(), st.text(max_size=3), st.lists(st.integers(), max_size=2))
_name = st.sampled_from(MEASURES + ["stem_length", "x"])


@st.composite
def bodies(draw):
    kind = draw(st.sampled_from(["valid", "valid", "valid", "noise", "truncated", "null", "array"]))
    if kind == "null":
        return None
    if kind == "array":
        return json.dumps(draw(st.lists(st.integers(), max_size=3)))
    cols = draw(st.permutations(MEASURES)) if draw(st.booleans()) else draw(st.lists(_name, min_size=3, max_size=6))
    cols = list(cols) + draw(st.lists(_name, max_size=1))
    n = draw(st.integers(0, 4))
    width = len(cols)
    rows = []
    for _ in range(n):
        w = width if draw(st.integers(0, 9)) else draw(st.integers(0, width + 1))
        clean = draw(st.integers(0, 4))
        rows.append([draw(_value) if not clean else draw(st.floats(0, 10, allow_nan=False)) for _ in range(w)])
    obj = {"columns": cols, "data": rows}
    choice = draw(st.integers(0, 5))
    if choice == 1:
        obj["index"] = list(range(n))
    elif choice == 2:
        obj["index"] = draw(st.lists(st.one_of(st.integers(0, 99), st.floats(0, 5).map(lambda f: round(f, 1)), st.none()),
                                     min_size=max(n - 1, 0), max_size=n + 1))
    elif choice == 3:
        obj["index"] = None
    elif choice == 4:
        del obj["data"]
    text = json.dumps(obj, separators=(",", ":") if draw(st.booleans()) else (", ", ": "))
    if kind == "truncated" and text:
        text = text[: draw(st.integers(0, len(text) - 1))]
    return text


@settings(max_examples=6, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=40))
def test_reasons_match_python(spark, batch):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "cl-0", at, at, b) for i, b in enumerate(batch)]
    df = spark.createDataFrame(rows, "request_id bigint, client_id string, sent_at timestamp, "
                                     "received_at timestamp, body string")
    got = {r.request_id: r.reason for r in requests.parse_requests(df).select("request_id", "reason").collect()}
    assert got == {i: python_reason(b) for i, b in enumerate(batch)}


def _walk(nodes, row):
    n = nodes[0]
    while n.left_child != -1:
        if n.feature is None or n.threshold is None:
            return None
        v = row.get(n.feature)
        if v is None:
            return None
        n = nodes[n.left_child] if v <= n.threshold else nodes[n.right_child]
    return n.prediction


@settings(max_examples=4, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=40))
def test_answers_match_python(spark, small, batch):
    from pyspark.sql import functions as F

    from tests.stored_trees import nodes_from_rows
    from treeline.functions.trees import load_forest
    from treeline.sources.tables import read_table

    nodes = nodes_from_rows(read_table(spark, small, "tree_nodes").filter(
        (F.col("model_name") == "petal_tree") & (F.col("version") == 11)).collect())
    forest = load_forest(read_table(spark, small, "tree_nodes"), "petal_tree", [11])
    root = forest.root("petal_tree", 11)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, "cl-0", at, at, b) for i, b in enumerate(batch)],
                               "request_id bigint, client_id string, sent_at timestamp, "
                               "received_at timestamp, body string")
    got = {r.request_id: r for r in requests.answer_requests(requests.parse_requests(df), forest, root).collect()}
    for i, body in enumerate(batch):
        reason = python_reason(body)
        assert (got[i].ok, got[i].error) == (reason is None, reason)
        if reason is not None:
            assert got[i].response is None
            continue
        v = json.loads(body)
        cols, data = v["columns"], v["data"]
        want = {
            "columns": cols + ["prediction"],
            "index": v.get("index", list(range(len(data)))),
            "data": [row + [_walk(nodes, dict(zip(cols, row)))] for row in data],
        }
        assert json.loads(got[i].response) == want
