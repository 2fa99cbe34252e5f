"""Column expressions checked against Python's own implementations."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.stored_trees import Node, node_table
from treeline.functions.columns import canonical_label, utc_day, utc_hour
from treeline.operators.profile import exact_quantiles
from treeline.operators.scoring import score_with_tree


# Made-up log text for the test: quotes, backslashes, control characters,
# accents, CJK and characters above U+FFFF.
_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60) | st.sampled_from(
    ['say "hi"\\', "tab\there\nline", "Grüße, çà", "数据 😀  ", "\x00\x1f\x7f", "", " "]
)


def test_canonical_label(spark):
    raw = [" Alba", "LUTEA ", "　rubra\t", "nivea", "", None, "unknown"]
    df = spark.createDataFrame([(x,) for x in raw], "s string")
    got = [r[0] for r in df.select(canonical_label("s")).collect()]
    assert got == ["alba", "lutea", "rubra", "nivea", "", None, "unknown"]


def test_utc_day_and_hour_ignore_session_zone(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d"] == dt.date(2026, 3, 1)
    assert row["h"] == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _numpy_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_exact_quantiles_small_cases(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("b", 5.0)] + [("c", v) for v in (2.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r["k"]: (r["n"], r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["k"]).collect()}
    assert got["a"] == (4, 1.75, 2.5, 4.75)
    assert got["b"] == (1, 5.0, 5.0, 5.0)
    assert got["c"] == (3, 2.0, 2.0, 2.0)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(-50, 50)), min_size=1, max_size=400))
def test_exact_quantiles_match_numpy(spark, pairs):
    rows = [(k, v / 10.0) for k, v in pairs]
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], accuracy=20).collect()}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k]
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert math.isclose(got[k][f"q{i}"], _numpy_quantile(vals, p), rel_tol=1e-12, abs_tol=1e-12)


def _random_tree(rng: random.Random, depth: int = 5):
    nodes = {}
    features = ("sepal_length", "sepal_width", "petal_length", "petal_width")

    def grow(d):
        nid = len(nodes)
        nodes[nid] = None
        if d == depth or rng.random() < 0.25:
            nodes[nid] = Node(nid, -1, -1, None, None, rng.choice(["alba", "lutea", "rubra"]))
            return nid
        left = grow(d + 1)
        right = grow(d + 1)
        nodes[nid] = Node(nid, left, right, rng.choice(features), round(rng.uniform(0, 8), 1), "alba")
        return nid

    grow(0)
    return nodes


def _walk(nodes, row):
    n = nodes[0]
    while n.left_child != -1:
        v = row[n.feature]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        n = nodes[n.left_child] if v <= n.threshold else nodes[n.right_child]
    return n.prediction


def test_tree_scores_match_python_walk(spark):
    rng = random.Random(11)
    specials = [None, float("nan"), float("inf"), float("-inf"), 0.0]
    cols = ("sepal_length", "sepal_width", "petal_length", "petal_width")
    for _ in range(3):
        nodes = _random_tree(rng)
        thresholds = [n.threshold for n in nodes.values() if n.threshold is not None] or [1.0]
        rows = []
        for i in range(300):
            vals = []
            for _ in cols:
                r = rng.random()
                vals.append(rng.choice(specials) if r < 0.05 else rng.choice(thresholds) if r < 0.3 else round(rng.uniform(0, 8), 1))
            rows.append((i, *vals))
        df = spark.createDataFrame(rows, "i long, " + ", ".join(f"{c} double" for c in cols))
        got = {r["i"]: r["p"] for r in score_with_tree(df, node_table(spark, nodes), "m", 1, "p").collect()}
        for i, *vals in rows:
            assert got[i] == _walk(nodes, dict(zip(cols, vals))), (i, vals)


def test_exact_quantiles_of_continuous_values(spark):
    df = spark.range(200_000).selectExpr("if(id % 3 = 0, 'a', 'b') AS k", "pmod(xxhash64(id), 1000003) / 7.0 + id / 1e6 AS value")
    rows = df.toPandas()
    got = {r["k"]: r for r in exact_quantiles(df.repartition(7), ["k"]).collect()}
    for k, values in rows.groupby("k")["value"]:
        assert got[k]["n"] == len(values)
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert math.isclose(got[k][f"q{i}"], _numpy_quantile(values, p), rel_tol=1e-12)
