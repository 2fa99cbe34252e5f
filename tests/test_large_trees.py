"""Every way of using a stored tree gives the same classes, whatever the tree's size."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.stored_trees import Node, node_table
from treeline.functions.trees import Forest, load_forest
from treeline.operators import requests, scoring
from treeline.streaming import jobs as streams

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def grown(leaves: int, chain: int = 0, seed: int = 1) -> dict[int, Node]:
    """A random tree with the given number of leaves; ``chain`` nests that many splits on one side."""
    pick, nodes, waiting = random.Random(seed), {}, [(0, leaves, chain)]
    while waiting:
        at, n, nested = waiting.pop()
        if n == 1:
            nodes[at] = Node(at, -1, -1, None, None, f"class {pick.randrange(50)}")
            continue
        left = 1 if nested else pick.randint(1, n - 1) if n < 8 else n // 2
        a, b = len(nodes) + len(waiting) + 1, len(nodes) + len(waiting) + 2
        nodes[at] = Node(at, a, b, pick.choice(MEASURES), pick.uniform(0, 8), "inner")
        waiting += [(a, left, 0), (b, n - left, max(0, nested - 1))]
    return nodes


def walked(nodes, row):
    node, depth = nodes[0], 0
    while node.left_child != -1:
        value = row[node.feature]
        if value is None or value != value:
            return None, None, None
        node, depth = nodes[node.left_child if value <= node.threshold else node.right_child], depth + 1
    return node.node_id, depth, node.prediction


@pytest.mark.parametrize("nodes", [grown(7_500), grown(600, chain=400)], ids=["15,000 nodes", "400 levels"])
def test_all_scorers_agree(spark, tmp_path, nodes):
    pick = random.Random(2)
    odd = [None, float("nan"), float("inf"), float("-inf")]
    rows = [(i, "m", "1" if i % 3 else "Production", *(pick.choice(odd) if pick.random() < 0.02 else round(pick.uniform(0, 8), 3) for _ in MEASURES))
            for i in range(3_000)]
    obs = spark.createDataFrame(rows, "obs_id bigint, model_name string, model_selector string, " + ", ".join(f"{m} double" for m in MEASURES))
    tree = node_table(spark, nodes)
    versions = spark.createDataFrame([("m", 1, "Production")], "name string, version bigint, stage string")
    expected = {i: walked(nodes, dict(zip(MEASURES, values))) for i, _, _, *values in rows}
    classes = {i: leaf[2] for i, leaf in expected.items()}

    def classes_of(df):
        return {r.obs_id: r.prediction for r in df.select("obs_id", "prediction").collect()}

    assert classes_of(scoring.score_with_tree(obs, tree, "m", 1)) == classes
    assert classes_of(scoring.score_by_model_key(obs, versions, tree)) == classes
    found = scoring.leaf_of(obs, tree, "m", 1).select("obs_id", "leaf", "depth", "prediction").collect()
    assert {r.obs_id: tuple(r)[1:] for r in found} == expected
    both = scoring.version_disagreement(obs, tree.union(tree.withColumn("version", F.lit(2).cast("bigint"))), "m", 1, 2)
    assert both.filter("prediction_a is not null and not agree").isEmpty()

    finite = [(i, values) for i, _, _, *values in rows if all(v is None or abs(v) < 9 for v in values)]
    body = json.dumps({"columns": list(MEASURES), "index": [i for i, _ in finite], "data": [v for _, v in finite]})
    asked = spark.createDataFrame([(1, body), (2, "{"), (3, '{"columns": ["petal_width", "sepal_length", "sepal_width", "petal_length"], "data": []}')],
                                  "request_id bigint, body string").selectExpr(
        "request_id", "'cl-1' client_id", "timestamp'2026-03-01' sent_at", "timestamp'2026-03-01' received_at", "body")
    forest = load_forest(tree, "m", [1])
    answers = {r.request_id: r for r in requests.answer_requests(requests.parse_requests(asked), forest, forest.root("m", 1)).collect()}
    answer = json.loads(answers[1].response)
    assert dict(zip(answer["index"], (row[-1] for row in answer["data"]))) == {i: classes[i] for i, _ in finite}
    assert not answers[2].ok and json.loads(answers[3].response)["data"] == []

    asked.write.parquet(str(tmp_path / "in"))
    streams.stream_answer_requests(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"),
                                   versions, tree, "m", "1").awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {r.request_id: r.response for r in streamed} == {i: a.response for i, a in answers.items()}


def test_odd_trees(spark):
    leaf = {0: Node(0, -1, -1, None, None, "only")}
    inner = {0: Node(0, 7, 9, "petal_width", 1.0, "x"), 7: Node(7, -1, -1, None, None, "low"), 9: Node(9, 11, 12, None, 2.0, "x")}
    obs = spark.createDataFrame([(0.5,), (1.5,), (None,)], "petal_width double")
    for nodes, classes in ((leaf, ["only"] * 3), (inner, ["low", None, None])):
        got = scoring.score_with_tree(obs, node_table(spark, nodes), "m", 1).collect()
        assert [r.prediction for r in got] == classes
    with pytest.raises(LookupError):
        scoring.score_with_tree(obs, node_table(spark, leaf), "m", 2)
    with pytest.raises(ValueError):
        Forest(node_table(spark, {0: Node(0, 1, 1, "petal_width", 1.0, "x"), 1: Node(1, 0, 0, "petal_width", 1.0, "x")}).toPandas())


def test_long_requests_are_answered(spark):
    leaf = Forest(node_table(spark, {0: Node(0, -1, -1, None, None, "only")}).toPandas())
    row = [1.5, 2, 3, None]
    many = {"columns": list(MEASURES), "index": list(range(100_000)), "data": [row] * 100_000}
    wide = {"columns": [*MEASURES, *(f"c{i}" for i in range(5_000))], "data": [row + [-1.5e-7, None] * 2_500]}
    bodies = [many, wide, {**many, "index": [0.5] * 100_000}, {**wide, "data": [row + ["1"] * 5_000]}, {**wide, "data": [row + [True] * 5_000]}]
    asked = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "request_id bigint, body string")
    got = {r.request_id: r for r in requests.answer_requests(requests.parse_requests(asked), leaf, 0).collect()}
    assert [got[i].error for i in range(5)] == [None, None, "index_mismatch", "bad_value", "bad_value"]
    assert len(json.loads(got[0].response)["data"]) == 100_000
    assert json.loads(got[1].response)["data"][0][-1] == "only"
