"""Cuts stored trees down to the smallest ones that predict labelled rows best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.trees import NODE, TREE, Forest, load_forest


def _visits(rows: DataFrame, forest: Forest) -> pd.DataFrame:
    """How many rows pass or reach each node, and for how many its prediction is right: one row a node."""
    equal = rows.groupBy("label", *[F.col(f).cast("double").alias(f) for f in forest.features]).agg(F.count(F.lit(1)).alias("rows"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passed, right = np.zeros((2, len(forest.inner)), np.int64)
        for batch in batches:
            values, labels, n = batch[forest.features].to_numpy(float), batch["label"].to_numpy(), batch["rows"].to_numpy()
            for root in forest.roots.values():
                at, left = np.full(len(batch), root), np.arange(len(batch))
                while len(left):
                    np.add.at(passed, at, n[left])
                    np.add.at(right, at, n[left] * (forest.prediction[at] == labels[left]))
                    value, threshold = values[left, forest.feature[at]], forest.threshold[at]
                    after = forest.child[at, (value > threshold).astype(np.int64)]
                    on = forest.inner[at] & ~np.isnan(value) & ~np.isnan(threshold) & (after >= 0)
                    at, left = after[on], left[on]
        node = np.flatnonzero(passed)
        yield pd.DataFrame({"node": node, "passed": passed[node], "right": right[node]})

    counted = equal.mapInPandas(count, "node bigint, passed bigint, right bigint")
    return counted.groupBy("node").agg(F.sum("passed").alias("passed"), F.sum("right").alias("right")).toPandas()


def prune_trees(tree_nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Every stored tree with inner nodes turned into leaves where that costs no right prediction.

    ``rows`` have a ``label`` and the features. Of all trees that can be cut from
    one, the result predicts the most rows right and, among those, has the fewest
    nodes. Returns the remaining node rows with ``rows``, how many reach each. A
    walk that a missing value, feature or threshold ends at an inner node is wrong there.
    """
    forest = load_forest(tree_nodes)
    passed, right = np.zeros((2, len(forest.inner)), np.int64)
    seen = _visits(rows, forest) if forest.roots else pd.DataFrame({"node": [], "passed": [], "right": []}, dtype=np.int64)
    passed[seen["node"]], right[seen["node"]] = seen["passed"], seen["right"]
    leaf = ~forest.inner
    for depth in range(forest.depth.max(), -1, -1):  # children before their parents
        level = np.flatnonzero((forest.depth == depth) & forest.inner)
        below = right[forest.child[level]].sum(axis=1)  # a missing child is the entry at -1, which no row reaches
        leaf[level] = right[level] >= below
        right[level] = np.maximum(right[level], below)
    names, versions = zip(*forest.roots) if forest.roots else ((), ())
    level, tree, found = np.array(list(forest.roots.values()), np.int64), np.arange(len(names)), []
    while len(level):
        found.append(pd.DataFrame({
            "model_name": np.array(names, object)[tree], "version": np.array(versions, np.int64)[tree],
            "node_id": forest.node_id[level], "_leaf": leaf[level], "rows": passed[level],
        }))
        below, tree = forest.child[level[~leaf[level]]].ravel(), np.repeat(tree[~leaf[level]], 2)
        level, tree = below[below >= 0], tree[below >= 0]
    schema = "model_name string, version bigint, node_id int, _leaf boolean, rows bigint"
    spark = tree_nodes.sparkSession
    kept = spark.createDataFrame(pd.concat(found), schema) if found else spark.createDataFrame([], schema)
    nodes = tree_nodes.select(*TREE, *NODE).dropDuplicates([*TREE, "node_id"]).join(kept, [*TREE, "node_id"])
    as_stored = ~F.col("_leaf") | (F.col("left_child") == -1)  # what was a leaf before stays as stored
    return nodes.select(
        *TREE, "node_id", *[F.when(as_stored, F.col(c)).otherwise(-1).alias(c) for c in ("left_child", "right_child")],
        *[F.when(as_stored, F.col(c)).alias(c) for c in ("feature", "threshold")], "prediction", "rows",
    )
