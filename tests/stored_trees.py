"""Stored trees as plain Python nodes, for walking them step by step in tests."""

from __future__ import annotations

from typing import NamedTuple


class Node(NamedTuple):
    node_id: int
    left_child: int
    right_child: int
    feature: str | None
    threshold: float | None
    prediction: str | None


def nodes_from_rows(rows) -> dict[int, Node]:
    return {r["node_id"]: Node(*(r[field] for field in Node._fields)) for r in rows}


def node_table(spark, nodes: dict[int, Node], name: str = "m", version: int = 1):
    return spark.createDataFrame(
        [(name, version, *n) for n in nodes.values()],
        "model_name string, version bigint, node_id int, left_child int, right_child int, feature string, "
        "threshold double, prediction string",
    )
