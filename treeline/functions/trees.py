"""Decision trees stored as node rows, walked as flat arrays.

A stored tree is a set of rows ``(node_id, left_child, right_child, feature,
threshold, prediction)``: node 0 is the root, a row goes to ``left_child``
when ``feature <= threshold`` and to ``right_child`` otherwise, and a node
whose ``left_child`` is -1 is a leaf. A null or NaN value met at a tested node
ends the walk with null, as does a node without a feature or threshold;
+Infinity goes right and -Infinity left.

A :class:`Forest` holds any number of such trees in a few arrays, one entry a
node. Rows are scored in Arrow batches: all rows of a batch take one step at a
time, each from its own node, so one tree of any size and many trees at once cost
a row the same, the length of its path. Scoring adds no join and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREE = ("model_name", "version")
NODE = ("node_id", "left_child", "right_child", "feature", "threshold", "prediction")
LEAF = "leaf int, depth int, prediction string"


class Forest:
    """Stored trees as arrays with one entry a node, and one more, at -1, for walks that ended without a leaf.

    The arrays are held by the driver and by every task that scores. So is a
    fitted model by the library that fits it, so any tree that can be trained can
    be walked.
    """

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.drop_duplicates([*TREE, "node_id"]).sort_values([*TREE, "node_id"], ignore_index=True)
        tree = nodes.groupby(list(TREE), sort=True).ngroup().to_numpy(np.int64)
        place = tree << 32 | nodes["node_id"].to_numpy(np.int64)

        def child(name: str) -> np.ndarray:
            ids = nodes[name].fillna(-2).to_numpy(np.int64)
            wanted = tree << 32 | np.maximum(ids, 0)
            at = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
            return np.append(np.where((ids >= 0) & (place[at] == wanted), at, -1), -1)

        inner = (nodes["left_child"] != -1).to_numpy(bool)
        self.features = sorted(nodes["feature"][inner].dropna().unique())
        number = nodes["feature"].map({f: i for i, f in enumerate(self.features)})
        self.inner = np.append(inner, False)
        self.feature = np.append(number.fillna(0).to_numpy(np.int64), 0)
        threshold = nodes["threshold"].to_numpy(float, na_value=np.nan)
        self.threshold = np.append(np.where(number.isna(), np.nan, threshold), np.nan)
        self.child = np.column_stack([child("left_child"), child("right_child")])
        self.node_id = np.append(nodes["node_id"].to_numpy(np.int64), -1)
        self.prediction = np.append(nodes["prediction"].astype(object).where(nodes["prediction"].notna(), None), None)
        roots = nodes[nodes["node_id"] == 0]
        self.roots = {(name, int(v)): i for i, name, v in zip(roots.index, roots["model_name"], roots["version"])}
        self.depth = self._depths()

    def _depths(self) -> np.ndarray:
        """The edges between each node and its root."""
        depth, level, steps = np.full(len(self.inner), -1), np.array(sorted(self.roots.values()), np.int64), 0
        while len(level):
            if (depth[level] >= 0).any() or len(np.unique(level)) < len(level):
                raise ValueError("a node of a stored tree has two parents")
            depth[level] = steps
            level = self.child[level[self.inner[level]]].ravel()
            level, steps = level[level >= 0], steps + 1
        return depth

    def walk(self, values: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``values`` (one column a feature) reaches from its start; -1 if none."""
        at = start.copy()
        going = np.flatnonzero(self.inner[at])
        while len(going):
            node = at[going]
            value, threshold = values[going, self.feature[node]], self.threshold[node]
            after = self.child[node, (value > threshold).astype(np.int64)]
            after[np.isnan(value) | np.isnan(threshold)] = -1
            at[going] = after
            going = going[self.inner[after]]
        return at

    def root(self, model_name: str, version: int) -> int:
        if (model_name, int(version)) not in self.roots:
            raise LookupError(f"no stored tree for model {model_name!r} version {version}")
        return self.roots[model_name, int(version)]

    def root_table(self, spark: SparkSession) -> DataFrame:
        """model_name, version and ``root``, where walks of that tree start."""
        rows = [(*tree, root) for tree, root in self.roots.items()]
        return spark.createDataFrame(rows, "model_name string, version bigint, root bigint")

    def _values(self) -> list[Column]:
        return [F.col(f"`{f}`").cast("double").alias(f"f{i}") for i, f in enumerate(self.features)]

    def leaf(self, root: int | Column) -> Column:
        """leaf, depth and prediction of the leaf that a row reaches from ``root``; each null if none.

        The row has a column for every feature. ``root`` may be a column; null
        stands for no tree.
        """
        start = F.lit(root) if isinstance(root, int) else root

        @F.pandas_udf(LEAF)
        def reached(rows: pd.DataFrame) -> pd.DataFrame:
            at = self._walk_frame(rows)
            leaf, depth = (pd.arrays.IntegerArray(a[at].astype(np.int32), at < 0) for a in (self.node_id, self.depth))
            return pd.DataFrame({"leaf": leaf, "depth": depth, "prediction": self.prediction[at]})

        return reached(F.struct(start.cast("bigint").alias("root"), *self._values()))

    def predict(self, root: int | Column) -> Column:
        """The class that a row is given; see :meth:`leaf`."""
        start = F.lit(root) if isinstance(root, int) else root

        @F.pandas_udf("string")
        def predicted(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(self.prediction[self._walk_frame(rows)], dtype=object)

        return predicted(F.struct(start.cast("bigint").alias("root"), *self._values()))

    def _walk_frame(self, rows: pd.DataFrame) -> np.ndarray:
        return self.walk(rows.iloc[:, 1:].to_numpy(float), rows["root"].fillna(-1).to_numpy(np.int64))

    def predict_each(self, root: int, rows: Column) -> Column:
        """The classes of all entries of an array of structs, which have a field for every feature."""
        none = F.array().cast("array<double>")
        values = F.transform(rows, lambda r: F.array(*[r[f].cast("double") for f in self.features]) if self.features else none)

        @F.pandas_udf("array<string>")
        def predicted(lists: pd.DataFrame) -> pd.Series:
            lengths = lists["n"].fillna(0).clip(lower=0).to_numpy(np.int64)
            flat = np.concatenate([np.zeros(0), *[v for v in lists["values"] if v is not None]]).astype(float)
            at = self.walk(flat.reshape(lengths.sum(), -1 if len(flat) else 0), np.full(lengths.sum(), root))
            ends = np.cumsum(lengths)
            return pd.Series([self.prediction[at[e - n : e]] for e, n in zip(ends, lengths)], dtype=object)

        return predicted(F.struct(F.size(rows).alias("n"), F.flatten(values).alias("values")))


def load_forest(tree_nodes: DataFrame, model_name: str | None = None, versions: Sequence[int] = ()) -> Forest:
    """The stored trees of one model's ``versions``, or all that the table holds."""
    if model_name is not None:
        wanted = F.col("version").isin([int(v) for v in versions])
        tree_nodes = tree_nodes.filter((F.col("model_name") == model_name) & wanted)
    return Forest(tree_nodes.select(*TREE, *NODE).toPandas())


# ---------------------------------------------------------------------------
# Model references: a selector of digits names a version, any other text is a
# stage (matched case-sensitively, 'None' included) meaning its highest version.

def is_version_selector(selector: Column) -> Column:
    return selector.rlike(r"^[0-9]+\z")


def reference_table(model_versions: DataFrame) -> DataFrame:
    """Every resolvable (name, kind, key) with its version.

    kind 'v' keys a version number as text, kind 's' a stage name. The table
    is derived from the registry alone, so its size is the registry's.
    """
    mv = model_versions.select("name", "version", "stage").dropDuplicates(["name", "version"])
    by_version = mv.select("name", F.lit("v").alias("kind"), F.col("version").cast("string").alias("key"), "version")
    by_stage = mv.groupBy("name", "stage").agg(F.max("version").alias("version")).select(
        "name", F.lit("s").alias("kind"), F.col("stage").alias("key"), "version"
    )
    return by_version.unionByName(by_stage)


def reference_keys(selector: Column) -> tuple[Column, Column]:
    """(kind, key) columns of a selector, to join with :func:`reference_table`."""
    digits = is_version_selector(selector)
    kind = F.when(digits, F.lit("v")).otherwise(F.lit("s"))
    key = F.when(digits, selector.try_cast("bigint").cast("string")).otherwise(selector)
    return kind, key


def resolve_version(model_versions: DataFrame, name: str, selector: str) -> int:
    """Resolve one reference on the registry; LookupError when nothing matches."""
    refs = reference_table(model_versions.filter(F.col("name") == name))
    if selector is not None and re.fullmatch("[0-9]+", selector):
        kind, key = "v", str(int(selector))
    else:
        kind, key = "s", selector
    rows = refs.filter((F.col("kind") == kind) & (F.col("key") == F.lit(key))).select("version").limit(1).collect()
    if not rows or rows[0][0] is None:
        raise LookupError(f"model reference {name}/{selector} does not resolve")
    return int(rows[0][0])
