"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.llm.store import written


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node with an edge.

    ``edges`` has bigint columns a and b. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest; stars are what is left
    after a number of passes that grows with the logarithm of the graph. No
    neighbourhood is gathered in one place: minima are combined before the
    shuffle, and every pass is written so that a lost executor repeats little.
    """
    stars = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "edges"
    )
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = written(larger.filter("a <> b").distinct(), "edges")
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        smaller = hung.join(least, "a").select("b", "m").filter("b <> m").union(least.select("a", "m")).distinct()
        after = written(smaller.toDF("a", "b"), "edges")
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
