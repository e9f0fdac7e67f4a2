"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from avisos.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), both longs; the root is
    the component's smallest node.

    Alternates two steps until each component is a star around its root: every
    node links its larger neighbours to its smallest one, then every node links
    its smaller neighbours to the smallest. A step only aggregates and joins on
    nodes, so a component may be far larger than a task's memory. Each pass is
    written to the shared folder. No edges give no rows; loops are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        up = (both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
              .where("a <> b").distinct())
        low = _lowest(up)
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(down.union(low.select("a", "low")).where("a <> b").distinct(), "components")
