"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.scratch import Store
from tickloom.operators.scaling.joins import lookup


def find_component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Rewire ``(high, low)`` edges so every non-root node points to its root, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration redirects the parent edge to the grandparent
    (pointer jumping) and moves the node's other edges to the parent, until every component is a star. Tree
    depth halves per iteration, and a high-degree node's edges are only aggregated or joined, never collected.
    """
    edges = store(edges.select("high", "low"))
    while True:
        parents = store(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.toDF("low", "above")
        joined = lookup(lookup(edges, parents, "high"), low_parents, "low", "left")
        source = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        target = F.coalesce("above", "low")
        is_changed = (F.col("low") != F.col("parent")) | F.col("above").isNotNull()
        rewired = joined.filter(source != target).groupBy(
            F.greatest(source, target).alias("high"),
            F.least(source, target).alias("low"),
        )
        flagged_edges = store(rewired.agg(F.max(is_changed).alias("moved")))
        edges = flagged_edges.drop("moved")
        if flagged_edges.filter("moved").isEmpty():
            return edges
