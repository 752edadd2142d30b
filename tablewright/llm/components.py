"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup
from tablewright.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another node, with its ``component``, the smallest reachable node id.

    ``pairs_df`` is a two-column edge list and should be cheap to scan twice. In each iteration, a node's
    parent is the minimum of itself and its neighbours. An edge to the parent is redirected to the grandparent,
    and any other edge to the parents of its endpoints. This halves path lengths until every component is a
    star centred on its smallest node.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    ).where("high <> low")
    while True:
        nodes_df = materialize(
            edges_df.selectExpr("stack(2, high, low, low, high) AS (node, other)")
            .groupBy("node")
            .agg(
                F.min("other").alias("lowest"),
                F.max("other").alias("highest"),
                count("*").alias(GROUP_COUNT_COL),
            )
            .withColumn("parent", least("node", "lowest"))
        )
        if not nodes_df.where("lowest < node AND lowest < highest").count():
            return nodes_df.select("node", col("parent").alias("component"))
        parent_lookup = GroupLookup(
            nodes_df.select("node", "parent", GROUP_COUNT_COL), ["node"]
        )
        for endpoint in ("high", "low"):
            edges_df = parent_lookup.join(
                edges_df.withColumn("node", col(endpoint)), null_matters=False
            )
            edges_df = edges_df.withColumnRenamed("parent", f"{endpoint}_parent")
        new_endpoints = expr("if(high_parent = low, high, high_parent)"), "low_parent"
        edges_df = edges_df.select(
            greatest(*new_endpoints).alias("high"), least(*new_endpoints).alias("low")
        )
        edges_df = materialize(edges_df.where("high <> low").distinct())
