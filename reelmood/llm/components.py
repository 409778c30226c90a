"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.shuffles import Saver, salted_join, save_table


def connected_components(
    edges_df: DataFrame, checkpoint: Saver = save_table
) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, using the minimum node as the ID.

    Root nodes and nodes with no edge to another node are omitted.

    Nodes point only to smaller neighbours, so the members of a large component are never collected
    under its root. Each iteration links a node and its smaller neighbours to the parent of the
    smallest one, roughly halving every path. The parent join is salted to handle skew, since most
    nodes may share one parent. Iterations are checkpointed, so losing an executor costs at most one.
    """
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    links_df = pairs_df.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
        F.lit(True).alias("moved"),
    )
    while True:
        smaller_neighbours = F.sort_array(F.collect_set("parent"))
        forest_df = checkpoint(
            links_df.groupBy("node").agg(
                smaller_neighbours[0].alias("parent"),
                F.slice(smaller_neighbours, 2, F.size(smaller_neighbours)).alias(
                    "others"
                ),
                F.max("moved").alias("moved"),
            )
        )
        if forest_df.filter("moved").isEmpty():
            return forest_df.select("node", F.col("parent").alias("component"))
        grandparents_df = forest_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        links_df = salted_join(
            forest_df, grandparents_df, "parent", "node", "left"
        ).select(
            F.explode(F.array_prepend("others", F.col("node"))).alias("node"),
            F.coalesce("grandparent", "parent").alias("parent"),
            (F.col("grandparent").isNotNull() | (F.size("others") > 0)).alias("moved"),
        )
