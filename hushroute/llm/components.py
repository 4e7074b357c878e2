"""Connected components by linking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from hushroute.llm.corpus import Materializer


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. In each iteration a node takes its smallest neighbour as its
    parent. The parent edge is shortcut to the grandparent, and any other edge is relinked to its
    endpoints' parents. The edge count never grows, and the edges converge to stars in polylog
    iterations. Neighbours are only aggregated with ``min``, so high-degree nodes overload no task.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = edges.where(col("node") != col("root"))
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        new_dst = coalesce("above", "root")
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = materialize(
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .select(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
                ((new_src != col("node")) | (new_dst != col("root"))).alias("moved"),
            )
            .distinct()
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
