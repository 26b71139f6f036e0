"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tapcast.llm.corpus import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (node, other), map each node to its `root`, the smallest node in its component. Roots have no row.

    Each iteration hooks a node to its smallest neighbour, shortcuts to that neighbour's parent, and rewires its
    other edges to the parents (Liu and Tarjan, 2019). The edge list never grows. Skew from a giant component only
    affects aggregations with a map-side combine and joins that Spark can split.
    """
    edges = materialize(_canonicalize_edges(input_edges.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        updated_edges = with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "other").alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges))
    return edges.select("node", col("other").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return (
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
