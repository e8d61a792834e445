"""Distributed connected components for graphs that are too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from coldaisle.operators.frames import join_skewed
from coldaisle.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has the same two columns, of any orderable type. Root nodes get no row of their
    own. Large-star and small-star steps alternate until the graph is a star forest, which takes
    few iterations even for a long chain (Kiveris et al., "Connected Components in MapReduce and
    Beyond", SoCC 2014). Adjacency lists are never collected; only their minimum is computed.
    """
    edges = checkpoint(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "root")
    return (
        edges.filter(col("node") != col("root"))
        .select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
        .distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    root_min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, root_min_neighbors, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    relinked_edges = join_skewed(edges, _min_neighbors(edges), ["node"]).select(
        explode(array("node", "root")).alias("node"), col("least").alias("root")
    )
    return _canonicalize_edges(relinked_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1, counting incoming and outgoing edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).isEmpty()
