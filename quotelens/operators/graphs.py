"""Graph algorithms that resolve links between names in a logarithmic number of iterations.

Each iteration is staged on shared storage to truncate lineage, so plans stay short and losing an
executor costs only one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed
from quotelens.sources.scratch import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for the connected components of undirected ``source, target`` edges.

    The root is the minimum node in its component. Roots and isolated nodes are omitted. This is
    the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014. It uses only min aggregations and joins, so no task has to collect
    a node's adjacency list.
    """
    edges = links.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("root"),
    )
    edges = stage(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each source to its terminal node, returning ``source, target, n_steps, in_loop``.

    ``edges`` must have one ``target`` per ``source`` and no self-loops. A chain ends at a node with
    no outgoing edge; one that enters a cycle gets a null target and step count. Each iteration
    doubles the path length (pointer jumping). Once an iteration resolves no more chains, all the
    remaining ones lead to cycles.
    """
    sources = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("is_open")
    )
    paths = join_skewed(edges, sources, ["target"], "left").fillna({"is_open": False})
    paths = stage(paths.withColumn("n_steps", F.lit(1).cast("bigint")), "chains")
    prev_n_open = None
    n_open = paths.filter("is_open").count()
    while n_open not in (0, prev_n_open):
        paths = stage(_double_paths(paths), "chains")
        prev_n_open = n_open
        n_open = paths.filter("is_open").count()
    is_resolved = ~F.col("is_open")
    return paths.select(
        "source",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("n_steps")).alias("n_steps"),
        F.col("is_open").alias("in_loop"),
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_skewed(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    nodes = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = nodes.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def _double_paths(paths: DataFrame) -> DataFrame:
    next_hops = paths.select(
        F.col("source").alias("target"),
        F.struct("target", "n_steps", "is_open").alias("onward"),
    )
    return join_skewed(paths, next_hops, ["target"], "left").select(
        "source",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("n_steps") + F.coalesce("onward.n_steps", F.lit(0))).alias("n_steps"),
        F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
    )
