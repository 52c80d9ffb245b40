"""Transitive closure and connected components, computed in few iterations even for deep graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

_PAIR_KEY = ["ancestor_id", "descendant_id"]
_MAX_GROWTH = 8


def closure(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``edges`` (two columns: from, to), with each pair's minimum ``depth``.

    Uses path doubling: each iteration joins the frontier (pairs at exactly the current maximum depth)
    to the known pairs. This doubles the maximum depth and produces no duplicates in a tree. If so
    many paths overlap that the join output would be much larger than its input, the iteration advances
    by one edge instead. The loop ends when no frontier pair can be extended, even on cyclic graphs.
    """
    paths = stage(edges.toDF(*_PAIR_KEY).distinct().withColumn("depth", lit(1)))
    max_depth = 1
    while growth := _estimate_doubling_growth(paths, max_depth):
        step = max_depth if growth <= _MAX_GROWTH else 1
        frontier = paths.where(col("depth") == max_depth).selectExpr(
            "ancestor_id", "descendant_id AS via"
        )
        extensions = paths.where(col("depth") <= step).withColumnRenamed(
            "ancestor_id", "via"
        )
        new_paths = lookup(frontier, extensions, ["via"], "inner").selectExpr(
            *_PAIR_KEY, f"depth + {max_depth} AS depth"
        )
        paths = stage(
            paths.unionByName(new_paths)
            .groupBy(*_PAIR_KEY)
            .agg(F.min("depth").alias("depth"))
        )
        max_depth += step
    return paths


def _estimate_doubling_growth(paths: DataFrame, max_depth: int) -> float | None:
    """Return the number of paths that a doubling step would produce per known pair."""
    endpoints = paths.selectExpr(
        f"stack(2, descendant_id, int(depth = {max_depth}), 0, ancestor_id, 0, 1) AS (via, ending, starting)"
    )
    degrees = endpoints.groupBy("via").agg(
        F.sum("ending").alias("ending"), F.sum("starting").alias("starting")
    )
    return degrees.selectExpr("sum(double(ending) * starting) / sum(starting)").first()[
        0
    ]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` to ``component``, the minimum node connected to it.

    The minimum node of each component is omitted from the output. This is the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    with each neighbourhood reduced to its minimum by an aggregation.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("component"),
    )
    directed_edges = stage(
        directed_edges.where(col("node") != col("component")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    with_min_neighbour = lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "component"),
        ["component"],
    )
    return with_min_neighbour.select(
        "node", coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    with_min_neighbour = lookup(edges, _min_neighbours(edges), ["node"])
    return with_min_neighbour.select(
        source_node.alias("node"), col("lowest").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n_links")
    )
    return degrees.where((col("points") == 1) & (col("n_links") > 1)).isEmpty()
