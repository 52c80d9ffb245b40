"""Roll up amounts over each node's descendants without materializing the full transitive closure.

A node with a single parent is reachable only through that parent. Such nodes form trees, each rooted
at a *head*: a node with zero or multiple parents, or the lowest ID in a cycle with no incoming edges.
A node's descendants are then its own subtree plus the full trees of all heads reachable from it.
Subtrees are summed by pointer doubling, and only heads are ever paired with their ancestors. A chain,
tree or cycle of n nodes therefore takes about log n passes over n rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from crewbrief.operators.graphs import closure
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage


def aggregate_descendants(edges_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    """Return ``n_nodes`` and the summed amounts for each ``node``, over the node and all its descendants.

    ``edges_df`` has two columns, parent and child; ``amounts_df`` has ``node`` and any numeric columns.
    Every node in either input gets a row. Each descendant is counted once, even with multiple paths
    or cycles, and missing amounts are treated as 0.
    """
    edges_df = stage(edges_df.toDF("parent", "node").distinct())
    metric_columns = ["n_nodes", *amounts_df.drop("node").columns]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    edge_nodes_df = edges_df.select(explode(array("parent", "node")).alias("node"))
    node_totals_df = (
        amounts_df.unionByName(edge_nodes_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(lit(1).alias("n_nodes"), *sum_exprs[1:])
    )

    edges_df = edges_df.where("parent != node")
    members_df = _find_tree_members(edges_df)
    # Rows with a null head propagate amounts up the tree; the other rows mark their head as reachable.
    aggregated_df = _aggregate_subtrees(
        node_totals_df.unionByName(
            _find_reachable_heads(edges_df, members_df), allowMissingColumns=True
        ),
        members_df,
        metric_columns,
    )
    subtree_totals_df = aggregated_df.where("head IS NULL").drop("head")
    reachable_heads_df = aggregated_df.select("node", "head").dropna()
    tree_totals_df = lookup(
        reachable_heads_df,
        subtree_totals_df.withColumnRenamed("node", "head"),
        ["head"],
        "inner",
    ).drop("head")
    # Avoid double counting: if a node reaches its own head, that head's tree already includes its subtree.
    uncounted_subtrees_df = (
        _with_head(subtree_totals_df, members_df)
        .join(reachable_heads_df, ["node", "head"], "left_anti")
        .drop("head")
    )
    return (
        uncounted_subtrees_df.unionByName(tree_totals_df)
        .groupBy("node")
        .agg(*sum_exprs)
    )


def _find_tree_members(edges_df: DataFrame) -> DataFrame:
    """Return each non-head ``node`` with its ``parent`` and ``head``.

    Each pass doubles the distance to the ancestor ``up`` and tracks the ``lowest`` ID on the path. If
    both halves of the path have the same lowest ID, the path contains a cycle and that ID is its head.
    """
    parents_df = edges_df.groupBy("node").agg(
        F.min("parent").alias("parent"), count("*").alias("n_parents")
    )
    initial_columns = {
        "up": col("parent"),
        "lowest": col("parent"),
        "head": lit(None).cast(edges_df.schema["node"].dataType),
    }
    paths_df = stage(
        parents_df.where("n_parents = 1").drop("n_parents").withColumns(initial_columns)
    )
    while not paths_df.where("head IS NULL").isEmpty():
        ancestor_paths_df = paths_df.selectExpr(
            "node AS up", "struct(up, lowest, head) AS onward"
        )
        extended_paths_df = lookup(
            paths_df.where("head IS NULL"), ancestor_paths_df, ["up"]
        ).selectExpr(
            "node",
            "parent",
            "onward.up",
            "least(lowest, onward.lowest) AS lowest",
            "CASE WHEN onward IS NULL THEN up WHEN lowest = onward.lowest THEN lowest ELSE onward.head END AS head",
        )
        paths_df = stage(
            paths_df.where("head IS NOT NULL").unionByName(extended_paths_df)
        )
    return paths_df.where("node != head").select("node", "parent", "head")


def _with_head(rows: DataFrame, members_df: DataFrame) -> DataFrame:
    return lookup(rows, members_df.select("node", "head"), ["node"]).withColumn(
        "head", coalesce("head", "node")
    )


def _find_reachable_heads(edges_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Pair each ``node`` that has an edge into a head with every ``head`` reachable through that edge."""
    head_edges_df = lookup(
        edges_df, members_df.select("node"), ["node"], "left_anti"
    ).selectExpr("parent AS node", "node AS entered")
    head_closure_df = closure(
        _with_head(head_edges_df, members_df)
        .where("head != entered")
        .select("head", "entered")
    )
    descendant_heads_df = head_closure_df.selectExpr(
        "ancestor_id AS entered", "descendant_id AS head"
    )
    return head_edges_df.toDF("node", "head").unionByName(
        lookup(head_edges_df, descendant_heads_df, ["entered"], "inner").drop("entered")
    )


def _aggregate_subtrees(
    rows: DataFrame, members_df: DataFrame, names: list[str]
) -> DataFrame:
    """Sum the ``names`` columns of ``rows`` over each node's subtree, grouped by ``node`` and ``head``.

    After k passes, a node has the totals of its first 2 ** k levels and propagates them 2 ** k levels up.
    """

    def sum_by_node_and_head(df: DataFrame) -> DataFrame:
        return stage(
            df.groupBy("node", "head").agg(*(F.sum(name).alias(name) for name in names))
        )

    rows = sum_by_node_and_head(rows)
    pointers_df = members_df.selectExpr("node", "parent AS up")
    while not pointers_df.isEmpty():
        propagated_df = (
            lookup(rows, pointers_df, ["node"], "inner")
            .drop("node")
            .withColumnRenamed("up", "node")
        )
        rows = sum_by_node_and_head(rows.unionByName(propagated_df))
        pointers_df = stage(
            lookup(
                pointers_df, pointers_df.toDF("up", "further"), ["up"], "inner"
            ).selectExpr("node", "further AS up")
        )
    return rows
