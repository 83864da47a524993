"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.workspace import materialize


def resolve_chains(
    df: DataFrame, node_col: str, successor_col: str, value_col: str
) -> DataFrame:
    """Resolve each row to the end of its chain. Chains may merge but must not contain cycles.

    ``successor_col`` references another row's ``node_col``, or is null. It is replaced by
    ``final_value``, the terminal row's ``value_col``, and ``hops``, the number of rows on the path
    including both ends. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial_cols = {"final_value": col(value_col), "hops": lit(1).cast("bigint")}
    state = struct(successor_col, "final_value", "hops").alias("_ahead")
    updated_cols = {
        successor_col: col("_ahead")[successor_col],
        "final_value": col("_ahead.final_value"),
        "hops": expr("hops + _ahead.hops"),
    }
    resolved_dfs = []
    current_df = materialize(df.withColumns(initial_cols))
    while num_pending := (
        pending_df := current_df.filter(isnotnull(successor_col))
    ).count():
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, current_df)
        lookup_df = all_nodes_df.select(col(node_col).alias("_node"), state).toDF(
            successor_col, "_ahead"
        )
        joined_df = salted_join(
            pending_df,
            lookup_df,
            [successor_col],
            spread_by=[node_col],
            size=num_pending,
        )
        resolved_dfs.append(current_df.filter(isnull(successor_col)))
        current_df = materialize(joined_df.withColumns(updated_cols).drop("_ahead"))
    return reduce(DataFrame.unionByName, resolved_dfs, current_df).drop(successor_col)


def _merge_neighbours(edges_df: DataFrame) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    symmetric_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    least = "least(struct(xxhash64(a) AS rank, a AS node), struct(xxhash64(b) AS rank, b AS node))"
    return symmetric_df.groupBy(col("a").alias("node")).agg(
        expr(f"min({least}).node AS label")
    )


def _contract_edges(
    edges_df: DataFrame, labels_df: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and duplicate edges."""
    joined_df = broadcast_or_salted_join(
        edges_df, labels_df.toDF("a", "new_a"), ["a"], ["b"], at_most=max_nodes
    )
    joined_df = broadcast_or_salted_join(
        joined_df,
        labels_df.toDF("b", "new_b"),
        ["b"],
        ["a"],
        at_most=max_nodes,
        like=edges_df,
    )
    contracted_df = joined_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted_df.filter("a <> b").distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to a representative ``component`` node.

    Each iteration merges nodes into a neighbour chosen by hash, which removes a constant fraction
    of the nodes regardless of topology, and drops components reduced to a single node. When no
    edges remain, labels are propagated back through the iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    iterations: list[tuple[DataFrame, int]] = []
    edges_df = materialize(edges_df.select("a", "b"))
    while (num_edges := edges_df.count()) or not iterations:
        labels_df = materialize(_merge_neighbours(edges_df), at_most=2 * num_edges)
        edges_df = materialize(
            _contract_edges(edges_df, labels_df, 2 * num_edges), at_most=num_edges
        )
        iterations.append((labels_df, 2 * num_edges))

    components_df, max_parents = iterations.pop()
    for labels_df, max_nodes in reversed(iterations):
        parents_df = components_df.toDF("label", "component")
        joined_df = broadcast_or_salted_join(
            labels_df, parents_df, ["label"], ["node"], at_most=max_parents
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
        max_parents = max_nodes
    return components_df.toDF("node", "component")
