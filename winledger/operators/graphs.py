"""Graph operators that converge in a logarithmic number of iterations, even on long paths.

Every iteration is checkpointed to shared storage, so a lost executor costs at most one iteration. High-degree
nodes are handled without skew: values reach them through aggregations and leave through joins that AQE splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.operators.frames import union_all
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`node`, `neighbour`) to the minimum node of its `component`.

    The minimum nodes themselves are omitted. Implements the alternating star contraction of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    directed_edges = edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    state = ScratchTable(directed_edges.distinct())
    while not _is_star_forest(state.rows):
        with state, ScratchTable(_large_star(state.rows)) as large_star_table:
            state = ScratchTable(_small_star(large_star_table.rows))
    return state.rows.withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["neighbour"]).selectExpr(
        "node", "coalesce(least, neighbour) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    joined_df = lookup_join(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to its centre."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS down), struct(neighbour AS node, 0 AS down)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(down) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of every node that reaches a root in a (`node`, `parent`) table.

    Each parent must be null or an existing node. Nodes in or below a cycle are omitted. Pointer jumping doubles
    the distance covered per iteration, so once an iteration resolves no node, no later iteration will.
    """
    roots = nodes.filter("parent IS NULL").selectExpr(
        "node", "node AS ancestor", "0L AS depth", "true AS done"
    )
    pending_df = nodes.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    resolved_dfs = [roots]
    while True:
        ancestor_lookup = union_all([pending_df, *resolved_dfs]).selectExpr(
            "node AS ancestor",
            "ancestor AS next_ancestor",
            "depth AS further",
            "done AS arrives",
        )
        advanced_df = lookup_join(
            pending_df, ancestor_lookup, ["ancestor"], "inner"
        ).selectExpr(
            "node",
            "next_ancestor AS ancestor",
            "depth + further AS depth",
            "arrives AS done",
        )
        state = ScratchTable(
            advanced_df, arrived=F.count_if("done"), nodes=F.count("*")
        )
        resolved_dfs.append(state.rows.filter("done"))
        pending_df = state.rows.filter("NOT done")
        if state.measures["arrived"] in (0, state.measures["nodes"]):
            return union_all(resolved_dfs).selectExpr(
                "node", "ancestor AS root", "depth"
            )


def compute_subtree_sums(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum the integer `value_columns` over each node and its descendants in a (`node`, `parent`) table.

    Nodes in or below a cycle are omitted. The transitive closure is never built: in iteration `t`, each node
    holds the sums of the top `2^t` levels of its subtree and propagates them to its ancestor `2^t` levels up.
    """
    # Use a wide decimal to avoid overflow: sums in a cycle double every iteration until the cycle is detected.
    decimal_casts = [
        f"CAST({name} AS decimal(38, 0)) AS {name}" for name in value_columns
    ]
    measures = {"climbing": F.count("ancestor")}
    state = ScratchTable(
        nodes.selectExpr("node", "parent AS ancestor", *decimal_casts), **measures
    )
    previous_pending_count = None
    while state.measures["climbing"] not in (0, previous_pending_count):
        previous_pending_count = state.measures["climbing"]
        with state:
            state = ScratchTable(
                _propagate_to_ancestors(state.rows, value_columns), **measures
            )
    return state.rows.filter("ancestor IS NULL").selectExpr(
        "node", *[f"bigint({name})" for name in value_columns]
    )


def _propagate_to_ancestors(
    state_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    pending_df = state_df.filter("ancestor IS NOT NULL")
    descendant_sums = pending_df.groupBy(F.col("ancestor").alias("node")).agg(
        *[F.sum(name).alias(f"more_{name}") for name in value_columns]
    )
    ancestor_lookup = pending_df.selectExpr(
        "node AS ancestor", "ancestor AS next_ancestor"
    )
    return lookup_join(
        state_df.join(descendant_sums, "node", "left"), ancestor_lookup, ["ancestor"]
    ).selectExpr(
        "node",
        "next_ancestor AS ancestor",
        *[f"{name} + coalesce(more_{name}, 0) AS {name}" for name in value_columns],
    )
