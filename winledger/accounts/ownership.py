"""Ownership hierarchies built from the `subsidiary_of` links between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.text import filled_key
from winledger.layers.fact import deduplicate_dimension
from winledger.operators.graphs import find_roots, compute_subtree_sums
from winledger.operators.joins import lookup_join
from winledger.reports.customers import aggregate_wins_by_account
from winledger.storage.scratch import materialize


def parent_links(accounts: DataFrame) -> DataFrame:
    """Return each account key as `node`, with its declared `named_parent` and resolved `parent` (null if unknown)."""
    nodes = deduplicate_dimension("accounts", accounts).select(
        F.col("account_key").alias("node"),
        filled_key("subsidiary_of").alias("named_parent"),
    )
    return lookup_join(
        nodes,
        nodes.selectExpr("node AS named_parent", "node AS parent"),
        ["named_parent"],
    )


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Return each account's ultimate parent and depth. Both are null for accounts in or below a cycle."""
    links = materialize(parent_links(accounts))
    return links.join(find_roots(links), "node", "left").selectExpr(
        "node AS account_key",
        "parent AS parent_key",
        "root AS root_key",
        "depth",
        """CASE WHEN root IS NULL THEN 'loop'
                WHEN depth > 0 THEN 'subsidiary'
                WHEN named_parent IS NOT NULL THEN 'unknown_parent'
                ELSE 'root' END AS status""",
    )


def family_revenue(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's own won revenue and its total including subsidiaries at any depth."""
    account_wins = aggregate_wins_by_account(deals).withColumnRenamed(
        "account_key", "node"
    )
    node_metrics = materialize(
        parent_links(accounts)
        .join(account_wins, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1 AS members",
            "nvl(won_deals, 0) AS wins",
            "nvl(revenue, 0) AS revenue",
        )
    )
    subtree_totals = compute_subtree_sums(node_metrics, ["members", "wins", "revenue"])
    return subtree_totals.join(
        node_metrics.selectExpr("node", "revenue AS own_revenue"), "node"
    ).selectExpr(
        "node AS account_key",
        "members - 1 AS subsidiaries",
        "own_revenue",
        "wins AS family_won_deals",
        "revenue AS family_revenue",
    )
