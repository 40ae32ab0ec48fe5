"""Fuzzy matching to detect duplicate account records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.text import match_key
from winledger.operators.frames import alias_columns
from winledger.operators.graphs import connected_components
from winledger.operators.joins import lookup_join
from winledger.operators.similarity import find_one_edit_edges
from winledger.storage.scratch import materialize

_NOT_LETTER_OR_NUMBER = r"[^\p{L}\p{N}]+"


def find_duplicate_clusters(accounts: DataFrame) -> DataFrame:
    """Return each account key with the minimum key and size of its duplicate cluster.

    Keys match if their alphanumeric characters are equal or one edit apart, and matches are clustered
    transitively. A key with no alphanumeric characters forms its own cluster.
    """
    account_keys = materialize(
        accounts.select(match_key("account").alias("account_key"))
        .distinct()
        .withColumn("node", F.regexp_replace("account_key", _NOT_LETTER_OR_NUMBER, ""))
    )
    normalized_names = (
        account_keys.filter("node != ''").selectExpr("node AS name").distinct()
    )
    components = connected_components(find_one_edit_edges(normalized_names))
    members = lookup_join(account_keys, components, ["node"]).selectExpr(
        "account_key", "coalesce(component, nullif(node, ''), account_key) AS cluster"
    )
    clusters = members.groupBy("cluster").agg(
        *alias_columns(cluster_key=F.min("account_key"), cluster_size=F.count("*"))
    )
    return lookup_join(members, clusters, ["cluster"]).drop("cluster")
